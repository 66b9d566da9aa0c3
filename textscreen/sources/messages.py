"""Chat payloads: decoding broker records, quarantining bad ones, encoding and publishing.

A payload is UTF-8 JSON text holding one object with ``user_id``, ``username`` and ``text``.
Decoding is strict: a value must be valid UTF-8 and exactly one well-formed JSON object
(no trailing characters, no single quotes, no bare control characters). Non-string field
values are kept as their JSON text, so the number 7 becomes ``"7"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textscreen.schemas import MESSAGE_FIELDS, RAW_MESSAGE

_CORRUPT = "_corrupt_record"
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def _one_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` holds exactly one well-formed JSON object and nothing else.

    A plain parse would ignore trailing characters, but ``[text,0]`` has two elements only if
    ``text`` is one value. A text with a bracket of its own could close that array early, so
    there ``[text]`` must have one element as well.
    """
    closed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    single = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    is_object = F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))
    return F.coalesce(is_object & parsed[_CORRUPT].isNull() & closed & single, F.lit(False))


def decode_payloads(df: DataFrame, value_col: str = "value", replace_invalid: bool = False,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``payload_state`` and the three message fields for each record.

    ``payload_state`` is ``empty`` (null or zero bytes), ``malformed`` (not UTF-8 or not one
    JSON object), ``no_fields`` (an object without any of the three fields) or ``ok``.
    ``extra`` names further payload fields to read in the same way.
    With ``replace_invalid`` invalid UTF-8 bytes become U+FFFD instead of failing the record.

    The parse happens once per record: its outputs leave through a generator, which later
    filters on the state cannot be pushed beneath, so they never re-evaluate the parse.
    """
    raw = F.col(value_col).cast("string")
    text = F.make_valid_utf8(raw) if replace_invalid else raw
    read = [*RAW_MESSAGE.fields, *(T.StructField(c, T.StringType()) for c in (*extra, _CORRUPT))]
    parsed = F.from_json(text, T.StructType(read), _STRICT_JSON)
    empty = F.col(value_col).isNull() | (F.length(F.col(value_col)) == 0)
    valid_utf8 = F.lit(True) if replace_invalid else F.coalesce(F.is_valid_utf8(raw), F.lit(False))
    # a column of its own, since a generator would check the text again for every field
    staged = df.withColumn("_parsed", parsed).withColumn("_wellformed", valid_utf8 & _one_json_object(text, F.col("_parsed")))
    wellformed = F.col("_wellformed")
    fields = [F.when(wellformed, F.col("_parsed")[c]).alias(c) for c in (*MESSAGE_FIELDS, *extra)]
    any_field = F.coalesce(*fields[:len(MESSAGE_FIELDS)]).isNotNull()
    state = (F.when(empty, "empty").when(~wellformed, "malformed")
             .when(~any_field, "no_fields").otherwise("ok"))
    row = F.struct(*fields, state.alias("payload_state"))
    return staged.select(*df.columns, F.inline(F.array(row)))


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("record_id",), extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed messages from broker records; records with none of the three fields are dropped.
    ``extra`` names further payload fields to keep.

    Repeated payloads under different records stay separate rows.
    """
    decoded = decode_payloads(records.select(*keep, "value"), extra=extra)
    return decoded.filter(F.col("payload_state") == "ok").select(*keep, *MESSAGE_FIELDS, *extra)


def quarantine_records(records: DataFrame) -> DataFrame:
    """The records :func:`decode_messages` drops, each with the reason it was dropped."""
    decoded = decode_payloads(records.select("record_id", "broker_ts", "value"))
    return (decoded.filter(F.col("payload_state") != "ok")
            .select("record_id", "broker_ts", "value", F.col("payload_state").alias("reason")))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Scan JSON Lines files, keeping only the three message fields (explicit schema)."""
    return spark.read.schema(RAW_MESSAGE).json(path)


def encode_messages(df: DataFrame, fields: tuple[str, ...] = MESSAGE_FIELDS,
                    name: str = "value_json") -> DataFrame:
    """Pack the given fields of each row into one JSON object; null fields are omitted."""
    return df.withColumn(name, F.to_json(F.struct(*[F.col(c) for c in fields])))


def encode_lines(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Producer step on raw JSON Lines held in a column: one JSON payload per non-blank line.

    Invalid UTF-8 bytes become U+FFFD; a line that is not one JSON object, or has none of
    the three fields, gives ``{}``; extra fields are dropped.
    """
    as_text = F.make_valid_utf8(F.col(line_col).cast("string"))
    non_blank = lines.filter(F.col(line_col).isNotNull() & ~F.regexp_like(as_text, F.lit(r"^\s*$")))
    decoded = decode_payloads(non_blank.select(*keep, line_col), value_col=line_col, replace_invalid=True)
    return encode_messages(decoded).select(*keep, "value_json")


def publish(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None,
            mode: str = "append") -> None:
    """Batch-write encoded rows to a broker topic (``fmt="kafka"``) or a folder."""
    writer = df.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(target)
