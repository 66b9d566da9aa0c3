"""Idempotent batch appends and stable record ids for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_log_batch(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet") -> None:
    """Append one batch of moderation log rows to ``target`` so that writing the same batch
    again replaces it instead of duplicating it.

    Rows are stored under ``batch_id=<id>`` partitions and the write overwrites only the
    partitions it produces (dynamic partition overwrite), so a replayed batch is idempotent
    while every other batch is left alone.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").save(target))


def with_file_ids(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Give rows read from files a stable id from their coordinates (file path and row
    position), for sources without ids. Content is never hashed: repeated payloads in
    different rows keep different ids."""
    coords = F.concat_ws(":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    return df.withColumn(id_col, coords)
