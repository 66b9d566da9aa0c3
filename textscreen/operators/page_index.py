"""Pages of a long ordered table without sorting it for each page.

The table is stored once in sorted parts, with each part's first rank beside them. A page then
reads the few ranks, and the rows of the one or two parts in which it lies, no matter how deep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits


def write_page_index(rows: DataFrame, order: list[Column], folder: str, parts: int | None = None) -> None:
    """Store ``rows`` under ``folder``, a new location, in ``order`` (a total order)."""
    spark = rows.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("page_place", F.monotonically_increasing_id())
    placed.withColumn("page_part", F.shiftright("page_place", _LOCAL_BITS)).write.partitionBy("page_part").parquet(f"{folder}/rows")
    # one row for each part
    sizes = spark.read.parquet(f"{folder}/rows").groupBy(F.col("page_part").cast("long").alias("page_part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("page_part")) - F.col("n")
    sizes.select("page_part", before.alias("before"), "n").coalesce(1).write.parquet(f"{folder}/parts")


def read_page(spark: SparkSession, folder: str, number: int, size: int, rank_col: str = "rank") -> DataFrame:
    """Page ``number`` (from 1) of ``size`` rows with their ranks; empty beyond the end."""
    first, last = (number - 1) * size, number * size  # ranks from 0, the last one exclusive
    parts = spark.read.parquet(f"{folder}/parts").filter((F.col("before") < last) & (F.col("before") + F.col("n") > first)).collect()
    rows = spark.read.parquet(f"{folder}/rows")
    if not parts:
        return rows.limit(0).withColumn(rank_col, F.col("page_place") + 1).drop("page_place", "page_part")
    found = None
    for part in parts:  # as many as the page touches
        start = part["page_part"] << _LOCAL_BITS
        held = rows.filter((F.col("page_part") == part["page_part"])
                           & F.col("page_place").between(start + first - part["before"], start + last - part["before"] - 1))
        ranked = held.withColumn(rank_col, F.col("page_place") - F.lit(start - part["before"] - 1)).drop("page_place", "page_part")
        found = ranked if found is None else found.unionByName(ranked)
    return found
