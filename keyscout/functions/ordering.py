"""Numbering rows in a global order without moving them into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscout.sources import fs


def number_rows(df: DataFrame, order: list, name: str = "row_no", start: int = 1) -> DataFrame:
    """Adds a consecutive number in the given order.

    The rows are range-partitioned and sorted by ``order``, then saved with ``checkpoint()`` so
    that their partitions are fixed. Each row's number is its partition's offset (a running sum
    over per-partition counts, one small row per partition) plus its position inside the
    partition. No partition ever holds more than its share of the rows.
    """
    fs.work_root(df.sparkSession)  # makes sure a shared checkpoint folder is set
    sorted_df = df.orderBy(*order).checkpoint()
    tagged = sorted_df.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(start)).cast("bigint"))
        .drop("_pid", "_mono", "_offset")
    )
