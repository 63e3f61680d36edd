"""An exact key profile kept up to date file by file, without reading earlier files again.

For every source table a store holds two things: a log with one row per file and column, and each
file's values that no earlier file had. A new file is compared with those values only. The log is
written last. An update that stops before that leaves nothing that counts, and running it again
starts afresh; a file in the log is never counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.operators.value_links import column_values
from keyscout.plans.store import TableStore, append_rows, stage_table

LOG = "file_no int, file string, column_name string, total_rows bigint, added_values bigint"


def _log_name(table: str) -> str:
    return f"{table}__files"


def add_file(store: TableStore, table: str, file: str, rows: DataFrame, columns: list[str]) -> bool:
    """Counts the ``rows`` of a new ``file`` of ``table`` in; False if that was done before.

    Each table must always be given the same ``columns``. One update of a table may run at a time.
    """
    spark, log_name = store.spark, _log_name(table)
    if not store.exists(log_name):
        store.write(log_name, spark.createDataFrame([], LOG))
    log = store.read(log_name)
    if not log.filter(F.col("file") == file).isEmpty():
        return False
    number = (log.agg(F.max("file_no")).first()[0] or 0) + 1
    table_id = ("", "", table)
    values = stage_table(store, column_values(spark, {table_id: rows}, [(*table_id, c) for c in columns]), f"{table}__staging")
    new = values.filter("number IS NOT NULL OR text IS NOT NULL").drop("value_rows")
    if number > 1:
        seen = reduce(DataFrame.union, [store.read(f"{table}__values_{n}") for n in range(1, number)])
        same = [new[c].eqNullSafe(seen[c]) for c in ("column_no", "number", "text")]
        new = new.join(seen, reduce(lambda a, b: a & b, same), "left_anti")
    new = stage_table(store, new, f"{table}__values_{number}")
    listed = spark.createDataFrame(list(enumerate(columns)), "column_no int, column_name string")
    counts = listed.join(values.groupBy("column_no").agg(F.sum("value_rows").alias("total_rows")), "column_no", "left").join(
        new.groupBy("column_no").agg(F.count("*").alias("added_values")), "column_no", "left").fillna(0)
    append_rows(store, log_name, counts.select(F.lit(number).alias("file_no"), F.lit(file).alias("file"), "column_name", "total_rows", "added_values"))
    return True


def refreshed_profile(store: TableStore, table: str, known_files: list[str]) -> DataFrame:
    """``table_name, column_name, total_rows, distinct_values, added_rows, added_values`` from the log.

    The last two count what files other than ``known_files`` brought: their rows, and the values
    that no earlier file had.
    """
    added = ~F.col("file").isin(known_files)
    return store.read(_log_name(table)).groupBy("column_name").agg(
        F.sum("total_rows").alias("total_rows"), F.sum("added_values").alias("distinct_values"),
        F.coalesce(F.sum(F.when(added, F.col("total_rows"))), F.lit(0)).alias("added_rows"),
        F.coalesce(F.sum(F.when(added, F.col("added_values"))), F.lit(0)).alias("added_values"),
    ).select(F.lit(table).alias("table_name"), "*")
