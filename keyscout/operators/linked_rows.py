"""The rows that chosen rows refer to, directly or through others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscout.functions.text import quote_column as c
from keyscout.sources import fs

ROW = ["table_name", "row_id"]


def _settled(df: DataFrame) -> DataFrame:
    fs.work_root(df.sparkSession)  # makes sure a shared checkpoint folder is set
    return df.checkpoint()


def _named_rows(df: DataFrame, targets: dict[str, str], key: str | None = None) -> Column:
    """Array of the rows that the columns of ``df`` name; the table's own ``key`` names none."""
    named = [F.struct(F.lit(targets[name]).alias("table_name"), c(name).cast("bigint").alias("row_id")) for name in df.columns if name in targets and name != key]
    return F.filter(F.array(*named).cast("array<struct<table_name:string,row_id:bigint>>"), lambda row: row.row_id.isNotNull())


def row_references(tables: dict[str, DataFrame], targets: dict[str, str]) -> DataFrame:
    """``table_name, row_id, refers_to`` of every row: its id, and the ids of the rows it names.

    A table's first column is its whole-number id. ``targets`` gives the table to which a column of
    a given name refers, in whatever table it stands. Only ids are read.
    """
    return reduce(DataFrame.union, [
        df.select(F.lit(name).alias("table_name"), c(df.columns[0]).cast("bigint").alias("row_id"), _named_rows(df, targets, df.columns[0]).alias("refers_to"))
        for name, df in tables.items()])


def _nearer(found: DataFrame, further: DataFrame) -> DataFrame:
    """``found`` with the rows and shorter distances of ``further``.

    ``fresh`` stays true where it was and becomes true where ``further`` changed something, which
    ``changed`` tells of this step alone."""
    both = found.select(*ROW, "distance", F.col("distance").alias("before"), "fresh").union(
        further.select(*ROW, "distance", F.lit(None).cast("bigint"), F.lit(False)))
    merged = both.groupBy(*ROW).agg(F.min("distance").alias("distance"), F.min("before").alias("before"), F.max("fresh").alias("fresh"))
    changed = F.coalesce(F.col("distance") < F.col("before"), F.lit(True))
    return _settled(merged.select(*ROW, "distance", (F.col("fresh") | changed).alias("fresh"), changed.alias("changed")))


def needed_rows(start: DataFrame, references: DataFrame, targets: dict[str, str]) -> DataFrame:
    """``table_name, row_id, distance``: every row that the rows of ``start`` need.

    ``references`` comes from :func:`row_references`. ``distance`` is the least number of references
    that lead there, 1 for a row that ``start`` names itself. NULLs and ids without a row lead
    nowhere; circles are no trouble.

    Rounds follow references from table to table, so there are about as many as tables in a row.
    References within one table, such as to a parent, can form chains of any length. They are
    followed by jumps, each twice as long as the last, until a jump brings nothing nearer.
    """
    first = start.select(F.explode(_named_rows(start, targets)).alias("row")).select("row.*").distinct()
    found = _settled(first.select(*ROW, F.lit(1).cast("bigint").alias("distance"), F.lit(True).alias("fresh")))
    steps = references.select(*ROW, F.explode("refers_to").alias("to"))
    inside = steps.filter("to.table_name = table_name AND to.row_id != row_id").select(*ROW, F.col("to.row_id").alias("far_id")).distinct()
    jumps = [_settled(inside)]
    while True:
        reach = 0
        while True:
            if reach == len(jumps):
                onward = jumps[-1].select("table_name", F.col("row_id").alias("far_id"), F.col("far_id").alias("further_id"))
                longer = jumps[-1].join(onward, ["table_name", "far_id"]).select(*ROW, F.col("further_id").alias("far_id"))
                jumps.append(_settled(longer.distinct()))
            landed = found.filter("fresh").join(jumps[reach], ROW).select("table_name", F.col("far_id").alias("row_id"), (F.col("distance") + 2**reach).alias("distance"))
            found = _nearer(found, landed)
            if found.filter("changed").isEmpty():
                break
            reach += 1
        across = found.filter("fresh").join(steps.filter("to.table_name != table_name"), ROW).select("to.*", (F.col("distance") + 1).alias("distance"))
        found = _nearer(found.withColumn("fresh", F.lit(False)), across)
        if found.filter("changed").isEmpty():
            break
    return found.join(references.select(*ROW), ROW, "left_semi").select(*ROW, "distance")
