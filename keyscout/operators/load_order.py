"""The order in which linked tables can be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.sources import fs


def _settled(df: DataFrame) -> DataFrame:
    fs.work_root(df.sparkSession)  # makes sure a shared checkpoint folder is set
    return df.checkpoint()


def order_loads(tables: DataFrame, references: DataFrame) -> DataFrame:
    """``table_name, load_step, in_circle, refers_to_itself, tables_referred_to`` of every table.

    ``tables`` has ``table_name``; ``references`` has ``table_name, table_name_pk``, repeats
    allowed. A table's step is higher than that of each other table it refers to, and as low as that
    allows, from 1 on. Tables that lead to each other, directly or through others, form a circle
    and share a step. ``tables_referred_to`` counts the other tables named directly.

    Each round of joins doubles the length of the ways that are known between tables; further
    rounds raise the steps until none changes.
    """
    tables = _settled(tables.select("table_name").distinct())
    direct = references.filter("table_name IS NOT NULL AND table_name_pk IS NOT NULL").select(F.col("table_name").alias("a"), F.col("table_name_pk").alias("b")).distinct()
    direct = _settled(direct)
    ways, known, before = direct.filter("a != b"), -1, -2
    while known != before:
        onward = ways.select(F.col("a").alias("b"), F.col("b").alias("c"))
        ways = _settled(ways.union(ways.join(onward, "b").select("a", F.col("c").alias("b"))).distinct())
        before, known = known, ways.count()
    back = ways.select(F.col("b").alias("a"), F.col("a").alias("b"))
    mutual = ways.join(back, ["a", "b"], "left_semi").filter("a != b").groupBy("a").agg(F.min("b").alias("first"))
    # A circle goes by the name of its first table.
    group = _settled(tables.join(mutual.withColumnRenamed("a", "table_name"), "table_name", "left").select(
        "table_name", F.least("table_name", "first").alias("circle"), F.col("first").isNotNull().alias("in_circle")))
    circles = group.select(F.col("table_name").alias("a"), F.col("circle").alias("from"))
    needs = direct.join(circles, "a").join(circles.toDF("b", "to"), "b").filter("from != to").select("from", "to").distinct()
    needs, steps = _settled(needs), group.select("circle").distinct().withColumn("load_step", F.lit(1).cast("bigint"))
    while True:
        raised = needs.join(steps.withColumnRenamed("circle", "to"), "to").groupBy(F.col("from").alias("circle")).agg((F.max("load_step") + 1).alias("higher"))
        new = _settled(steps.join(raised, "circle", "left").select("circle", F.greatest("load_step", "higher").alias("load_step"), (F.col("higher") > F.col("load_step")).alias("changed")))
        steps = new.drop("changed")
        if new.filter("changed").isEmpty():
            break
    own = direct.groupBy(F.col("a").alias("table_name")).agg(F.expr("bool_or(a = b)").alias("itself"), F.expr("count_if(a != b)").alias("others"))
    return group.join(steps, "circle").join(own, "table_name", "left").select(
        "table_name", "load_step", "in_circle", F.coalesce("itself", F.lit(False)).alias("refers_to_itself"),
        F.coalesce("others", F.lit(0)).cast("bigint").alias("tables_referred_to"))
