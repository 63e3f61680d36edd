"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscout.llm.storage import saved

MOST_COPIES = 3


def source_targets(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its size in words and its target.

    Sources in code point order, null last, take the weights in turn and share the size of the
    whole table. A target stops at ``most`` times its source's size; the excess goes to the others
    by weight. Sorted by size over weight, the sources that stop come first, and the common level
    of the rest is the largest level that any prefix of stopped sources leaves.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sizes = sizes.withColumn("source_no", rank.cast("bigint")).withColumn("_w", turns[(F.col("source_no") % len(weights)).cast("int")])
    order = Window.orderBy(F.col("source_size") / F.col("_w"), "source_no")
    stopped = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - stopped) / rest
    return sizes.withColumn("_level", level).withColumn("_level", F.max("_level").over(every)).select(
        "source", "source_no", "source_size",
        F.least(most * F.col("source_size").cast("double"), F.col("_level") * F.col("_w")).alias("target"))


def balanced_rates(targets: DataFrame, steps: int = 64) -> DataFrame:
    """Adds ``rate``, how often the mix takes a word of the source.

    The rates nearest to 1 in relative entropy, counted over words, that meet the token constraint
    of every source are ``exp(multiplier)``. Newton's method finds the multipliers that minimise
    the convex dual ``size * exp(m) - target * m``; the sums over documents that its gradient and
    curvature need are the sources' sizes. All sources take their steps in parallel. A step is
    never longer than 1 down or ``target / size`` up, so 64 steps reach rates down to e**-50.
    """
    newton = f"aggregate(sequence(1, {steps}), 0D, (m, i) -> m - (source_size * exp(m) - target) / (source_size * exp(m)))"
    return targets.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.exp(F.expr(newton))).otherwise(0.0))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = MOST_COPIES, rounds: int = 4) -> DataFrame:
    """Rounds the balanced rates into whole copies of documents.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, not null). Every document gets the
    whole part of its source's rate; the words still missing are filled by one more copy of some
    documents. These are drawn in the order of a hash of ``doc_id``: a document joins while the
    running total stays within what is missing. Each further round fills the gap that is left with
    documents that are small enough, so a source ends near its target. The running totals come
    from sums per partition, so a hot source is never gathered in one task. Reruns agree. Rows
    with the same ``doc_id`` each count as a document; an empty table gives an empty result.

    Returns ``doc_id, source, size, source_size, target, copies``.
    """
    docs = saved(docs.select("doc_id", "source", "size"), "mix-sizes")  # texts are read and counted once
    targets = saved(balanced_rates(source_targets(docs, weights, most)), "mix-targets")
    rows = docs.select("doc_id", F.col("source").alias("_source"), "size").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    whole = F.least(F.floor(F.col("rate") + 1e-9), F.lit(most))
    rows = rows.withColumn("copies", whole.cast("bigint")).withColumn("_order", F.xxhash64(F.lit("mix"), "doc_id"))
    rows = saved(rows.repartitionByRange("source_no", "_order", "doc_id").withColumn("_part", F.spark_partition_id()), "mix-rows")
    rows = rows.withColumn("_more", F.lit(0).cast("bigint"))
    per_source = Window.partitionBy("source_no")
    for turn in range(rounds):
        # Rows are dealt by source and part, never by source alone.
        taken = rows.groupBy("source_no", "_part").agg(F.sum((F.col("copies") + F.col("_more")) * F.col("size")).alias("_taken"))
        taken = taken.withColumn("_taken", F.sum("_taken").over(per_source))
        rows = rows.join(taken, ["source_no", "_part"]).withColumn("_gap", F.col("target") - F.col("_taken"))
        able = (F.col("_more") == 0) & (F.col("copies") < most) & (F.col("size") > 0) & (F.col("size") <= F.col("_gap"))
        rows = rows.withColumn("_try", F.when(able, F.col("size")).otherwise(0))
        parts = rows.groupBy("source_no", "_part").agg(F.sum("_try").alias("_sum"))
        before = F.coalesce(F.sum("_sum").over(per_source.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        parts = parts.select("source_no", "_part", before.alias("_before"))
        here = Window.partitionBy("source_no", "_part").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.join(parts, ["source_no", "_part"]).withColumn("_run", F.col("_before") + F.sum("_try").over(here))
        rows = rows.withColumn("_more", F.when((F.col("_try") > 0) & (F.col("_run") <= F.col("_gap")), F.lit(1)).otherwise(F.col("_more")).cast("bigint"))
        rows = saved(rows.drop("_taken", "_gap", "_try", "_before", "_run"), f"mix-round{turn}")
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("_more")).alias("copies"))
