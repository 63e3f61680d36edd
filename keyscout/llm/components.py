"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both of one integer type).

    ``component`` is the smallest node that can be reached. In every round each node points to the
    first of itself and its neighbours in some order, and the links are redrawn between the nodes
    pointed to; links within one node go. The order changes from round to round: by number, which
    folds stars at once, and by a hash, which shortens chains by a constant share. So the rounds
    grow with the logarithm of the graph. Null ends are ignored.
    """
    links = saved(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    turn = 0
    while not links.isEmpty():
        rank = F.col("to") if turn % 2 == 0 else F.xxhash64(F.lit(turn), "to")
        ends = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("to")), F.struct(F.col("b").alias("node"), F.col("a").alias("to")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("to")), F.struct(F.col("b").alias("node"), F.col("b").alias("to")))).alias("e")).select("e.*")
        if turn % 2 == 0:
            step = ends.groupBy("node").agg(F.min("to").alias("to"))
        else:
            # Two nodes with one hash are told apart by number.
            step = ends.groupBy("node").agg(F.min(F.struct(rank.alias("rank"), "to")).alias("first")).select("node", "first.to")
        step = saved(step, "steps")
        for end in ("a", "b"):
            links = links.join(step.select(F.col("node").alias(end), F.col("to").alias(f"_{end}")), end)
        links = links.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).filter("a <> b").distinct()
        links = saved(links, "links")
        if labels is None:
            labels = step.withColumnRenamed("to", "label")
        else:
            moved = step.select(F.col("node").alias("label"), "to")
            labels = saved(labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return saved(labels.join(least, "label").select("node", "component"), "components")
