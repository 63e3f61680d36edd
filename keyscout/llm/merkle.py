"""Merkle trees over a table's rows, with a proof for each row found by pointer jumping."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from keyscout.functions.ordering import number_rows
from keyscout.llm.storage import saved
from keyscout.llm.streams import groups

#: Levels of a tree that one task builds from 2**LEVELS neighbours.
LEVELS = 10
# A proof is a row of steps towards the root: a mark, and the sibling's 32 bytes where there is one.
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"


def join_digests(*digests: bytes) -> bytes:
    """The SHA-256 digest of digests, written one after the other in lowercase hexadecimal."""
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def steps(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The marks of a proof with their siblings, from the leaf on."""
    at = 0
    while at < len(proof):
        mark = proof[at : at + 1]
        size = 0 if mark == ALONE else 32
        yield mark, proof[at + 1 : at + 1 + size]
        at += 1 + size


def fold(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    for mark, sibling in steps(proof):
        leaf = join_digests(leaf) if mark == ALONE else join_digests(sibling, leaf) if mark == LEFT else join_digests(leaf, sibling)
    return leaf


def leaf_digest(*columns: str | Column) -> Column:
    """The SHA-256 digest of a row: of each value its length in bytes, a colon and the text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _levels(nodes: DataFrame) -> DataFrame:
    """Builds ``LEVELS`` levels over nodes of one level (``tree, size, level, place, digest``).

    Returns the ``step`` of every node towards its parent, and a ``digest`` for those on top.
    ``size`` counts the leaves of the tree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 2):
            tree, _, size, level, place = (group.column(i)[0].as_py() for i in range(5))
            digests, rows, up = group.column(5).to_pylist(), [], 0
            while up < LEVELS and (size - 1) >> (level + up):
                for i in range(len(digests)):
                    sibling = digests[i ^ 1 : (i ^ 1) + 1]
                    rows.append((level + up, (place >> up) + i, (LEFT if i & 1 else RIGHT) + sibling[0] if sibling else ALONE, None))
                digests = [join_digests(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
                up += 1
            rows.append((level + up, place >> up, None, digests[0]))
            levels, places, step, digest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(rows), pa.int64()), pa.array([size] * len(rows), pa.int64()), pa.array(levels, pa.int32()),
                 pa.array(places, pa.int64()), pa.array(step, pa.binary()), pa.array(digest, pa.binary())],
                names=["tree", "size", "level", "place", "step", "digest"])

    rows = nodes.select("tree", F.shiftright("place", LEVELS).alias("block"), "size", "level", "place", "digest")
    return saved(rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(
        run, "tree bigint, size bigint, level int, place bigint, step binary, digest binary"), "tree-levels")


def build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The steps of all nodes below the roots (``tree, level, place, step``), and the roots
    (``tree, level, place, digest``).

    ``leaves`` has ``tree, size, place, digest``: the tree's number, how many leaves it has, and the
    leaf's place there, from 0 on.
    """
    top, steps_, roots = leaves.withColumn("level", F.lit(0)), [], []
    while not steps_ or not top.isEmpty():
        built = _levels(top)
        steps_.append(built.filter("digest is null").select("tree", "level", "place", "step"))
        at_root = F.expr("shiftright(size - 1, level) = 0")
        roots.append(built.filter("digest is not null").filter(at_root).select("tree", "level", "place", "digest"))
        top = built.filter("digest is not null").filter(~at_root)
    return reduce(DataFrame.union, steps_), reduce(DataFrame.union, roots)


def climb(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``tree, place, roots, proof`` of every leaf, from the steps of :func:`build`.

    ``roots`` has ``tree, level, place, step, roots``: what a proof takes over at the root.

    Each node first holds the step to its parent. In every round it adds what its present ancestor
    holds, which doubles the distance that it has come, until every leaf has reached its root.
    """
    nodes = saved(nodes.withColumn("roots", F.expr("cast(null as array<binary>)")).unionByName(roots), "tree-nodes")
    height, distance = roots.agg(F.max("level")).first()[0] or 0, 1
    while distance <= height:
        # Only nodes that a leaf passes in later rounds go on.
        lower = nodes.filter(F.col("level") % (2 * distance) == 0)
        upper = nodes.filter(F.col("level") % (2 * distance) == distance)
        # A high ancestor has many nodes below it. It meets them in blocks of neighbours.
        block = min(distance, LEVELS)
        blocks = F.explode(F.expr(f"sequence(shiftleft(place, {distance - block}), shiftleft(place + 1, {distance - block}) - 1)"))
        above = upper.select("tree", (F.col("level") - distance).alias("level"), blocks.alias("block"), F.col("step").alias("further"), F.col("roots").alias("reached"))
        nodes = saved(lower.withColumn("block", F.shiftright("place", block)).join(above, ["tree", "level", "block"], "left").select(
            "tree", "level", "place", F.concat("step", F.coalesce("further", F.lit(b""))).alias("step"), F.coalesce("roots", "reached").alias("roots")), "tree-paths")
        distance *= 2
    return nodes.select("tree", "place", "roots", F.col("step").alias("proof"))


def manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: a tree over each group and one over all groups.

    ``leaf`` names the column with each row's digest of 32 bytes, as from :func:`leaf_digest`. In a
    group the leaves ascend by ``key``, null first and ties by digest; each two neighbours are
    joined, and a last one left over is hashed alone, until one digest remains: the ``subroot``.
    Subroots, ordered by ``group`` as text, null first, are joined to the ``root`` likewise.
    :func:`fold` leads from a leaf and its ``proof`` to the root. Repeated rows are leaves of their
    own. An empty table stays empty. Columns of ``rows`` with the names of the new ones are replaced.

    All columns of ``rows`` are sorted with the leaves, so leave out long ones. No group comes to
    one task: rows are numbered over all partitions, and trees are built and climbed in blocks.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    rows = saved(rows.select(F.struct(*kept).alias("row"), name.alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest")), "leaves")
    rows = number_rows(rows, ["group", F.col("key").asc_nulls_first(), "digest"], "number", 0)
    rows = saved(rows.withColumn("part", F.shiftright("number", 12)), "sorted-leaves")
    groups_ = saved(number_rows(rows.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")), ["tree"], "place", 0), "groups")
    # A group may hold most rows, so they meet its figures part by part.
    parts = rows.select("group", "part").distinct().join(groups_, "group").select("group", "part", "tree", "size")
    rows = saved(rows.join(parts, ["group", "part"]).select("row", "tree", "size", (F.col("number") - F.col("tree")).alias("place"), "digest"), "placed-leaves")

    steps_, subroots = build(rows.drop("row"))
    over = groups_.join(subroots.select("tree", "digest"), "tree").select("tree", "place", "digest")
    top = over.select(F.lit(0).cast("bigint").alias("tree"), F.lit(groups_.count()).cast("bigint").alias("size"), "place", "digest")
    top_steps, root = build(top)
    to_root = climb(top_steps, root.select("tree", "level", "place", F.lit(b"").alias("step"), F.array("digest").alias("roots")))
    onward = over.select("tree", "place").join(to_root.select("place", "roots", "proof"), "place").drop("place")
    subroots = subroots.join(onward, "tree").select(
        "tree", "level", "place", F.col("proof").alias("step"), F.concat(F.array("digest"), "roots").alias("roots"))
    proofs = climb(steps_, subroots)
    return rows.select("row", "tree", "place").join(proofs, ["tree", "place"]).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


@F.pandas_udf(BinaryType())
def folded(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """The root that each leaf and its proof lead to."""
    return pd.Series([fold(*pair) for pair in zip(leaf, proof)], dtype=object)


@F.pandas_udf(BinaryType())
def proof_digest(proof: pd.Series) -> pd.Series:
    """The digest of all siblings in a proof, from the leaf on."""
    return pd.Series([join_digests(*(sibling for _, sibling in steps(p))) for p in proof], dtype=object)
