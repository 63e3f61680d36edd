"""Near-duplicate vectors by cosine, compared in tiles along their principal axes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.llm.components import components
from keyscout.llm.storage import saved
from keyscout.llm.streams import groups, roots

BLOCK = 4096
STRIP = 1024
LEADING = 16
DENSE = 0.02


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has a direction: not null, finite, not zero."""
    return vectors.filter(F.expr(
        "size(embedding) > 0 AND exists(embedding, x -> x <> 0) "
        "AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"))


def principal_axes(vectors: DataFrame, sample: int = 4096) -> dict[int, np.ndarray]:
    """Per vector length, the principal axes as columns, strongest first.

    They are fitted to at most ``sample`` vectors, chosen by a hash. Any axes give right links;
    good ones let more comparisons stop early.
    """
    rows = vectors.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    axes = {}
    for length in {len(r[0]) for r in rows}:
        x = np.array([r[0] for r in rows if len(r[0]) == length], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        axes[length] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def _units(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float, leading: int = LEADING) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of at least ``least``.

    The columns are sorted by weight. The products of the leading ones are summed first; what the
    rest can add is at most the product of the rests' norms. Only pairs that can still reach
    ``least`` go on.
    """
    def rest(x: np.ndarray) -> np.ndarray:
        return np.sqrt((x[:, leading:] ** 2).sum(1))

    slack = 1e-9
    for i in range(0, len(a), STRIP):
        for j in range(0, len(b), STRIP):
            x, y = a[i : i + STRIP], b[j : j + STRIP]
            bound = x[:, :leading] @ y[:, :leading].T
            bound += np.outer(rest(x), rest(y))
            p, q = np.nonzero(bound >= least - slack)
            if len(p) > DENSE * bound.size:
                p, q = np.nonzero(x @ y.T >= least)
            elif len(p):
                near = np.einsum("ij,ij->i", x[p], y[q]) >= least
                p, q = p[near], q[near]
            if len(p):
                yield p + i, q + j


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two vectors link if their cosine, in double precision, is at least ``least``. Vectors that are
    null, empty or zero, or that hold a null or a non-finite component, link with nothing, and
    vectors of different lengths don't link. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, itself included, and ``kept``
    marks the vectors that have it as their own. ``vec_id`` is an integer that isn't repeated.

    Equal vectors are folded into one with a weight. The others are cut into cells along the first
    principal axis, as wide as linked vectors can lie apart, and cells into blocks. Each pair of
    blocks in one cell or in neighbours is compared in one task, which returns one row per vector
    with links: their number, and one link that joins it to its component there.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    good = usable(rows)
    folded = good.groupBy("embedding").agg(F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("copies"))
    leaders = saved(folded, "vectors")
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(leaders.withColumnRenamed("leader", "vec_id")))
    # Unit vectors with this cosine lie at most this far apart, along any axis.
    width = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            cell = np.zeros(batch.num_rows, np.int32)
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                basis = axes.value.get(int(length), np.eye(length))
                cell[mine] = np.floor((_units(batch.column(2).take(pa.array(mine)), int(length)) @ basis[:, 0] + 1) / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths.astype(np.int32)), pa.array(cell)],
                                             names=["leader", "copies", "embedding", "length", "cell"])

    kind = dict(vectors.dtypes)["embedding"]
    placed = saved(leaders.select("leader", "copies", "embedding").mapInArrow(
        place, f"leader bigint, copies bigint, embedding {kind}, length int, cell int"), "vector-cells")
    counts = placed.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    around = counts.select("length", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("above"))
    below = counts.select("length", (F.col("cell") + 1).alias("cell"), F.col("blocks").alias("under"))
    cuts = counts.join(around, ["length", "cell"], "left").join(below, ["length", "cell"], "left").fillna(0)
    # A tile is named by its two blocks; the lower one comes first.
    tiles = placed.join(cuts, ["length", "cell"]).withColumn("own", F.pmod(F.xxhash64("leader"), "blocks").cast("int"))
    tiles = tiles.withColumn("tile", F.explode(F.expr(
        "concat(transform(sequence(0, blocks - 1), j -> struct(cell AS c1, least(own, j) AS b1, cell AS c2, greatest(own, j) AS b2)), "
        "transform(slice(sequence(0, above), 1, above), j -> struct(cell AS c1, own AS b1, cell + 1 AS c2, j AS b2)), "
        "transform(slice(sequence(0, under), 1, under), j -> struct(cell - 1 AS c1, j AS b1, cell AS c2, own AS b2)))")))
    tiles = tiles.select("length", "tile.*", "cell", "own", "leader", "copies", "embedding")
    keys = ["length", "c1", "b1", "c2", "b2"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, len(keys)):
            length, c1, b1, c2, b2 = (tile.column(k)[0].as_py() for k in keys)
            x = _units(tile.column("embedding"), length) @ axes.value.get(length, np.eye(length))
            cell, own = tile.column("cell").to_numpy(), tile.column("own").to_numpy()
            ids, copies = tile.column("leader").to_numpy(), tile.column("copies").to_numpy()
            left, right = np.flatnonzero((cell == c1) & (own == b1)), np.flatnonzero((cell == c2) & (own == b2))
            same = (c1, b1) == (c2, b2)
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for p, q in linked_pairs(x[left], x[right], least):
                p, q = left[p], right[q]
                p, q = p[p != q], q[p != q]
                links += np.bincount(p, copies[q], len(ids)).astype(np.int64)
                if not same:
                    links += np.bincount(q, copies[p], len(ids)).astype(np.int64)
                root = roots(len(ids), np.concatenate([p, np.arange(len(ids))]), np.concatenate([q, root]))
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(links[some])], names=["a", "b", "links"])

    found = saved(tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    near = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "leader")
    joined = components(found.select("a", "b")).withColumnRenamed("node", "leader")
    groups_of = leaders.join(near, "leader", "left").join(joined, "leader", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "leader").alias("component_id"))
    linked = good.join(groups_of, "embedding").select("vec_id", "n_links", "component_id")
    out = rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
