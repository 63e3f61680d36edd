"""Documents linked by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.llm import bytetext
from keyscout.llm.bytetext import mix
from keyscout.llm.components import components
from keyscout.llm.signatures import signatures
from keyscout.llm.storage import saved
from keyscout.llm.streams import groups, roots

BLOCK = 1024
BLOCK_SHINGLES = 1_000_000
COLUMNS = 4096
RARE = 6
LEAST_PARITY = 128
GROUP = 4096


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents link if ``100 * shared >= percent * all`` of their ``words``-word shingles."""

    words: int = 5
    percent: int = 80


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges with their shingles and, for each shingle, its row in the range."""
    data, starts = bytetext.utf8(column)
    for first, last in bytetext.chunks(starts):
        part = starts[first : last + 1]
        hashes, rows = bytetext.word_hashes(data[part[0] : part[-1]], part - part[0])
        yield first, last, *bytetext.shingle_hashes(hashes, rows, last - first, words)


def _set_keys(values: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that are equal for equal sets."""
    keys = np.zeros((2, n), np.uint64)
    np.add.at(keys[0], owners, mix(values))
    np.add.at(keys[1], owners, mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return keys[0], keys[1]


def _parities(values: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parity bits of all sets one after the other, as bytes, and how many bytes each set has.

    A set gets a power of two of bits that isn't below its size. Halves of such bits can be laid
    over each other, so sets of different sizes can still be compared.
    """
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, LEAST_PARITY))).astype(np.int64))
    first = np.cumsum(bits) - bits
    at = mix(values ^ np.uint64(0x3C3C3C3C3C3C3C3C)) & (bits[owners] - 1).astype(np.uint64)
    odd = np.bincount(first[owners] + at.astype(np.int64), minlength=int(bits.sum())) & 1
    return np.packbits(odd.astype(np.uint8)), bits // 8


def shingle_sets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """``doc_id, n_shingles, key_a, key_b, parity``: the size of each document's set and its digest.

    Bit i of ``parity`` says whether an odd number of shingles hash to i. Two sets differ in at
    least as many shingles as their parities differ in bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, owners in _sets(batch.column(1), rule.words):
                sizes = np.bincount(owners, minlength=last - first)
                a, b = (key.view(np.int64) for key in _set_keys(values, owners, last - first))
                parity, lengths = _parities(values, owners, sizes)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                parity = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(parity)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(a), pa.array(b), parity],
                                                 names=["doc_id", "n_shingles", "key_a", "key_b", "parity"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, parity binary")


def candidates(docs: DataFrame, sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """``a, b``: links that join all documents with a common signature that could be similar.

    Every task leaves out sets that it has seen in the same batch, so a group of copies sends few
    signatures. Sorted signatures then meet in one partition, and those of a single document drop
    out. Documents that share a passage share many signatures; each set of documents that meets
    goes on only once. There the parities in ``sets`` rule out most pairs that differ in too much.
    What is left is returned as a spanning forest: as many links as documents, not as pairs. A
    signature of more than ``GROUP`` documents links all of them without that test.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seen = batch.column(0).to_numpy(), np.zeros(0, np.uint64)
            for first, last, values, owners in _sets(batch.column(1), rule.words):
                key = _set_keys(values, owners, last - first)[0]
                fresh = np.zeros(last - first, bool)
                fresh[np.unique(key, return_index=True)[1]] = True
                fresh &= ~np.isin(key, seen)
                seen = np.concatenate([seen, key[fresh]])
                used = fresh[owners]
                found, sets = signatures(values[used], owners[used], last - first, rule.percent)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[first:last][sets])], names=["signature", "doc_id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, common = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column(0).to_numpy()
            if common is not None:
                more = int(np.searchsorted(new, common, "right"))
                yield _meetings(new[:more], batch.column(1).to_numpy()[:more], common)
                batch, new = batch.slice(more), new[more:]
                if not len(new):
                    continue
                common = None
            key, ids = np.concatenate([key, new]), np.concatenate([ids, batch.column(1).to_numpy()])
            done = int(np.searchsorted(key, key[-1]))
            yield _meetings(key[:done], ids[:done])
            key, ids = key[done:], ids[done:]
            if len(key) > GROUP:
                common = key[-1]
                yield _meetings(key, ids, common)
                key, ids = key[:0], ids[:0]
        yield _meetings(key, ids)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, common = None, None  # rows of the last signature so far; a very common signature and its first document
        for batch in batches:
            key, ids = (batch.column(i).to_numpy() for i in range(2))
            if common is not None:
                more = key == common[0]
                yield _links(np.full(more.sum(), common[1]), ids[more])
                batch = batch.filter(pa.array(~more))
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch], batch.schema)
            if not table.num_rows:
                continue
            key = table.column(0).to_numpy()
            done = int(np.searchsorted(key, key[-1]))
            yield _possible(table.slice(0, done), rule.percent)
            held = table.slice(done)
            if held.num_rows > GROUP:
                ids = held.column(1).to_numpy()
                yield _links(np.full(len(ids), ids[0]), ids)
                common, held = (key[-1], ids[0]), None
        if held is not None:
            yield _possible(held, rule.percent)

    signed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, "signature bigint, doc_id bigint")
    found = signed.repartition("signature").sortWithinPartitions("signature").mapInArrow(shared, "signature bigint, doc_id bigint").distinct()
    known = found.join(sets.select("doc_id", "n_shingles", "parity"), "doc_id").select("signature", "doc_id", "n_shingles", "parity")
    return known.repartition("signature").sortWithinPartitions("signature").mapInArrow(link, "a bigint, b bigint").distinct()


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a[a != b], pa.int64()), pa.array(b[a != b], pa.int64())], names=["a", "b"])


def _meetings(key: np.ndarray, ids: np.ndarray, common: int | None = None) -> pa.RecordBatch:
    """The documents of each signature that has more than one, under a number made from their ids.

    Equal groups of documents thus get one number. A ``common`` signature keeps its own, since its
    documents aren't all at hand.
    """
    if common is not None:
        key = np.full(len(ids), common)
    elif len(key):
        start = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.cumsum(start) - 1
        total = np.zeros(group[-1] + 1, np.uint64)
        np.add.at(total, group, mix(ids.view(np.uint64)))
        several = np.bincount(group)[group] > 1
        key, ids = total[group][several].view(np.int64), ids[several]
        order = np.lexsort((ids, key))
        key, ids = key[order], ids[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        key, ids = key[fresh], ids[fresh]
    return pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(ids, pa.int64())], names=["signature", "doc_id"])


def _overlaid(column: pa.ChunkedArray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The length of every parity in words, and per length all parities that aren't shorter, laid
    over themselves down to it: the place of each row, and the words."""
    parts = column.to_pylist()
    words = np.array([len(p) // 8 for p in parts])
    levels, rows, held = {}, np.zeros(0, np.int64), np.zeros((0, 2 * int(words.max())), np.uint64)
    length = int(words.max())
    while length >= words.min():
        held = held[:, :length] ^ held[:, length:]
        here = np.flatnonzero(words == length)
        rows = np.concatenate([rows, here])
        held = np.concatenate([held, np.frombuffer(b"".join(parts[i] for i in here), np.uint64).reshape(-1, length)])
        place = np.zeros(len(parts), np.int64)
        place[rows] = np.arange(len(rows))
        levels[length] = place, held
        length //= 2
    return words, levels


def _possible(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Joins the rows of each signature whose sizes and parities allow a link."""
    n = rows.num_rows
    if not n:
        return _links(np.zeros(0, np.int64), np.zeros(0, np.int64))
    key, ids, size = (rows.column(i).to_numpy() for i in range(3))
    words, levels = _overlaid(rows.column(3))
    root, step, left = np.arange(n), 1, np.arange(n - 1)
    while len(left):
        left = left[left + step < n]
        left = left[key[left] == key[left + step]]
        one = left[root[left] != root[left + step]]
        one = one[100 * np.minimum(size[one], size[one + step]) >= percent * np.maximum(size[one], size[one + step])]
        differ, level = np.zeros(len(one), np.int64), np.minimum(words[one], words[one + step])
        for length in np.unique(level):
            place, held = levels[int(length)]
            mine = np.flatnonzero(level == length)
            for few in np.array_split(mine, len(mine) * int(length) // 4_000_000 + 1):
                differ[few] = np.bitwise_count(held[place[one[few]]] ^ held[place[one[few] + step]]).sum(1, dtype=np.int64)
        near = one[differ * (100 + percent) <= (size[one] + size[one + step]) * (100 - percent)]
        if len(near):
            root = roots(n, np.concatenate([near, np.arange(n)]), np.concatenate([near + step, root]))
        step += 1
    return _links(ids[root], ids)


def _shared(values: np.ndarray, owners: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set of ``left`` shares with each one of ``right``.

    Values that few sets hold are counted pair by pair, the others by matrix products.
    """
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    start = np.concatenate([[True], values[1:] != values[:-1]])
    number = np.cumsum(start) - 1
    held = np.bincount(number)[number]
    row = np.full(max(left.max(), right.max(), owners.max(initial=0)) + 1, -1)
    column = row.copy()
    row[left], column[right] = np.arange(len(left)), np.arange(len(right))
    out = np.zeros((len(left), len(right)), np.float32)
    few = np.flatnonzero((held > 1) & (held <= RARE))
    for step in range(1 - RARE, RARE):
        ok = few[(few + step >= 0) & (few + step < len(values))]
        ok = ok[number[ok] == number[ok + step]]
        a, b = row[owners[ok]], column[owners[ok + step]]
        both = (a >= 0) & (b >= 0)
        np.add.at(out, (a[both], b[both]), 1)
    many = held > RARE
    number, owners = number[many], owners[many]
    names = np.unique(number)
    place = np.searchsorted(names, number)
    for low in range(0, len(names), COLUMNS):
        here = (place >= low) & (place < low + COLUMNS)
        width = min(COLUMNS, len(names) - low)
        a, b = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for matrix, index in ((a, row), (b, column)):
            mine = here & (index[owners] >= 0)
            matrix[index[owners[mine]], place[mine] - low] = 1
        out += a @ b.T
    return out


def verified(docs: DataFrame, families: DataFrame, sizes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """``a, b``: links that join the documents which are truly similar, within each family.

    A family is cut into blocks of bounded size, and each pair of blocks is compared in one task.
    A task returns a spanning forest of its links, so a group of n copies gives fewer than n rows
    per block pair. ``families`` has ``doc_id, family``; ``sizes`` has ``doc_id, n_shingles``.
    """
    members = families.join(sizes, "doc_id")
    cuts = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.select("doc_id", "family").join(cuts, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    placed = placed.join(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id")
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, 3):
            if tile.num_rows < 2:
                continue
            ids, own = tile.column("doc_id").to_numpy(), tile.column("own").to_numpy()
            low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
            values, owners = [], []
            for first, _, value, owner in _sets(tile.column("text"), rule.words):
                values.append(value)
                owners.append(owner + first)
            values, owners = np.concatenate(values), np.concatenate(owners)
            size = np.bincount(owners, minlength=len(ids))
            left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
            if not len(left) or not len(right):
                continue
            both = _shared(values, owners, left, right).astype(np.int64)
            linked = 100 * both >= rule.percent * (size[left][:, None] + size[right][None] - both)
            a, b = np.nonzero(linked & (both > 0))
            root = roots(len(ids), left[a], right[b])
            joined = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[root[joined]]), pa.array(ids[joined])], names=["a", "b"])

    tiles = tiles.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    return tiles.mapInArrow(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, rule: SimilarityRule | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    A-Z count as lower case, and words are what white space separates. A text with fewer words than
    a shingle is one shingle; a null text or one without words has none and links with nothing.
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included. ``doc_id`` is
    an integer that isn't repeated.

    Equal sets are folded first. PartEnum signatures then join all documents that could be similar
    into families, and within a family every pair of sets is compared exactly, block by block.
    """
    rule = rule or SimilarityRule()
    sets = found = saved(shingle_sets(docs, rule), "shingle-sets")
    first = sets.filter("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("leader"))
    sets = saved(sets.join(first, ["key_a", "key_b"], "left").select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")), "set-leaders")
    pairs = candidates(docs, found, rule)
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("leader").alias(f"_{end}")), end)
    families = components(pairs.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    found = components(verified(docs, families, sets, rule))
    return sets.join(found.select(F.col("node").alias("leader"), "component"), "leader", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id"))
