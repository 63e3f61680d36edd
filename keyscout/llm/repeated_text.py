"""Removal of passages that occurred before, anywhere in the corpus, exact to the byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.llm import bytetext
from keyscout.llm.storage import saved

SEED = 32
HALF = 64
STEP = 8
_LOW = np.uint64(0xFFFFFFFF)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_PLACE = "doc_id bigint, pos bigint, n bigint"


def _ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all strings of ``SEED`` and of ``HALF`` bytes, by prefix doubling.

    A string's rank is a hash of the ranks of its first and of its second half, so equal strings
    have equal ranks, and every round over all starts doubles the length.
    """
    rank, n = bytetext.mix(data.astype(np.uint64) + np.uint64(1)), 1
    seeds = rank
    while n < HALF:
        rank = rank[:-n] * _FACTORS[0] + (rank[n:] ^ (rank[n:] >> np.uint64(29))) * _FACTORS[1]
        n *= 2
        if n == SEED:
            seeds = rank
    return bytetext.mix(seeds), bytetext.mix(rank)


def _joined(*ranks: np.ndarray) -> np.ndarray:
    total = np.zeros(len(ranks[0]), np.uint64)
    for rank, factor in zip(ranks, _FACTORS):
        total = bytetext.mix(total + rank * factor)
    return total


def _smallest(x: np.ndarray, window: int) -> np.ndarray:
    """The minimum of every ``window`` neighbours, by doubling."""
    n = 1
    while 2 * n <= window:
        x = np.minimum(x[:-n], x[n:])
        n *= 2
    return np.minimum(x[: len(x) - (window - n)], x[window - n :]) if window > n else x


def sampled_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All starts of strings of ``length`` bytes within a row, as runs that share an anchor.

    A string's anchor is the seed in it with the smallest rank, the leftmost of equals, so equal
    strings have equal anchors at equal distances. Returns, for each run, the anchor's rank, a rank
    of the bytes that the run's strings cover, the row, the first start, the number of starts and
    the anchor's place.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 4
    seeds, halves = _ranks(data)
    keys = (seeds & ~_LOW) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (_smallest(keys, length - SEED + 1) & _LOW).astype(np.int64)
    counts = np.maximum(np.diff(starts) - length + 1, 0)  # starts per row
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[row]
    anchor = anchor[place]
    change = np.ones(len(row), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(change)
    n = np.diff(np.append(first, len(row)))
    start, size = place[first], n + length - 1
    whole = _joined(halves[start], halves[start + (size - HALF) // 2], halves[start + size - HALF], n.astype(np.uint64))
    return seeds[anchor[first]], whole, row[first], start, n, anchor[first]


def _first_of_each(key: np.ndarray, whole: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Marks the earliest of all entries with equal ``key`` and ``whole``."""
    order = np.lexsort((pos, doc, whole, key))
    first = np.ones(len(key), bool)
    first[order[1:]] = (key[order[1:]] != key[order[:-1]]) | (whole[order[1:]] != whole[order[:-1]])
    return first


def _rerank(frame: DataFrame, extra: str = "") -> DataFrame:
    """One round over position-rank pairs: finds which strings are unique, repeated or still open.

    ``frame`` has ``key`` (the rank of a part), ``whole`` (the rank of the entire string), the place
    ``doc_id, pos, n`` and any extra columns. Spark sorts the pairs. Of entries with equal ranks all
    but the earliest are ``gone``. An earliest one stays open if another string has the same part.
    Unique parts drop out. Entries with a negative ``n`` are known to be gone and pass through.
    """
    names = ["gone", "key", "doc_id", "pos", "n", *[x.split()[0] for x in extra.split(",") if x]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last earliest entry, whose next neighbour is still to come
        met = False  # whether it had a neighbour before it
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, whole = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            n = batch.column(4).to_numpy()
            again = np.zeros(len(key), bool)
            again[1:] = (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])
            again[0] = last is not None and last == (key[0], whole[0])
            last = (key[-1], whole[-1])
            gone = again | (n < 0)
            table = pa.Table.from_batches([batch])
            firsts = np.flatnonzero(~gone)
            out = [(table.take(pa.array(np.flatnonzero(gone))), True)]
            if len(firsts):
                rows = table.take(pa.array(firsts))
                before = [met] if held is not None else []
                if held is not None:
                    rows = pa.concat_tables([held, rows])
                part = rows.column(0).to_numpy()
                near = part[1:] == part[:-1]
                open_ = np.zeros(len(part), bool)
                open_[:-1] |= near
                open_[1:] |= near
                if before:
                    open_[0] |= before[0]
                held, met = rows.slice(len(part) - 1), bool(open_[-1])
                out.append((rows.take(pa.array(np.flatnonzero(open_[:-1]))), False))
            for found, flag in out:
                if found.num_rows:
                    yield from _flagged(found, flag, names)
        if held is not None and met:
            yield from _flagged(held, False, names)

    sorted_pairs = frame.repartition("key").sortWithinPartitions("key", "whole", "doc_id", "pos")
    return sorted_pairs.mapInArrow(run, f"gone boolean, key bigint, {_PLACE}{', ' + extra if extra else ''}")


def _flagged(found: pa.Table, gone: bool, names: list[str]) -> Iterator[pa.RecordBatch]:
    columns = [pa.array(np.full(found.num_rows, gone)), found.column(0), *found.columns[2:]]
    yield from pa.table(columns, names=names).to_batches()


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


def _sample(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all texts. A run that its batch holds twice is gone already, except the earliest."""
    names = ["key", "whole", "doc_id", "pos", "n", "away"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            data, starts = bytetext.utf8(batch.column(1))
            for a, b in bytetext.chunks(starts):
                part = starts[a : b + 1] - starts[a]
                seed, whole, row, start, n, anchor = sampled_runs(data[starts[a] : starts[b]], part, length)
                parts.append((seed, whole, ids[a:b][row], start - part[row], n, anchor - start))
            if not parts:
                continue
            key, whole, doc, pos, n, away = (np.concatenate(x) for x in zip(*parts))
            first = _first_of_each(key, whole, doc, pos)
            # What is gone meets nothing: its key spreads it over the partitions.
            key = np.where(first, key, bytetext.mix(bytetext.mix(doc.astype(np.uint64)) + pos.astype(np.uint64)))
            yield _batch([key, whole, doc, pos, np.where(first, n, -n), away], names)

    return docs.mapInArrow(run, f"key bigint, whole bigint, {_PLACE}, away bigint")


def _cores(texts: DataFrame, length: int) -> DataFrame:
    """Cuts open runs into steps of ``STEP`` starts that lie at equal distances from the anchor.

    The strings of a step have a core in common. The few bytes before and after it tell them apart:
    the string that starts ``t`` bytes before the core has the last ``t`` bytes of ``before`` and
    the first ``STEP - 1 - t`` of ``after``. ``pos`` is the core's place; ``low`` to ``high`` are
    the values of ``t`` in the run.
    """
    names = ["key", "whole", "doc_id", "pos", "n", "low", "before", "after"]
    core, side = length - STEP + 1, STEP - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, starts = bytetext.utf8(batch.column(1))
            counts = np.diff(batch.column(2).offsets.to_numpy())
            pos, n, away = (batch.column(2).flatten().field(k).to_numpy() for k in range(3))
            ends = np.concatenate([[0], np.cumsum(counts)])
            for a, b in bytetext.chunks(starts):
                text = data[starts[a] : starts[b]]
                if len(text) < length:
                    continue
                halves = _ranks(text)[1]
                row = np.repeat(np.arange(a, b), counts[a:b])
                p, m, d = (x[ends[a] : ends[b]] for x in (pos, n, away))
                # Distances run from d, at the first start, down to d - m + 1, at the last.
                top, bottom = d // STEP, (d - m + 1) // STEP
                steps = top - bottom + 1
                each = np.repeat(np.arange(len(p)), steps)
                q = top[each] - (np.arange(len(each)) - np.repeat(np.cumsum(steps) - steps, steps))
                at = p[each] + d[each] - q * STEP  # the core starts at distance q * STEP
                low = np.maximum((d - m + 1)[each] - q * STEP, 0)
                high = np.minimum(d[each] - q * STEP, side)
                base = (starts[row] - starts[a])[each]
                here = base + at
                size = np.diff(starts)[row][each]
                before, after = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
                for k in range(side):  # bytes beyond the text count as 0; no string of the run has them
                    i = at - 1 - k
                    before |= np.where(i >= 0, text[np.maximum(base + i, 0)], 0).astype(np.int64) << (8 * k)
                    i = at + core + k
                    after |= np.where(i < size, text[np.minimum(base + i, len(text) - 1)], 0).astype(np.int64) << (8 * k)
                key = _joined(halves[here], halves[here + core - HALF])
                used = high - low + 1
                whole = _joined(before.astype(np.uint64), after.astype(np.uint64), (low * STEP + high).astype(np.uint64))
                yield _batch([key, whole, ids[row][each], at, used, low, before, after], names)

    return texts.mapInArrow(run, f"key bigint, whole bigint, {_PLACE}, low bigint, before bigint, after bigint")


def repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, pos, n``: runs of ``n`` starts whose strings of ``length`` bytes start earlier too.

    Three rounds of prefix doubling. The first ranks ``SEED`` bytes at sampled places, the second
    the cores of what is still open, ``STEP - 1`` bytes short of ``length``, and the third whole
    strings. After each round, unique strings drop out and repeated ones are settled, so later
    rounds see only the edges of repeated passages.
    """
    if length < HALF + STEP - 1:
        raise ValueError(f"length must be at least {HALF + STEP - 1}")
    first = saved(_rerank(_sample(docs, length), "away bigint"), "text-seeds")
    open_runs = first.filter("NOT gone").groupBy("doc_id").agg(F.collect_list(F.struct("pos", "n", "away")).alias("runs"))
    second = saved(_rerank(_cores(docs.join(open_runs, "doc_id").select("doc_id", "text", "runs"), length), "low bigint, before bigint, after bigint"), "text-cores")
    # A string is its core, what stands before it and what follows.
    side = STEP - 1
    single = second.filter("NOT gone").select("*", F.explode(F.expr("sequence(low, low + n - 1)")).alias("t")).select(
        F.expr(f"xxhash64(key, t, before & (shiftleft(1L, cast(8 * t AS int)) - 1), after & (shiftleft(1L, cast(8 * ({side} - t) AS int)) - 1))").alias("key"),
        F.col("key").alias("whole"), "doc_id", (F.col("pos") - F.col("t")).alias("pos"), F.lit(1).cast("bigint").alias("n"))
    third = _rerank(single).filter("gone").select("doc_id", "pos", "n")
    return (first.filter("gone").select("doc_id", "pos", F.abs("n").alias("n"))
            .union(second.filter("gone").select("doc_id", (F.col("pos") - F.col("low") - F.col("n") + 1).alias("pos"), "n"))
            .union(third))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` of every document.

    Texts count as UTF-8; a null text is empty. A byte goes if a string of ``length`` bytes covers
    it that also starts earlier: in a document with a smaller id, or before in the same one. Strings
    are judged on the input, may overlap and never cross documents. Bytes of characters cut in two
    are part of the digest and left out of ``kept_text``. ``doc_id`` is an integer that isn't repeated.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("pos", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = bytetext.utf8(batch.column(1))
            found = [[], [], [], []]
            lists = batch.column(2).fill_null([])
            ends = lists.offsets.to_numpy()
            pos, n = (lists.values.field(k).to_numpy() for k in range(2))
            for i in range(batch.num_rows):
                text, a, b = data[starts[i] : starts[i + 1]], ends[i], ends[i + 1]
                depth = np.zeros(len(text) + 1, np.int32)
                np.add.at(depth, pos[a:b], 1)
                np.add.at(depth, pos[a:b] + n[a:b] - 1 + length, -1)
                covered = np.cumsum(depth[:-1]) > 0
                kept = text[~covered].tobytes()
                found[0].append(int(covered.sum()))
                found[1].append(int((covered[1:] & ~covered[:-1]).sum() + covered[:1].sum()))
                found[2].append(hashlib.sha256(kept).hexdigest())
                found[3].append(kept.decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.string()), pa.array(found[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string")
