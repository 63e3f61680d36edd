"""Benchmark passages inside documents, found by a prefix-filtered join and checked word for word."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyscout.llm import bytetext
from keyscout.llm.storage import saved

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]+")
_STEP = np.uint64(0x9FB21C651E98DF25)
LARGEST_FILTER = 30


@dataclass(frozen=True)
class WindowRule:
    """An item is found where ``words`` of its words follow each other in a document.

    An item of fewer words must occur whole. Windows are looked up by shingles of ``shingle`` words.
    """

    words: int = 10
    shingle: int = 5


def _shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each word on; 0 where the row ends before."""
    value = np.full(len(hashes), width, np.uint64)
    for k in range(width):
        value[: len(hashes) - k] = value[: len(hashes) - k] * _STEP + hashes[k:]
    whole = np.zeros(len(hashes), bool)
    whole[: max(len(hashes) - width + 1, 0)] = rows[: max(len(hashes) - width + 1, 0)] == rows[width - 1 :]
    return np.where(whole, bytetext.mix(value) | np.uint64(1), np.uint64(0))


def benchmark_windows(benchmark: DataFrame, rule: WindowRule) -> DataFrame:
    """``item_id, window``: the distinct windows of every item, as words with a space between."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.regexp_extract_all(lower, F.lit(f"({WORDS})"), 1).alias("w")).filter("size(w) > 0")
    return items.select("item_id", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(w) - {rule.words}, 0)), i -> concat_ws(' ', slice(w, i + 1, {rule.words})))")).alias("window")).distinct()


class ShingleFilter:
    """A bit for every shingle of the windows; others may share it.

    ``needed`` tells for each shingle width how many shingles in a row a window has at least. The
    bits take 2**30 (128 MB) at most: with more shingles, more of the documents' text goes on to
    the join.
    """

    def __init__(self, windows: DataFrame, rule: WindowRule) -> None:
        size = F.size(F.split("window", " "))
        shapes = windows.groupBy(F.least(size, F.lit(rule.shingle)).alias("width")).agg(F.min(size).alias("least"), F.count("*").alias("n"))
        rows = shapes.collect()
        self.needed = {r.width: r.least - r.width + 1 for r in rows}
        shingles = sum(r.n for r in rows) * (rule.words - min(rule.shingle, rule.words) + 1)
        self.mask = np.uint64((1 << min(LARGEST_FILTER, max(16, math.ceil(math.log2(16 * max(shingles, 1)))))) - 1)
        places = windows.select("window").distinct().mapInArrow(lambda batches: self._places(batches, rule), "place bigint")
        longs = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
        self.bits = np.zeros((int(self.mask) + 1) // 64, np.int64)
        self.bits[longs["at"].to_numpy()] = longs["bits"].to_numpy()

    def _places(self, batches: Iterator[pa.RecordBatch], rule: WindowRule) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, rows, hashes = bytetext.word_spans(*bytetext.utf8(batch.column(0)), _BREAKS)
            size = np.bincount(rows, minlength=batch.num_rows)[rows]
            found = [np.zeros(0, np.uint64)]
            for width in self.needed:
                value = _shingles(hashes, rows, width)
                found.append(value[(value > 0) & (np.minimum(size, rule.shingle) == width)])
            yield pa.RecordBatch.from_arrays([pa.array((np.concatenate(found) >> np.uint64(1) & self.mask).astype(np.int64))], names=["place"])

    def covered(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Marks the words that could lie in a window: all its shingles must have their bits."""
        depth = np.zeros(len(hashes) + 1, np.int64)
        for width, needed in self.needed.items():
            value = _shingles(hashes, rows, width)
            place = (value >> np.uint64(1) & self.mask).astype(np.int64)
            hit = (value > 0) & ((self.bits[place >> 6] >> (place & 63)) & 1 > 0)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
            first, end = edges[::2], edges[1::2]
            long = end - first >= needed
            np.add.at(depth, first[long], 1)
            np.add.at(depth, end[long] + width - 1, -1)
        return np.cumsum(depth[:-1]) > 0


def suspects(docs: DataFrame, shingles: ShingleFilter) -> DataFrame:
    """``row, doc_id, n_words, passages``: each document's word count, and its longest stretches of
    words that windows may cover, as the number of the first word and the text."""
    passages = pa.list_(pa.struct([("first", pa.int64()), ("passage", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = bytetext.utf8(batch.column(2))
            for low, high in bytetext.chunks(starts):
                part = starts[low : high + 1]
                text = data[part[0] : part[-1]]
                begin, end, rows, hashes = bytetext.word_spans(text, part - part[0], _BREAKS)
                counts = np.bincount(rows, minlength=high - low)
                firsts = np.cumsum(counts) - counts
                marked = np.flatnonzero(shingles.covered(hashes, rows))
                found: list[list[dict]] = [[] for _ in range(high - low)]
                if len(marked):
                    cut = np.flatnonzero((np.diff(marked) > 1) | (np.diff(rows[marked]) > 0)) + 1
                    for run_ in np.split(marked, cut):
                        a, b, row = run_[0], run_[-1], rows[run_[0]]
                        passage = _BETWEEN.sub(b" ", text[begin[a] : end[b]].tobytes().lower()).decode("utf-8", "replace")
                        found[row].append({"first": int(a - firsts[row]), "passage": passage})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low), pa.array(counts, pa.int64()), pa.array(found, passages)],
                    names=["row", "doc_id", "n_words", "passages"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"row bigint, doc_id {kind}, n_words bigint, passages array<struct<first:bigint,passage:string>>")


def occurrences(passages: DataFrame, windows: DataFrame, widths: list[int], rule: WindowRule) -> DataFrame:
    """``passage, window, first, end``: where windows occur in passages, as word numbers.

    ``passages`` has distinct texts and in how many documents each was found; ``widths`` lists the
    shingle widths of the windows. A window is in a
    passage only if its rarest shingle is, so the join uses that one alone. The shingle's place
    must leave room for the window on both sides; then all words are compared.
    """
    def shingled(text: str, width: Column) -> Column:
        words = F.split(text, " ")
        return F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda at: F.struct(
            at.alias("at"), F.xxhash64(F.slice(words, at + 1, width)).alias("shingle"),
            F.least(at, F.lit(rule.words)).alias("before"),
            F.slice(words, F.greatest(at - rule.words, F.lit(0)) + 1, 2 * rule.words + 1).alias("around")))

    size = F.size(F.split("window", " "))
    own = windows.select("window", size.alias("size"), F.least(size, F.lit(rule.shingle)).alias("width"))
    own = own.select("window", "size", "width", F.inline(F.transform(shingled("window", F.col("width")), lambda s: F.struct(s.at.alias("offset"), s.shingle.alias("shingle")))))
    there = passages.withColumn("width", F.explode(F.array(*map(F.lit, widths or [rule.shingle]))))
    there = there.filter(F.size(F.split("passage", " ")) >= F.col("width"))
    there = saved(there.select("passage", "copies", "width", F.inline(shingled("passage", F.col("width")))), "passage-shingles")
    common = there.groupBy("width", "shingle").agg(F.sum("copies").alias("n"))
    prefix = own.join(common, ["width", "shingle"]).groupBy("window", "size").agg(
        F.count("*").alias("present"), F.min(F.struct("n", "offset", "shingle", "width")).alias("rarest"))
    # A window with a shingle that no passage has occurs nowhere.
    prefix = prefix.filter("present = size - rarest.width + 1").select("window", "size", "rarest.offset", "rarest.shingle", "rarest.width")
    fits = (F.col("before") >= F.col("offset")) & (F.size("around") - F.col("before") >= F.col("size") - F.col("offset"))
    same = F.concat_ws(" ", F.slice("around", F.col("before") - F.col("offset") + 1, F.col("size"))) == F.col("window")
    first = (F.col("at") - F.col("offset")).cast("bigint")
    return there.join(prefix, ["width", "shingle"]).filter(fits).filter(same).select(
        "passage", "window", first.alias("first"), (first + F.col("size")).alias("end"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """``doc_id, n_words, spans, items``: the parts of each document that stem from a benchmark.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Words are runs of
    letters, digits and characters beyond ASCII, with A-Z in lower case. ``spans`` lists the word
    ranges that windows of items cover, first word and end, in order and apart from each other;
    ``items`` the ids of those items as sorted strings. Both are empty if nothing occurs. Documents
    and items may be null or empty: they have no words and match nothing. Each row of ``docs``
    gives one row, repeated ones too; repeated items count once, and one without id has an empty id.

    Every text is read once. A passage found in many documents is compared once.
    """
    windows = saved(benchmark_windows(benchmark, rule), "benchmark-windows")
    shingles = ShingleFilter(windows, rule)
    scanned = saved(suspects(docs, shingles), "suspect-passages")
    places = scanned.select("row", F.inline("passages"))
    passages = places.groupBy("passage").agg(F.count("*").alias("copies"))
    found = saved(occurrences(passages, windows.select("window").distinct(), sorted(shingles.needed), rule), "occurrences")
    sorted_ = Window.partitionBy("passage").orderBy("first", "end")
    reached = F.max("end").over(sorted_.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= reached, 0).otherwise(1)
    spans = found.select("passage", "first", "end", apart.alias("apart")).withColumn("part", F.sum("apart").over(sorted_)).groupBy("passage", "part").agg(
        F.min("first").alias("first"), F.max("end").alias("end")).groupBy("passage").agg(F.collect_list(F.struct("first", "end")).alias("covered"))
    items = found.select("passage", "window").distinct().join(windows, "window").groupBy("passage").agg(F.collect_set("item_id").alias("item_ids"))
    hits = places.join(spans.join(items, "passage"), "passage").select(
        "row", "item_ids", F.transform("covered", lambda s: F.struct((s["first"] + F.col("first")).alias("first"), (s["end"] + F.col("first")).alias("end"))).alias("covered"))
    hits = hits.groupBy("row").agg(F.array_sort(F.flatten(F.collect_list("covered"))).alias("spans"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items"))
    return scanned.drop("passages").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
