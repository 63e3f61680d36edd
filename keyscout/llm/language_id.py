"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscout.llm import bytetext

UNDETERMINED = "und"
SIZES = (2, 3, 4)
# Everything in ASCII but letters becomes a space, and letters lose their case.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds, for every hash bucket, what one subword in it adds to each language's
    logit (its embedding times the softmax weights). ``temperature`` makes the scores match the
    held-back accuracy; a score under ``least_score`` counts as a rejection."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def _buckets(data: np.ndarray, size: int, count: int) -> np.ndarray:
    """The bucket of the subword that starts at each byte; subwords may hold one word boundary."""
    value = np.zeros(len(data) - size + 1, np.uint32)
    for k in range(size):
        value = value * np.uint32(0x01000193) + data[k : len(data) - size + 1 + k]
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (value >> np.uint32(16)) % np.uint32(count)


def _sums(table: np.ndarray, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the summed table rows of its subwords, and how many subwords it has."""
    total, counts = np.zeros((len(starts) - 1, table.shape[1])), np.zeros(len(starts) - 1)
    folded = _FOLD[data]
    for size in SIZES:
        if len(folded) < size:
            continue
        found = _buckets(folded, size, len(table))
        # Subwords that start in a text's last bytes would reach into the next one.
        low, high = starts[:-1], np.maximum(starts[1:] - size + 1, starts[:-1])
        for c in range(table.shape[1]):
            running = np.concatenate([[0.0], np.cumsum(table[found, c], dtype=np.float64)])
            total[:, c] += running[np.minimum(high, len(found))] - running[np.minimum(low, len(found))]
        counts += high - low
    return total, counts


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], buckets: int = 1 << 13, width: int = 12, epochs: int = 12,
        rate: float = 1.0, accept: float = 0.99, seed: int = 7) -> LanguageModel:
    """Trains embeddings and softmax by stochastic gradient descent in NumPy.

    A fifth of the texts is held back: the temperature that gives them the highest likelihood
    calibrates the scores, and ``least_score`` is the lowest score from which on the held-back
    predictions are right at the share ``accept``.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        raise ValueError("no labelled texts to learn from")
    y = np.array([languages.index(x) for x in labels])
    bags = []
    for text in texts:
        data, bag = _FOLD[np.frombuffer(text.encode(), np.uint8)], np.zeros(buckets, np.float32)
        for size in SIZES:
            if len(data) >= size:
                bag += np.bincount(_buckets(data, size, buckets), minlength=buckets)
        hit = np.flatnonzero(bag)
        bags.append((hit, bag[hit] / max(bag.sum(), 1)))
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embed = draw.normal(0, 0.1, (buckets, width)).astype(np.float32)
    soft, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    target = np.eye(len(languages), dtype=np.float32)[y]
    steps, done = epochs * len(used), 0
    for _ in range(epochs):
        for i in draw.permutation(used):
            hit, share = bags[i]
            hidden = share @ embed[hit] if len(hit) else np.zeros(width, np.float32)
            error = _softmax((hidden @ soft + bias)[None])[0] - target[i]
            step = rate * (1 - done / steps)
            back = soft @ error
            soft -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # Shares of single subwords are small, so embeddings take longer steps.
            embed[hit] -= (20 * step) * np.outer(share, back)
            done += 1
    table = (embed @ soft).astype(np.float32)

    def logits(which: np.ndarray) -> np.ndarray:
        return np.array([bags[i][1] @ table[bags[i][0]] + bias for i in which]).reshape(-1, len(languages))

    if not len(held):
        return LanguageModel(languages, table, bias, 1.0, 0.0)
    raw, truth = logits(held), y[held]
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    scores = _softmax(raw / temperature)
    best = scores.max(1)
    order = np.argsort(-best)
    right = np.cumsum(scores.argmax(1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= accept)
    return LanguageModel(languages, table, bias, temperature, float(best[order][good[-1]]) if len(good) else 1.0)


def train(docs: DataFrame, per_language: int = 800, longest: int = 1 << 16) -> LanguageModel:
    """Fits a model on a bounded sample of rows with text and language.

    About ``per_language`` texts of each language, chosen by a hash of ``doc_id`` from the share
    that the counts allow, reach the Spark driver; texts over ``longest`` characters don't take
    part in the fit. The same rows give the same model.
    """
    docs = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.length("text") <= longest))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        raise ValueError("no labelled texts to learn from")
    share = F.lit(0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, F.lit(int(1e6 * min(1.0, per_language / n)))).otherwise(share)
    chosen = docs.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share)
    rows = sorted(chosen.select("doc_id", "text", "lang").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def _has_letter(text: str | None) -> bool:
    return text is not None and any(unicodedata.category(c)[0] == "L" for c in text)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every document, from its whole text alone.

    A null text, or one without a letter, gives ``und`` with score 0. All others get one of the
    learned languages, with the calibrated probability; ``rejected`` marks scores too low to rely on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by buckets and languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, starts = bytetext.utf8(batch.column(1))
            scores = np.zeros((batch.num_rows, len(model.languages)))
            for first, last in bytetext.chunks(starts):
                part = starts[first : last + 1]
                total, counts = _sums(model.table, data[part[0] : part[-1]], part - part[0])
                scores[first:last] = total / np.maximum(counts, 1)[:, None] + model.bias
            scores = _softmax(scores / model.temperature)
            best = scores.argmax(1)
            known = np.array([_has_letter(x.as_py()) for x in batch.column(1)], bool)
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            top = np.where(known, scores.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(top), pa.array(~known | (top < model.least_score))],
                names=["doc_id", "lang_pred", "score", "rejected"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
