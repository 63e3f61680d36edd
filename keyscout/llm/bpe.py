"""Byte-pair encoding and decoding in constant memory."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK = 1 << 14
# How byte-level BPE splits text before merging: contractions, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REST = re.compile(r"(?<=\S)\s")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes after a token boundary can still change it.

    A merge can only be undone from the right by an earlier merge that takes its right part, and
    that one by a still earlier one. The longest such chain of falling ranks, in bytes, plus one
    longest token on either side, is sufficient.
    """
    reach: dict[str, int] = {}
    most = longest = 0
    for left, right in merges:
        far = len(left) + reach.get(right, len(right))
        both = left + right
        reach[left] = max(reach.get(left, 0), far)
        reach[both] = max(reach.get(both, 0), far)
        most, longest = max(most, far), max(longest, len(both))
    return most + 2 * longest


class Transducer:
    """Encodes text block by block and hands out tokens as soon as no further text can change them.

    Reads a byte-level BPE file of the ``tokenizers`` library and gives the same ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in known["model"]["merges"]]
        letters, vocab = byte_letters(), known["model"]["vocab"]
        self.lookahead = lookahead(merges)
        tokens = [*letters, *dict.fromkeys(a + b for a, b in merges)]
        ranks = {bytes(letters[c] for c in token): rank for rank, token in enumerate(tokens)}
        special = {t["content"]: len(ranks) + i for i, t in enumerate(known.get("added_tokens", []))}
        self.encoder = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        added = {t["content"]: t["id"] for t in known.get("added_tokens", [])}
        self.ids = np.array([*[vocab[t] for t in tokens], *[added[t] for t in special]], "<u4")
        self.pieces = [*ranks, *[t.encode() for t in special]]
        self.special = max(map(len, special), default=0)

    def _ranks(self, text: str) -> list[int]:
        return self.encoder.encode(text, allowed_special="all")

    def ranks(self, text: str, block: int = BLOCK) -> Iterator[list[int]]:
        """Tokens in runs, by rank. No more than a few blocks are held at a time."""
        at = 0
        while len(text) - at > 2 * block:
            # Between a visible character and white space there is always a token boundary.
            cut = _REST.search(text, at + block, at + 2 * block)
            if cut:
                yield self._ranks(text[at : cut.start()])
                at = cut.start()
                continue
            held, size = text[at : at + 2 * block].encode(), 0
            found, used, stable = self._ranks(text[at : at + 2 * block]), 0, 0
            for i, rank in enumerate(found):
                size += len(self.pieces[rank])
                if size > len(held) - max(self.lookahead, self.special):
                    break
                # Cut between characters, and never before an apostrophe, which could then begin a contraction.
                if held[size] & 0xC0 != 0x80 and held[size] != 0x27:
                    used, stable = i + 1, size
            if not used:
                block *= 2
                continue
            yield found[:used]
            at += len(held[:stable].decode())
        if at < len(text):
            yield self._ranks(text[at:])

    def encode(self, text: str, block: int = BLOCK) -> Iterator[np.ndarray]:
        """Token ids in runs, as little-endian unsigned 32-bit integers."""
        for run in self.ranks(text, block):
            yield self.ids[run]

    def text(self, runs: Iterable[list[int]]) -> Iterator[str]:
        """Text in runs from tokens by rank; characters split between tokens are held until complete.

        Bytes that aren't UTF-8 become U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            yield state.decode(b"".join([self.pieces[i] for i in run]))
        yield state.decode(b"", True)

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text in runs from token ids; an unknown id raises ``KeyError``."""
        rank = {int(i): r for r, i in enumerate(self.ids)}
        return self.text([rank[int(i)] for i in run] for run in ids)


_LOADED: dict[str, Transducer] = {}


def _transducer(name: str) -> Transducer:
    """One per Python worker."""
    if name not in _LOADED:
        _LOADED[name] = Transducer(SparkFiles.get(name))
    return _LOADED[name]


def _ship(df: DataFrame, path: str) -> str:
    """Sends the tokenizer's file to every executor, once per session."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` (array of int) to every document; a null text counts as empty.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library. A column
    named ``ids`` is replaced; all others stay.
    """
    name = _ship(docs, tokenizer)
    kept = [c for c in docs.columns if c.lower() != "ids"]
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(name)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                runs = [[np.zeros(0, "<u4"), *transducer.encode(x.as_py() or "")] for x in part.column(at)]
                ids = pa.array([np.concatenate(r).astype(np.int32) for r in runs], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*kept, "ids"])

    kept_docs = docs.select(*[f"`{c}`" for c in kept])
    return kept_docs.mapInArrow(run, T.StructType([*kept_docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document's whole text.

    The ids are hashed as little-endian unsigned 32-bit integers and the decoded text as UTF-8,
    run by run as they leave the transducer.
    """
    name = _ship(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(name)
        for batch in batches:
            counts, ids, texts = [], [], []
            for value in batch.column(1):
                count, id_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()

                def seen(text: str) -> Iterator[list[int]]:
                    nonlocal count
                    for run in transducer.ranks(text):
                        count += len(run)
                        id_hash.update(transducer.ids[run].tobytes())
                        yield run

                for piece in transducer.text(seen(value.as_py() or "")):
                    text_hash.update(piece.encode())
                counts.append(count)
                ids.append(id_hash.hexdigest())
                texts.append(text_hash.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
