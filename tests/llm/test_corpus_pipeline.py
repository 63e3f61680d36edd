"""The whole pipeline on a small corpus, made up for the test, whose outcome is known."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_every_stage_takes_effect(spark, scratch):
    draw = np.random.default_rng(11)
    vocabulary = ["".join(draw.choice(list("abcdefghilmnoprstu"), draw.integers(2, 9))) for _ in range(900)]
    texts = {i: " ".join(draw.choice(vocabulary, 80, replace=False)) + "." for i in range(90)}
    mail = "ann.lee@mail.example.com"  # made up
    texts[5] += f" Write to {mail} today."
    clean = set(texts)
    texts[200] = texts[0]
    texts[201] = texts[1] + " addition"
    texts[300] = "Too short to keep."
    texts[301] = "the same eight words stand here again and " * 12
    texts[302], texts[303] = "", None
    rows = [(i, "abc"[i % 3], "en", None if t is None else len(t), t) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    copies = Counter(r.doc_id for r in found)
    assert set(copies) <= clean and max(copies.values()) <= 3
    # Sources of one size take shares of 1, 2 and 3 sixths; a document has a ninetieth of all words.
    taken = Counter(r.source for r in found)
    assert [taken[s] for s in "abc"] == pytest.approx([15, 30, 45], abs=1)
    # Source b keeps each document once and c some twice, so the one with the address is among the rows.
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in found:
        text = library.decode(r.ids, skip_special_tokens=False)
        assert r.n_tokens == len(r.ids)
        if r.doc_id != 5:
            assert text == texts[r.doc_id]
        else:
            assert mail not in text and text.startswith(texts[5][:200]) and text.endswith(" today.")
    assert copies[5] >= 1


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
