"""The streaming encoder against the tokenizers library, and decoding as an exact round trip."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyscout.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def transducer():
    return bpe.Transducer(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def ids(transducer, text, block=bpe.BLOCK):
    return [int(i) for run in transducer.encode(text, block) for i in run]


@pytest.mark.parametrize("text", ["", " ", "a", "It's  two\n\n spaces ", "naïve Straße 東京 🙂🏽", "<|endoftext|> in <|endoftext|>", "x" * 300, "  !?'s", "don''t '''s"])
def test_same_ids_as_library(transducer, library, text):
    assert ids(transducer, text) == library.encode(text, add_special_tokens=False).ids
    assert "".join(transducer.decode(transducer.encode(text))) == text


def test_blocks_do_not_change_tokens(transducer, library):
    draw = np.random.default_rng(3)
    syllables = ["ing", "the", "a", "tion", "'s", "é", "1", "!!", "un", "er", "Th", "京"]
    for kind in (syllables, [*syllables, " ", "\n"], ["a"], [" "], ["ab", "ba"]):
        text = "".join(draw.choice(kind, 9000))
        assert ids(transducer, text, 512) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=80))
def test_any_text(transducer, library, text):
    assert ids(transducer, text) == library.encode(text, add_special_tokens=False).ids


def test_broken_characters_decode_as_in_library(transducer, library):
    tokens = library.encode("🙂 é", add_special_tokens=False).ids[1:]
    assert "".join(transducer.decode([np.array(tokens)])) == library.decode(tokens, skip_special_tokens=False)


def test_frame(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.encode(docs, PATH).collect()}
    assert len(rows[1].ids) == 2 and rows[2].ids == [] and rows[3].ids == []
    digests = {r.doc_id: r for r in bpe.round_trip(docs, PATH).collect()}
    assert digests[2].n_tokens == 0 and digests[2].ids_sha256 == digests[3].decoded_sha256
    assert bpe.encode(docs.limit(0), PATH).count() == 0
