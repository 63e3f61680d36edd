"""Vector links against all pairs, graph components, and chats as exact round trips."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyscout.llm import chat, vector_links
from keyscout.llm.components import components


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 64)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(300, 24))
    near = base[:120] + draw.normal(size=(120, 24)) * draw.uniform(0.05, 0.6, (120, 1))
    x = np.concatenate([base, near, base[:40], near[:10] + 0.01]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (905, [1.0, 2.0])]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    for _ in range(len(x)):
        new = np.where(linked, root[None], len(x)).min(1)
        if (new == root).all():
            break
        root = new
    found = {r.vec_id: r for r in vector_links.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    found = {r.node: r.component for r in components(spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}}


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb", ""]), st.text(st.sampled_from(list("\\#</turn>h\n x"))))))
def test_formatted_chats_read_back(messages):
    formatted, spans = chat.render(messages)
    assert chat.read_back(formatted) == messages
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in messages if r == "assistant"]


def test_events_fold_into_final_messages(spark):
    # Made-up chat events.
    log = [(1, 1, "message", "u1", "user", "hi"), (1, 2, "delta", "a1", "assistant", "Hel"), (1, 3, "delta", "a1", None, "lo"),
           (1, 4, "message", "u2", "user", "and?"), (1, 5, "regenerate", "a1", None, "Good"), (1, 6, "delta", "a1", None, " day"),
           (1, 7, "edit", "u1", None, "hey"), (2, None, "message", None, None, None), (3, 1, "message", "x", "user", "gone"), (3, 2, "delete", "x", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message_id string, role string, text string")
    found = {r.conv_id: chat.read_back(r.formatted) for r in chat.format_conversations(events).collect()}
    assert found == {1: [("user", "hey"), ("assistant", "Good day")], 2: [("", "")], 3: []}
    assert chat.digests(chat.format_conversations(events.limit(0))).count() == 0


def test_unusable_rule_is_refused():
    from keyscout.llm.repeated_text import repeated_strings

    with pytest.raises(ValueError):
        repeated_strings(None, 50)
