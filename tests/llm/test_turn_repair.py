"""Repaired conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from keyscout.llm import turn_repair

SPACE = " \t\n\x0b\x0c\r"
SHAPE = "conv_id long, turn long, role string, text string"


def plain(rows):
    """Cheapest and then first edits, from a search over whole edit strings."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        # Only beginnings of valid orders are followed.
        letters = "".join(role[:1] or "-" for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", letters):
            break
        if not re.fullmatch("s?(ua)*u?", letters) or len(out) > len(rows) * 2 + 2:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, (*out, (other, text))))
    turns = {t for t, _, _ in rows if t is not None}
    starts = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.fixture(params=[10000, 3])
def batch_rows(spark, request):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_repairs_are_the_cheapest(spark, batch_rows):
    draw = random.Random(4)
    # Made-up chats with every kind of fault.
    texts = ["Yes.", "No!", "cut of", "", None, " \t", "Why?\n", "Yes.", "é", " "]
    talks = {i: [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]), draw.choice(texts))
                 for _ in range(draw.randint(1, 6))] for i in range(120)}
    talks[None] = [(1, "assistant", "Hello."), (2**60, "user", "Hello."), (2**60 + 3, "user", "Hello?")]
    table = spark.createDataFrame([(key, *row) for key, rows in talks.items() for row in rows], SHAPE)
    found = {r[0]: tuple(r[1:]) for r in turn_repair.report(turn_repair.repair(table)).collect()}
    assert found == {key: plain(rows) for key, rows in talks.items()}


def test_edits_show_the_repaired_turns(spark):
    table = spark.createDataFrame([(1, 5, "assistant", "Fine.", 0), (1, 7, "user", "And?", 0), (1, 7, "user", "And?", 0)], SHAPE + ", edit int")
    edits = [tuple(r)[1:] for r in turn_repair.repair(table).collect()]
    assert edits == [(1, 5, "assistant", "", "R", "user", "Fine."), (1, 7, "user", "", "R", "assistant", "And?"), (1, 7, "user", "duplicate", "D", None, None)]
    assert turn_repair.report(turn_repair.repair(table.limit(0))).count() == 0


def test_a_long_conversation_keeps_its_order(spark):
    turns = spark.range(30001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = turn_repair.report(turn_repair.repair(turns)).first()
    assert (row.cost, row.gaps, row.illegal) == (2, 0, 0) and row.audit == "K" * 30000 + "D"
