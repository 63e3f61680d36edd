"""Conversations rebuilt from event logs and rendered as training text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENTS = ("conv_id", "seq", "kind", "message_id", "role", "text")
END = "\n</turn>\n"
_CONTROL = re.compile(r"\\|#{3,}|</turn>")
_SHORT = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ([^\n]*)\n(.*?)\n</turn>\n", re.S)
_MEANS = {"\\": "\\", "h": "#", "l": "<", "n": "\n"}


def escape(text: str) -> str:
    """Breaks up every control string of the template, so that none is left in a text."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "\\h" * len(m[0]) if m[0][0] == "#" else "\\l/turn>", text)


def unescape(text: str) -> str:
    return _SHORT.sub(lambda m: _MEANS[m[1]], text)


def render(messages: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the code point ranges on which a model is trained."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = "### " + escape(role).replace("\n", "\\n") + "\n", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation; the inverse of :func:`render`."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


class Conversation:
    """The messages after all events so far, in the order in which they began."""

    def __init__(self) -> None:
        self.messages: dict[object, list] = {}

    def apply(self, kind: str | None, message_id: str | None, role: str | None, text: str | None) -> None:
        key = object() if message_id is None else message_id
        if kind == "regenerate" and key in self.messages:
            # What followed answered the old text.
            order = list(self.messages)
            for later in order[order.index(key) + 1 :]:
                del self.messages[later]
            self.messages[key][1] = [text or ""]
            return
        if kind == "delete":
            self.messages.pop(key, None)
            return
        message = self.messages.setdefault(key, [role or "", []])
        if kind in ("edit", "message", "regenerate"):
            message[1] = []
        message[1].append(text or "")

    def final(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in self.messages.values()]


def as_events(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (``conv_id, turn, role, text``) as an event log."""
    return conversations.select(
        "conv_id", F.col("turn").cast("bigint").alias("seq"), F.lit("message").alias("kind"),
        F.lit(None).cast("string").alias("message_id"), "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one row per conversation that has events.

    The log has ``conv_id, seq, kind, message_id, role, text``. A ``delta`` adds text to its
    message and begins it if need be; an ``edit`` replaces the text; a ``regenerate`` replaces it
    and discards all messages after it; a ``delete`` removes the message; a ``message`` is one in
    full. Events without a message id stand for a message each. A null text or role is empty, and
    an unknown kind counts as ``delta``. Events apply in the order of ``seq``, null last; ties go
    by message id, role and text. Repeated rows are events of their own.

    Spark brings a conversation's events to one partition and sorts them there; a task reads them
    as a stream and holds one conversation at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []

        def out() -> pa.RecordBatch:
            rows = [(key, *render(each.final())) for key, each in done]
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([[{"first": a, "end": b} for a, b in r[2]] for r in rows], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            kind = batch.column(0).type
            for key, *event in zip(*[c.to_pylist() for c in (batch.column(0), *batch.columns[2:])]):
                if state is None or key != now:
                    if state is not None:
                        done.append((now, state))
                    now, state = key, Conversation()
                state.apply(*event)
            if len(done) >= 256:
                yield out()
        if state is not None:
            done.append((now, state))
            yield out()

    conv = dict(events.dtypes)["conv_id"]
    order = ["conv_id", F.col("seq").asc_nulls_last(), "message_id", "role", "text"]
    return events.select(*EVENTS).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        run, f"conv_id {conv}, formatted string, loss_spans array<struct<first:bigint,end:bigint>>")


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256``
    the unescaped text under the loss ranges.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_back(text)
                loss = "".join(unescape(text[s["first"] : s["end"]]) for s in spans)
                rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    conv = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(run, f"conv_id {conv}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
