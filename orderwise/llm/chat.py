"""Conversations as packed training sequences in which shared turns stand once.

Conversations that begin with the same turns form a prefix tree. Its turns are
written depth-first into a sequence: a turn shared by many conversations is written
once, and every piece says at which position of its conversation it begins and which
stretches of the sequence it may attend to. Offsets count code points.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and
texts get a backslash after their first character, so none can be forged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Beginnings of the control strings of this and of other common templates: <|...|>, <s>, </s>, <unk>, [INST], [/INST], <<SYS>>.
REST = r"(?=\||/?s>|unk>|/?INST\]|/?SYS>)"
PLAIN, ESCAPED = re.compile(rf"([<\[])(\\*){REST}"), re.compile(rf"([<\[])\\(\\*){REST}")
PARSED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
PIECE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("attends", pa.list_(SPAN)), ("loss", SPAN)])
MEMBER = pa.struct([("conv_id", pa.int64()), ("piece", pa.int32())])
SPAN_SQL = "struct<start:long,end:long>"
SEQUENCE = (
    f"text string, pieces array<struct<start:long,end:long,position:long,attends:array<{SPAN_SQL}>,loss:{SPAN_SQL}>>, "
    "members array<struct<conv_id:long,piece:int>>"
)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class Sequence:
    """One packed sequence under construction."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.pieces: list[dict] = []
        self.members: list[dict] = []
        self.path: list[tuple[tuple, int]] = []  # turns of the last conversation and their pieces

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.pieces[self.path[-1][1]] if self.path else None
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            start = self.length
            body_start = start + len(head)
            end = body_start + len(body) + len(END)
            attends = [dict(s) for s in above["attends"]] if above else []
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = end  # the turn above stands directly before this one
            else:
                attends.append({"start": start, "end": end})
            self.pieces.append(
                {
                    "start": start,
                    "end": end,
                    "position": above["position"] + above["end"] - above["start"] if above else 0,
                    "attends": attends,
                    "loss": {"start": body_start, "end": end - len(END)} if role == "assistant" else None,
                }
            )
            self.parts.append(head + body + END)
            self.length = end
            self.path.append(((role, text), len(self.pieces) - 1))
        self.members.append({"conv_id": conv_id, "piece": self.path[-1][1]})


def pack(turns: DataFrame, most_chars: int = 65_536, most_members: int = 4_096) -> DataFrame:
    """Packed sequences: ``text``, ``pieces`` and ``members`` per row.

    A piece is one turn: its stretch of ``text``, the position of its first character in
    the conversation, the stretches its last character attends to (it sees those up to
    itself), and the stretch under the loss mask, which is an assistant's text. A member
    names a conversation and its last piece. Rows of a conversation are ordered by turn,
    then role and text; a null turn comes first, a null role or text is empty, repeated
    rows are turns of their own. Rows without a ``conv_id`` form one conversation.

    A conversation stands in one row while it is packed, like any training example. Many
    conversations with the same beginning are spread over tasks and sequences: a sequence
    that has ``most_chars`` characters or ``most_members`` members is closed, and the next
    one writes the shared turns again. No conversation is cut.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t"), _earlier).alias("turns"))
    # Sorting by the hashes of the turns puts equal beginnings side by side, parents first.
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(s: Sequence) -> pa.RecordBatch:
            columns = [pa.array(["".join(s.parts)]), pa.array([s.pieces], pa.list_(PIECE)), pa.array([s.members], pa.list_(MEMBER))]
            return pa.RecordBatch.from_arrays(columns, names=["text", "pieces", "members"])

        now = Sequence()
        for batch in batches:
            for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                if now.members and (now.length >= most_chars or len(now.members) >= most_members):
                    yield out(now)
                    now = Sequence()
                now.add(conv_id, [(t["role"], t["text"]) for t in own])
        if now.members:
            yield out(now)

    return ordered.select("conv_id", "turns").mapInArrow(run, SEQUENCE)


def _earlier(a, b):
    """Order of two turns: by number with nulls first, then role and text."""
    key = lambda t: F.struct(t["turn"], t["role"], t["text"])
    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)


def unpack(sequences: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` per conversation, read from packed sequences.

    ``turns`` holds role and text as they were; ``loss_text`` is the text under the loss mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, pieces, members in zip(*(batch.column(n).to_pylist() for n in ("text", "pieces", "members"))):
                losses = [p["loss"] for p in pieces if p["loss"]]
                last, row, rows = None, None, []
                for member in members:
                    if member["piece"] != last:
                        last = member["piece"]
                        seen = pieces[last]["attends"]
                        formatted = "".join(text[s["start"] : s["end"]] for s in seen)
                        turns = [{"role": unescape(role), "text": unescape(body)} for role, body in PARSED.findall(formatted)]
                        under = (text[m["start"] : m["end"]] for m in losses if any(s["start"] <= m["start"] < s["end"] for s in seen))
                        row = {"turns": turns, "loss_text": "".join(map(unescape, under)), "formatted_chars": len(formatted)}
                    rows.append({"conv_id": member["conv_id"]} | row)
                    if len(rows) >= 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
    return sequences.mapInArrow(run, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")


def digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation after packing and unpacking it."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return unpack(pack(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
