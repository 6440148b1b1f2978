"""Byte-pair encoding and decoding of whole texts.

A word is held as contiguous arrays: its parts and the merge rank of every
adjacent pair. The lowest rank is looked up by scanning, the boundary behind it
deleted and the ranks of the two neighbouring pairs refreshed, until no pair can
merge. Very long words keep the same merge order with a heap instead of scans.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

NEVER = 1 << 60  # rank of a pair that cannot merge
AT_ONCE = 500  # rows of a batch whose texts are Python objects at the same time
SCANNED = 96  # words of more parts use the heap


class WordCodec:
    """Ids and token strings of words under the vocabulary and merges of a tokenizer file.

    ``spec`` is the JSON text of a ``tokenizers`` file with a BPE model and a
    byte-level split; its normalizer and splitting rules are applied as declared.
    """

    def __init__(self, spec: str, remembered: int = 300_000):
        rules = Tokenizer.from_str(spec)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        model = json.loads(spec)["model"]
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self.special = {t.content: k for k, t in rules.get_added_tokens_decoder().items()}
        tokens = {**self.ids, **self.special}
        self.names = np.full(max(tokens.values()) + 1, None, object)  # token strings by id
        self.names[list(tokens.values())] = list(tokens)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.remembered = remembered
        # Stretches of text seen lately, and those seen before them: some 130 MB in all.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """The tokens of one split word."""
        parts = [*word[:-1], word[-1] + self.suffix]
        if len(parts) > SCANNED:
            return self._merge_long(parts)
        rank_of = self.rank.get
        ranks = [*map(rank_of, zip(parts, parts[1:]), repeat(NEVER))]
        while ranks and (low := min(ranks)) < NEVER:
            i = ranks.index(low)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], merged), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((merged, parts[i + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        rank, n = self.rank, len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        waiting = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank.get((a, b))) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue  # one side has merged with another neighbour meanwhile
            parts[i], parts[j] = a + b, ""
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (r := rank.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(waiting, (r, left, parts[left], parts[right]))
        return [p for p in parts if p]

    def encode_word(self, word: str) -> bytes:
        """Ids of one split word, as little-endian 32-bit integers."""
        tokens = self.merge(word)
        return struct.pack(f"<{len(tokens)}I", *[self.ids[t] for t in tokens])

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a stretch of text; short ones are remembered while they keep coming."""
        got = self.older.get(chunk)
        if got is None:
            parts: list[bytes] = []
            for piece in self.cut.split(chunk) if self.cut else [chunk]:
                if piece in self.special:
                    parts.append(struct.pack("<I", self.special[piece]))
                elif piece:
                    parts += [self.encode_word(word) for word, _ in self.split(self.normalize(piece)) if word]
            got = b"".join(parts)
        if len(self.known) >= self.remembered:
            self.known, self.older = {}, self.known
        if len(chunk) <= 32:
            self.known[chunk] = got
        return got


class SpacedCodec(WordCodec):
    """A codec whose rules drop white space, so each blank-separated stretch is encoded by itself."""

    # str.split() also cuts at these four separators, which the rules take as symbols.
    ODD = re.compile("[\x1c-\x1f]")
    BLANK = re.compile("[\t-\r \x85\xa0  -     　]+")

    def encode(self, text: str) -> bytes:
        chunks = self.BLANK.split(text) if self.ODD.search(text) else text.split()
        encode = self.encode_chunk
        return b"".join([self.known.get(c) or encode(c) for c in chunks])

    def decode(self, ids: bytes) -> str:
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def codec_of(spec: str) -> SpacedCodec:
    """One codec for all tasks of a Python worker, with the words it remembers."""
    return SpacedCodec(spec)


def read_spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, per_task) -> DataFrame:
    """``df`` plus column ``name``: ``per_task()`` makes the function from a list of values to a list of results."""
    df = df.drop(name)
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = per_task()
        for whole in batches:
            for start in range(0, len(whole), AT_ONCE):
                batch = whole.slice(start, AT_ONCE)
                made = pa.array(convert(batch.column(source).to_pylist()), pa.binary() if kind == T.BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, name])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``df`` plus the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Strings of special tokens inside a text
    become their ids; none are added around it. Rows stay where they are: there
    is no shuffle, and a task remembers a bounded number of words. A
    column ``tokens`` is replaced if there is one; every other column passes through.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))  # one vocabulary file, a few megabytes

    def per_task():
        codec = codec_of(spec.value)
        return lambda texts: [codec.encode(t or "") for t in texts]

    return _with_column(df, text, tokens, T.BinaryType(), per_task)


def decode(df: DataFrame, tokenizer_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``df`` plus the token strings of packed ids, joined by blanks; no ids give an empty text."""
    spec = df.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def per_task():
        codec = codec_of(spec.value)
        return lambda rows: [codec.decode(ids or b"") for ids in rows]

    return _with_column(df, tokens, decoded, T.StringType(), per_task)


def token_count(tokens: str = "tokens"):
    """Number of ids in a packed token column."""
    return (F.octet_length(F.col(tokens)) / 4).cast("long")
