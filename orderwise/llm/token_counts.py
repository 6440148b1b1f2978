"""Token counts of whole texts under a byte-level byte-pair vocabulary, without making the tokens.

The symbols of a word form a linked list and its adjacent pairs a heap. The pair of the
lowest rank is popped and joined again and again; every join leaves one symbol less, so the
count is the number of symbols at the start less the number of joins.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Text is looked at in stretches of about so many characters, which bounds memory on very long texts.
STRETCH = 1 << 20
# Counts of so many words of at most so many characters are remembered: some 50 MB per worker.
REMEMBERED, SHORT = 400_000, 24

# Letters and other numbers of Latin text. The splitting rules are those of byte-level vocabularies:
# contractions, then runs of letters, numbers or symbols with one blank before them, then white space.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af"
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")
# Characters for which the library splits; the four separators are white space to ``re`` only.
OTHERS = re.compile("[\x1c-\x1f\u02b0-\U0010ffff]")
BOUNDARY = re.compile(r"(?<=\S)(?= )")  # no rule joins characters across such a place

# Byte-level vocabularies write a byte as a printable character: itself, or the next one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SYMBOLS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordCounts(dict):
    """Token count of each word that the splitting rules make; ``spec`` is the JSON text of a tokenizer file."""

    def __init__(self, spec: str):
        rules = json.loads(spec)
        split, model = rules["pre_tokenizer"] or {}, rules["model"]
        if split.get("type") != "ByteLevel" or split["add_prefix_space"] or rules["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level vocabularies without normalizer and prefix blanks can be counted")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self.split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        """Joins the symbols of a word, the lowest rank first and the leftmost pair on ties."""
        parts, rank = [*word.encode().decode("latin-1").translate(SYMBOLS)], self.rank
        n, joins = len(parts), 0
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(rank[pair], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in rank]
        heapq.heapify(heap)
        while heap:
            lowest, k = heapq.heappop(heap)
            other = after[k]
            if other >= n or rank.get((parts[k], parts[other])) != lowest:
                continue  # one of the two symbols was joined to another one meanwhile
            parts[k], parts[other] = parts[k] + parts[other], ""
            joins += 1
            after[k] = right = after[other]
            left = before[k]
            if right < n:
                before[right] = k
                if (r := rank.get((parts[k], parts[right]))) is not None:
                    heapq.heappush(heap, (r, k))
            if left >= 0 and (r := rank.get((parts[left], parts[k]))) is not None:
                heapq.heappush(heap, (r, left))
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n - joins
        return n - joins

    def words(self, text: str) -> list[str]:
        if OTHERS.search(text):
            return [text[start:end] for _, (start, end) in self.split(text)]
        return LATIN.findall(text)

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        return sum(sum(map(self.__getitem__, self.words(stretch))) for stretch in stretches(text))

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.special or not (marks := len(self.special.findall(text))):
            return self.plain(text)
        return marks + sum(map(self.plain, self.special.split(text)))


def stretches(text: str) -> Iterator[str]:
    """The text in parts that end between two words."""
    start = 0
    while len(text) - start > STRETCH and (cut := BOUNDARY.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=1)
def counts_of(spec: str) -> WordCounts:
    """One table of counts for all tasks of a Python worker."""
    return WordCounts(spec)


def token_count(spark: SparkSession, tokenizer_file: str, text: "str | Column" = "text") -> Column:
    """Number of tokens of each whole text as a long column.

    A null or empty text has none. A special token that stands inside a text counts as one
    token; none are added around it. Rows stay where they are, and only the text goes to
    Python. The file must declare a byte-level model; others raise ``ValueError``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # one vocabulary file, a few megabytes
    WordCounts(spec.value)  # an unsuitable file fails here and not in a task

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counts_of(spec.value)
        for texts in batches:
            yield texts.map(counts.of, na_action=None).astype("int64")

    return counted(text)
