"""Passages that occur more than once, from a sparse suffix array.

A full suffix array holds a suffix for every word. Here only suffixes are kept that
start at a minimiser: the run of words with the smallest hash in its surroundings.
The same passage selects the same places wherever it stands. Suffixes whose first run
occurs once are dropped, the rest are sorted over the whole corpus, and every suffix
is compared with its neighbour and the match extended to the left and to the right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise.llm.hashing import SPREAD, WordHashes, ascii_words, mixed
from orderwise.llm.tables import free_names
from orderwise.session import stored

RUN = 16  # words hashed together at a place
SPAN = 32  # places of which the smallest is selected; a passage of RUN + SPAN - 1 words holds one
WORD = re.compile(r"[^ \t-\r]+")


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of every run of RUN words."""
    length = 1
    while length < RUN and len(words) > length:
        words = mixed(words[:-length] * SPREAD + words[length:] + np.uint64(length))
        length *= 2
    return words if length == RUN else words[:0]


def selected(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest run hash in every SPAN neighbouring places, and all run hashes."""
    runs = _runs(words)
    if not len(runs):
        return np.zeros(0, np.int64), runs
    wide = min(SPAN, len(runs))
    around = np.lib.stride_tricks.sliding_window_view(runs, wide)
    return np.unique(around.argmin(axis=1) + np.arange(len(around))), runs


def _places(texts: DataFrame) -> DataFrame:
    """``id, at, run`` of every selected suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, places, keys = [], [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                at, runs = selected(known.of(ascii_words(text)))
                rows.append(np.full(len(at), k))
                places.append(at)
                keys.append(runs[at].view(np.int64))
            ids = batch.column(0).take(pa.array(np.concatenate(rows).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(keys).astype(np.int64))], names=["id", "at", "run"])

    return texts.mapInArrow(run, f"id {texts.schema[0].dataType.simpleString()}, at int, run long")


def _suffixes(held: DataFrame, reach: int) -> DataFrame:
    """Every place with up to ``reach`` hashed words after its run and before it, nearest first.

    Two bytes a word keep the sort small; a match reaches a word too far once in 65,536 times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, out = [], {name: [] for name in ("at", "run", "ahead", "back")}
            for k, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("places").to_pylist())):
                words = known.of(ascii_words(text))
                runs, short = _runs(words), (words >> np.uint64(48)).astype(">u2")
                for at in places:
                    rows.append(k)
                    out["at"].append(at)
                    out["run"].append(int(runs[at].view(np.int64)))
                    out["ahead"].append(short[at + RUN : at + RUN + reach].tobytes())
                    out["back"].append(short[max(0, at - reach) : at][::-1].tobytes())
            ids = batch.column("id").take(pa.array(rows, pa.int64()))
            kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, t) for x, t in zip(out.values(), kinds))], names=["id", *out])

    return held.mapInArrow(run, f"id {held.schema['id'].dataType.simpleString()}, at int, run long, ahead binary, back binary")


def shared_words(one: bytes, other: bytes) -> int:
    """Number of leading two-byte words that agree."""
    if one == other:
        return len(one) // 2
    n = min(len(one), len(other)) // 2
    differ = np.flatnonzero(np.frombuffer(one, "u2", n) != np.frombuffer(other, "u2", n))
    return int(differ[0]) if len(differ) else n


def _compare(suffixes: DataFrame, least: int) -> DataFrame:
    """Matches of suffixes that follow each other, and the suffixes that stand for every partition at its edges.

    A suffix is also compared with the earliest one that begins with the same run. A run can
    go on in the next partition, so besides its first and last suffix a partition
    hands on the earliest suffix of the runs that these two begin with.

    The rows of an edge have a ``part``; matches have none.
    """
    names = ["id", "at", "run", "ahead", "back"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, lead, opening, found = TaskContext.get().partitionId(), None, None, None, []

        def out(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                kinds = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.bool_(), pa.int32()]
                schema = pa.schema(list(zip([*names, "start", "stop", "later", "part"], kinds)))
            for row in zip(*(batch.column(n).to_pylist() for n in names)):
                if last is None:
                    found.append(dict(zip(names, row)) | {"part": part})
                    opening = row[2]
                elif last[2] != row[2]:
                    if last[2] == opening:
                        found.append(dict(zip(names, lead)) | {"part": part})
                    lead = None
                for other in {id(x): x for x in (last, lead) if x and x[2] == row[2]}.values():
                    ahead, back = shared_words(other[3], row[3]), shared_words(other[4], row[4])
                    if back + RUN + ahead >= least:
                        first = other[:2] <= row[:2]
                        for one, later in ((other, not first), (row, first)):
                            found.append({"id": one[0], "start": one[1] - back, "stop": one[1] + RUN + ahead, "later": later})
                if lead is None or row[:2] < lead[:2]:
                    lead = row
                last = row
            if found:
                yield out(found)
                found = []
        if last is not None:
            yield out([dict(zip(names, row)) | {"part": part} for row in (lead, last)])

    kind = suffixes.schema["id"].dataType.simpleString()
    return suffixes.select(names).mapInArrow(run, f"id {kind}, at int, run long, ahead binary, back binary, start int, stop int, later boolean, part int")


def _matches(docs: DataFrame, least_words: int, id_column: str, text: str) -> DataFrame:
    """``id, start, stop, later`` of every match; ``later`` if the other passage stands earlier."""
    if least_words < RUN + SPAN - 1:
        raise ValueError(f"a passage needs {RUN + SPAN - 1} words or more")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null")
    places = stored(_places(texts), "places")
    again = places.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    kept = places.join(again, "run").groupBy("id").agg(F.collect_set("at").alias("places"))
    suffixes = _suffixes(texts.join(kept, "id"), least_words - RUN)
    order = ["run", "ahead", "back", "id", "at"]  # equal suffixes too are spread over partitions
    ordered = stored(suffixes, "suffixes").repartitionByRange(*order).sortWithinPartitions(*order)
    compared = stored(_compare(ordered, least_words), "matches")
    # Neighbours on both sides of a partition's edge and the earliest of their runs: up to four rows per partition.
    edges = compared.where("part is not null").dropDuplicates(["id", "at"]).repartition(1).sortWithinPartitions("part", *order)
    matches = compared.where("part is null").unionByName(_compare(edges, least_words).where("part is null"))
    return matches.select("id", "start", "stop", "later")


def _merged(matches: DataFrame) -> DataFrame:
    """``id, start, stop, later`` per stretch of overlapping or touching matches; ``later`` if any of them is."""
    join = lambda a, b: F.struct(a["start"].alias("start"), F.greatest(a["stop"], b["stop"]).alias("stop"), (a["later"] | b["later"]).alias("later"))
    grow = lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["stop"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(join(F.try_element_at(done, F.lit(-1)), s))),
    ).otherwise(F.concat(done, F.array(s)))
    spans = F.array_sort(F.collect_set(F.struct("start", "stop", "later")))
    joined = F.aggregate("spans", F.array().cast("array<struct<start:int,stop:int,later:boolean>>"), grow)
    return matches.groupBy("id").agg(spans.alias("spans")).select("id", F.inline(joined))


def repeated(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, start_word, end_word, later`` of passages of ``least_words`` words or more that occur again.

    Words are those between ASCII white space, A-Z in lower case; the end is exclusive,
    overlapping matches are merged. ``later`` marks passages of which a part stands in an
    earlier document or earlier in the same one. A null or short text has no passage;
    rows without an id are left out.
    """
    found = _merged(_matches(docs, least_words, id_column, text))
    return found.withColumnsRenamed({"id": id_column, "start": "start_word", "stop": "end_word"})


def drop_repeated(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all later occurrences of repeated passages cut out of the texts."""
    its, cut = free_names(docs, "id_of_cuts", "cuts")
    spans = _merged(_matches(docs, least_words, id_column, text).where("later")).groupBy(F.col("id").alias(its))
    joined = docs.join(spans.agg(F.collect_list(F.struct("start", "stop")).alias(cut)), F.col(id_column) == F.col(its), "left").drop(its)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, cuts in zip(batch.column(text).to_pylist(), batch.column(cut).to_pylist()):
                if cuts:
                    words, parts, done = [m.span() for m in WORD.finditer(value)], [], 0
                    for span in sorted(cuts, key=lambda c: c["start"]):
                        parts.append(value[done : words[span["start"]][0]])
                        done = words[span["stop"] - 1][1]
                    value = "".join(parts) + value[done:]
                texts.append(value)
            rows = batch.drop_columns([cut])
            yield rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return joined.mapInArrow(run, joined.drop(cut).schema)
