"""Groups of near-duplicate documents.

One hash per shingle feeds all bins of a signature (one-permutation hashing);
empty bins copy a bin found by a fixed probe sequence (optimal densification).
Bands of the signature are bucket keys. Each document is first paired with one
centre, which joins most groups at the cost of a pair per document. Buckets that still
span several groups are then compared in full, in blocks, on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise.llm.hashing import SPREAD, WordHashes, ascii_words, mixed, shingle_hashes
from orderwise.operators.graph import connected_groups
from orderwise.session import stored

SENT_IDS = 1_000_000  # eight megabytes
BLOCK = 1_000_000  # shingles of a bucket's documents compared with as many others in one piece of work


@dataclass(frozen=True)
class Likeness:
    """What counts as a near duplicate, and how the search is laid out.

    Texts are alike if ``100 * shared >= percent * united`` holds for their sets of
    ``shingle``-word runs. With 40 bands of 5 rows a pair at 80 % shares a bucket
    with a probability of over 0.999999.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5


def densified(hashes: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation signature of a non-empty set of shingle hashes."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    signature = np.full(bins, empty, np.uint64)
    np.minimum.at(signature, (hashes % np.uint64(bins)).astype(np.int64), mixed(hashes))
    full = signature != empty
    waiting, probe = np.flatnonzero(~full), 0
    while len(waiting):
        probe += 1
        target = (mixed(waiting.astype(np.uint64) * SPREAD + np.uint64(probe)) % np.uint64(bins)).astype(np.int64)
        found = full[target]
        signature[waiting[found]] = signature[target[found]]
        waiting = waiting[~found]
    return signature


def signatures(docs: DataFrame, like: Likeness, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, set_a, set_b, bands`` per document; equal sets have equal ``set_a`` and ``set_b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        offsets = np.arange(1, like.bands + 1, dtype=np.uint64)
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for value in batch.column(1).to_pylist():
                shingles = shingle_hashes(words.of(ascii_words(value)), like.shingle)
                sizes.append(len(shingles))
                first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                second.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
                if len(shingles):
                    rows = densified(shingles, like.bands * like.rows).reshape(like.bands, like.rows)
                    key = offsets
                    for k in range(like.rows):
                        key = mixed(key * SPREAD + rows[:, k])
                    keys.append(key.view(np.int64))
                else:
                    keys.append(None)
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, first, second)), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_a", "set_b", "bands"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(run, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, sent to all tasks if there are few, so that the texts joined with them stay where they are."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def confirmed(pairs: DataFrame, docs: DataFrame, like: Likeness, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose whole texts are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shingles(value: str) -> frozenset:
            words = ascii_words(value)
            return frozenset(zip(*(words[k:] for k in range(like.shingle))) if len(words) >= like.shingle else [tuple(words)])

        last, its = None, frozenset()
        for batch in batches:
            alike = []
            for centre, one, other in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if centre != last:  # rows of a centre mostly follow each other
                    last, its = centre, shingles(one)
                own = shingles(other)
                shared = len(its & own)
                alike.append(100 * shared >= like.percent * (len(its) + len(own) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))

    texts = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text"))
    centres, links = sent_if_few(pairs.select("a").distinct()), sent_if_few(pairs.select("a", "b"))
    ones = texts.withColumnsRenamed({"_id": "a", "_text": "one"}).join(centres, "a", "left_semi")
    both = texts.withColumnsRenamed({"_id": "b", "_text": "other"}).join(links, "b").join(ones, "a")
    return both.select("a", "b", "one", "other").mapInArrow(run, pairs.select("a", "b").schema)


def shingle_sets(docs: DataFrame, like: Likeness, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, shingles``: the distinct shingle hashes of each document, eight bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sets = [shingle_hashes(words.of(ascii_words(value)), like.shingle).tobytes() for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.select(id_column, text).mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, shingles binary")


def joining(sets: list[bytes], components: list, probes: list[bool], held: list[bool], percent: int) -> Iterator[tuple[int, int]]:
    """Places of alike sets, as many as it takes to join all components with a probe and a held set that are alike."""
    hashes = [np.frombuffer(x, np.uint64) for x in sets]
    sizes = np.array([len(x) for x in hashes])
    known, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    ends = np.cumsum(sizes)
    others = np.flatnonzero(held)
    beside = codes if len(others) == len(sets) else codes[np.repeat(held, sizes)]
    starts = np.cumsum(sizes[others]) - sizes[others]
    group = np.unique(np.array(components), return_inverse=True)[1]
    for one in np.flatnonzero(probes):
        if (group[others] == group[one]).all():
            continue
        has = np.zeros(len(known), np.int32)
        has[codes[ends[one] - sizes[one] : ends[one]]] = 1
        shared = np.add.reduceat(has[beside], starts)
        alike = others[(100 * shared >= percent * (sizes[one] + sizes[others] - shared)) & (group[others] != group[one])]
        for other in alike:
            if group[other] != group[one]:
                yield int(one), int(other)
                group[group == group[other]] = group[one]


def remaining(placed: DataFrame, docs: DataFrame, like: Likeness, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Links ``a, b`` that join all components with alike members in one bucket; ``placed`` has ``bucket, id, n_shingles, component``.

    Two members of different components are never both in the component of the bucket's
    smallest id. So only the members outside it are probes, and each is compared with all
    members. Both sides are cut into blocks of about equally many shingles, so a large bucket is
    spread over many tasks and its rows grow with the blocks and not with the pairs. Buckets with the same members count once.
    """
    mains = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min_by("component", "id").alias("main"),
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"), F.sum("n_shingles").alias("held"),
    )
    mains = mains.where("low < high").dropDuplicates(["members", "n"]).select("bucket", "main", F.col("held").alias("n_held"))
    spanning = stored(placed.join(mains, "bucket").withColumn("outside", F.col("component") != F.col("main")), "spanning")
    sizes = spanning.groupBy("bucket").agg(F.sum(F.when(F.col("outside"), F.col("n_shingles"))).alias("n_probed"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    drawn = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), blocks(n)).cast("int")
    row, column = F.col("row"), F.col("column")
    cell = lambda r, c: F.struct(r.alias("r"), c.alias("c"))
    upto = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    as_held = F.transform(upto("n_probed"), lambda r: cell(r, column))
    as_probe = F.when(F.col("outside"), F.transform(upto("n_held"), lambda c: cell(row, c))).otherwise(F.array().cast("array<struct<r:int,c:int>>"))
    cells = (
        spanning.join(sizes, "bucket")
        .withColumns({"row": drawn("n_probed", 1), "column": drawn("n_held", 2)})
        .withColumn("cell", F.explode(F.array_union(as_held, as_probe)))
        .select("bucket", "cell.r", "cell.c", "id", "component", (F.col("outside") & (F.col("cell.r") == row)).alias("probe"), (F.col("cell.c") == column).alias("held"))
    )
    searched = sent_if_few(spanning.select(F.col("id").alias(id_column)).distinct())
    sets = shingle_sets(docs.join(searched, id_column, "left_semi"), like, id_column, text)
    key = ["bucket", "r", "c"]
    dealt = cells.join(sets, "id").repartition(*key).sortWithinPartitions(*key).select(*key, "id", "component", "probe", "held", "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, found = None, []

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("id").type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for _, cell in groupby(rows(), key=lambda row: row[:3]):
            ids, components, probes, held, shingles = list(zip(*cell))[3:]
            if any(probes) and any(held):
                found += [(ids[k], ids[m]) for k, m in joining(shingles, components, probes, held, like.percent)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(ends, kind) for ends in zip(*found)], names=["a", "b"])

    name = placed.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(run, f"a {name}, b {name}")


def groups(docs: DataFrame, like: Likeness = Likeness(), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` per document.

    Documents connected by links form a component, named by its smallest id, which
    is the one kept. A null or blank text has no shingles and links with nothing.

    Equal shingle sets are reduced to one representative first. Each one is then paired
    with the smallest centre of its buckets, and every bucket whose members are not all
    joined by these links is searched for the links that remain.
    """
    signed = stored(signatures(docs, like, id_column, text), "signatures")
    same = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("rep"))
    copies = stored(
        signed.join(same, ["set_a", "set_b", "n_shingles"], "left").select("id", "n_shingles", F.coalesce("rep", "id").alias("rep")), "copies"
    )
    buckets = signed.join(copies.where("id = rep").select("id"), "id", "left_semi").select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(buckets.join(shared.select("bucket", "low"), "bucket"), "buckets")

    pairs = stored(members.where("low < id").groupBy("id").agg(F.min("low").alias("a")).select("a", F.col("id").alias("b")), "pairs")
    links = stored(confirmed(pairs, docs, like, id_column, text), "links")
    joined = stored(connected_groups(links).withColumnsRenamed({"node": "id", "group": "component"}), "components")
    placed = members.join(joined, "id", "left").select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    links = links.union(stored(remaining(placed, docs, like, id_column, text), "links"))
    named = connected_groups(links).withColumnsRenamed({"node": "rep", "group": "component"})
    return (
        copies.join(named, "rep", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "rep").alias("component_id"))
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )


def keep_first(docs: DataFrame, like: Likeness = Likeness(), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id; columns unchanged."""
    kept = groups(docs, like, id_column, text).where("kept").select(id_column)
    return docs.join(kept, id_column, "left_semi")
