"""Ranked lexical search: the best documents for each of many query items.

The index is dealt out twice. Documents lie in shards of bounded size, and terms belong to a few
owners, the rarest terms to the first. A bundle of items passes from owner to owner with one
sparse accumulator per shard; every owner is joined in by ``cogroup`` and adds the integer
contributions of its terms. Once the terms still to come cannot lift a document into an item's
best, its accumulator is dropped, so common terms meet few documents. The last owner selects.

An item's score for a document is the sum over its terms, repeats included, of
``weight * ((10^9 * tf) div (1000 * tf + 12 * m))`` with ``weight = floor(1000 * ln((2N + 2) / (2df + 1)))``
and ``m = 75 + 25 * n * N div L``: N documents with a term, L terms in them, n in this document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwise.session import stored

# A term is a run of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SHARD = 4096  # documents per shard
SHARD_TERMS = 2_000_000  # and about so many postings at most, unless one document has more
BUNDLE = 256  # items per bundle, about
MARKS = 1 << 18  # slots of the filter that keeps terms of no item out of the index
OWNERS = (0.001, 0.03)  # shares of the documents that part the terms of three owners

# A shard is one row with its documents' ids and sizes (numbers of terms) and one row per term held by some of them.
INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.binary()), ("places", pa.binary()), ("times", pa.binary()), ("most", pa.int64()),
    ("documents", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("terms", pa.int64()),
])
BUNDLES = "shard long, bundle int, ids binary, sizes binary, rest array<long>, closed binary, sums binary"
FOUND = "bundle int, slot int, doc long, score long"
SUM = np.dtype([("slot", "<i4"), ("place", "<i4"), ("score", "<i8")])


def terms_of(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), lambda t: t != "")


def _slot(term: Column) -> Column:
    return F.crc32(term).bitwiseAND(F.lit(MARKS - 1))


def index(documents: DataFrame, marks: set[int], id: str, text: str) -> DataFrame:
    """The documents in shards, with the terms whose slot is in ``marks``."""
    marked = documents.sparkSession.sparkContext.broadcast(np.isin(np.arange(MARKS), list(marks)).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, task, number = marked.value, TaskContext.get().partitionId(), 0
        ids, sizes, found, postings = [], [], {}, 0

        def shard() -> pa.RecordBatch:
            key = (task << 32) + number
            whole = (key, None, None, None, None, len(ids), np.array(ids, "<i8").tobytes(), np.array(sizes, "<i8").tobytes(), sum(sizes))
            rows = [(key, term, np.array(places, "<u2").tobytes(), np.array(times, "<i8").tobytes(), max(times), len(places), None, None, None)
                    for term, (places, times) in found.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(whole, *rows), INDEX)], schema=INDEX)

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (body.as_py() or "").encode().translate(FOLDED).split()
                if not words:
                    continue
                for term, times in Counter(words).items():
                    if wanted[zlib.crc32(term) & (MARKS - 1)]:
                        places, counts = found.get(term) or found.setdefault(term, ([], []))
                        places.append(len(ids))
                        counts.append(times)
                        postings += 1
                ids.append(doc)
                sizes.append(len(words))
                if len(ids) == SHARD or postings >= SHARD_TERMS:
                    yield shard()
                    ids, sizes, found, postings, number = [], [], {}, 0, number + 1
        if ids:
            yield shard()

    columns = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in INDEX)
    return documents.where(F.col(id).isNotNull()).select(F.col(id).cast("long"), text).mapInArrow(run, columns)


def _best(sums: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray]]:
    """Places of the ``k`` greatest sums above 0 of each slot, the smaller id first on ties."""
    out = []
    for slot, row in enumerate(sums):
        held = np.flatnonzero(row)
        if len(held) > k:
            held = held[row[held] >= np.partition(row[held], -k)[-k]]
        out.append((slot, held[np.lexsort((ids[held], -row[held]))][:k]))
    return out


def _owner(stage: int, last: bool, k: int, total: int, terms: int):
    """What the owner of number ``stage`` does with a bundle's accumulators over one shard."""

    def add(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        row = bundles.iloc[0]
        ids, sizes = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.sizes, "<i8")
        rest = np.array(row.rest, np.int64).reshape(-1, len(OWNERS) + 1)
        closed = np.frombuffer(row.closed, "?") if row.closed else np.zeros(len(rest), bool)
        sums = np.zeros((len(rest), len(ids)), np.int64)
        if row.sums:
            old = np.frombuffer(row.sums, SUM)
            sums[old["slot"], old["place"]] = old["score"]
        dropped = (sums == 0) & closed[:, None]
        m = 75 + 25 * sizes * total // terms
        for places, times, weight, uses in zip(postings.places, postings.times, postings.weight, postings.uses):
            places, tf = np.frombuffer(places, "<u2"), np.frombuffer(times, "<i8")
            gain = weight * (10**9 * tf // (1000 * tf + 12 * m[places]))
            for use in uses:
                sums[use["slot"], places] += use["times"] * gain
        sums[dropped] = 0
        if last:
            best = [(row.bundle, slot, ids[p], sums[slot, p]) for slot, places in _best(sums, ids, k) for p in places]
            return pd.DataFrame(best, columns=["bundle", "slot", "doc", "score"])
        if len(ids) > k:
            least = np.partition(sums, -k, axis=1)[:, -k]
            closed = closed | (rest[:, stage] < least)  # no document without a sum can still get among the best
            sums[closed[:, None] & (sums + rest[:, stage][:, None] < least[:, None])] = 0
        slot, place = np.nonzero(sums)
        kept = np.empty(len(slot), SUM)
        kept["slot"], kept["place"], kept["score"] = slot, place, sums[slot, place]
        return pd.DataFrame([(row.shard, row.bundle, row.ids, row.sizes, row.rest, closed.tobytes(), kept.tobytes())],
                            columns=[c.split()[0] for c in BUNDLES.split(", ")])

    return add


def search(
    documents: DataFrame, items: DataFrame, k: int = 20, id: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text"
) -> DataFrame:
    """``item, rank, doc_id, score``: the ``k`` best documents of every item with a score above 0.

    Equal scores are ranked by ascending document id. A null or empty text has no terms, so such
    an item finds nothing and such a document counts nowhere; documents without an id are left out.
    Exact repeats of an item count once, and several texts under one item id are searched as one. Document ids
    must be whole numbers and unique. The result is exact: nothing is left out that could reach an item's best.
    """
    asked = items.select(F.col(item).alias("item"), F.col(query).alias("text")).distinct()
    bundles = max(1, -(-asked.count() // BUNDLE))
    used = asked.select("item", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("item", "term").agg(F.count(F.lit(1)).alias("times"))
    used = used.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int")).withColumn("term", F.encode("term", "UTF-8"))
    # The items of a bundle are few, so they are numbered in a small window.
    used = stored(used.withColumn("slot", F.dense_rank().over(Window.partitionBy("bundle").orderBy("item")) - 1), "search-items")
    marks = {row[0] for row in used.select(_slot(F.col("term"))).distinct().toLocalIterator()}  # at most MARKS small numbers
    found = stored(index(documents, marks, id, text), "search-index")
    shards, postings = found.where("term is null"), found.where("term is not null")
    total, terms = shards.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(1))).first()

    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2).cast("double") / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > F.lit(share * total)).cast("int") for share in OWNERS)
    weights = postings.groupBy("term").agg(F.sum("documents").alias("df"), F.max("most").alias("most")).select(
        "term", weight.alias("weight"), owner.alias("owner"), F.expr("1000000000 * most div (1000 * most + 900)").alias("gain")
    )
    used = used.join(weights, "term", "left")
    later = [F.coalesce(F.sum(F.when(F.col("owner") > stage, F.expr("times * weight * gain"))), F.lit(0)) for stage in range(len(OWNERS) + 1)]
    rest = used.groupBy("bundle", "slot").agg(F.array(*later).alias("later")).groupBy("bundle").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("slot", "later"))), lambda s: s["later"])).alias("rest")
    )
    uses = used.where("owner is not null").groupBy("bundle", "term", "owner", "weight").agg(F.collect_list(F.struct("slot", "times")).alias("uses"))
    met = postings.select("shard", "term", "places", "times").join(uses, "term")

    nothing = F.lit(None).cast("binary")
    state = shards.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))).join(rest, "bundle").select(
        "shard", "bundle", "ids", "sizes", "rest", nothing.alias("closed"), nothing.alias("sums")
    )
    for stage in range(len(OWNERS) + 1):
        last = stage == len(OWNERS)
        own = met.where(F.col("owner") == stage).select(F.col("shard").alias("of_shard"), F.col("bundle").alias("of_bundle"), "places", "times", "weight", "uses")
        state = state.groupBy("shard", "bundle").cogroup(own.groupBy("of_shard", "of_bundle")).applyInPandas(
            _owner(stage, last, k, total, terms), FOUND if last else BUNDLES
        )
    names = used.select("bundle", "slot", F.col("item").alias(item)).distinct()
    order = Window.partitionBy("bundle", "slot").orderBy(F.desc("score"), "doc")
    best = state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(names, ["bundle", "slot"]).select(item, "rank", F.col("doc").alias(id), "score")
