"""Benchmark items that leaked into a corpus.

Every item gets a SimHash of its word shingles. Windows of the item's own size are
fingerprinted in the documents, wherever a shingle of the item occurs: a window
without one cannot be similar. Both fingerprints are cut into one block more than
the radius, so two within the radius agree in a whole block; a join on blocks finds
them all. The weighted shingle similarity then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwise.llm.tables import let, run_hashes, words
from orderwise.session import stored

BITS = 63
LANE = 21  # bits of a vote counter; three counters share a long
LANES = 1 | 1 << LANE | 1 << 2 * LANE


def _shingles(text: Column, size: int) -> Column:
    return run_hashes(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)), size)


def simhash(shingles: Column) -> Column:
    """63-bit fingerprint: each bit is the majority of that bit over all shingle hashes, repeats included."""
    count = lambda own, k: F.aggregate(own, F.lit(0).cast("long"), lambda n, h: n + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(LANES)))
    votes = lambda own: F.transform(F.sequence(F.lit(0), F.lit(LANE - 1)), lambda k: count(own, k))

    def bits(own: Column) -> Column:
        def bit(votes: Column, b: Column) -> Column:
            lane = (b / LANE).cast("int")
            n = F.call_function("shiftrightunsigned", F.get(votes, b % LANE), lane * LANE).bitwiseAND(F.lit((1 << LANE) - 1))
            return F.when(2 * n > F.size(own), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))

        put = lambda votes: F.aggregate(
            F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda fp, b: fp.bitwiseOR(F.call_function("shiftleft", bit(votes, b), b))
        )
        return let(votes(own), put)

    return let(shingles, bits)


def _blocks(fingerprint: Column, radius: int) -> Column:
    """Position and value of ``radius + 1`` blocks that make up the fingerprint."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.explode(F.array(*[F.struct(F.lit(k).alias("block"), cut(a, b).alias("value")) for k, (a, b) in enumerate(zip(edges, edges[1:]))]))


def weighted_similarity(one: Column, other: Column) -> Column:
    """Shared over united weight of two shingle lists; a shingle weighs as often as it occurs."""
    times = lambda items, s: F.size(F.filter(items, lambda x: x == s))
    total = lambda items, pick: F.aggregate(F.array_union(one, other), F.lit(0), lambda n, s: n + pick(times(one, s), times(other, s)))
    return total(one, F.least) / total(one, F.greatest)


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    radius: int = 20,
    sent_shingles: int = 2_000_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``id, item_id, start_word, n_words, similarity``: the best match of every item in every document that holds it.

    Case is ignored. Items of fewer than ``shingle`` words are too short to tell from
    ordinary speech and match nothing, nor do null or empty texts. Two texts at the
    least similarity differ in 10 of 63 bits on average and in over 20 once in thousands.

    The items' shingles are sent to all tasks while there are at most ``sent_shingles``
    of them; a larger benchmark is joined by shuffling.
    """
    items = benchmark.select("item_id", _shingles(F.col("text"), shingle).alias("own")).where(F.size("own") > 0)
    items = stored(items.withColumn("print", simhash(F.col("own"))).withColumn("size", F.size("own")), "items")
    offsets = items.select(F.posexplode("own").alias("offset", "hash"), "size").distinct()
    if (items.agg(F.sum("size")).first()[0] or 0) <= sent_shingles:
        offsets = F.broadcast(offsets)

    places = docs.select(F.col(id_column).alias("id"), F.posexplode(_shingles(F.col(text), shingle)).alias("at", "hash"))
    starts = places.join(offsets, "hash").select("id", (F.col("at") - F.col("offset")).alias("start"), "size").distinct()
    per_doc = stored(starts.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("windows")), "windows")

    held = docs.select(F.col(id_column).alias("id"), F.col(text).alias("_text")).join(per_doc, "id")
    held = held.select("id", "windows", _shingles(F.col("_text"), shingle).alias("all"))
    # A window that would begin before or end after the text is moved inside it.
    inside = lambda w: F.greatest(F.least(w["start"], F.size("all") - w["size"]), F.lit(0))
    moved = F.array_distinct(F.transform("windows", lambda w: F.struct(inside(w).alias("start"), w["size"].alias("size"))))
    cut = F.transform(moved, lambda w: F.struct(w["start"].alias("start"), w["size"].alias("size"), F.slice("all", w["start"] + 1, w["size"]).alias("part")))
    windows = stored(held.select("id", F.explode(cut).alias("w")).select("id", "w.*").withColumn("print", simhash(F.col("part"))), "windows")

    theirs = items.select("item_id", "size", F.col("print").alias("item_print"), _blocks(F.col("print"), radius).alias("b"))
    ours = windows.select("id", "start", "size", "print", _blocks(F.col("print"), radius).alias("b"))
    near = (
        ours.join(theirs, ["size", "b"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("id", "start", "size", "item_id")
        .distinct()
    )
    checked = (
        near.join(windows.drop("print"), ["id", "start", "size"])
        .join(items.select("item_id", "own"), "item_id")
        .withColumn("similarity", weighted_similarity(F.col("part"), F.col("own")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("start", "size", "similarity"), F.struct("similarity", -F.col("start"))).alias("m")
    return checked.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(id_column), "item_id", F.col("m.start").alias("start_word"), (F.col("m.size") + shingle - 1).alias("n_words"), "m.similarity"
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    return docs.join(leaks(docs, benchmark, id_column=id_column, **settings).select(id_column), id_column, "left_anti")
