"""Token counts, ranked search and hard negatives against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwise.llm import hard_negatives, ranked_search, token_counts

ODD = [None, "", " \n\t ", "one", "É é x", "same words here\n" * 5, "same words here\n" * 5, "x" * 50_000]


# Token counts


@pytest.fixture(scope="module")
def byte_level():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_librarys(spark, byte_level, monkeypatch):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(byte_level)
    rng = random.Random(3)
    pieces = [*" \n\t\x1c\x85\xa0aàbteh'sdl12²½.,!😀中ʰ", "<|endoftext|>", " the", "  ", "'ll"]
    texts = [*ODD, *("".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = df.select("doc_id", token_counts.token_count(spark, byte_level).alias("n")).collect()
    assert [r.n for r in sorted(got)] == [len(theirs.encode(t or "", add_special_tokens=False).ids) for t in texts]
    # Cutting long texts into stretches changes nothing.
    with open(byte_level, encoding="utf-8") as f:
        counts = token_counts.WordCounts(f.read())
    whole = [counts.of(t) for t in texts]
    monkeypatch.setattr(token_counts, "STRETCH", 5)
    assert [counts.of(t) for t in texts] == whole


def test_other_vocabularies_are_rejected(spark):
    with pytest.raises(ValueError):
        token_counts.token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# Ranked search


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts: dict, items: dict, k: int) -> set:
    words = lambda t: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = {i: c for i, t in texts.items() if (c := Counter(words(t)))}
    n = {i: sum(c.values()) for i, c in docs.items()}
    total, terms, df = len(docs), sum(n.values()), Counter(t for c in docs.values() for t in c)
    out = set()
    for item, query in items.items():
        scores = Counter()
        for t in words(query):
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
            for i, c in docs.items():
                if t in c:
                    scores[i] += weight * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n[i] * total // terms)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["Ärger", "ça", "X1"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    draw = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=n))
    texts = dict(enumerate([*ODD, *(draw(rng.randint(1, 60)) for _ in range(900)), *["the same w1 w7 text"] * 60]))
    items = {k: draw(rng.randint(1, 25)) for k in range(30)} | {30: None, 31: "", 32: "absent!", 33: "w7 w7 W7 text", 34: "x" * 50_000}
    monkeypatch.setattr(ranked_search, "BUNDLE", 8)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    docs = docs.withColumns({"term": F.lit(1), "shard": F.lit(None), "bundle": F.lit("x"), "item_id": F.lit(2)})
    asked = spark.createDataFrame([*items.items(), (33, "w7 w7 W7 text")], "item_id long, text string")
    got = ranked_search.search(docs, asked, 5).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == ranked(texts, items, 5)


def test_dropped_accumulators_lose_nothing(spark):
    """One shard of enough documents that the first owners close items: common words come last."""
    rng = random.Random(6)
    texts = {k: f"all most{' most' * (k % 3)} {'half ' * (k % 2)}" + " ".join(f"r{rng.randint(0, 800)}" for _ in range(4)) for k in range(3000)}
    items = {k: f"all most half r{k} r{k + 1} r{k + 2}" for k in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    got = ranked_search.search(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), 3)
    assert set(map(tuple, got.collect())) == ranked(texts, items, 3)


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(none, item).count() == 0
    assert ranked_search.search(one, item.limit(0)).count() == 0


# Hard negatives


def mined(rows: list, is_anchor) -> set:
    ids, labels, v = [r[0] for r in rows], [r[1] for r in rows], np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    out = set()
    for a, anchor in enumerate(ids):
        if not is_anchor(anchor):
            continue
        scores = (v @ v[a]).tolist()
        order = sorted((k for k in range(len(ids)) if k != a), key=lambda k: (-scores[k], ids[k]))
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            out |= {(anchor, ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits, 1)}
    return out


def clustered(seed: int, n: int, centres: int) -> list:
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(centres, 6))
    vectors = middle[rng.integers(centres, size=n)] + 0.05 * rng.normal(size=(n, 6))
    return [(k, int(rng.integers(3)), (x / np.linalg.norm(x)).tolist()) for k, x in enumerate(vectors)]


VECTORS = "vec_id long, label int, embedding array<double>"


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 60)
    rows = clustered(1, 1500, 12) + [(k, k % 3, [0.5, 0.5, 0.5, 0.5, 0.0, 0.0]) for k in range(1500, 2100)]  # a third are copies
    rows += [(2100, 1, [0.0] * 6), (2150, 2, [-1.0] + [0.0] * 5)]
    left_out = [(3000, None, [1.0] * 6), (3050, 1, None), (3100, 1, [1.0, None, 0.0]), (3150, 1, [float("nan")] * 6), (None, 1, [1.0] * 6)]
    df = spark.createDataFrame(rows + left_out + rows[:50], VECTORS).withColumns({"id": F.lit(1), "row": F.lit("x"), "leaf": F.lit(None)})
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == mined(rows, lambda k: k % 50 == 0)


def test_short_vectors_and_empty_tables(spark):
    rows = [(0, 1, [1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.7]), (3, 2, [])]
    full = [(i, l, (v + [0.0, 0.0])[:2]) for i, l, v in rows]
    df = spark.createDataFrame(rows, VECTORS)
    assert {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 0).collect()} == mined(full, lambda k: k == 0)
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(df, F.lit(False)).count() == 0


def test_siblings_out_of_reach_are_passed_over(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 50)
    rows = clustered(2, 2000, 20)
    ids, labels, vectors = (np.array(x) for x in zip(*rows))
    vectors = np.floor(256 * vectors)
    tree = hard_negatives.grow((ids, labels, vectors), len(rows))
    leaves = hard_negatives.place(tree, vectors)
    shape = len(tree.nodes), hard_negatives.FANOUT, hard_negatives.FANOUT
    tree.near, tree.far = np.full(shape, np.inf), np.full(shape, -np.inf)
    for leaf in set(leaves.tolist()):
        for node, i, k, near, far in hard_negatives.spans(tree, leaf, vectors[leaves == leaf]):
            tree.near[node, i, k], tree.far[node, i, k] = min(tree.near[node, i, k], near), max(tree.far[node, i, k], far)
    lengths = np.linalg.norm(vectors, axis=1)
    tree.shortest, tree.longest = lengths.min(), lengths.max()
    some, every = vectors[:100], np.full((100, 1), np.inf)
    low = hard_negatives.narrowed(tree, ids[:100], labels[:100], some, -every, every, 5, True)
    looked_at = sum(len(own) for _, own in hard_negatives.reached(tree, some, low, every))
    assert looked_at < 0.3 * 100 * len(set(leaves.tolist()))
