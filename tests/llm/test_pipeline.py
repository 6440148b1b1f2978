"""The corpus pipeline on a small folder made up for the test: what each stage drops takes effect in the next."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


def test_stages_follow_each_other(spark, scratch):
    clean = [prose(k, 60) for k in range(12)]
    shared = "\n".join(prose(k, 8) for k in range(100, 103))
    leak = prose(50, 30)
    texts = {
        **dict(enumerate(clean)), 20: "too short", 21: None, 22: "", 30: shared, 31: shared, 32: f"{shared}\n\n", 33: f"{prose(60, 40)}\n{shared}",
        40: clean[3] + " more", 50: f"{prose(70, 5)} {leak} {prose(71, 5)}",
    }
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert kept.keys() == {*range(12), 30, 33}
    assert kept[33].text == prose(60, 40) and kept[33].n_chars == len(kept[33].text)
    assert all(4 * r.n_tokens == len(r.tokens) > 0 and r.decoded for r in kept.values())
