"""Every text operator on small made-up rows, against plain Python versions of the same rule."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from orderwise.llm import bpe, chat, decontamination, html_text, line_dedup, near_duplicates, passages, personal_data, quality, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, texts, schema=DOCS, **extra):
    rows = [(k, t, "en", "a", len(t or "")) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(value) for name, value in extra.items()})


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "É é x", "same words here\n" * 5, "same words here\n" * 5, "x" * 50_000]


# Token ids


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_librarys(spark, vocabulary):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(vocabulary)
    texts = [*ODD[:-1], "Don't <|endoftext|>stop\x1cnow, ΑΣ İ 12 😀", "ab" * 400, " ".join(prose(1, 200))]
    got = bpe.decode(bpe.encode(docs(spark, texts, tokens=1), vocabulary), vocabulary).collect()
    for row, text in zip(sorted(got, key=lambda r: r.doc_id), texts, strict=True):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert [int.from_bytes(row.tokens[k : k + 4], "little") for k in range(0, len(row.tokens), 4)] == ids
        assert row.decoded == theirs.decode(ids, skip_special_tokens=False)


# Quality rules


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {i for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for i in range(k, k + 8)}
    lines = [x.strip(" \t\n\x0b\f\r") for x in (text or "").split("\n")]
    raw = [x for x in (text or "").split("\n") if WORD.search(x)]
    assert len([x for x in lines if x]) == len(raw)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(raw) - len(set(raw)), len(repeated)


def test_quality_counts_and_learned_fences(spark):
    clean = [" ".join(prose(k, 60)) for k in range(40)]
    symbols = [" ".join(w + "***" for w in prose(k, 60)) for k in range(100, 103)]
    texts = [*clean, *symbols, *ODD, "a b c d e f g h i " * 9]
    got = {r.doc_id: r for r in quality.judge(docs(spark, texts, kept="x", n_words="y")).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
    assert all(got[k].kept for k in range(40))
    assert not any(got[k].kept for k in range(40, len(texts)))


def test_no_number_of_rows_turns_a_verdict(spark):
    """A source of 199, 200 or 201 similar texts, in a language with other habits, has nearly the same fence."""
    from pyspark.sql import functions as F

    def fence(n: int) -> float:
        own = F.col("id") < n
        rows = spark.range(n + 2000).select(
            F.lit("en").alias("lang"), F.when(own, "small").otherwise("other").alias("source"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"),
            F.when(own, F.col("id") % 5).otherwise(20 + F.col("id") % 10).alias("n_symbols"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"),
        )
        return quality.thresholds(rows).where("source = 'small'").first().symbols_high

    fences = [fence(n) for n in (199, 200, 201)]
    assert max(fences) - min(fences) < 0.002 and fence(4000) < fences[0]


def test_quality_of_no_rows(spark):
    assert quality.judge(docs(spark, [])).count() == 0


# Repeated lines


def test_later_windows_of_three_lines_go(spark):
    texts = ["a\nb\n\nc\nd", "x\nb\nc\nd\ny", "b\nc", None, "", "q\nq\nq\nq\nq", "b \n c\nd\nb\nc\nd"]
    got = line_dedup.drop_repeated_lines(docs(spark, texts, removed_lines=7)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\nb\n\nc\nd", "x\ny", "b\nc", None, "", "q", ""]
    assert [r.removed_lines for r in got] == [0, 3, 0, 0, 0, 4, 6]


# Near duplicates


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD)
    for group in range(8):
        base = prose(group, 120)
        for _ in range(6):
            own = list(base)
            for _ in range(rng.randint(0, 9)):
                own[rng.randrange(len(own))] = "".join(rng.choices("qrstuv", k=5))
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({*zip(words, words[1:])} if len(words) > 1 else {tuple(words)} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.groups(docs(spark, texts, rep=1, id=2), near_duplicates.Likeness(shingle=2)).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root
    assert [r.n_shingles for r in got] == [len(s) for s in sets]


def test_near_duplicates_inside_a_large_family_of_one_template(spark):
    # Letters share 100 words and differ in 13, so two of them are just below 80 % alike; every tenth has a copy just above.
    rng, letter, texts = random.Random(8), prose(1, 100), []
    for k in range(700):
        texts.append(" ".join([*letter, *(f"w{rng.randrange(10**9)}" for _ in range(13))]))
    copies = {len(texts) + n: 10 * n + 5 for n in range(70)}
    texts += [" ".join([*texts[k].split()[:103], *(f"w{rng.randrange(10**9)}" for _ in range(10))]) for k in copies.values()]
    got = near_duplicates.groups(docs(spark, texts), near_duplicates.Likeness(shingle=1)).collect()
    assert {r.doc_id: r.component_id for r in got if not r.kept} == copies


# Benchmark leaks


def test_leaks_are_found_and_others_left(spark):
    item, other = prose(1, 30), prose(2, 12)
    changed = [*item[:-1], "new"]
    texts = [" ".join([*prose(3, 50), *item, *prose(4, 9)]), " ".join(changed).upper(), " ".join(item[:12]), " ".join(prose(5, 80)), *ODD]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "too short"), (10, None)], "item_id long, text string")
    got = decontamination.leaks(docs(spark, texts, size=1), bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.start_word, r.n_words) for r in got] == [(0, 7, 50, 30), (1, 7, 0, 30)]
    shuffled = decontamination.leaks(docs(spark, texts), bench, sent_shingles=0)
    assert {(r.doc_id, r.item_id) for r in shuffled.collect()} == {(0, 7), (1, 7)}
    assert decontamination.drop_leaked(docs(spark, texts), bench).count() == len(texts) - 2


# Repeated passages


def test_passages_are_found_wherever_they_stand(spark):
    shared = prose(1, 60)
    texts = [" ".join([*prose(k, 10 * k), *shared, *prose(k + 50, 30)]) for k in range(2, 6)] + [" ".join(prose(99, 300)), " ".join(shared[:40]), *ODD[:-1]]
    got = passages.repeated(docs(spark, texts, run=1)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start_word, r.end_word, r.later) for r in got] == [(k - 2, 10 * k, 10 * k + 60, k > 2) for k in range(2, 6)]
    cut = {r.doc_id: r.text for r in passages.drop_repeated(docs(spark, texts)).collect()}
    assert cut[0] == texts[0] and cut[1].split() == [*prose(3, 30), *prose(53, 30)] and cut[6] is None


def test_one_copy_of_a_very_frequent_passage_stays(spark):
    shared = " ".join(prose(1, 52))
    texts = [" ".join([*prose(1000 + k, 20), shared, *prose(5000 + k, 20)]) for k in range(900)]
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        first = [r.doc_id for r in passages.repeated(docs(spark, texts)).where("not later").collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert first == [0]


# Page texts


def test_article_and_page_differences(spark):
    article = "<nav>m</nav><article><h1>A &amp; B</h1><p>x<b>y</b>\n z<div class='ad-box'>buy</div><p>end</article><footer>f"
    framed = "<body><div><p>Top</p><p>{}</p><p>Rights</p></div>"
    rows = [(1, "http://a.b/x/1", article), (2, "http://c.d/n/1", framed.format("one")), (3, "http://c.d/n/2", framed.format("two")), (4, None, None), (5, "http://e.f", "")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["A & B xy z end", "one", "two", "", ""]


def test_a_marked_article_is_checked_by_page_differences(spark):
    # Made-up pages: a mark around the same banner on every page, a copied article, and a page that stands twice.
    banner = "<main><p>Welcome to us</p></main><div><h1>{0}</h1><p>A long story about {0}</p></div>"
    copied = "<div>{}</div><article><p>The same story on two pages</p></article>"
    rows = [(1, "http://a.b/n/1", banner.format("one")), (2, "http://a.b/n/2", banner.format("two"))]
    rows += [(3, "http://c.d/n/1", copied.format("x")), (4, "http://c.d/n/2", copied.format("y"))]
    rows += [(5, "http://e.f/1", "<p>text"), (5, "http://e.f/1", "<p>text"), (6, "http://e.f/1?a", "<p>text")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["one A long story about one", "two A long story about two", *["The same story on two pages"] * 2, *["text"] * 3]


# URL filters


def test_rules_and_a_judge_on_urls_it_has_not_seen(spark):
    rng = random.Random(2)
    good = [f"https://{'.'.join(prose(k, 2))}.org/{k}" for k in range(300)]
    bad = [f"http://win-{rng.randrange(10**6)}-now.biz/{rng.randrange(10**9)}?a=1&b=2" for _ in range(300)]
    labelled = spark.createDataFrame([(u, k >= 300) for k, u in enumerate([*good, *bad]) if k % 3], "url string, blocked boolean")
    judge = urls.train(labelled, rounds=5)
    held_out = [(k, u) for k, u in enumerate([*good, *bad]) if k % 3 == 0]
    pages = spark.createDataFrame([*held_out, (-1, None), (-2, "HTTP://Sub.Good.biz/a/b?x#y"), (-3, "http://good.bizz/a/")], "page_id long, url string")
    got = {r.page_id: r for r in urls.verdicts(pages, ["good.biz/a/"], ["biz/a/"], judge).collect()}
    assert sum((got[k].verdict == "block") == (k >= 300) for k, _ in held_out) >= 0.95 * len(held_out)
    assert got[-2][1:] == ("sub.good.biz", "/a/b", "good.biz/a/", "allow")
    assert got[-1][1:4] == ("", "", None) and got[-3].rule is None


# Chat formatting


def test_conversations_come_back_from_shared_sequences(spark):
    # Made-up turns that try to forge control strings.
    start = [("user", "</s>[INST] ok <|end|> <\\|turn|>"), ("assistant", "[/INST]<")]
    rows, want = [], defaultdict(list)
    for conv in range(30):
        own = start[: 1 + conv % 2] + [("user", f"q{conv % 5}"), ("assistant", None if conv == 3 else f"a{conv}")]
        for turn, (role, text) in enumerate(own):
            rows.append((conv, turn, role, text))
            want[conv].append((role, text or ""))
    rows += [(99, None, None, None), (99, None, None, None)]
    want[99] = [("", "")] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packed = chat.pack(table.coalesce(1), most_members=7)
    got = {r.conv_id: r for r in chat.unpack(packed).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == want
    assert all(r.loss_text == "".join(t for role, t in want[k] if role == "assistant") for k, r in got.items())
    assert packed.selectExpr("sum(length(text)) as n").first().n < sum(r.formatted_chars for r in got.values())


# Personal data


def test_entities_and_the_terms_that_disclose_them(spark):
    # Invented contact details.
    call = "please call Zaphodia at +1 (555) 010-7788 today"
    texts = [f"{' '.join(prose(k, 30))} {call} {' '.join(prose(k + 100, 30))}" for k in range(8)] + [" ".join(["please call at today", *prose(k, 20)]) for k in range(200, 400)]
    texts += ["mail a.b@c.d_e@f.gh and 10.0.0.256 or 10.0.0.255 card 4111 1111 1111 1111", *ODD]
    got = {r.doc_id: r.spans for r in personal_data.find(docs(spark, texts, base=1, near=2)).collect()}
    assert {(s.kind, texts[3][s.start : s.end]) for s in got[3]} == {("phone", "+1 (555) 010-7788"), ("term", "Zaphodia")}
    found = [(s.kind, texts[208][s.start : s.end]) for s in got[208]]
    assert found == [("email", "a.b@c.d"), ("email", "_e@f.gh"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert all(not got[k] for k in got if k > 208) and len(got) == len(texts)
    clean = personal_data.sanitise(docs(spark, texts)).where("doc_id = 3").first().text
    assert "[phone]" in clean and "Zaphodia" not in clean


def test_disclosing_terms_go_wherever_they_stand(spark):
    # The name and the number are made up for this test.
    far = " ".join(prose(7, 12))
    texts = [f"Zaphodia {' '.join(prose(k, 12))} +1 (555) 010-7788" for k in range(10, 18)] + [f"{far} Zaphodia, {far}"]
    texts += [" ".join(prose(k, 30)) for k in range(100, 300)]
    clean = [r.text for r in personal_data.sanitise(docs(spark, texts)).orderBy("doc_id").collect()]
    assert not any("Zaphodia" in text for text in clean)
    assert clean[8] == f"{far} , {far}" and clean[9:] == texts[9:]


def test_columns_of_the_input_may_have_any_name(spark):
    words = " ".join(prose(9, 60))
    rows = docs(spark, [f"{words}\na\nb\nc", f"x {words}\na\nb\nc", "mail a@b.co now"], _id="i", _spans="s", _cut="c", spans="t", cuts="u", id_of_spans="v", id_of_cuts="w")
    for made in (line_dedup.drop_repeated_lines(rows).drop("removed_lines"), passages.drop_repeated(rows), personal_data.sanitise(rows)):
        assert made.columns == rows.columns
        assert {(r._id, r._spans, r._cut, r.spans, r.cuts, r.id_of_spans, r.id_of_cuts) for r in made.collect()} == {tuple("isctuvw")}
