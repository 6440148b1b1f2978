"""Quality rules with thresholds learned per language and source.

Fixed cut-offs fit one kind of text and fail on the next. Here every measure is
summarised in mergeable quantile sketches, one per language and source; sketches
of a language are merged, and the fewer documents a source has, the more the
thresholds of its language count. A document fails where a measure lies far
outside the quartiles of its own kind.

Repeated words have no learned rule: up to the fixed share that the base rule allows,
good and bad texts repeat words alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwise.llm.tables import BLANKS, let, run_hashes, shifted, words
from orderwise.session import stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a repeated window
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A measure and how far outside the quartiles it may lie.

    The fence is ``reach`` interquartile ranges beyond the outer quartile; a range
    below ``least_range`` counts as that, so that uniform groups keep a tolerance.
    """

    name: str
    value: Column
    reach: float
    least_range: float
    low: bool = False
    high: bool = True


def rules() -> list[Rule]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") / n, 4, 0.05),
        Rule("word_length", F.col("word_chars") / n, 4, 0.5, low=True),
        Rule("repeated_lines", F.col("n_dup_lines") / n, 4, 0.02),
    ]


def _covered(windows: Column, size: int) -> Column:
    """Number of positions inside windows that occur twice or more."""

    def repeated(pairs: Column) -> Column:
        # A repeated window equals its neighbour before or after it in sorted order.
        beside = F.arrays_zip(pairs.alias("own"), F.concat(F.array(F.lit(None)), pairs).alias("prior"), shifted(pairs, 1).alias("next"))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        return F.transform(F.filter(beside, lambda z: same(z["own"], z["prior"]) | same(z["own"], z["next"])), lambda z: z["own"]["i"])

    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.array_sort(let(pairs, repeated))
    steps = let(starts, lambda p: F.zip_with(p, shifted(p, 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(size)), F.lit(size))))
    covered = F.aggregate(steps, F.lit(0), lambda n, step: n + step)
    # Most texts repeat no window, which a set of the hashes tells at once.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the base counts of each whole text; a null text has no words.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols``
    markup-like characters, ``n_dup_lines`` lines equal to an earlier one, and
    ``n_repeat_words`` the words inside eight-word windows that occur again in the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    count = lambda chars: F.regexp_count(whole, F.lit(f"[{chars}]"))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.trim(x, F.lit(BLANKS))) > 0)
    of_words = lambda h: F.struct(F.size(h).alias("n"), let(run_hashes(h, WINDOW), lambda w: _covered(w, WINDOW)).alias("repeated"))
    stats = let(F.transform(words(F.col(text)), lambda w: F.xxhash64(w)), of_words)
    return (
        docs.withColumn("_stats", stats)
        .withColumn("n_words", F.col("_stats.n").cast("long"))
        .withColumn("word_chars", (F.length(whole) - count(r" \t\n\x0B\f\r")).cast("long"))
        .withColumn("n_symbols", count(SYMBOLS).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", F.col("_stats.repeated").cast("long"))
        .drop("_stats")
    )


def base_failed() -> Column:
    """Too short to judge, or mostly repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def thresholds(measured: DataFrame, keys: tuple[str, str] = ("lang", "source"), even_rows: int = 200, k: int = 1024) -> DataFrame:
    """Lower and upper fence of every rule per language and source, from KLL sketches of size ``k``.

    A fence lies between that of the group and that of its language. With ``even_rows`` documents
    both count the same, with more the group's own counts more, so no number of rows turns a verdict.
    """
    lang, source = keys
    own = measured.groupBy(lang, source).agg(
        F.count("*").alias("_rows"), *[F.kll_sketch_agg_double(r.value.cast("double"), k).alias(r.name) for r in rules()]
    )
    own = stored(own, "quality-sketches")  # one row per group
    merged = own.groupBy(lang).agg(*[F.kll_merge_agg_double(r.name, k).alias(f"_all_{r.name}") for r in rules()])
    both = own.join(merged.withColumnRenamed(lang, "_lang"), F.col(lang).eqNullSafe(F.col("_lang")))
    own_share = F.col("_rows") / (F.col("_rows") + even_rows)

    def fence(rule: Rule, sketch: str) -> tuple[Column, Column]:
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = rule.reach * F.greatest(q3 - q1, F.lit(rule.least_range))
        return q1 - reach, q3 + reach

    fences = []
    for r in rules():
        for side, own_fence, common in zip(("low", "high"), fence(r, r.name), fence(r, f"_all_{r.name}")):
            fences.append((own_share * own_fence + (1 - own_share) * common).alias(f"{r.name}_{side}"))
    return both.select(lang, source, *fences)


def judge(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, base counts, ``base_failed`` and ``kept``.

    The counts are made in one pass over the texts and stored; thresholds come
    from the documents that pass the base rules. A null language or source is a
    group of its own. Documents of a group with no threshold are kept.
    """
    columns = [F.col(id_column), F.col("lang").alias("_lang"), F.col("source").alias("_source")]
    measured = measure(docs).select(*columns, *COUNTS).withColumn("base_failed", base_failed())
    measured = stored(measured, "quality-measures")
    fences = thresholds(measured.where(~F.col("base_failed")).withColumnsRenamed({"_lang": "lang", "_source": "source"}))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    fits = F.lit(True)
    for r in rules():
        if r.high:
            fits &= F.coalesce(r.value <= F.col(f"{r.name}_high"), F.lit(True))
        if r.low:
            fits &= F.coalesce(r.value >= F.col(f"{r.name}_low"), F.lit(True))
    return measured.join(fences, same, "left").select(id_column, *COUNTS, "base_failed", (~F.col("base_failed") & fits).alias("kept"))


def keep_good(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that pass their group's rules, with their columns unchanged; rows without an id go."""
    good = judge(docs, id_column).where("kept").select(id_column)
    return docs.join(good, id_column, "left_semi")
