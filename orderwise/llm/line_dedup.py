"""Removal of passages that repeat, found by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwise.llm.tables import BLANKS, free_names, let


def _windows(text: Column, lines: int) -> Column:
    """``a, b, first, last`` of every run of ``lines`` lines that hold a word.

    ``a`` and ``b`` are two hashes of the trimmed lines; ``first`` and ``last`` their
    positions among all lines, so that blank lines between them belong to the window.
    """
    trimmed = F.transform(F.split(text, "\n"), lambda x, i: F.struct(F.trim(x, F.lit(BLANKS)).alias("line"), i.alias("at")))
    solid = F.filter(trimmed, lambda x: x["line"] != "")

    def runs(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - lines)
        line = lambda i, k: F.get(own, i + k)
        made = F.transform(
            starts,
            lambda i: F.struct(
                F.xxhash64(*[line(i, k)["line"] for k in range(lines)]).alias("a"),
                F.xxhash64(F.lit(lines), *[line(i, k)["line"] for k in reversed(range(lines))]).alias("b"),
                line(i, 0)["at"].alias("first"),
                line(i, lines - 1)["at"].alias("last"),
            ),
        )
        return F.when(F.size(own) >= lines, made)

    return let(solid, runs)


def repeated_spans(docs: DataFrame, lines: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, spans``: the line positions of windows seen earlier, by id and then position.

    The first occurrence of a window in the whole corpus is not listed. A window in a
    third of all documents is reduced by partial aggregation to one row before the join.
    """
    seen = docs.select(F.col(id_column).alias("id"), F.explode(_windows(F.col(text), lines)).alias("w")).select("id", "w.*")
    origin = seen.groupBy("a", "b").agg(F.min(F.struct("id", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = seen.join(origin.drop("n"), ["a", "b"]).where(F.struct("id", "first") != F.col("origin"))
    return later.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def drop_repeated_lines(docs: DataFrame, lines: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut out of the texts.

    Lines covered by any repeated window go, their first occurrence in the corpus
    stays. ``removed_lines`` is added. Texts with fewer than ``lines`` lines that hold a
    word have no window and stay whole, as do rows without an id; a null text stays null.
    """
    its, cut = free_names(docs, "id_of_spans", "spans")
    spans = repeated_spans(docs, lines, id_column, text).withColumnsRenamed({"id": its, "spans": cut})
    covered = F.array_distinct(F.flatten(F.transform(cut, lambda s: F.sequence(s["first"], s["last"]))))
    left = let(
        F.split(F.col(text), "\n"),
        lambda own: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), covered), lambda i: F.get(own, i)), "\n"),
    )
    return (
        docs.join(spans, F.col(id_column) == F.col(its), "left")
        .withColumn("removed_lines", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col(cut).isNull(), F.col(text)).otherwise(left))
        .drop(its, cut)
    )
