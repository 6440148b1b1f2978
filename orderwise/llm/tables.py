"""Reading text tables and small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files) of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    return [next(n for k in range(len(taken) + 1) if (n := "_" * k + name).lower() not in taken) for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def shifted(items: Column, by: int) -> Column:
    """The array without its first ``by`` items."""
    return F.slice(items, by + 1, F.greatest(F.size(items) - by, F.lit(0)))


def run_hashes(items: Column, size: int) -> Column:
    """A hash of every run of ``size`` consecutive hashes; none if there are fewer items.

    Longer runs are joined from shorter ones, so an item costs a few hashes and not ``size``.
    """
    join = lambda a, b: F.xxhash64(a, b)

    def joined(own: Column) -> Column:
        runs, length = own, 1
        while length < size:
            if 2 * length <= size:
                runs, length = let(runs, _beside(length, join)), 2 * length
            else:  # the rest of the run overlaps its beginning
                runs, length = let(runs, _beside(size - length, join)), size
        return F.slice(runs, 1, F.greatest(F.size(own) - (size - 1), F.lit(0)))  # the last runs are cut short

    return let(items, joined)


def _beside(by: int, join: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    return lambda runs: F.zip_with(runs, shifted(runs, by), join)
