"""Declared schemas of the order-to-cash tables and a lazy table bundle.

Tables are read with their declared ``StructType`` so a changed file fails
fast instead of silently re-typing columns, and so Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwise.sources.monthly import MONTHLY, read_months

MONEY = T.DecimalType(18, 2)
NUM = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "sellers": _schema(
        ("seller_id", L), ("name", S), ("sector", S), ("supervisor_id", L), ("affiliate", S), ("active", B)
    ),
    "products": _schema(
        ("product_id", L), ("name", S), ("complement", S), ("brand", S), ("unit", S), ("group_id", L),
        ("active", B), ("min_stock", NUM), ("allow_negative", B), ("weight", NUM), ("tax_group", I),
        ("author_id", L), ("royalty_kind", S), ("royalty_rate", NUM), ("parent_id", L), ("has_variants", B),
    ),
    "kit_components": _schema(("kit_id", L), ("component_id", L), ("qty", NUM), ("price", MONEY)),
    "stock_levels": _schema(
        ("product_id", L), ("on_hand", NUM), ("reserved", NUM), ("location", S), ("counted_at", TS)
    ),
    "price_history": _schema(("product_id", L), ("kind", S), ("valid_from", TS), ("amount", NUM)),
    "partners": _schema(
        ("partner_id", L), ("kind", S), ("name", S), ("tax_id", S), ("phone", S), ("email", S),
        ("registered", D), ("opt_in", B), ("city", S), ("state", S), ("postcode", S), ("referral", S),
    ),
    "doc_headers": _schema(
        ("doc_id", L), ("root_id", L), ("op", I), ("partner_id", L), ("seller_id", L), ("store_id", I),
        ("doc_date", D), ("created_at", TS), ("expected_date", D), ("total", MONEY), ("freight", MONEY),
        ("discount", MONEY), ("tax_base", MONEY), ("tax", MONEY), ("pay_state", S), ("terms", S),
        ("instrument", S), ("confirmed", B), ("einvoice_state", S), ("is_open", B), ("is_gift", B),
        ("label", S), ("origin", S), ("medium", S), ("campaign", S), ("carrier", S),
        ("carrier_freight", MONEY), ("carrier_weight", NUM), ("cancelled_at", TS), ("cancel_reason", S),
    ),
    "doc_lines": _schema(
        ("doc_id", L), ("seq", I), ("product_id", L), ("role", S), ("unit", S), ("qty", NUM),
        ("delivered_qty", NUM), ("unit_price", NUM), ("total", MONEY), ("discount", MONEY),
        ("tax_base", MONEY), ("tax", MONEY), ("stock_sign", I), ("is_reserve", B), ("unit_cost", NUM),
        ("is_open", B),
    ),
    "ledger_entries": _schema(
        ("entry_id", L), ("doc_id", L), ("partner_id", L), ("sign", I), ("amount", MONEY),
        ("settled_amount", MONEY), ("due_date", D), ("settled_at", TS), ("is_forecast", B), ("account", S),
        ("instrument", S), ("centre_id", I), ("category_id", I), ("bank_ref", S),
        ("splits", T.ArrayType(T.StructType([
            T.StructField("centre_id", I, True), T.StructField("percent", NUM, True)]), True)),
    ),
    "order_log": _schema(
        ("root_id", L), ("doc_id", L), ("code", S), ("at", TS), ("source", S), ("received_at", TS)
    ),
    "signup_requests": _schema(
        ("signup_id", L), ("name", S), ("tax_id", S), ("street", S), ("number", S), ("district", S),
        ("city", S), ("state", S), ("postcode", S), ("phone", S), ("email", S), ("qty", I),
        ("unit_price", NUM), ("total", MONEY), ("pending", B), ("received_at", TS),
    ),
    "media_slots": _schema(
        ("slot_id", L), ("product_id", L), ("medium", S), ("phone_number", S), ("at", TS), ("status", S),
        ("calls", I), ("orders", I),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Tables that only some data sets have; they are read on first use.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(("product_id", L), ("store_id", L), ("active", B)),
    "order_extras": _schema(("doc_id", L), ("export_flag", S), ("status", I), ("exported_at", TS), ("cubed_weight", NUM)),
    "barter_documents": _schema(
        ("barter_id", L), ("op", I), ("partner_id", L), ("doc_date", D), ("due_date", D), ("confirmed", B),
        ("lines", T.ArrayType(_schema(("product_id", L), ("qty", NUM), ("delivered_qty", NUM), ("unit_price", NUM)))),
    ),
    "work_items": _schema(
        ("item_id", L), ("kind", S), ("opened_at", TS), ("closed_at", TS), ("status", S), ("category", S), ("sector", S),
        ("agent", S), ("requester", S), ("project", S),
    ),
}


def load(spark: SparkSession, base: str, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Scan table ``name`` below ``base`` (or at ``path``) with its declared schema.

    ``base/name.parquet`` may be one file or a folder of part files; any
    ``DataFrameReader`` format with a schema works through ``fmt``.
    """
    suffix = ".parquet" if fmt == "parquet" else ""
    return spark.read.format(fmt).schema({**SCHEMAS, **OPTIONAL_SCHEMAS}[name]).load(path or f"{base.rstrip('/')}/{name}{suffix}")


MANIFEST = "_manifest"
# Written before the first table of a snapshot; a folder with this mark but no manifest is not complete.
STARTED = "_started"
MANIFEST_SCHEMA = "name string, path string, month string, buckets int"


class IncompleteSnapshot(ValueError):
    """A snapshot folder whose writing has not ended."""


@dataclass
class Manifest:
    """Where a snapshot's tables lie: one path each, or one per month with the number of buckets."""

    paths: dict[str, str] = field(default_factory=dict)
    months: dict[str, dict[str, str]] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)

    def rows(self) -> list[tuple]:
        monthly = [(name, path, month, self.buckets[name]) for name, months in self.months.items() for month, path in months.items()]
        return [(name, path, None, None) for name, path in self.paths.items()] + monthly


def _lines(spark: SparkSession, path: str, schema: str) -> list | None:
    """The few rows of a JSON folder, or None without one."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_manifest(spark: SparkSession, base: str) -> Manifest:
    """Table locations recorded by a snapshot folder (none for a plain folder).

    A snapshot holds only what a job changed; its manifest points at the rest in the
    folders it was derived from. It has one row per table, or per month of a table, so
    collecting it is bounded. A snapshot that was not written to its end is an error.
    """
    base = base.rstrip("/")
    rows = _lines(spark, f"{base}/{MANIFEST}", MANIFEST_SCHEMA)
    if rows is None and _lines(spark, f"{base}/{STARTED}", "job string") is not None:
        raise IncompleteSnapshot(f"{base} was not written to its end")
    found = Manifest()
    for name, path, month, buckets in rows or []:
        if month is None:
            found.paths[name] = path
        else:
            found.months.setdefault(name, {})[month] = path
            found.buckets[name] = buckets
    return found


class Tables:
    """The table bundle a job reads from.

    Built from a folder (tables are scanned lazily on first use; a snapshot
    folder's manifest is followed) and/or from ready DataFrames, which take
    precedence; ``replace`` returns a bundle with some tables swapped, which is
    how maintenance jobs chain new snapshots.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, frames: dict[str, DataFrame] | None = None,
                 manifest: Manifest | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)
        self._manifest = manifest

    @property
    def manifest(self) -> Manifest:
        if self._manifest is None:
            self._manifest = read_manifest(self.spark, self.base) if self.base else Manifest()
        return self._manifest

    def path_of(self, name: str) -> str | None:
        """Where table ``name`` is stored, or None for a table given as a DataFrame or stored by month."""
        if name in self._given or self.base is None or name in self.manifest.months:
            return None
        return self.manifest.paths.get(name, f"{self.base.rstrip('/')}/{name}.parquet")

    def is_monthly(self, name: str) -> bool:
        return name not in self._given and name in self.manifest.months

    def with_month(self, name: str) -> DataFrame:
        """A table stored by month, with its column ``month``."""
        return read_months(self.spark, SCHEMAS[name], self.manifest.months[name], self.manifest.buckets[name])

    def between(self, start: dt.date | None, end: dt.date | None) -> "Tables":
        """This bundle for reports on documents dated from ``start`` to ``end``: of headers and lines
        stored by month, only the months of that period are read. Other tables stay as they are."""
        frames = {}
        for name in filter(self.is_monthly, MONTHLY):
            rows = self.with_month(name)
            if start is not None:
                rows = rows.filter(F.col("month") >= f"{start:%Y-%m}")
            if end is not None:
                rows = rows.filter(F.col("month") <= f"{end:%Y-%m}")
            frames[name] = rows.select(*SCHEMAS[name].names)
        return self.replace(**frames) if frames else self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS and name not in OPTIONAL_SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.base is None:
                raise KeyError(f"table {name} is not in this bundle")
            if self.is_monthly(name):
                frames[name] = self.with_month(name).select(*SCHEMAS[name].names)
            else:
                frames[name] = load(self.spark, self.base, name, path=self.path_of(name))
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        given = {k: v for k, v in self._frames.items() if k in self._given}
        out = Tables(self.spark, self.base, {**given, **frames}, self._manifest)
        return out


def _has(bundle: Tables, name: str) -> bool:
    """Whether a data set has the optional table ``name``."""
    try:
        bundle[name].schema
        return True
    except KeyError:
        return False
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def combine_sources(spark: SparkSession, *sources: "str | Tables") -> Tables:
    """One bundle over several data sets with the same tables (for example a second company
    database): each table is the union of its copies. An optional table comes from the data
    sets that have it."""
    bundles = [tables(spark, s) for s in sources]
    frames = {}
    for name in (*SCHEMAS, *OPTIONAL_SCHEMAS):
        parts = [b[name] for b in bundles if name in SCHEMAS or _has(b, name)]
        if parts:
            frames[name] = reduce(DataFrame.unionByName, parts)
    return Tables(spark, frames=frames)


def tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """A bundle from a folder path, or the bundle itself."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
