"""Hand-made table rows for tests: unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderwise.sources.tables import OPTIONAL_SCHEMAS, SCHEMAS, Tables

D = Decimal


def frame(spark, name: str, rows: list[dict]):
    schema = {**SCHEMAS, **OPTIONAL_SCHEMAS}[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def bundle(spark, **tables: list[dict]) -> Tables:
    """A bundle of hand-made tables; every table not given is empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in (*SCHEMAS, *OPTIONAL_SCHEMAS)}
    return Tables(spark, frames=frames)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def header(doc_id, op, doc_date, total="0", freight="0", **kw) -> dict:
    row = dict(
        doc_id=doc_id, root_id=kw.pop("root_id", doc_id), op=op, store_id=1, doc_date=day(doc_date),
        created_at=ts(doc_date + " 10:00:00"), total=D(total), freight=D(freight), discount=D("0"), tax_base=D("0"),
        tax=D("0"), confirmed=True, is_open=False,
    )
    row.update(kw)
    return row


def line(doc_id, seq, product_id, qty="1", total="0", **kw) -> dict:
    row = dict(
        doc_id=doc_id, seq=seq, product_id=product_id, role="R", unit="UN", qty=D(qty), delivered_qty=D("0"),
        unit_price=D("0"), total=D(total), discount=D("0"), tax_base=D("0"), tax=D("0"), stock_sign=-1,
        is_reserve=False, is_open=False,
    )
    row.update(kw)
    return row
