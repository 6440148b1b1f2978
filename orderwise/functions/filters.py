"""Document filters shared by the sales, stock and finance reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import code, in_period, isin_codes


def sales_orders(
    headers: DataFrame,
    ops: Iterable[int] = C.SALES_OPS,
    start: dt.date | None = C.YEAR_START,
    end: dt.date | None = C.YEAR_END,
    states: Iterable | None = C.DEFAULT_PAY_STATES,
    live: bool | None = True,
) -> DataFrame:
    """Sales orders by operation, inclusive period on ``doc_date`` and payment state.

    ``states`` holds payment codes; ``None`` inside it admits orders whose
    state is unknown, and ``states=None`` keeps every state. ``live=True``
    keeps orders that are not cancelled, ``False`` only cancelled ones and
    ``None`` both.
    """
    cond = F.col("op").isin(list(ops)) & in_period("doc_date", start, end)
    if states is not None:
        cond = cond & isin_codes("pay_state", states)
    if live is True:
        cond = cond & F.col("cancelled_at").isNull()
    elif live is False:
        cond = cond & F.col("cancelled_at").isNotNull()
    return headers.filter(cond)


def docs_of(headers: DataFrame, ops: Iterable[int], live: bool = True) -> DataFrame:
    cond = F.col("op").isin(list(ops))
    if live:
        cond = cond & F.col("cancelled_at").isNull()
    return headers.filter(cond)


def paid() -> "F.Column":
    return code("pay_state") == F.lit(C.PAID)
