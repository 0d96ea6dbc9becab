"""Scalar and aggregate column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and take part in partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order life-cycle statuses counted by the report, in life-cycle order.
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"
STATUS_STAGES = [STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE]

PLATFORM_FEE = Decimal("0.1")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end; NULL if either is NULL, negative if end is earlier."""
    return F.datediff(_col(end), _col(start))


def report_period(date: str | Column) -> Column:
    """Year and month of a date as 'YYYY-MM'."""
    return F.date_format(_col(date), "yyyy-MM")


def stamp(ts: dt.datetime | str) -> Column:
    """A load stamp literal of type timestamp_ntz (no time zone attached)."""
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else str(ts)
    return F.lit(text).cast("timestamp_ntz")


def half_away_round(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's decimal ROUND_HALF_UP)."""
    return F.round(value, scale)


def money_share(amount: Column, rate: Decimal) -> Column:
    """Exact decimal product of an amount and a rate (no detour through double)."""
    return amount * F.lit(rate)


def most_frequent(col: str | Column) -> Column:
    """The most frequent non-NULL value; the smallest value wins a tie.

    Built on Spark's mode aggregate, whose buffer is a value-to-count map, so a
    hot group is combined on the map side before any shuffle.
    """
    return F.mode(_col(col), True)


def status_counts(status: str | Column = "order_status") -> list[Column]:
    """The five status counts of the report.

    A status counts only on an exact match; 'not done' is any non-NULL status
    other than 'done', so unknown spellings count there and NULL counts nowhere.
    """
    s = _col(status)
    return [
        F.count_if(s == STATUS_DONE).alias("count_order_done"),
        F.count_if(s != STATUS_DONE).alias("count_order_not_done"),
        F.count_if(s == STATUS_CREATED).alias("count_order_created"),
        F.count_if(s == STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        F.count_if(s == STATUS_DELIVERY).alias("count_order_delivery"),
    ]


def status_stage(status: str | Column) -> Column:
    """Position of a status in the order life cycle (0-3), NULL for other values."""
    s = _col(status)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(STATUS_STAGES))):
        expr = F.when(s == name, F.lit(i)).otherwise(expr)
    return expr


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
