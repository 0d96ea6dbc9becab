"""Column expressions shared by the load and the report."""

from craftdw.functions.columns import (
    days_between,
    half_away_round,
    money_share,
    most_frequent,
    report_period,
    stamp,
    status_counts,
)

__all__ = [
    "days_between",
    "half_away_round",
    "money_share",
    "most_frequent",
    "report_period",
    "stamp",
    "status_counts",
]
