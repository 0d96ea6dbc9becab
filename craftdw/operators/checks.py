"""Constraint checks Parquet does not enforce, and a table comparison.

Each check is a single aggregate job that returns violation counts as a small
DataFrame, so a caller can decide whether a write may proceed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: column_name and violations, the rows with NULL there."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = F.expr(
        "stack({n}, {pairs}) as (column_name, violations)".format(
            n=len(cols), pairs=", ".join(f"'{c}', `{c}`" for c in cols)
        )
    )
    return counts.select(stack)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are NULL (in any column) or held by more than one row, with counts."""
    key = list(key)
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(has_null | (F.col("rows") > 1))
    )


def key_violation_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One-row count of rows whose key is NULL or shared with another row."""
    return key_violations(df, key).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations")
    )


def table_diff(
    left: DataFrame, right: DataFrame, key: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Cell-level differences between two tables keyed alike.

    One row per mismatch: the key, and column_name holding a differing column,
    'missing' (key only on the right) or 'extra' (key only on the left).
    NULL equals NULL.
    """
    key, cols = list(key), list(cols)
    lt = left.select(*key, *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("_l"))
    rt = right.select(*key, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    j = lt.join(rt, key, "full_outer")
    names = F.array_compact(
        F.array(
            F.when(F.col("_r").isNull(), F.lit("extra")),
            F.when(F.col("_l").isNull(), F.lit("missing")),
            *[
                F.when(
                    F.col("_l").isNotNull()
                    & F.col("_r").isNotNull()
                    & ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")),
                    F.lit(c),
                )
                for c in cols
            ],
        )
    )
    return j.select(*key, F.explode(names).alias("column_name"))
