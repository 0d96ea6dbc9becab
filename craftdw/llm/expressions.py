"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: anything between blanks, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def running_totals(lengths: Column, block: int = 512) -> Column:
    """Prefix sums of an array of longs, added up block by block so that long arrays stay cheap."""

    def extend(done: Column, x: Column) -> Column:
        total = done["total"] + x
        return F.struct(total.alias("total"), F.concat(done["sums"], F.array(total)).alias("sums"))

    def inner(start: Column, part: Column) -> Column:
        empty = F.struct(start.alias("total"), F.array().cast("array<long>").alias("sums"))
        return F.aggregate(part, empty, extend)

    def outer(done: Column, at: Column) -> Column:
        return let(
            inner(done["total"], F.slice(lengths, at, block)),
            lambda r: F.struct(r["total"].alias("total"), F.concat(done["sums"], F.array(r["sums"])).alias("sums")),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(block))
    empty = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<long>>").alias("sums"))
    return F.flatten(F.aggregate(starts, empty, outer)["sums"])
