"""A small table of hash bits that tells which rows may be among others.

Finding a few rows of a wide table by a join moves the whole table.  One bit per hash
of the wanted rows fits into a table of bounded size, which every task can hold; rows
without a bit are certainly not wanted and need not move.  A set bit may be a chance hit,
so an exact step has to follow for those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 24  # in words of 64, at most 262,144 rows


def _word(hashed: Column) -> Column:
    return F.shiftright(F.pmod(hashed, F.lit(_BITS)), 6)


def _bit(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(64)).cast("int")


def hash_bits(hashes: DataFrame) -> DataFrame:
    """The bits of all values in the only column of ``hashes``, a 64-bit hash."""
    hashed = F.col(hashes.columns[0])
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(hashed))
    return hashes.groupBy(_word(hashed).alias("_word")).agg(F.bit_or(one).alias("_bits"))


def mark_listed(rows: DataFrame, bits: DataFrame, hashed: Column) -> DataFrame:
    """``rows`` with the column ``listed``: false where the hash is certainly not among the bits."""
    found = rows.withColumns({"_word": _word(hashed), "_bit": _bit(hashed)}).join(F.broadcast(bits), "_word", "left")
    listed = F.coalesce(F.call_function("getbit", "_bits", "_bit") == 1, F.lit(False))
    return found.withColumn("listed", listed).drop("_word", "_bit", "_bits")
