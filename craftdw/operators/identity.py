"""Distributed surrogate-key assignment.

New rows get ids ``start + 1, start + 2, ...`` in the order of a set of
columns, exactly as a global ``row_number()`` would number them, but without
moving every row into one task:

1. range-partition the rows on the order columns and sort each partition;
2. number rows inside each partition (``monotonically_increasing_id`` keeps the
   partition index in its upper bits and the position in the lower 33);
3. materialise that with a reliable checkpoint so recomputation after a lost
   executor cannot renumber anything;
4. count rows per partition (one small row per partition), turn the counts into
   running offsets, and broadcast that table (its size is the partition count)
   back onto the rows.

Whatever boundaries the range partitioner samples, the result equals the global
row number, so ids do not depend on partition count or on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def max_id(df: DataFrame, id_col: str) -> int:
    """The greatest id in a table, 0 for an empty table (a one-row aggregate)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_identity(
    rows: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    start: int = 0,
) -> DataFrame:
    """Number rows ``start + 1 ...`` in ``order_by`` order; the id becomes the first column.

    The order must be total (no two rows equal in ``order_by``) for ids to be
    reproducible; ids are always distinct.  The rows are computed once and written
    to the checkpoint folder, since range partitioning reads them twice.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    others = [c for c in rows.columns if c != id_col]
    numbered = (
        rows.checkpoint()
        .repartitionByRange(*[o.asc_nulls_first() for o in order])
        .sortWithinPartitions(*[o.asc_nulls_first() for o in order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POS_BITS)
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + local + 1).cast("long")
    )
    return out.select(id_col, *others)
