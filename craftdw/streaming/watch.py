"""Alerts for orders that stay unfinished in one status too long, from a stream of order changes.

Kept between micro-batches is one row per open order, its status and since when, next to
the stretches that ended too late.  A finished order leaves nothing.  An alert is due when
a later change, or the time up to which changes have been published, lies more than the
limit after the status began; so orders of which nothing more is heard get theirs too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftdw.functions.columns import STATUS_DONE, stamp
from craftdw.plans.second_batch import two_loads_sql

CHANGES = "order_id long, order_status string, load_dttm timestamp_ntz, published_at timestamp_ntz"
STRETCHES = "order_id long, order_status string, stuck_since timestamp_ntz, ended timestamp_ntz, published_at timestamp_ntz"


def _too_long(until: str | Column, days: int) -> Column:
    until = F.col(until) if isinstance(until, str) else until
    return until > F.col("stuck_since") + F.expr(f"INTERVAL {int(days)} DAYS")


def follow_orders(stretches: DataFrame, changes: DataFrame, published_at: dt.datetime, days: int = 7) -> DataFrame:
    """Carry the stretches (columns of STRETCHES) on by newly published ``changes`` (columns of CHANGES).

    A stretch is the time an order spends in one unfinished status; ``ended`` is NULL
    while it lasts.  The same status sent again continues it.  Ended stretches are kept
    only when they took longer than ``days``.
    """
    known = stretches.where("ended IS NULL").select("order_id", "order_status", "stuck_since", F.lit(0).alias("news"))
    heard = changes.select("order_id", "order_status", F.col("load_dttm").alias("stuck_since"), F.lit(1).alias("news"))
    order = Window.partitionBy("order_id").orderBy("news", "stuck_since", "order_status")
    moved = (F.row_number().over(order) == 1) | ~F.col("order_status").eqNullSafe(F.lag("order_status").over(order))
    starts = known.unionByName(heard).withColumn("moved", moved).where("moved")
    followed = starts.withColumn("ended", F.lead("stuck_since").over(order)).where(F.col("order_status") != STATUS_DONE)
    kept = followed.where(F.col("ended").isNull() | _too_long("ended", days))
    return (
        kept.select("order_id", "order_status", "stuck_since", "ended")
        .unionByName(stretches.where("ended IS NOT NULL").drop("published_at"))
        .withColumn("published_at", stamp(published_at))
    )


def stuck_orders(stretches: DataFrame, days: int = 7) -> DataFrame:
    """One alert (order_id, order_status, stuck_since) for each stretch longer than ``days``, ended or not."""
    late = stretches.where(_too_long(F.coalesce("ended", "published_at"), days))
    return late.select("order_id", "order_status", "stuck_since")


STREAM_STUCK_ORDERS_SQL = two_loads_sql("""
SELECT s.order_id, c.customer_email, f.order_created_date, s.order_status, s.load_dttm AS stuck_since,
       s.load_dttm + INTERVAL 7 DAY AS alert_at
FROM (
  SELECT *, coalesce(lead(load_dttm) OVER (PARTITION BY order_id ORDER BY load_dttm), TIMESTAMP '2024-01-16 10:00:00') AS until
  FROM (
    SELECT *, row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w AS starts
    FROM (
      SELECT order_id, order_status, load_dttm FROM given_f_order
      UNION ALL SELECT order_id, order_status, load_dttm FROM f_order WHERE load_dttm = TIMESTAMP '2024-01-02 10:00:00'
      UNION ALL SELECT order_id, order_status, load_dttm FROM f_order_out WHERE load_dttm = TIMESTAMP '2024-01-16 10:00:00'
    ) WINDOW w AS (PARTITION BY order_id ORDER BY load_dttm)
  ) WHERE starts
) s JOIN f_order_out f USING (order_id) JOIN d_customer_out c USING (customer_id)
WHERE s.until > s.load_dttm + INTERVAL 7 DAY AND s.order_status <> 'done'""")
