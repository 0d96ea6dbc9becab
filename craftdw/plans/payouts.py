"""Craftsmen's pay for finished orders, each order once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.functions.columns import STATUS_DONE, half_away_round, money_share, stamp
from craftdw.plans.second_batch import two_loads_sql
from craftdw.sources.tables import Star

CRAFTSMAN_SHARE = Decimal("0.9")


def finished_orders(star: Star) -> DataFrame:
    return star.f_order.where(F.col("order_status") == STATUS_DONE).select("order_id", "craftsman_id", "product_id")


def due_orders(star: Star, paid: DataFrame, paid_at: str) -> DataFrame:
    """Finished orders that no earlier run paid, as new rows of the ledger.

    ``paid`` is the ledger so far.  A paid order that is reopened and finished again is
    in the ledger and not due; a repeated run finds nothing.
    """
    return finished_orders(star).join(paid.select("order_id"), "order_id", "left_anti").withColumn("paid_at", stamp(paid_at))


def payouts(star: Star, ledger: DataFrame) -> DataFrame:
    """The ledger's orders summed per run and craftsman; money is 90% of their prices, to cents."""
    prices = star.d_product.select("product_id", "product_price")
    craftsmen = star.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email")
    money = F.coalesce(money_share(F.sum("product_price"), CRAFTSMAN_SHARE), F.lit(0).cast("decimal(18,2)"))
    summed = ledger.join(prices, "product_id", "left").groupBy("paid_at", "craftsman_id").agg(
        F.count(F.lit(1)).alias("count_order"), half_away_round(money, 2).cast("decimal(18,2)").alias("craftsman_money")
    )
    return summed.join(craftsmen, "craftsman_id").select(
        "paid_at", "craftsman_name", "craftsman_email", "count_order", "craftsman_money"
    )


CRAFTSMAN_PAYOUTS_SQL = two_loads_sql("""
SELECT paid_at, craftsman_name, craftsman_email, CAST(count(*) AS BIGINT) AS count_order,
       CAST(CAST((sum(CAST(product_price * 100 AS BIGINT)) * 9 + 5) // 10 AS BIGINT) / 100 AS DECIMAL(18,2)) AS craftsman_money
FROM (
  SELECT TIMESTAMP '2024-01-02 10:00:00' AS paid_at, f.* FROM f_order f LEFT JOIN given_f_order g USING (order_id)
  WHERE f.order_status = 'done' AND g.order_status IS DISTINCT FROM 'done'
  UNION ALL
  SELECT TIMESTAMP '2024-01-16 10:00:00', f.* EXCLUDE (action)
  FROM f_order_out f LEFT JOIN given_f_order g USING (order_id) LEFT JOIN f_order o USING (order_id)
  WHERE f.order_status = 'done' AND g.order_status IS DISTINCT FROM 'done' AND o.order_status IS DISTINCT FROM 'done'
) JOIN d_craftsman_out k USING (craftsman_id) JOIN d_product_out p USING (product_id)
GROUP BY craftsman_id, paid_at, craftsman_name, craftsman_email""")
