"""The report refresh exactly as the original statement selects its rows.

The documented report (``report.py``) is what the report's column
descriptions promise.  The original refresh statement computes something
else, and these functions reproduce it for comparison and migration:

- metrics are grouped by customer, craftsman *and* month, and the "popular
  craftsman" of an order is just its own craftsman;
- category counts are per craftsman across every customer and month of the
  delta, so a customer may get a category they never bought;
- ranking is per customer, not per month, and every rank-1 pair is kept, so
  months can vanish and ties duplicate rows;
- ``customer_money`` holds the 90% seller share, not the amount spent;
- the update matches stored rows on the customer alone and sets the platform
  fee from ``customer_money``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftdw.functions.columns import PLATFORM_FEE, half_away_round, money_share, stamp, status_counts
from craftdw.operators.identity import assign_identity, max_id
from craftdw.operators.merge import update_from
from craftdw.plans.report import CUSTOMER_ATTRS, median_days, with_report_schema
from craftdw.schemas import REPORT_COLS

SELLER_SHARE = Decimal("0.9")
DIMENSION_STAMPS = ["customer_load_dttm", "product_load_dttm", "craftsman_load_dttm"]


def period_metrics(detail: DataFrame, seller_share: str = "product") -> DataFrame:
    """Metrics per customer, craftsman and month; the craftsman is the order's own.

    ``seller_share="product"`` computes the seller share as 0.9 times the
    price sum (the insert branch), ``"difference"`` as the sum less 10% (the
    update branch); in exact decimals both are the same amount.
    """
    money = F.sum("product_price")
    share = (
        money_share(money, SELLER_SHARE)
        if seller_share == "product"
        else money - money_share(money, PLATFORM_FEE)
    )
    count = F.count("order_id")
    return detail.groupBy("customer_id", *CUSTOMER_ATTRS, F.col("craftsman_id").alias("popular_craftsman_id"), "report_period").agg(
        half_away_round(share, 2).cast("decimal(15,2)").alias("customer_money"),
        half_away_round(money_share(money, PLATFORM_FEE), 0).cast("long").alias("platform_money"),
        count.alias("count_order"),
        half_away_round(money / count.cast("decimal(20,0)"), 2).cast("decimal(10,2)").alias("avg_price_order"),
        median_days().alias("median_time_order_completed"),
        *status_counts(),
    )


def craftsman_category_counts(detail: DataFrame) -> DataFrame:
    """Orders per craftsman and product type; a NULL type is a group of its own."""
    return detail.groupBy(
        F.col("craftsman_id").alias("popular_craftsman_id"),
        F.col("product_type").alias("top_product_category"),
    ).agg(F.count("product_id").alias("count_product"))


def pair_and_rank(metrics: DataFrame, counts: DataFrame) -> DataFrame:
    """Pair metric rows with their craftsman's categories; keep every rank-1 pair per customer.

    The rank filter becomes a per-partition top-rank step before the shuffle,
    so a customer's window holds only candidate pairs.  Only a craftsman's most
    frequent categories, ties included, can rank first, so the others go before the join.
    """
    per_craftsman = Window.partitionBy("popular_craftsman_id").orderBy(F.desc("count_product"))
    top = counts.withColumn("_rank", F.rank().over(per_craftsman)).filter(F.col("_rank") == 1).drop("_rank")
    pairs = metrics.join(top, "popular_craftsman_id", "inner")
    w = Window.partitionBy("customer_id").orderBy(F.desc("count_product"))
    kept = pairs.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1)
    return kept.select(*[c for c in REPORT_COLS if c != "id"])


def insert_candidates(detail: DataFrame, delta: DataFrame | None = None) -> DataFrame:
    """Rows the insert branch adds for the new customers' ``detail``.

    Category counts come from the whole ``delta`` (new and existing customers
    alike); on a first refresh the delta is the detail itself.
    """
    counts = craftsman_category_counts(delta if delta is not None else detail)
    return pair_and_rank(period_metrics(detail, "product"), counts)


def consumed_mark(delta: DataFrame) -> F.Column:
    """The mark the original logs: the newest craftsman, customer or product stamp in the delta."""
    return F.greatest(*[F.max(c) for c in DIMENSION_STAMPS])


def existing_customers(detail: DataFrame, mark: dt.datetime) -> DataFrame:
    """Customers with an order whose four star rows are all stamped at or before the mark."""
    newest = F.greatest(F.col("fact_load_dttm"), *[F.col(c) for c in DIMENSION_STAMPS])
    return detail.filter(newest <= stamp(mark)).select("customer_id").distinct()


def dimension_delta(detail: DataFrame, mark: dt.datetime) -> DataFrame:
    """Detail rows whose customer, product or craftsman row is stamped after the mark."""
    m = stamp(mark)
    cond = F.lit(False)
    for c in DIMENSION_STAMPS:
        cond = cond | (F.col(c) > m)
    return detail.filter(cond)


def update_candidates(detail: DataFrame, existing: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows the update branch computes for existing customers in the dimension delta.

    Metrics cover the affected customers' full history; category counts come
    from the delta only, so metric rows whose craftsman is not in the delta drop out.
    """
    delta = dimension_delta(detail, mark)
    affected = delta.select("customer_id").distinct().join(existing, "customer_id", "left_semi")
    history = detail.join(affected, "customer_id", "left_semi")
    return pair_and_rank(period_metrics(history, "difference"), craftsman_category_counts(delta))


def apply_refresh(stored: DataFrame, inserts: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new rows and update stored rows matched on the customer alone.

    Every stored row of an updated customer takes the values of one candidate
    (the original leaves the choice to the database; here the greatest
    candidate by period, category and craftsman is taken so runs repeat), and
    its platform fee is set from ``customer_money`` as the original statement does.
    """
    pick = Window.partitionBy("customer_id").orderBy(
        F.desc("report_period"),
        F.desc_nulls_last("top_product_category"),
        F.desc_nulls_last("popular_craftsman_id"),
    )
    one = (
        updates.withColumn("_n", F.row_number().over(pick))
        .filter(F.col("_n") == 1)
        .drop("_n")
        .withColumn("platform_money", F.round("customer_money", 0).cast("long"))
    )
    cols = [c for c in REPORT_COLS if c not in ("id", "customer_id")]
    updated = update_from(stored, one, ["customer_id"], cols)
    new = assign_identity(
        inserts,
        "id",
        ["report_period", "customer_id", "top_product_category", "popular_craftsman_id"],
        max_id(stored, "id"),
    )
    return with_report_schema(updated.unionByName(new.select(*updated.columns)))


# DuckDB statements over the star stating what the two branches select.
def _as_written_sql() -> dict[str, str]:
    from craftdw.plans.report import ORDER_DETAIL_SQL

    def metrics(source: str) -> str:
        return f"""
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
       craftsman_id AS popular_craftsman_id, report_period,
       CAST(((18 * sum(CAST(product_price * 100 AS BIGINT)) + 10) // 20) / 100 AS DECIMAL(15,2))
         AS customer_money,
       CAST((2 * sum(CAST(product_price * 100 AS BIGINT)) + 1000) // 2000 AS BIGINT) AS platform_money,
       CAST(count(order_id) AS BIGINT) AS count_order,
       CAST(((2 * sum(CAST(product_price * 100 AS BIGINT)) + count(*)) // (2 * count(*))) / 100
         AS DECIMAL(10,2)) AS avg_price_order,
       CAST(round(median(days_to_complete), 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS BIGINT) AS count_order_done,
       CAST(count(*) FILTER (WHERE order_status <> 'done') AS BIGINT) AS count_order_not_done,
       CAST(count(*) FILTER (WHERE order_status = 'created') AS BIGINT) AS count_order_created,
       CAST(count(*) FILTER (WHERE order_status = 'in progress') AS BIGINT) AS count_order_in_progress,
       CAST(count(*) FILTER (WHERE order_status = 'delivery') AS BIGINT) AS count_order_delivery
FROM {source}
GROUP BY customer_id, customer_name, customer_address, customer_birthday, customer_email,
         craftsman_id, report_period"""

    def cats(source: str) -> str:
        return (
            "SELECT craftsman_id AS popular_craftsman_id, product_type AS top_product_category, "
            f"count(product_id) AS count_product FROM {source} GROUP BY craftsman_id, product_type"
        )

    final = """
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
       customer_money, platform_money, count_order, avg_price_order, median_time_order_completed,
       top_product_category, popular_craftsman_id, count_order_done, count_order_not_done,
       count_order_created, count_order_in_progress, count_order_delivery, report_period
FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY count_product DESC) AS _rank
  FROM m JOIN c USING (popular_craftsman_id)
) WHERE _rank = 1"""
    mark = "TIMESTAMP '2023-12-01 00:00:00'"
    newest = "greatest(fact_load_dttm, customer_load_dttm, product_load_dttm, craftsman_load_dttm)"
    insert = f"WITH detail AS ({ORDER_DETAIL_SQL}), m AS ({metrics('detail')}), c AS ({cats('detail')})" + final
    update = f"""WITH detail AS ({ORDER_DETAIL_SQL}),
existing AS (SELECT DISTINCT customer_id FROM detail WHERE {newest} <= {mark}),
delta AS (SELECT * FROM detail WHERE customer_load_dttm > {mark} OR product_load_dttm > {mark}
          OR craftsman_load_dttm > {mark}),
affected AS (SELECT DISTINCT customer_id FROM delta WHERE customer_id IN (SELECT customer_id FROM existing)),
history AS (SELECT * FROM detail WHERE customer_id IN (SELECT customer_id FROM affected)),
m AS ({metrics('history')}), c AS ({cats('delta')})""" + final
    return {"insert": insert, "update": update}


_AW = _as_written_sql()
MART_AS_WRITTEN_INSERT_SQL = _AW["insert"]
MART_AS_WRITTEN_UPDATE_SQL = _AW["update"]


def order_grain(detail: DataFrame) -> DataFrame:
    """One row per order as the original delta groups it: ``MAX(craftsman_id)`` per order.

    An order has one craftsman, so the maximum is that order's craftsman.
    """
    keys = [
        "customer_id", *CUSTOMER_ATTRS, "order_id", "product_id", "product_price", "product_type",
        "days_to_complete", "order_status", "report_period",
    ]
    return detail.groupBy(*keys).agg(F.max("craftsman_id").alias("popular_craftsman_id"))


def _order_grain_sql() -> str:
    from craftdw.plans.report import ORDER_DETAIL_SQL

    keys = (
        "customer_id, customer_name, customer_address, customer_birthday, customer_email, "
        "order_id, product_id, product_price, product_type, days_to_complete, order_status, report_period"
    )
    return f"SELECT {keys}, max(craftsman_id) AS popular_craftsman_id FROM ({ORDER_DETAIL_SQL}) GROUP BY {keys}"


ORDER_GRAIN_SQL = _order_grain_sql()
def _affected_keys_sql() -> str:
    from craftdw.plans.report import ORDER_DETAIL_SQL

    mark = "TIMESTAMP '2023-12-01 00:00:00'"
    newest = "greatest(fact_load_dttm, customer_load_dttm, product_load_dttm, craftsman_load_dttm)"
    return f"""
WITH detail AS ({ORDER_DETAIL_SQL})
SELECT DISTINCT customer_id FROM detail
WHERE (customer_load_dttm > {mark} OR product_load_dttm > {mark} OR craftsman_load_dttm > {mark})
  AND customer_id IN (SELECT customer_id FROM detail WHERE {newest} <= {mark})"""


DISTINCT_AFFECTED_KEYS_SQL = _affected_keys_sql()
