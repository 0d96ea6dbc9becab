"""Order detail and the monthly customer report.

The report has one row per customer and month of order creation.  Every
metric is computed in one ``groupBy`` over the order detail: sums and counts,
an exact median of completion days, and the most frequent category and
craftsman.  All of them aggregate partially on the map side (the median and
mode buffers are value-to-count maps), so a customer holding a large share of
all orders does not concentrate raw rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.functions.columns import (
    PLATFORM_FEE,
    days_between,
    half_away_round,
    money_share,
    most_frequent,
    report_period,
    status_counts,
)
from craftdw.operators.identity import assign_identity
from craftdw.schemas import REPORT, REPORT_COLS, REPORT_KEY
from craftdw.sources.tables import Star

CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]

DETAIL_COLS = [
    "order_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "customer_id",
    *CUSTOMER_ATTRS,
    "product_id",
    "product_price",
    "product_type",
    "craftsman_id",
    "days_to_complete",
    "report_period",
    "fact_load_dttm",
    "customer_load_dttm",
    "product_load_dttm",
    "craftsman_load_dttm",
]


def order_detail(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """The fact joined to its three dimensions, with duration and report period.

    Fact rows whose id is missing from a dimension drop out (inner joins).  The
    plan starts from the fact; dimension sides are broadcast only when the
    planner measures them under the broadcast threshold, so growing dimensions
    fall back to sort-merge joins.  The product comes last: orders spread over
    products far more evenly than over craftsmen, so a busy craftsman's rows do
    not stay in one task for what follows.  ``fact`` may restrict the fact rows first.
    """
    f = (fact if fact is not None else star.f_order).select(
        "order_id",
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        F.col("load_dttm").alias("fact_load_dttm"),
    )
    cust = star.d_customer.select(
        "customer_id", *CUSTOMER_ATTRS, F.col("load_dttm").alias("customer_load_dttm")
    )
    prod = star.d_product.select(
        "product_id", "product_price", "product_type", F.col("load_dttm").alias("product_load_dttm")
    )
    craft = star.d_craftsman.select(
        "craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm")
    )
    detail = (
        f.join(craft, "craftsman_id", "inner")
        .join(cust, "customer_id", "inner")
        .join(prod, "product_id", "inner")
        .withColumn("days_to_complete", days_between("order_created_date", "order_completion_date"))
        .withColumn("report_period", report_period("order_created_date"))
    )
    return detail.select(*DETAIL_COLS)


def revenue_columns(price: str = "product_price") -> list:
    """Spend, platform fee, order count and average order price of a group."""
    money = F.sum(price)
    count = F.count(F.lit(1))
    return [
        money.cast("decimal(15,2)").alias("customer_money"),
        half_away_round(money_share(money, PLATFORM_FEE), 0).cast("long").alias("platform_money"),
        count.alias("count_order"),
        half_away_round(money / count.cast("decimal(20,0)"), 2)
        .cast("decimal(10,2)")
        .alias("avg_price_order"),
    ]


def median_days(days: str = "days_to_complete"):
    """Exact median of completion days to one decimal; NULL when no duration exists."""
    return half_away_round(F.median(days).cast("decimal(20,1)"), 1).cast("decimal(10,1)")


def report_metrics(detail: DataFrame) -> DataFrame:
    """The report's metrics per customer and month, without the record id."""
    grouped = detail.groupBy("customer_id", "report_period").agg(
        *[F.first(c, ignorenulls=False).alias(f"_{c}") for c in CUSTOMER_ATTRS],
        *revenue_columns(),
        median_days().alias("median_time_order_completed"),
        most_frequent("product_type").alias("top_product_category"),
        most_frequent("craftsman_id").alias("popular_craftsman_id"),
        *status_counts(),
    )
    for c in CUSTOMER_ATTRS:
        grouped = grouped.withColumnRenamed(f"_{c}", c)
    return grouped.select(*REPORT_COLS[1:])


def customer_report(detail: DataFrame, start_id: int = 0) -> DataFrame:
    """The full monthly customer report with record ids in key order above ``start_id``."""
    metrics = report_metrics(detail)
    return with_report_schema(assign_identity(metrics, "id", REPORT_KEY, start_id))


def with_report_schema(df: DataFrame) -> DataFrame:
    """Order, type and describe the report columns as declared."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in REPORT.fields]
    )


# DuckDB statements over the star tables that state what the report jobs
# return, used by the test suite to check the Spark plans independently.
ORDER_DETAIL_SQL = """
SELECT f.order_id, f.order_created_date, f.order_completion_date, f.order_status,
       f.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       f.product_id, p.product_price, p.product_type, f.craftsman_id,
       CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
       strftime(f.order_created_date, '%Y-%m') AS report_period,
       f.load_dttm AS fact_load_dttm, c.load_dttm AS customer_load_dttm,
       p.load_dttm AS product_load_dttm, k.load_dttm AS craftsman_load_dttm
FROM f_order f
JOIN d_customer c ON c.customer_id = f.customer_id
JOIN d_product p ON p.product_id = f.product_id
JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
"""

REPORT_METRICS_SQL = """
WITH detail AS ({detail}),
cat AS (
  SELECT customer_id, report_period, product_type,
         row_number() OVER (PARTITION BY customer_id, report_period
                            ORDER BY count(*) DESC, product_type) AS rn
  FROM detail WHERE product_type IS NOT NULL GROUP BY customer_id, report_period, product_type
),
craft AS (
  SELECT customer_id, report_period, craftsman_id,
         row_number() OVER (PARTITION BY customer_id, report_period
                            ORDER BY count(*) DESC, craftsman_id) AS rn
  FROM detail GROUP BY customer_id, report_period, craftsman_id
),
agg AS (
  SELECT customer_id, report_period,
         any_value(customer_name) AS customer_name, any_value(customer_address) AS customer_address,
         any_value(customer_birthday) AS customer_birthday, any_value(customer_email) AS customer_email,
         CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
         CAST(sum(CAST(product_price * 100 AS BIGINT)) AS BIGINT) AS cents,
         count(*) AS count_order,
         CAST(round(median(days_to_complete), 1) AS DECIMAL(10,1)) AS median_time_order_completed,
         count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
         count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done,
         count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
         count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
         count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery
  FROM detail GROUP BY customer_id, report_period
)
SELECT a.customer_id, a.customer_name, a.customer_address, a.customer_birthday, a.customer_email,
       a.customer_money,
       CAST((2 * a.cents + 1000) // 2000 AS BIGINT) AS platform_money,
       CAST(a.count_order AS BIGINT) AS count_order,
       CAST(((2 * a.cents + a.count_order) // (2 * a.count_order)) / 100 AS DECIMAL(10,2)) AS avg_price_order,
       a.median_time_order_completed,
       t.product_type AS top_product_category,
       k.craftsman_id AS popular_craftsman_id,
       CAST(a.count_order_done AS BIGINT) AS count_order_done,
       CAST(a.count_order_not_done AS BIGINT) AS count_order_not_done,
       CAST(a.count_order_created AS BIGINT) AS count_order_created,
       CAST(a.count_order_in_progress AS BIGINT) AS count_order_in_progress,
       CAST(a.count_order_delivery AS BIGINT) AS count_order_delivery,
       a.report_period
FROM agg a
LEFT JOIN cat t ON t.customer_id = a.customer_id AND t.report_period = a.report_period AND t.rn = 1
LEFT JOIN craft k ON k.customer_id = a.customer_id AND k.report_period = a.report_period AND k.rn = 1
"""

CUSTOMER_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY customer_id, report_period) AS BIGINT) AS id, m.* "
    "FROM (" + REPORT_METRICS_SQL.format(detail=ORDER_DETAIL_SQL) + ") m"
)


CRAFTSMAN_ATTRS = ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]


def craftsman_report(star: Star) -> DataFrame:
    """The sibling monthly report per craftsman.

    Per craftsman and month of order creation: the seller's 90% share and the
    platform's 10% fee, order count and average price, the average age of the
    ordering customers (whole years at order creation), the exact median
    completion days, the most frequent category and customer, and the status
    counts.  Record ids follow (craftsman, month) order.
    """
    detail = order_detail(star)
    craft = star.d_craftsman.select("craftsman_id", *CRAFTSMAN_ATTRS)
    ages = F.floor(F.months_between("order_created_date", "customer_birthday") / 12)
    money = F.sum("product_price")
    count = F.count(F.lit(1))
    # counted per customer first: a busy craftsman has too many customers for one map of counts
    by_customer = detail.groupBy("craftsman_id", "report_period", "customer_id").agg(count.alias("n"))
    top_customer = by_customer.groupBy("craftsman_id", "report_period").agg(
        F.min_by("customer_id", F.struct(-F.col("n"), "customer_id")).alias("top_customer_id")
    )
    metrics = (
        detail.groupBy("craftsman_id", "report_period")
        .agg(
            half_away_round(money_share(money, Decimal("0.9")), 2)
            .cast("decimal(15,2)")
            .alias("craftsman_money"),
            half_away_round(money_share(money, PLATFORM_FEE), 0).cast("long").alias("platform_money"),
            count.alias("count_order"),
            half_away_round(money / count.cast("decimal(20,0)"), 2)
            .cast("decimal(10,2)")
            .alias("avg_price_order"),
            F.round(F.avg(ages), 1).cast("decimal(4,1)").alias("avg_age_customer"),
            median_days().alias("median_time_order_completed"),
            most_frequent("product_type").alias("top_product_category"),
            *status_counts(),
        )
        .join(top_customer, ["craftsman_id", "report_period"])
        .join(craft, "craftsman_id")
    )
    cols = [
        "craftsman_id", *CRAFTSMAN_ATTRS, "craftsman_money", "platform_money", "count_order",
        "avg_price_order", "avg_age_customer", "median_time_order_completed",
        "top_product_category", "top_customer_id", "count_order_done", "count_order_not_done",
        "count_order_created", "count_order_in_progress", "count_order_delivery", "report_period",
    ]
    return assign_identity(metrics.select(*cols), "id", ["craftsman_id", "report_period"])


def detail_sql(suffix: str = "") -> str:
    """ORDER_DETAIL_SQL over star tables named with a suffix (e.g. freshly merged ones)."""
    if not suffix:
        return ORDER_DETAIL_SQL
    out = ORDER_DETAIL_SQL
    for t in ("f_order", "d_customer", "d_product", "d_craftsman"):
        out = out.replace(f"JOIN {t} ", f"JOIN {t}{suffix} ").replace(f"FROM {t} ", f"FROM {t}{suffix} ")
    return out
SORT_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY report_period, customer_id) AS BIGINT) AS position, r.* "
    "FROM (" + CUSTOMER_REPORT_SQL + ") r"
)
