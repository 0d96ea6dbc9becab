"""Reports and checks over the order detail of the star.

Each function takes the order detail (``report.order_detail``) or the star and
returns a DataFrame.  Aggregations combine on the map side; the only windows
are partitioned by a customer-month (bounded by its categories) or carry a
rank filter that Spark turns into a per-partition top-k before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftdw.functions.columns import most_frequent, status_counts
from craftdw.operators.checks import key_violation_count, null_violations
from craftdw.plans.report import (
    CUSTOMER_REPORT_SQL,
    ORDER_DETAIL_SQL,
    REPORT_METRICS_SQL,
    median_days,
    revenue_columns,
)
from craftdw.schemas import DIMENSIONS, REPORT_REQUIRED, SPECS
from craftdw.sources.tables import Star

CM = ["customer_id", "report_period"]


def customer_month_revenue(detail: DataFrame) -> DataFrame:
    """Spend, platform fee, order count and average order price per customer and month."""
    return detail.groupBy(*CM).agg(*revenue_columns())


def customer_month_status_counts(detail: DataFrame) -> DataFrame:
    """Orders per customer and month by exact status, open orders counted together."""
    done, not_done, created, in_progress, delivery = status_counts()
    return detail.groupBy(*CM).agg(created, in_progress, delivery, done, not_done)


def customer_month_median_completion(detail: DataFrame) -> DataFrame:
    """Exact median days from creation to completion per customer and month."""
    return detail.groupBy(*CM).agg(median_days().alias("median_time_order_completed"))


def _top_value(detail: DataFrame, col: str, out: str) -> DataFrame:
    """The most frequent non-NULL value of ``col`` per customer-month and its count.

    Counts per value are combined map-side; the winner is the smallest
    (-count, value) pair, so the smallest value wins a tie.  Months where every
    value is NULL keep a row with a NULL winner and a count of 0.
    """
    counts = detail.filter(F.col(col).isNotNull()).groupBy(*CM, col).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy(*CM).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(col))).alias("b"))
    months = detail.select(*CM).distinct()
    return months.join(best, CM, "left").select(
        *CM,
        F.col(f"b.{col}").alias(out),
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("orders"),
    )


def customer_month_top_category(detail: DataFrame) -> DataFrame:
    """Each customer's most frequent product category per month (exact text)."""
    return _top_value(detail, "product_type", "top_product_category")


def customer_month_popular_craftsman(detail: DataFrame) -> DataFrame:
    """The craftsman each customer ordered from most often per month."""
    return _top_value(detail, "craftsman_id", "popular_craftsman_id")


def craftsman_category_counts(detail: DataFrame) -> DataFrame:
    """Orders per craftsman and product category; a NULL category is its own row."""
    return detail.groupBy("craftsman_id", "product_type").agg(
        F.count(F.lit(1)).alias("count_product")
    )


def customer_category_rank(detail: DataFrame) -> DataFrame:
    """Categories of each customer-month ranked by orders; ties share a rank and leave gaps."""
    counts = detail.groupBy(*CM, "product_type").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy(*CM).orderBy(F.desc("orders"))
    return counts.withColumn("category_rank", F.rank().over(w).cast("int"))


def top_customers_per_month(detail: DataFrame, top: int = 10) -> DataFrame:
    """The biggest spenders of each month, ties at the boundary included.

    The rank filter lets Spark keep only each partition's leading rows per
    month before the shuffle, so a month's window never holds all customers.
    """
    spend = detail.groupBy("report_period", "customer_id").agg(
        F.sum("product_price").cast("decimal(15,2)").alias("customer_money")
    )
    w = Window.partitionBy("report_period").orderBy(F.desc("customer_money"))
    ranked = spend.withColumn("spend_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("spend_rank") <= top)


def _month_index(period) -> F.Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def customer_cohorts(detail: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and month, with months since the cohort."""
    active = detail.select(*CM).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("report_period").alias("cohort_period"))
    return (
        active.join(cohort, "customer_id")
        .groupBy("cohort_period", "report_period")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn(
            "months_since",
            (_month_index(F.col("report_period")) - _month_index(F.col("cohort_period"))).cast("int"),
        )
    )


def platform_monthly_revenue(detail: DataFrame) -> DataFrame:
    """Platform earnings per month: orders, customers, spend, and the sum of customer fees."""
    per_customer = customer_month_revenue(detail)
    return per_customer.groupBy("report_period").agg(
        F.sum("count_order").cast("long").alias("count_order"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("customer_money").cast("decimal(18,2)").alias("customer_money"),
        F.sum("platform_money").cast("long").alias("platform_money"),
    )


def category_monthly_sales(detail: DataFrame) -> DataFrame:
    """Sales per category and month: orders, spend, distinct customers and craftsmen."""
    return detail.groupBy("report_period", "product_type").agg(
        F.count(F.lit(1)).alias("count_order"),
        F.sum("product_price").cast("decimal(18,2)").alias("money"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("craftsman_id").alias("craftsmen"),
    )


def customer_lifetime_summary(detail: DataFrame) -> DataFrame:
    """Each customer's whole history: months, orders, spend and favourite category."""
    return detail.groupBy("customer_id").agg(
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count_distinct("report_period").alias("active_months"),
        F.count(F.lit(1)).alias("count_order"),
        F.sum("product_price").cast("decimal(18,2)").alias("customer_money"),
        most_frequent("product_type").alias("top_product_category"),
    )


def completion_time_by_category(detail: DataFrame) -> DataFrame:
    """Count, mean, exact median and 90th percentile of completion days per category."""
    days = F.col("days_to_complete")
    return (
        detail.filter(days.isNotNull())
        .groupBy("product_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(days).cast("double").alias("mean_days"),
            F.percentile(days, 0.5).alias("median_days"),
            F.percentile(days, 0.9).alias("p90_days"),
        )
    )


def star_referential_check(star: Star) -> DataFrame:
    """Violation counts: fact ids missing from a dimension, and repeated or NULL ids."""
    f = star.f_order
    checks = []
    for spec in (SPECS["d_product"], SPECS["d_craftsman"], SPECS["d_customer"]):
        dim = star.tables()[spec.name].select(spec.id_col)
        orphans = f.select(spec.id_col).join(dim, spec.id_col, "left_anti")
        checks.append(
            orphans.agg(
                F.lit(f"f_order.{spec.id_col}").alias("check_name"),
                F.count(F.lit(1)).alias("violations"),
            )
        )
    dim_ids = reduce(
        DataFrame.unionByName,
        [key_violation_count(star.tables()[s.name], [s.id_col]) for s in DIMENSIONS],
    )
    checks.append(
        dim_ids.agg(
            F.lit("dimension ids").alias("check_name"),
            F.sum("violations").cast("long").alias("violations"),
        )
    )
    checks.append(
        key_violation_count(f, ["order_id"]).select(
            F.lit("f_order.order_id").alias("check_name"), "violations"
        )
    )
    return reduce(DataFrame.unionByName, checks)


def mart_fact_reconciliation(detail: DataFrame, report: DataFrame) -> DataFrame:
    """Per month, fact orders and spend against the report's sums; matches must hold."""
    fact = detail.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("fact_orders"),
        F.sum("product_price").cast("decimal(18,2)").alias("fact_money"),
    )
    rep = report.groupBy("report_period").agg(
        F.sum("count_order").cast("long").alias("report_orders"),
        F.sum("customer_money").cast("decimal(18,2)").alias("report_money"),
    )
    j = fact.join(rep, "report_period", "left")
    matches = F.coalesce(
        (F.col("fact_orders") == F.col("report_orders"))
        & (F.col("fact_money") == F.col("report_money")),
        F.lit(False),
    )
    return j.select(
        "report_period", "fact_orders", "report_orders", "fact_money", "report_money",
        matches.alias("matches"),
    )


def mart_constraint_check(report: DataFrame) -> DataFrame:
    """NULLs in each required report column, plus NULL or repeated ids."""
    nulls = null_violations(report, REPORT_REQUIRED)
    ids = key_violation_count(report, ["id"]).select(
        F.lit("id (key)").alias("column_name"), "violations"
    )
    return nulls.unionByName(ids)


def approx_median_completion(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median completion days per customer-month (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    customer-month of any size aggregates in constant memory.
    """
    days = F.col("days_to_complete")
    return (
        detail.filter(days.isNotNull())
        .groupBy(*CM)
        .agg(F.percentile_approx(days, 0.5, accuracy).cast("int").alias("approx_median_days"))
    )


def approx_distinct_customers_monthly(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    return detail.groupBy("report_period").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_top_categories(detail: DataFrame, share: float = 0.1) -> DataFrame:
    """Categories holding at least ``share`` of a month's orders, with their order counts.

    Counts per (month, category) are combined map-side, so the shuffle carries
    one small row per category and partition; the counts are exact, which is
    within any approximation bound and cheaper than a sketch at this cardinality.
    """
    per_cat = detail.groupBy("report_period", "product_type").agg(F.count(F.lit(1)).alias("n"))
    totals = per_cat.groupBy("report_period").agg(F.sum("n").alias("total"))
    return (
        per_cat.filter(F.col("product_type").isNotNull())
        .join(totals, "report_period")
        .filter(F.col("n") >= F.lit(share) * F.col("total"))
        .select("report_period", "product_type", F.col("n").cast("double").alias("approx_orders"))
    )


# DuckDB statements over the star tables stating what the reports above return.
_D = f"WITH detail AS ({ORDER_DETAIL_SQL})\n"
CUSTOMER_MONTH_REVENUE_SQL = _D + """
SELECT customer_id, report_period, CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
       CAST((2 * sum(CAST(product_price * 100 AS BIGINT)) + 1000) // 2000 AS BIGINT) AS platform_money,
       CAST(count(*) AS BIGINT) AS count_order,
       CAST(((2 * sum(CAST(product_price * 100 AS BIGINT)) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(10,2)) AS avg_price_order
FROM detail GROUP BY customer_id, report_period
"""
CUSTOMER_MONTH_STATUS_COUNTS_SQL = _D + """
SELECT customer_id, report_period,
       CAST(count(*) FILTER (WHERE order_status = 'created') AS BIGINT) AS count_order_created,
       CAST(count(*) FILTER (WHERE order_status = 'in progress') AS BIGINT) AS count_order_in_progress,
       CAST(count(*) FILTER (WHERE order_status = 'delivery') AS BIGINT) AS count_order_delivery,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS BIGINT) AS count_order_done,
       CAST(count(*) FILTER (WHERE order_status <> 'done') AS BIGINT) AS count_order_not_done
FROM detail GROUP BY customer_id, report_period
"""
CUSTOMER_MONTH_MEDIAN_COMPLETION_SQL = _D + """
SELECT customer_id, report_period,
       CAST(round(median(days_to_complete), 1) AS DECIMAL(10,1)) AS median_time_order_completed
FROM detail GROUP BY customer_id, report_period
"""


def _top_value_sql(col: str, out: str) -> str:
    return _D + f"""
, counts AS (
  SELECT customer_id, report_period, {col}, count(*) AS n,
         row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, {col}) AS rn
  FROM detail WHERE {col} IS NOT NULL GROUP BY customer_id, report_period, {col}
)
SELECT m.customer_id, m.report_period, c.{col} AS {out}, CAST(coalesce(c.n, 0) AS BIGINT) AS orders
FROM (SELECT DISTINCT customer_id, report_period FROM detail) m
LEFT JOIN counts c ON c.customer_id = m.customer_id AND c.report_period = m.report_period AND c.rn = 1
"""


CUSTOMER_MONTH_TOP_CATEGORY_SQL = _top_value_sql("product_type", "top_product_category")
CUSTOMER_MONTH_POPULAR_CRAFTSMAN_SQL = _top_value_sql("craftsman_id", "popular_craftsman_id")
CRAFTSMAN_CATEGORY_COUNTS_SQL = _D + """
SELECT craftsman_id, product_type, CAST(count(*) AS BIGINT) AS count_product
FROM detail GROUP BY craftsman_id, product_type
"""
CUSTOMER_CATEGORY_RANK_SQL = _D + """
SELECT customer_id, report_period, product_type, CAST(count(*) AS BIGINT) AS orders,
       CAST(rank() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC) AS INTEGER)
         AS category_rank
FROM detail GROUP BY customer_id, report_period, product_type
"""
TOP_CUSTOMERS_PER_MONTH_SQL = _D + """
SELECT * FROM (
  SELECT report_period, customer_id, CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
         CAST(rank() OVER (PARTITION BY report_period ORDER BY sum(product_price) DESC) AS INTEGER)
           AS spend_rank
  FROM detail GROUP BY report_period, customer_id
) WHERE spend_rank <= 10
"""
CUSTOMER_COHORTS_SQL = _D + """
, active AS (SELECT DISTINCT customer_id, report_period FROM detail),
cohort AS (SELECT customer_id, min(report_period) AS cohort_period FROM active GROUP BY customer_id)
SELECT c.cohort_period, a.report_period, CAST(count(*) AS BIGINT) AS customers,
       CAST((CAST(left(a.report_period, 4) AS INTEGER) * 12 + CAST(right(a.report_period, 2) AS INTEGER))
          - (CAST(left(c.cohort_period, 4) AS INTEGER) * 12 + CAST(right(c.cohort_period, 2) AS INTEGER))
          AS INTEGER) AS months_since
FROM active a JOIN cohort c USING (customer_id)
GROUP BY c.cohort_period, a.report_period
"""
PLATFORM_MONTHLY_REVENUE_SQL = _D + """
, cm AS (
  SELECT report_period, customer_id, count(*) AS n, sum(product_price) AS money,
         (2 * sum(CAST(product_price * 100 AS BIGINT)) + 1000) // 2000 AS fee
  FROM detail GROUP BY report_period, customer_id
)
SELECT report_period, CAST(sum(n) AS BIGINT) AS count_order, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(money) AS DECIMAL(18,2)) AS customer_money, CAST(sum(fee) AS BIGINT) AS platform_money
FROM cm GROUP BY report_period
"""
CATEGORY_MONTHLY_SALES_SQL = _D + """
SELECT report_period, product_type, CAST(count(*) AS BIGINT) AS count_order,
       CAST(sum(product_price) AS DECIMAL(18,2)) AS money,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT craftsman_id) AS BIGINT) AS craftsmen
FROM detail GROUP BY report_period, product_type
"""
CUSTOMER_LIFETIME_SUMMARY_SQL = _D + """
, cat AS (
  SELECT customer_id, product_type,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_type) AS rn
  FROM detail WHERE product_type IS NOT NULL GROUP BY customer_id, product_type
)
SELECT d.customer_id, min(report_period) AS first_period, max(report_period) AS last_period,
       CAST(count(DISTINCT report_period) AS BIGINT) AS active_months,
       CAST(count(*) AS BIGINT) AS count_order,
       CAST(sum(product_price) AS DECIMAL(18,2)) AS customer_money,
       any_value(c.product_type) AS top_product_category
FROM detail d LEFT JOIN cat c ON c.customer_id = d.customer_id AND c.rn = 1
GROUP BY d.customer_id
"""
COMPLETION_TIME_BY_CATEGORY_SQL = _D + """
SELECT product_type, CAST(count(*) AS BIGINT) AS orders,
       CAST(avg(days_to_complete) AS DOUBLE) AS mean_days,
       CAST(quantile_cont(days_to_complete, 0.5) AS DOUBLE) AS median_days,
       CAST(quantile_cont(days_to_complete, 0.9) AS DOUBLE) AS p90_days
FROM detail WHERE days_to_complete IS NOT NULL GROUP BY product_type
"""
STAR_REFERENTIAL_CHECK_SQL = """
SELECT 'f_order.product_id' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM f_order f WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT 'f_order.craftsman_id', CAST(count(*) AS BIGINT)
FROM f_order f WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_id = f.craftsman_id)
UNION ALL
SELECT 'f_order.customer_id', CAST(count(*) AS BIGINT)
FROM f_order f WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT 'dimension ids', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM d_craftsman GROUP BY craftsman_id
    HAVING count(*) > 1 OR craftsman_id IS NULL
  UNION ALL SELECT count(*) FROM d_product GROUP BY product_id
    HAVING count(*) > 1 OR product_id IS NULL
  UNION ALL SELECT count(*) FROM d_customer GROUP BY customer_id
    HAVING count(*) > 1 OR customer_id IS NULL
)
UNION ALL
SELECT 'f_order.order_id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM f_order GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
)
"""
MART_FACT_RECONCILIATION_SQL = _D + f"""
, fact AS (
  SELECT report_period, count(*) AS fact_orders, sum(product_price) AS fact_money
  FROM detail GROUP BY report_period
),
rep AS (
  SELECT report_period, sum(count_order) AS report_orders, sum(customer_money) AS report_money
  FROM ({REPORT_METRICS_SQL.format(detail=ORDER_DETAIL_SQL)}) GROUP BY report_period
)
SELECT f.report_period, CAST(f.fact_orders AS BIGINT) AS fact_orders,
       CAST(r.report_orders AS BIGINT) AS report_orders,
       CAST(f.fact_money AS DECIMAL(18,2)) AS fact_money,
       CAST(r.report_money AS DECIMAL(18,2)) AS report_money,
       coalesce(f.fact_orders = r.report_orders AND f.fact_money = r.report_money, FALSE) AS matches
FROM fact f LEFT JOIN rep r USING (report_period)
"""
_NULL_COUNTS = ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in REPORT_REQUIRED)
MART_CONSTRAINT_CHECK_SQL = f"""
WITH r AS ({CUSTOMER_REPORT_SQL})
SELECT column_name, CAST(violations AS BIGINT) AS violations FROM (
  UNPIVOT (SELECT {_NULL_COUNTS} FROM r) ON COLUMNS(*) INTO NAME column_name VALUE violations
)
UNION ALL
SELECT 'id (key)', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM r GROUP BY id HAVING count(*) > 1 OR id IS NULL
)
"""
