"""When customers order: unbroken runs of months, customers in any range of months, and
summaries of a craftsman's month that add up to a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftdw.plans.report import ORDER_DETAIL_SQL


def month_number(date: str) -> Column:
    """Months since year 0, so that successive months are successive numbers."""
    return F.year(date) * 12 + F.month(date) - 1


def period_of(month: Column) -> Column:
    """'YYYY-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def customer_active_runs(detail: DataFrame) -> DataFrame:
    """Each customer's unbroken runs of months with orders: first and last month, length, orders and spend.

    Orders are summed per customer and month first.  In a run, month number minus
    position among the customer's months is constant.
    """
    months = detail.groupBy("customer_id", month_number("order_created_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_price").alias("money")
    )
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    return months.withColumn("run", F.col("month") - position).groupBy("customer_id", "run").agg(
        period_of(F.min("month")).alias("first_period"),
        period_of(F.max("month")).alias("last_period"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("orders").alias("count_order"),
        F.sum("money").cast("decimal(18,2)").alias("customer_money"),
    ).drop("run")


def customers_by_month_range(detail: DataFrame) -> DataFrame:
    """Exact number of different customers who ordered in each range of months.

    A customer counts in a range at their first month in it: the month m for which the
    range starts after their previous active month and not after m.  So it is enough to
    know how many customers have each pair of successive active months, a table as small
    as the calendar, from which all ranges are summed.
    """
    months = detail.select("customer_id", month_number("order_created_date").alias("month"))
    active = months.groupBy("customer_id").agg(F.array_sort(F.collect_set("month")).alias("months"))
    steps = active.select(
        F.explode(F.transform("months", lambda m, i: F.struct(F.get("months", i - 1).alias("previous"), m.alias("month")))).alias("s")
    )
    steps = steps.groupBy("s.previous", "s.month").agg(F.count(F.lit(1)).alias("customers")).checkpoint()

    calendar = steps.agg(F.array_sort(F.collect_set("month")).alias("all"))  # one entry per month with orders
    ranges = calendar.select("all", F.explode("all").alias("start")).select(
        "start", F.explode(F.filter("all", lambda m: m >= F.col("start"))).alias("month")
    )
    # a month comes first for the starts after the one before it
    earliest = F.min("month").over(Window.partitionBy(F.lit(0)))
    served = F.sequence(F.coalesce(F.col("previous") + 1, "earliest"), "month")
    starts = steps.withColumn("earliest", earliest).select(F.explode(served).alias("start"), "month", "customers")
    first = starts.groupBy("start", "month").agg(F.sum("customers").alias("customers"))
    up_to = Window.partitionBy("start").orderBy("month")
    total = F.sum(F.coalesce("customers", F.lit(0))).over(up_to)
    return ranges.join(first, ["start", "month"], "left").select(
        period_of(F.col("start")).alias("from_period"), period_of(F.col("month")).alias("to_period"), total.cast("long").alias("customers")
    )


# --- summaries that merge ---------------------------------------------------------

HLL_BITS = 14  # standard error under 1%
KLL_SIZE = 1000  # rank error under 0.5%


def craftsman_month_summary(detail: DataFrame) -> DataFrame:
    """One small row per craftsman and month: sketches of its customers and of its completion times."""
    return detail.groupBy("craftsman_id", month_number("order_created_date").alias("month")).agg(
        F.hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        F.kll_sketch_agg_bigint(F.col("days_to_complete").cast("long"), KLL_SIZE).alias("days"),
    )


def craftsman_year_summary(months: DataFrame) -> DataFrame:
    """Yearly customer counts and median completion days from monthly summaries alone.

    A customer of several months counts once, as the sketches' union knows them again.
    The median is one of the year's durations, NULL without any.
    """
    merged = months.groupBy("craftsman_id", F.floor(F.col("month") / 12).cast("int").alias("report_year")).agg(
        F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_bigint("days", KLL_SIZE).alias("days")
    )
    median = F.when(F.kll_sketch_get_n_bigint("days") > 0, F.kll_sketch_get_quantile_bigint("days", F.lit(0.5)))
    return merged.select(
        "craftsman_id",
        "report_year",
        F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"),
        median.cast("int").alias("approx_median_days"),
    )


CUSTOMER_ACTIVE_RUNS_SQL = f"""
WITH months AS (
  SELECT customer_id, date_trunc('month', order_created_date) AS month, count(*) AS orders, sum(product_price) AS money
  FROM ({ORDER_DETAIL_SQL}) GROUP BY 1, 2
), starts AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS starts
  FROM months WINDOW w AS (PARTITION BY customer_id ORDER BY month)
), runs AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY month) AS run FROM starts)
SELECT customer_id, strftime(min(month), '%Y-%m') AS first_period, strftime(max(month), '%Y-%m') AS last_period,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(orders) AS BIGINT) AS count_order,
       CAST(sum(money) AS DECIMAL(18,2)) AS customer_money
FROM runs GROUP BY customer_id, run"""

CUSTOMERS_BY_MONTH_RANGE_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, report_period FROM ({ORDER_DETAIL_SQL})),
periods AS (SELECT DISTINCT report_period AS p FROM active)
SELECT a.p AS from_period, b.p AS to_period, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM periods a JOIN periods b ON a.p <= b.p JOIN active ON report_period BETWEEN a.p AND b.p
GROUP BY a.p, b.p"""
