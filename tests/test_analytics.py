import pytest
from pyspark.sql import functions as F

from craftdw.plans import analytics as an
from craftdw.plans import jobs
from craftdw.plans.report import order_detail
from craftdw.sources.tables import read_star

from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("customer_month_revenue", an.CUSTOMER_MONTH_REVENUE_SQL),
    ("customer_month_status_counts", an.CUSTOMER_MONTH_STATUS_COUNTS_SQL),
    ("customer_month_median_completion", an.CUSTOMER_MONTH_MEDIAN_COMPLETION_SQL),
    ("customer_month_top_category", an.CUSTOMER_MONTH_TOP_CATEGORY_SQL),
    ("customer_month_popular_craftsman", an.CUSTOMER_MONTH_POPULAR_CRAFTSMAN_SQL),
    ("craftsman_category_counts", an.CRAFTSMAN_CATEGORY_COUNTS_SQL),
    ("customer_category_rank", an.CUSTOMER_CATEGORY_RANK_SQL),
    ("top_customers_per_month", an.TOP_CUSTOMERS_PER_MONTH_SQL),
    ("customer_cohorts", an.CUSTOMER_COHORTS_SQL),
    ("platform_monthly_revenue", an.PLATFORM_MONTHLY_REVENUE_SQL),
    ("category_monthly_sales", an.CATEGORY_MONTHLY_SALES_SQL),
    ("customer_lifetime_summary", an.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("completion_time_by_category", an.COMPLETION_TIME_BY_CATEGORY_SQL),
    ("star_referential_check", an.STAR_REFERENTIAL_CHECK_SQL),
    ("mart_fact_reconciliation", an.MART_FACT_RECONCILIATION_SQL),
    ("mart_constraint_check", an.MART_CONSTRAINT_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_approx_median_within_rank_error(spark, odd_dir):
    approx = {
        (r.customer_id, r.report_period): r.approx_median_days
        for r in jobs.approx_median_completion(spark, odd_dir).collect()
    }
    detail = order_detail(read_star(spark, odd_dir)).filter(F.col("days_to_complete").isNotNull())
    groups = detail.groupBy("customer_id", "report_period").agg(
        F.sort_array(F.collect_list("days_to_complete")).alias("days")
    )
    assert groups.count() == len(approx)
    for r in groups.collect():
        days, n = r.days, len(r.days)
        value = approx[(r.customer_id, r.report_period)]
        ranks = [i + 1 for i, d in enumerate(days) if d == value]
        assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, odd_dir):
    _, exact = duckdb_rows(
        odd_dir,
        "SELECT strftime(f.order_created_date, '%Y-%m'), count(DISTINCT f.customer_id) FROM f_order f "
        "JOIN d_customer USING (customer_id) JOIN d_product USING (product_id) "
        "JOIN d_craftsman USING (craftsman_id) GROUP BY 1",
    )
    approx = {r[0]: r[1] for r in jobs.approx_distinct_customers_monthly(spark, odd_dir).collect()}
    assert set(approx) == {p for p, _ in exact}
    for period, n in exact:
        assert abs(approx[period] - n) <= 0.05 * n


def test_approx_top_categories_bounds(spark, odd_dir):
    _, counts = duckdb_rows(
        odd_dir,
        "SELECT strftime(f.order_created_date, '%Y-%m') p, d.product_type, count(*) n, "
        "sum(count(*)) OVER (PARTITION BY p) total FROM f_order f "
        "JOIN d_customer USING (customer_id) JOIN d_product d USING (product_id) "
        "JOIN d_craftsman USING (craftsman_id) GROUP BY 1, 2",
    )
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_categories(spark, odd_dir).collect()}
    for p, t, n, total in counts:
        if t is None:
            assert (p, t) not in got
            continue
        if n >= 0.1 * float(total):
            assert (p, t) in got and abs(got[(p, t)] - n) <= 0.01 * n
        if n < 0.09 * float(total):
            assert (p, t) not in got
