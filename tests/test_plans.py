"""Physical-plan checks: read-only jobs use no Cartesian product or nested-loop
join, no Python UDF, and never funnel rows through a single partition; filters
and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from craftdw.plans import jobs

READ_ONLY = [
    "order_detail",
    "customer_month_revenue",
    "customer_month_status_counts",
    "customer_month_median_completion",
    "customer_month_top_category",
    "customer_month_popular_craftsman",
    "craftsman_category_counts",
    "customer_category_rank",
    "top_customers_per_month",
    "customer_cohorts",
    "platform_monthly_revenue",
    "category_monthly_sales",
    "customer_lifetime_summary",
    "completion_time_by_category",
    "changed_since_mark",
    "affected_customer_months",
    "mart_as_written_insert",
    "mart_as_written_update",
    "union_sources_job",
    "resolve_surrogate_keys",
    "orphan_feed_orders",
    "cross_feed_duplicate_orders",
    "fact_key_collisions",
    "dimension_version_conflicts",
    "source_key_violations",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plan contains {bad}"
    assert "SinglePartition" not in text, f"{name} moves all rows into one partition"


def test_scan_prunes_columns(spark, sf_small):
    text = plan_text(jobs.customer_month_revenue(spark, sf_small))
    assert "ReadSchema: struct<customer_id:bigint>" in text
    assert "ReadSchema: struct<craftsman_id:bigint>" in text
    for unused in ("customer_address", "craftsman_name", "product_name", "order_status"):
        assert unused not in text


def test_rank_filter_limits_before_shuffle(spark, sf_small):
    text = plan_text(jobs.top_customers_per_month(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_changed_since_pushes_stamp_filter(spark, sf_small):
    from craftdw.plans.incremental import candidate_customers
    from craftdw.sources.tables import read_star
    import datetime as dt

    text = plan_text(candidate_customers(read_star(spark, sf_small), dt.datetime(2023, 12, 1)))
    assert "PushedFilters: [IsNotNull(load_dttm), GreaterThan(load_dttm," in text
