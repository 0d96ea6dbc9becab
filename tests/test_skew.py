"""One customer and one craftsman holding a third of all orders.

Broadcast joins are switched off and adaptive execution's skew threshold is
lowered so the hot key's partition is split; results must not change."""

import contextlib
import io
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from craftdw.plans import analytics as an
from craftdw.plans import jobs
from craftdw.plans import report as rpt

from tests.compare import assert_same_rows

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("d_craftsman", "d_product", "d_customer"):
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    fact = spark.read.parquet(os.path.join(odd_dir, "f_order.parquet"))
    hot_customer = spark.read.parquet(os.path.join(odd_dir, "d_customer.parquet")).agg(F.min("customer_id")).first()[0]
    hot_craftsman = spark.read.parquet(os.path.join(odd_dir, "d_craftsman.parquet")).agg(F.min("craftsman_id")).first()[0]
    hot = (F.col("order_id") % 3) == 0
    skewed = fact.withColumn(
        "customer_id", F.when(hot, F.lit(hot_customer)).otherwise(F.col("customer_id"))
    ).withColumn("craftsman_id", F.when(hot, F.lit(hot_craftsman)).otherwise(F.col("craftsman_id")))
    skewed.coalesce(1).write.parquet(os.path.join(out, "f_order_dir"))
    part = [f for f in os.listdir(os.path.join(out, "f_order_dir")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(out, "f_order_dir", part), os.path.join(out, "f_order.parquet"))
    return out


@pytest.fixture
def skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_report_under_skew(spark, skewed_dir, skew_settings):
    report = jobs.customer_report(spark, skewed_dir)
    assert_same_rows(report, skewed_dir, rpt.CUSTOMER_REPORT_SQL)


def test_hot_key_join_is_split(spark, skewed_dir, skew_settings):
    detail = jobs.order_detail(spark, skewed_dir)
    detail.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        detail.explain()
    text = buf.getvalue()
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    assert "skew=true" in text


@pytest.mark.parametrize(
    "name,sql",
    [
        ("customer_month_top_category", an.CUSTOMER_MONTH_TOP_CATEGORY_SQL),
        ("customer_category_rank", an.CUSTOMER_CATEGORY_RANK_SQL),
        ("top_customers_per_month", an.TOP_CUSTOMERS_PER_MONTH_SQL),
    ],
)
def test_rankings_under_skew(spark, skewed_dir, skew_settings, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, skewed_dir), skewed_dir, sql)
