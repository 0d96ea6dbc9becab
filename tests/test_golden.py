"""The seven-order example worked out by hand, in both report profiles."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from craftdw.plans import as_written as aw
from craftdw.plans import incremental as inc
from craftdw.plans import report as rpt

from tests.fixtures import T1, T2, golden_star

METRICS = [
    "customer_id", "report_period", "customer_money", "platform_money", "count_order",
    "avg_price_order", "median_time_order_completed", "top_product_category",
    "popular_craftsman_id", "count_order_created", "count_order_in_progress",
    "count_order_delivery", "count_order_done", "count_order_not_done",
]


def rows(df):
    return sorted(
        (tuple(r[c] for c in METRICS) for r in df.collect()),
        key=lambda t: tuple("" if v is None else str(v) for v in t),
    )


def d(x):
    return None if x is None else Decimal(x)


DOCUMENTED = [
    (1, "2022-01", d("245.00"), 25, 3, d("81.67"), d("3.5"), "clothes", 1, 0, 1, 0, 2, 1),
    (1, "2022-02", d("45.00"), 5, 1, d("45.00"), None, "toys", 2, 1, 0, 0, 0, 1),
    (2, "2022-01", d("120.25"), 12, 2, d("60.13"), d("1.0"), "clothes", 1, 0, 0, 1, 1, 1),
    (3, "2022-01", d("20.25"), 2, 1, d("20.25"), None, "decor", 2, 0, 0, 0, 0, 0),
]


def test_documented_report(spark):
    report = rpt.customer_report(rpt.order_detail(golden_star(spark)))
    assert rows(report) == sorted(DOCUMENTED, key=lambda t: tuple("" if v is None else str(v) for v in t))
    assert sorted(r.id for r in report.collect()) == [1, 2, 3, 4]


def test_second_and_third_refresh(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    star = golden_star(spark)
    first = inc.refresh(star, inc.empty_report(spark), inc.empty_log(spark), f"{folder}/1", T1)
    ids_before = {(r.customer_id, r.report_period): r.id for r in first.report.collect()}
    order8 = (8, 1, 1, 1, dt.date(2022, 3, 2), None, "created", T2)
    star2 = golden_star(spark, extra_orders=[order8])
    second = inc.refresh(star2, first.report, first.log, f"{folder}/2", T2)
    after = {(r.customer_id, r.report_period): r for r in second.report.collect()}
    assert len(after) == 5
    march = after[(1, "2022-03")]
    assert march.customer_money == Decimal("100.00") and march.platform_money == 10
    assert march.id == 5
    for key, id_ in ids_before.items():
        assert after[key].id == id_
    assert inc.read_mark(second.log) == T2
    third = inc.refresh(star2, second.report, second.log, f"{folder}/3", dt.datetime(2024, 1, 3))
    assert third.newest is None
    assert third.log.count() == 2
    assert rows(third.report) == rows(second.report)


AS_WRITTEN_INSERT = [
    (1, "2022-01", d("180.00"), 20, 2, d("100.00"), d("3.5"), "clothes", 1, 0, 0, 0, 2, 0),
    (2, "2022-01", d("90.00"), 10, 1, d("100.00"), None, "clothes", 1, 0, 0, 1, 0, 1),
    (3, "2022-01", d("18.23"), 2, 1, d("20.25"), None, "decor", 2, 0, 0, 0, 0, 0),
    (3, "2022-01", d("18.23"), 2, 1, d("20.25"), None, "toys", 2, 0, 0, 0, 0, 0),
]


def test_as_written_insert_branch(spark):
    got = aw.insert_candidates(rpt.order_detail(golden_star(spark)))
    assert rows(got) == sorted(AS_WRITTEN_INSERT, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_as_written_update_branch(spark):
    mark = dt.datetime(2024, 1, 1, 12, 0, 0)
    star = golden_star(spark, craftsman2_ts=T2)
    detail = rpt.order_detail(star)
    held = detail.select("customer_id").distinct()
    got = aw.update_candidates(detail, held, mark)
    base = [
        (1, "2022-01", d("40.50"), 5, 1, d("45.00"), None, 2, 0, 1, 0, 0, 1),
        (1, "2022-02", d("40.50"), 5, 1, d("45.00"), None, 2, 1, 0, 0, 0, 1),
        (2, "2022-01", d("18.23"), 2, 1, d("20.25"), d("1.0"), 2, 0, 0, 0, 1, 0),
        (3, "2022-01", d("18.23"), 2, 1, d("20.25"), None, 2, 0, 0, 0, 0, 0),
    ]
    expected = sorted(
        [b[:7] + (cat,) + b[7:] for b in base for cat in ("decor", "toys")],
        key=lambda t: tuple("" if v is None else str(v) for v in t),
    )
    assert rows(got) == expected


def test_constraint_check_counts_null_category(spark):
    from craftdw.plans.analytics import mart_constraint_check

    star = golden_star(spark)
    star = star.with_tables(
        d_product=star.d_product.withColumn(
            "product_type", F.when(F.col("product_id") == 3, None).otherwise(F.col("product_type"))
        )
    )
    checks = {r.column_name: r.violations for r in mart_constraint_check(
        rpt.customer_report(rpt.order_detail(star))).collect()}
    assert checks["top_product_category"] == 1
    assert checks["id (key)"] == 0
    assert checks["customer_money"] == 0


def test_as_written_update_matches_on_customer_alone(spark):
    stored = aw.apply_refresh(
        inc.empty_report(spark),
        aw.insert_candidates(rpt.order_detail(golden_star(spark))),
        inc.empty_report(spark).drop("id"),
    )
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3, 4]
    star = golden_star(spark, craftsman2_ts=T2)
    detail = rpt.order_detail(star)
    updates = aw.update_candidates(detail, stored.select("customer_id").distinct(), dt.datetime(2024, 1, 1, 12))
    after = aw.apply_refresh(stored, updates.limit(0), updates)
    by_customer = {}
    for r in after.collect():
        by_customer.setdefault(r.customer_id, []).append(r)
    assert sorted(r.id for r in after.collect()) == [1, 2, 3, 4]
    # customer 3 had two stored rows (decor and toys); both now hold the same candidate
    three = by_customer[3]
    assert len(three) == 2 and len({(r.report_period, r.top_product_category) for r in three}) == 1
    # the fee is set from customer_money, as the original update statement does
    one = by_customer[1][0]
    assert one.report_period == "2022-02" and one.customer_money == Decimal("40.50")
    assert one.platform_money == 41
