"""Inserts and updates of a stored report, checked against the report they start from."""

import pytest
from pyspark.errors import AnalysisException

from craftdw.plans import incremental as inc
from craftdw.plans import jobs
from craftdw.plans import report as rpt
from craftdw.session import work_dir
from craftdw.sources.tables import read_star
from craftdw.streaming.commits import CommitLog

DETAILS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]


def by_key(df):
    return {(r.customer_id, r.report_period): r.asDict() for r in df.collect()}


def test_insert_adds_only_customers_not_yet_stored(spark, sf_small):
    star = read_star(spark, sf_small)
    stored = by_key(rpt.customer_report(rpt.order_detail(star.as_of("2023-12-01 00:00:00"))))
    full = by_key(rpt.report_metrics(rpt.order_detail(star)))
    got = by_key(jobs.insert_new_customer_reports(spark, sf_small))
    known = {customer for customer, _ in stored}
    new = {k for k in full if k[0] not in known}
    assert new and set(got) == set(stored) | new
    assert all(got[k] == row for k, row in stored.items())
    assert all(got[k][c] == full[k][c] for k in new for c in full[k])
    assert min(got[k]["id"] for k in new) > max(r["id"] for r in stored.values())
    assert len({r["id"] for r in got.values()}) == len(got)


def test_update_changes_customer_details_and_nothing_else(spark, sf_small):
    before = by_key(jobs.customer_report(spark, sf_small))
    after = by_key(jobs.update_report_customers(spark, sf_small))
    customers = {r.customer_id: r for r in jobs.merge_dim_customer(spark, sf_small).collect()}
    assert set(before) == set(after) and before != after
    for key, row in after.items():
        assert all(row[c] == customers[key[0]][c] for c in DETAILS)
        assert all(row[c] == before[key][c] for c in row if c not in DETAILS)


def test_a_month_without_orders_left_loses_its_rows(spark, sf_small):
    star = read_star(spark, sf_small)
    path = f"{work_dir(spark, 'empty-month')}/report"
    stored = by_key(inc.write_report(rpt.customer_report(rpt.order_detail(star)), path))
    without = star.with_tables(f_order=star.f_order.where("date_format(order_created_date, 'yyyy-MM') <> '2023-11'"))
    got = by_key(inc.rebuild_period(without, path, "2023-11"))
    assert got == {k: r for k, r in stored.items() if k[1] != "2023-11"} and len(got) < len(stored)


def test_an_unreadable_commit_log_is_an_error_and_a_missing_one_is_empty(spark):
    log = CommitLog(work_dir(spark, "commits"))
    assert log.latest(spark) is None
    log.path = "nosuchstore://host/commits"
    with pytest.raises(Exception) as failure:
        log.latest(spark)
    assert not isinstance(failure.value, AnalysisException) or failure.value.getCondition() != "PATH_NOT_FOUND"


def test_craftsman_report_names_the_most_frequent_customer(spark, sf_small):
    orders, best = {}, {}
    for r in rpt.order_detail(read_star(spark, sf_small)).collect():
        counts = orders.setdefault((r.craftsman_id, r.report_period), {})
        counts[r.customer_id] = counts.get(r.customer_id, 0) + 1
    best = {k: (sum(c.values()), min(c, key=lambda x: (-c[x], x))) for k, c in orders.items()}
    got = jobs.craftsman_report(spark, sf_small).collect()
    assert {(r.craftsman_id, r.report_period): (r.count_order, r.top_customer_id) for r in got} == best
