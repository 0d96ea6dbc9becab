"""Two nights of the operational pipeline, each output folder feeding the next."""

import tempfile

from craftdw.plans import report as rpt
from craftdw.plans.nightly import create_tables, nightly
from craftdw.schemas import REPORT_METRIC_COLS


def test_two_nights_equal_full_rebuild(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report, log = create_tables(spark, f"{root}/empty")
    assert report.count() == 0 and log.count() == 0
    assert report.schema["customer_money"].metadata["comment"]
    first = nightly(spark, sf_small, sf_small, f"{root}/n1", "2024-01-02 10:00:00", f"{root}/empty")
    second = nightly(spark, sf_small, f"{root}/n1/star", f"{root}/n2", "2024-01-03 10:00:00", f"{root}/n1/report")
    full = rpt.report_metrics(rpt.order_detail(second.star))
    assert sorted(map(tuple, second.report.select(*REPORT_METRIC_COLS).collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr
    )
    before = {(r.customer_id, r.report_period): r.id for r in first.report.collect()}
    after = {(r.customer_id, r.report_period): r.id for r in second.report.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert second.log.count() == 2
    # the same batch again changes nothing, so a selective load leaves the refresh nothing to do
    third = nightly(spark, sf_small, f"{root}/n2/star", f"{root}/n3", "2024-01-04 10:00:00", f"{root}/n2/report", "changed")
    assert third.log.count() == 2 and third.star.f_order.where("load_dttm >= '2024-01-04'").count() == 0
    assert sorted(third.report.collect(), key=repr) == sorted(second.report.collect(), key=repr)
