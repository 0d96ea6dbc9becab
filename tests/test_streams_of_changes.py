"""Streams that join and watch changes: compared with their statements, in many micro-batches and with restarts."""

import os

from craftdw.plans import jobs
from craftdw.session import work_dir
from craftdw.sources.feeds import CONFORM_PAIRED_SQL
from craftdw.streaming import jobs as sj
from craftdw.streaming.watch import CHANGES, STREAM_STUCK_ORDERS_SQL, STRETCHES, follow_orders, stuck_orders

from tests.compare import assert_same_rows
from tests.fixtures import T1
from tests.test_plans import plan_text


def test_stuck_orders_equal_their_statement(spark, sf_small):
    assert_same_rows(jobs.stream_stuck_orders(spark, sf_small), sf_small, STREAM_STUCK_ORDERS_SQL)


def test_paired_feed_in_many_batches_with_a_restart(spark, sf_small):
    folder = work_dir(spark, "test_paired")
    names = ["craft_market_masters_products", "craft_market_orders_customers"]
    tables = {n: spark.read.parquet(os.path.join(sf_small, f"{n}.parquet")) for n in names}
    for part in (0, 1):  # the second half arrives after the first run has ended
        for name in names:
            half = tables[name].where(f"pmod(hash(*), 2) = {part}")
            half.repartition(3).write.mode("append").parquet(f"{folder}/{name}.parquet")
        rows = sj.stream_paired_feed(spark, folder, f"{folder}/run", max_files=2)
    assert_same_rows(rows, sf_small, CONFORM_PAIRED_SQL)


def day(n):
    return T1.replace(day=n)


def test_alerts_do_not_depend_on_batches_or_restarts(spark):
    published = [
        (day(10), [(1, "created", 1), (2, "created", 5), (3, "created", 10), (4, "done", 1), (5, None, 1), (6, "created", 2), (7, "delivery", 9)]),
        (day(12), [(1, "delivery", 12), (2, "created", 12), (3, "created", 12), (6, "created", 12)]),
        (day(18), [(3, "done", 18), (4, "created", 18), (8, "created", 18)]),
        (day(19), [(1, "delivery", 19)]),
    ]
    wanted = [(1, "created", 1), (2, "created", 5), (3, "created", 10), (6, "created", 2), (7, "delivery", 9)]
    for max_files, restart in ((None, False), (1, False), (1, True)):
        folder = work_dir(spark, "test_alerts")
        for at, changes in published:
            rows = [(i, status, day(d), at) for i, status, d in changes]
            spark.createDataFrame(rows, CHANGES).repartition(2).write.mode("append").parquet(f"{folder}/order_changes.parquet")
            if restart:
                sj.stream_stuck_orders(spark, folder, f"{folder}/run", max_files)
        alerts = sj.stream_stuck_orders(spark, folder, f"{folder}/run", max_files)
        assert sorted((r.order_id, r.order_status, r.stuck_since.day) for r in alerts.collect()) == wanted


def test_watching_orders_calls_no_python_per_order(spark):
    """Over millions of orders a Python call for each takes hours."""
    none = spark.createDataFrame([], STRETCHES)
    text = plan_text(stuck_orders(follow_orders(none, spark.createDataFrame([(1, "created", day(1), day(9))], CHANGES), day(9))))
    assert "Window" in text and "EvalPython" not in text and "InPandas" not in text
