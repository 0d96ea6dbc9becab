"""Laws the jobs must keep: replaying nightly refreshes, reloading a batch, and
streaming in many micro-batches, each compared with a direct computation."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from craftdw.plans import incremental as inc
from craftdw.plans import jobs
from craftdw.plans import report as rpt
from craftdw.plans import warehouse as wh
from craftdw.schemas import FEED_SCHEMAS, REPORT_METRIC_COLS
from craftdw.sources.tables import Feeds, read_feeds, read_star
from craftdw.streaming import jobs as sj

from tests.fixtures import golden_star


def _restamped(spark):
    """The golden star with rows loaded over four nights, one order changed late."""
    star = golden_star(spark)
    night = {1: 1, 2: 1, 3: 2, 4: 3, 5: 2, 6: 4, 7: 4}

    def ts(n):
        return dt.datetime(2024, 3, n, 2, 0, 0)

    fact = star.f_order.withColumn(
        "load_dttm",
        F.element_at(
            F.create_map(*[x for k, v in night.items() for x in (F.lit(k), F.lit(ts(v)))]),
            F.col("order_id"),
        ).cast("timestamp_ntz"),
    )
    cust = star.d_customer.withColumn(
        "load_dttm",
        F.when(F.col("customer_id") == 3, F.lit(ts(3))).otherwise(F.lit(ts(1))).cast("timestamp_ntz"),
    )
    dims = {
        n: df.withColumn("load_dttm", F.lit(ts(1)).cast("timestamp_ntz"))
        for n, df in (("d_product", star.d_product), ("d_craftsman", star.d_craftsman))
    }
    return star.with_tables(f_order=fact, d_customer=cust, **dims)


def test_replay_equals_refresh_per_night(spark):
    star = _restamped(spark)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report, log = inc.empty_report(spark), inc.empty_log(spark)
    for day in range(1, 5):
        end = dt.datetime(2024, 3, day, 23, 59, 59)
        step = inc.refresh(star.as_of(end), report, log, f"{folder}/night{day}", end)
        report, log = step.report, step.log
    replayed = inc.replay_nightly_refreshes(star, f"{folder}/replay")
    cols = ["id", *REPORT_METRIC_COLS]
    assert sorted(map(tuple, report.select(*cols).collect())) == sorted(
        map(tuple, replayed.report.select(*cols).collect())
    )
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, replayed.log.collect()))
    full = rpt.report_metrics(rpt.order_detail(star))
    assert sorted(map(tuple, full.collect())) == sorted(
        map(tuple, replayed.report.select(*REPORT_METRIC_COLS).collect())
    )

    # stopped after one night, resumed with two nights a commit, then called once more
    parts = f"{folder}/parts"
    assert inc.replay_nightly_refreshes(star, parts, nights_per_commit=1, max_commits=1).log.count() == 1
    for _ in range(2):
        resumed = inc.replay_nightly_refreshes(star, parts, nights_per_commit=2)
        assert sorted(map(tuple, resumed.report.collect())) == sorted(map(tuple, replayed.report.collect()))
        assert sorted(map(tuple, resumed.log.collect())) == sorted(map(tuple, replayed.log.collect()))


def test_replay_of_a_star_without_orders(spark):
    star = _restamped(spark)
    star = star.with_tables(f_order=star.f_order.where("false"))
    replayed = inc.replay_nightly_refreshes(star, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert replayed.report.isEmpty() and replayed.log.isEmpty()


def _fact_rows(df, drop=("load_dttm",)):
    return sorted((tuple(r[c] for c in df.columns if c not in drop) for r in df.collect()), key=repr)


def test_rerun_changes_only_stamps(spark, sf_small):
    first = jobs.load_warehouse(spark, sf_small)
    second = jobs.load_warehouse_rerun(spark, sf_small)
    assert _fact_rows(first) == _fact_rows(second)
    stamps = {r.load_dttm for r in second.collect()}
    assert dt.datetime(2024, 1, 3, 10, 0, 0) in stamps
    assert dt.datetime(2024, 1, 2, 10, 0, 0) not in stamps


def _split_copy(spark, src_dir, table, parts):
    """A folder holding the tables with ``table`` split into shuffled files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [*FEED_SCHEMAS, "d_craftsman", "d_product", "d_customer", "f_order"]:
        df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
        if name == table:
            df.orderBy(F.rand(7)).repartition(parts).write.parquet(os.path.join(out, f"{name}.parquet"))
        else:
            df.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_stream_report_in_micro_batches(spark, odd_dir):
    data = _split_copy(spark, odd_dir, "f_order", 5)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = sj.stream_customer_report(spark, data, folder, max_files=1)
    full = rpt.report_metrics(rpt.order_detail(read_star(spark, odd_dir)))
    assert sorted(map(tuple, got.select(*REPORT_METRIC_COLS).collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr
    )
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids))


def test_stream_status_counts_and_dedup_in_micro_batches(spark, odd_dir):
    data = _split_copy(spark, odd_dir, "craft_market_wide", 4)
    counts = sj.stream_status_counts(spark, data, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 1)
    wide = spark.read.parquet(os.path.join(odd_dir, "craft_market_wide.parquet")).distinct()
    expected = wide.groupBy(
        F.date_format("order_created_date", "yyyy-MM").alias("report_period"), "order_status"
    ).count()
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )
    canon = sj.stream_dedup_canonical(spark, data, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 1)
    batch = jobs.union_sources_job(spark, odd_dir)
    assert sorted(map(tuple, canon.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_stream_ingest_equals_batch_load_of_source_one(spark, odd_dir):
    data = _split_copy(spark, odd_dir, "craft_market_wide", 4)
    given = read_star(spark, odd_dir)
    streamed = sj.stream_feed_ingest(
        spark, data, given, tempfile.mkdtemp(prefix="run-", dir="/tmp"), max_files=1
    )
    feeds = read_feeds(spark, odd_dir)
    only_wide = Feeds(
        **{
            n: (df if n == "craft_market_wide" else spark.createDataFrame([], FEED_SCHEMAS[n]))
            for n, df in feeds.tables().items()
        }
    )
    batch = wh.load_warehouse(given, only_wide, "2024-01-02 10:00:00", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    drop = ("load_dttm", "order_id")
    assert _fact_rows(wh.fact_view(streamed), drop) == _fact_rows(wh.fact_view(batch.star), drop)
    for name in ("d_craftsman", "d_product", "d_customer"):
        a = streamed.tables()[name].drop("load_dttm")
        b = batch.star.tables()[name].drop("load_dttm")
        assert a.count() == b.count()
        keep = [c for c in a.columns if not c.endswith("_id")]
        assert sorted(map(tuple, a.select(*keep).collect()), key=repr) == sorted(
            map(tuple, b.select(*keep).collect()), key=repr
        )


def _two_part_folder(spark, src_dir, table):
    """A data folder whose ``table`` gets its rows in two halves of files, second half held back."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [*FEED_SCHEMAS, "d_craftsman", "d_product", "d_customer", "f_order"]:
        if name != table:
            spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).coalesce(1).write.parquet(
                os.path.join(out, f"{name}.parquet")
            )
    rows = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet")).withColumn("_h", F.rand(3) < 0.5)
    target = os.path.join(out, f"{table}.parquet")
    rows.filter("_h").drop("_h").repartition(2).write.parquet(target)

    def add_rest():
        rest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        rows.filter("not _h").drop("_h").repartition(2).write.parquet(f"{rest}/part")
        for f in os.listdir(f"{rest}/part"):
            if f.endswith(".parquet"):
                os.rename(f"{rest}/part/{f}", os.path.join(target, f"late-{f}"))

    return out, add_rest


def test_stream_restart_neither_loses_nor_repeats(spark, odd_dir):
    data, add_rest = _two_part_folder(spark, odd_dir, "f_order")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sj.stream_customer_report(spark, data, folder, max_files=1)
    ids_before = {(r.customer_id, r.report_period): r.id for r in first.collect()}
    add_rest()
    again = sj.stream_customer_report(spark, data, folder, max_files=1)
    full = rpt.report_metrics(rpt.order_detail(read_star(spark, odd_dir)))
    assert sorted(map(tuple, again.select(*REPORT_METRIC_COLS).collect()), key=repr) == sorted(
        map(tuple, full.collect()), key=repr
    )
    ids_after = {(r.customer_id, r.report_period): r.id for r in again.collect()}
    assert all(ids_after[k] == v for k, v in ids_before.items())
    assert len(set(ids_after.values())) == len(ids_after)


def test_stream_counts_restart(spark, odd_dir):
    data, add_rest = _two_part_folder(spark, odd_dir, "craft_market_wide")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sj.stream_status_counts(spark, data, folder, 1)
    add_rest()
    counts = sj.stream_status_counts(spark, data, folder, 1)
    wide = spark.read.parquet(os.path.join(odd_dir, "craft_market_wide.parquet")).distinct()
    expected = wide.groupBy(
        F.date_format("order_created_date", "yyyy-MM").alias("report_period"), "order_status"
    ).count()
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )


def test_ingest_and_dedup_restart(spark, odd_dir):
    data, add_rest = _two_part_folder(spark, odd_dir, "craft_market_wide")
    given = read_star(spark, odd_dir)
    ingest_folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dedup_folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sj.stream_feed_ingest(spark, data, given, ingest_folder, max_files=1)
    sj.stream_dedup_canonical(spark, data, dedup_folder, 1)
    add_rest()
    streamed = sj.stream_feed_ingest(spark, data, given, ingest_folder, max_files=1)
    canon = sj.stream_dedup_canonical(spark, data, dedup_folder, 1)

    assert sorted(map(tuple, canon.collect()), key=repr) == sorted(
        map(tuple, jobs.union_sources_job(spark, odd_dir).collect()), key=repr
    )
    feeds = read_feeds(spark, odd_dir)
    only_wide = Feeds(
        **{
            n: (df if n == "craft_market_wide" else spark.createDataFrame([], FEED_SCHEMAS[n]))
            for n, df in feeds.tables().items()
        }
    )
    batch = wh.load_warehouse(given, only_wide, "2024-01-02 10:00:00", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    drop = ("load_dttm", "order_id")
    assert _fact_rows(wh.fact_view(streamed), drop) == _fact_rows(wh.fact_view(batch.star), drop)
