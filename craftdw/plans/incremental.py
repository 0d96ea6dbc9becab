"""Incremental refresh of the monthly customer report from a load-time mark.

The load log holds, per refresh that consumed changes, the newest star stamp it
saw.  A refresh:

1. reads the mark: the latest log entry, or 1900-01-01 for an empty log;
2. finds candidate customers cheaply, one table at a time (changed fact rows,
   changed customers, and fact rows of changed products or craftsmen) -- an OR
   across joined tables cannot be pushed into any scan, separate filters can;
3. builds the order detail of the candidates only, and keeps the customers
   that really have an order-detail row stamped after the mark (touched);
4. recomputes every month of the touched customers from their full history:
   medians and modes cannot be updated from a delta;
5. upserts those rows on (customer, month), keeping ids and giving new rows
   ids above all earlier ones (rows are never deleted: facts never are);
6. writes the report, then appends the newest consumed stamp to the log.

Writing the report before the log makes a crash between the two harmless: the
next run sees the same mark, recomputes the same customers, and writes the
same values under the same ids.  Runs are assumed to come from one writer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftdw.functions.columns import stamp
from craftdw.operators.identity import assign_identity, max_id
from craftdw.operators.merge import MergeResult, merge_upsert
from craftdw.plans.report import order_detail, report_metrics, with_report_schema
from craftdw.schemas import LOAD_LOG, REPORT, REPORT_KEY, REPORT_METRIC_COLS
from craftdw.sources.tables import Star, read_table, table_path
from craftdw.streaming.commits import CommitLog

EMPTY_MARK = dt.datetime(1900, 1, 1)
STAMPS = ["fact_load_dttm", "customer_load_dttm", "product_load_dttm", "craftsman_load_dttm"]


def newest_stamp() -> F.Column:
    """The latest of the four load stamps of an order-detail row."""
    return F.greatest(*[F.col(c) for c in STAMPS])


def read_mark(log: DataFrame) -> dt.datetime:
    """The latest logged load stamp, or 1900-01-01 when the log is empty."""
    value = log.agg(F.max("load_dttm")).first()[0]
    return value if value is not None else EMPTY_MARK


def candidate_customers(star: Star, mark: dt.datetime) -> DataFrame:
    """Customers that may have an order changed after the mark (a superset).

    Each dimension is filtered on its own stamp, which its scan can skip row
    groups on; the fact is then read once, marking rows that are themselves
    changed or point at a changed product or craftsman (the changed keys are
    joined by a broadcast when the planner measures them small).
    """
    m = stamp(mark)
    products = star.d_product.filter(F.col("load_dttm") > m).select(
        "product_id", F.lit(True).alias("_p")
    )
    craftsmen = star.d_craftsman.filter(F.col("load_dttm") > m).select(
        "craftsman_id", F.lit(True).alias("_c")
    )
    facts = (
        star.f_order.select("customer_id", "product_id", "craftsman_id", "load_dttm")
        .join(products, "product_id", "left")
        .join(craftsmen, "craftsman_id", "left")
        .filter((F.col("load_dttm") > m) | F.col("_p").isNotNull() | F.col("_c").isNotNull())
        .select("customer_id")
    )
    customers = star.d_customer.filter(F.col("load_dttm") > m).select("customer_id")
    return facts.unionByName(customers).distinct()


@dataclass
class Delta:
    """The order detail of touched customers and the newest stamp it consumed."""

    detail: DataFrame
    newest: dt.datetime | None
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def extract_delta(star: Star, mark: dt.datetime) -> Delta:
    """Full order detail of every customer with an order-detail row stamped after the mark.

    The candidates' detail is persisted: it is read once to find the touched
    customers and the newest stamp, and again to recompute their months.
    """
    candidates = candidate_customers(star, mark)
    detail = order_detail(star, star.f_order.join(candidates, "customer_id", "left_semi")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    changed = detail.filter(newest_stamp() > stamp(mark))
    touched = changed.select("customer_id").distinct()
    newest = changed.agg(F.max(newest_stamp())).first()[0]
    return Delta(detail.join(touched, "customer_id", "left_semi"), newest, detail)


@dataclass
class RefreshResult:
    report: DataFrame
    log: DataFrame
    entry: DataFrame
    newest: dt.datetime | None


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT).limit(0)  # tells the planner, which then leaves out joins with it


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOAD_LOG)


def upsert_report(report: DataFrame, rows: DataFrame, run_ts) -> MergeResult:
    """Replace report rows by (customer, month) and insert new ones with fresh ids."""
    return merge_upsert(
        report,
        rows,
        id_col="id",
        key=REPORT_KEY,
        update_cols=[c for c in REPORT_METRIC_COLS if c not in REPORT_KEY],
        run_ts=run_ts,
        duplicates="unique",
    )


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report version partitioned by period and read it back.

    Rows are range-partitioned on (period, customer) first, so each task
    writes a contiguous slice into one or two period folders instead of every
    task writing a small file into every period.
    """
    (
        with_report_schema(report)
        .repartitionByRange("report_period", "customer_id")
        .write.mode("errorifexists")
        .partitionBy("report_period")
        .parquet(path)
    )
    return read_report(report.sparkSession, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report version with its declared schema."""
    return with_report_schema(spark.read.schema(REPORT).parquet(path))


def refresh(
    star: Star,
    report: DataFrame,
    log: DataFrame,
    folder: str,
    run_ts: dt.datetime | str,
    stop_before_log: bool = False,
) -> RefreshResult:
    """One incremental refresh; writes the report version, then the log, into ``folder``.

    When nothing changed after the mark, report and log are returned unchanged
    and nothing is written.  ``stop_before_log`` ends the run after the report
    is written, as an interrupted refresh would.
    """
    spark = report.sparkSession
    last = log.agg(F.max("load_dttm"), F.coalesce(F.max("id"), F.lit(0))).first()
    mark = last[0] if last[0] is not None else EMPTY_MARK
    delta = extract_delta(star, mark)
    entry = empty_log(spark)
    if delta.newest is None:
        delta.release()
        return RefreshResult(report, log, entry, None)
    metrics_path = table_path(folder, "recomputed_months")  # the merge reads them twice
    report_metrics(delta.detail).write.mode("errorifexists").parquet(metrics_path)
    delta.release()
    merged = upsert_report(report, spark.read.parquet(metrics_path), run_ts)
    new_report = write_report(merged.table, table_path(folder, "report"))
    if stop_before_log:
        return RefreshResult(new_report, log, entry, delta.newest)
    next_id = last[1] + 1
    entry = spark.createDataFrame([(next_id, delta.newest)], LOAD_LOG)
    log_path = table_path(folder, "report_load_log")
    log.unionByName(entry).write.mode("errorifexists").parquet(log_path)
    new_log = read_table(spark, log_path, LOAD_LOG, "report_load_log")
    return RefreshResult(new_report, new_log, entry, delta.newest)


def changed_since_mark(detail: DataFrame, mark: dt.datetime) -> DataFrame:
    """Order-detail rows stamped after the mark, flagging customers the report already holds.

    A customer is already held when one of their orders has all four star rows
    stamped at or before the mark.
    """
    m = stamp(mark)
    existing = (
        detail.filter(newest_stamp() <= m)
        .select("customer_id")
        .distinct()
        .withColumn("existing_customer", F.lit(True))
    )
    changed = detail.filter(newest_stamp() > m)
    return changed.join(existing, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "product_id",
        "craftsman_id",
        "report_period",
        "days_to_complete",
        "order_status",
        F.coalesce(F.col("existing_customer"), F.lit(False)).alias("existing_customer"),
    )


def affected_customer_months(detail: DataFrame, mark: dt.datetime) -> DataFrame:
    """Every month of each touched customer, flagging months that hold a changed order."""
    months = detail.groupBy("customer_id", "report_period").agg(
        (F.max(newest_stamp()) > stamp(mark)).alias("changed")
    )
    touched = months.filter("changed").select("customer_id").distinct()
    return months.join(touched, "customer_id", "left_semi")


# DuckDB statements over the star stating what the refresh jobs return, for a
# first refresh at the mark 2023-12-01 00:00:00 and a second over the whole star.
def _refresh_sql() -> dict[str, str]:
    from craftdw.plans.report import ORDER_DETAIL_SQL, REPORT_METRICS_SQL

    mark = "TIMESTAMP '2023-12-01 00:00:00'"
    newest = "greatest(fact_load_dttm, customer_load_dttm, product_load_dttm, craftsman_load_dttm)"
    detail = f"WITH detail AS ({ORDER_DETAIL_SQL})"
    metrics = REPORT_METRICS_SQL.format(detail=ORDER_DETAIL_SQL)
    first_keys = (
        f"SELECT DISTINCT customer_id, report_period FROM ({ORDER_DETAIL_SQL}) d "
        f"WHERE {newest} <= {mark}"
    )
    report = f"""
WITH m AS ({metrics}),
k1 AS ({first_keys}),
ranked AS (
  SELECT m.*, k1.customer_id IS NOT NULL AS in_first,
         row_number() OVER (PARTITION BY k1.customer_id IS NOT NULL
                            ORDER BY m.customer_id, m.report_period) AS rn
  FROM m LEFT JOIN k1 ON k1.customer_id = m.customer_id AND k1.report_period = m.report_period
)
SELECT CAST(CASE WHEN in_first THEN rn ELSE (SELECT count(*) FROM k1) + rn END AS BIGINT) AS id,
       * EXCLUDE (in_first, rn)
FROM ranked"""
    log = f"""{detail},
first AS (SELECT max({newest}) AS ts FROM detail WHERE {newest} <= {mark}),
second AS (SELECT max({newest}) AS ts FROM detail
           WHERE {newest} > coalesce((SELECT ts FROM first), TIMESTAMP '1900-01-01'))
SELECT CAST(1 AS INTEGER) AS run, ts AS load_dttm FROM first WHERE ts IS NOT NULL
UNION ALL
SELECT CAST(2 AS INTEGER), ts FROM second WHERE ts IS NOT NULL"""
    changed = f"""{detail},
existing AS (SELECT DISTINCT customer_id FROM detail WHERE {newest} <= {mark})
SELECT d.order_id, d.customer_id, d.product_id, d.craftsman_id, d.report_period, d.days_to_complete,
       d.order_status, e.customer_id IS NOT NULL AS existing_customer
FROM detail d LEFT JOIN existing e ON e.customer_id = d.customer_id
WHERE {newest} > {mark}"""
    affected = f"""{detail},
months AS (SELECT customer_id, report_period, max({newest}) > {mark} AS changed
           FROM detail GROUP BY customer_id, report_period)
SELECT * FROM months
WHERE customer_id IN (SELECT customer_id FROM months WHERE changed)"""
    empty = (
        "SELECT CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS report_period, "
        "CAST(NULL AS VARCHAR) AS column_name WHERE FALSE"
    )
    return {
        "report": report,
        "log": log,
        "changed": changed,
        "affected": affected,
        "empty_diff": empty,
    }


_SQL = _refresh_sql()
MART_INCREMENTAL_REFRESH_SQL = _SQL["report"]
MART_REFRESH_RESTART_SQL = _SQL["report"]
REFRESH_LOAD_LOG_SQL = _SQL["log"]
CHANGED_SINCE_MARK_SQL = _SQL["changed"]
AFFECTED_CUSTOMER_MONTHS_SQL = _SQL["affected"]
INCREMENTAL_REBUILD_CHECK_SQL = _SQL["empty_diff"]


def rebuild_period(star: Star, report_path: str, period: str) -> DataFrame:
    """Recompute one month from the star and overwrite only its partition of a stored report.

    The fact is filtered on its creation date, so the scan reads only that
    month's row groups.  Rebuilt rows get new ids above every stored id; other
    partitions are not touched.
    """
    spark = star.f_order.sparkSession
    start = dt.date.fromisoformat(f"{period}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    fact = star.f_order.filter(
        (F.col("order_created_date") >= F.lit(start)) & (F.col("order_created_date") < F.lit(end))
    )
    stored = read_report(spark, report_path)
    start_id = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows = report_metrics(order_detail(star, fact))
    rebuilt = with_report_schema(assign_identity(rows, "id", REPORT_KEY, start_id))
    (
        rebuilt.drop("report_period")
        .write.mode("overwrite")
        .parquet(f"{report_path}/report_period={period}")  # also when the month has no orders left
    )
    return read_report(spark, report_path)


def load_nights(star: Star) -> list[dt.datetime]:
    """The newest visible stamp of every night with changes, oldest first: one value per calendar date."""
    newest = order_detail(star).select(newest_stamp().alias("t"))
    nights = newest.groupBy(F.to_date("t")).agg(F.max("t").alias("t"))
    return sorted(r.t for r in nights.collect())


def replay_nightly_refreshes(
    star: Star, folder: str, nights_per_commit: int = 1825, max_commits: int | None = None
) -> RefreshResult:
    """The report and log that refreshing once per load night would leave.

    Nights are the calendar dates of the star's load stamps.  A refresh at the
    end of night N sees the order-detail rows whose newest stamp is on or
    before N, and its changed rows are exactly those whose newest stamp falls
    on N (everything earlier is at or below the previous mark).  So a stretch of
    nights needs one pass, not one per night:

    - a customer-month appears on the first night one of its orders becomes
      visible, and keeps the id given then; ids are numbered in (night,
      customer, month) order, so each night's new rows lie above all earlier ones;
    - its values at the end of the stretch are those of the last night its
      customer was touched;
    - each night with visible changes logs the newest stamp of that night.

    After every ``nights_per_commit`` nights report and log are written and committed
    in ``folder``.  A replay that was stopped goes on from its last commit when called
    again with the same folder, and ends with the same report, ids and log as one that
    was not.  Each stretch costs a pass over the customers it touches, so shorter ones
    lose less to a stop but take longer in all.  ``max_commits`` ends this call early.
    """
    spark = star.f_order.sparkSession
    commits = CommitLog(folder)

    def committed() -> tuple[DataFrame, DataFrame]:
        last = commits.latest(spark)
        if last is None:
            return empty_report(spark), empty_log(spark)
        log = read_table(spark, table_path(last, "report_load_log"), LOAD_LOG, "report_load_log")
        return read_report(spark, table_path(last, "report")), log

    report, log = committed()
    done, mark = log.count(), read_mark(log)
    nights = [t for t in load_nights(star) if t > mark]
    stretches = [nights[i : i + nights_per_commit] for i in range(0, len(nights), nights_per_commit)]
    for stretch in stretches[:max_commits]:
        out = commits.new_folder(done + len(stretch))
        write_report(_report_after(star.as_of(stretch[-1]), report, mark), table_path(out, "report"))
        entries = spark.createDataFrame(list(enumerate(stretch, done + 1)), LOAD_LOG)
        log.unionByName(entries).coalesce(1).write.parquet(table_path(out, "report_load_log"))
        done, mark = done + len(stretch), stretch[-1]
        commits.commit(spark, done, out)
        report, log = committed()
    return RefreshResult(report, log, log, None)


def _report_after(star: Star, report: DataFrame, mark: dt.datetime) -> DataFrame:
    """The report brought from the mark to the end of ``star``, new rows numbered by night, customer and month."""
    delta = Delta(order_detail(star), None) if mark == EMPTY_MARK else extract_delta(star, mark)
    first_night = F.to_date(F.min(newest_stamp())).alias("_night")
    metrics = report_metrics(delta.detail).join(delta.detail.groupBy(*REPORT_KEY).agg(first_night), REPORT_KEY)
    if mark == EMPTY_MARK:
        return with_report_schema(assign_identity(metrics, "id", ["_night", *REPORT_KEY]).drop("_night"))
    metrics = metrics.join(report.select("id", *REPORT_KEY), REPORT_KEY, "left").checkpoint()
    delta.release()
    new = assign_identity(metrics.where("id IS NULL"), "id", ["_night", *REPORT_KEY], max_id(report, "id"))
    known = metrics.where("id IS NOT NULL")
    rest = report.join(known.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    return with_report_schema(rest.unionByName(known.drop("_night")).unionByName(new.drop("_night")))


def _mart_sql() -> dict[str, str]:
    from craftdw.plans.report import ORDER_DETAIL_SQL, REPORT_METRICS_SQL, detail_sql
    from craftdw.plans.warehouse import _load_ctes

    metrics = REPORT_METRICS_SQL.format(detail=ORDER_DETAIL_SQL)
    newest = "greatest(fact_load_dttm, customer_load_dttm, product_load_dttm, craftsman_load_dttm)"
    rebuild = f"""
WITH m AS ({metrics}),
ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY report_period = '2023-11'
                                 ORDER BY customer_id, report_period) AS rn
  FROM m
)
SELECT CAST(CASE WHEN report_period <> '2023-11' THEN rn
                 ELSE (SELECT count(*) FROM m WHERE report_period <> '2023-11') + rn END AS BIGINT) AS id,
       * EXCLUDE (rn)
FROM ranked"""
    replay = f"""
WITH m AS ({metrics}),
nights AS (SELECT customer_id, report_period, CAST(min({newest}) AS DATE) AS night
           FROM ({ORDER_DETAIL_SQL}) GROUP BY customer_id, report_period)
SELECT CAST(row_number() OVER (ORDER BY n.night, m.customer_id, m.report_period) AS BIGINT) AS id, m.*
FROM m JOIN nights n USING (customer_id, report_period)"""
    loaded_metrics = REPORT_METRICS_SQL.format(detail=detail_sql("_out"))
    keys_before = f"SELECT DISTINCT customer_id, report_period FROM ({ORDER_DETAIL_SQL})"
    nightly = _load_ctes("2024-01-02 10:00:00") + f""",
m AS ({loaded_metrics}),
k0 AS ({keys_before}),
ranked AS (
  SELECT m.*, k0.customer_id IS NOT NULL AS held,
         row_number() OVER (PARTITION BY k0.customer_id IS NOT NULL
                            ORDER BY m.customer_id, m.report_period) AS rn
  FROM m LEFT JOIN k0 ON k0.customer_id = m.customer_id AND k0.report_period = m.report_period
)
SELECT CAST(CASE WHEN held THEN rn ELSE (SELECT count(*) FROM k0) + rn END AS BIGINT) AS id,
       * EXCLUDE (held, rn)
FROM ranked"""
    return {"rebuild": rebuild, "replay": replay, "nightly": nightly}


_MART = _mart_sql()
REBUILD_REPORT_PERIOD_SQL = _MART["rebuild"]
REPLAY_DAILY_LOADS_SQL = _MART["replay"]
NIGHTLY_LOAD_AND_REFRESH_SQL = _MART["nightly"]
