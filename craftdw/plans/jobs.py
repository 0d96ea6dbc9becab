"""Entry points: one function per job, each taking a session and the folder
that holds the batch's Parquet tables (``<folder>/<table>.parquet``).

Jobs that write (loads, refreshes, exports) write new table versions into a
fresh run folder under the shared checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftdw.functions.columns import stamp
from craftdw.operators.identity import assign_identity, max_id
from craftdw.operators.merge import insert_rows, key_not_null, update_from
from craftdw.plans import activity as act
from craftdw.plans import analytics as an
from craftdw.plans import as_written as aw
from craftdw.plans import audits as au
from craftdw.plans import baskets as bsk
from craftdw.plans import changes as ch
from craftdw.plans import history as hist
from craftdw.plans import incremental as inc
from craftdw.plans import payouts as pay
from craftdw.plans import people as ppl
from craftdw.plans import report as rpt
from craftdw.plans import warehouse as wh
from craftdw.operators.checks import table_diff
from craftdw.plans.second_batch import load_two_batches
from craftdw.schemas import (
    CANONICAL,
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    REPORT_KEY,
    REPORT_METRIC_COLS,
)
from craftdw.session import work_dir
from craftdw.streaming import jobs as sj
from craftdw.sources.feeds import (
    conform_external,
    conform_normalized,
    conform_paired,
    conform_wide,
    union_sources,
)
from craftdw.sources.tables import read_feeds, read_next_feeds, read_star, read_table, table_path

# The logical run time of the batch in the data folder.  Loads stamp the rows
# they write with the run time they are given, so rerunning a job for a batch
# reproduces its stamps; pass another run time for another batch.
BATCH_RUN_TS = "2024-01-02 10:00:00"
NEXT_RUN_TS = "2024-01-16 10:00:00"  # of the batch after it


# --- the monthly customer report -------------------------------------------


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly customer report built in full from the star, written as a
    report table partitioned by period and read back with its declared schema."""
    star = read_star(spark, data_dir)
    report = rpt.customer_report(rpt.order_detail(star))
    return inc.write_report(report, table_path(work_dir(spark, "customer_report"), "report"))


# --- the warehouse load ------------------------------------------------------


def load_warehouse(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Load the batch into the star; one row per fact row afterwards, with business attributes."""
    result = wh.load_warehouse(
        read_star(spark, data_dir), read_feeds(spark, data_dir), run_ts, work_dir(spark, "load")
    )
    return wh.fact_view(result.star)


def load_warehouse_rerun(
    spark: SparkSession,
    data_dir: str,
    first_ts: str = BATCH_RUN_TS,
    second_ts: str = "2024-01-03 10:00:00",
) -> DataFrame:
    """Load the same batch twice; the second load changes nothing but stamps."""
    feeds = read_feeds(spark, data_dir)
    first = wh.load_warehouse(read_star(spark, data_dir), feeds, first_ts, work_dir(spark, "load"))
    second = wh.load_warehouse(first.star, feeds, second_ts, work_dir(spark, "load"))
    return wh.fact_view(second.star)


def load_warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    first_ts: str = BATCH_RUN_TS,
    restart_ts: str = "2024-01-02 11:00:00",
) -> DataFrame:
    """A load interrupted after writing the dimensions, then run again to completion."""
    given = read_star(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    partial = wh.load_warehouse(
        given, feeds, first_ts, work_dir(spark, "load"), stop_after_dimensions=True
    )
    resumed = partial.star.with_tables(f_order=given.f_order)
    done = wh.load_warehouse(resumed, feeds, restart_ts, work_dir(spark, "load"))
    return wh.fact_view(done.star)


def _merge_dimension(spark, data_dir, spec, run_ts, touch="always") -> DataFrame:
    star, folder = read_star(spark, data_dir), work_dir(spark, f"merge_{spec.name}")
    batch = wh.stage_dimension(read_feeds(spark, data_dir), spec, folder)
    result = wh.load_dimension(star.tables()[spec.name], batch, spec, run_ts, touch)
    return wh.write_table(result.table, folder, spec)


def merge_dim_craftsman(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Upsert the batch's craftsmen into d_craftsman on exact name and e-mail."""
    return _merge_dimension(spark, data_dir, D_CRAFTSMAN, run_ts)


def merge_dim_product(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Upsert the batch's products into d_product on exact name, description and price."""
    return _merge_dimension(spark, data_dir, D_PRODUCT, run_ts)


def merge_dim_customer(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Upsert the batch's customers into d_customer on exact name and e-mail."""
    return _merge_dimension(spark, data_dir, D_CUSTOMER, run_ts)


def merge_dims_changed_only(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS
) -> DataFrame:
    """Upsert customers, restamping only rows whose address or birthday really changed."""
    return _merge_dimension(spark, data_dir, D_CUSTOMER, run_ts, touch="changed")


def _fact_merge(spark, data_dir, run_ts):
    given = read_star(spark, data_dir)
    folder = work_dir(spark, "merge_fact")
    staged_all = wh.stage_canonical(read_feeds(spark, data_dir), folder)
    staged, _ = wh.split_null_keys(staged_all)
    dims, _ = wh.load_dimensions(given, staged_all, run_ts, folder)
    facts = wh.write_table(wh.staged_facts(staged, dims), folder, "staged_facts")  # the merge reads them twice
    result = wh.load_fact(given.f_order, facts, run_ts)
    fact = wh.write_table(result.rows, folder, F_ORDER)  # stored with each row's action
    touched = spark.read.parquet(table_path(folder, F_ORDER.name)).where("action IS NOT NULL")
    return given, dims.with_tables(f_order=fact), touched


def merge_fact_order(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Upsert staged orders into f_order; one row per touched fact row with its action."""
    _, star, touched = _fact_merge(spark, data_dir, run_ts)
    return wh.fact_view(star, touched)


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse ids of each consolidated order in the dimensions as given (NULL if absent)."""
    orders = wh.consolidated_keys(read_feeds(spark, data_dir))
    rows = wh.resolve_keys(orders, read_star(spark, data_dir), how="left")
    return rows.select(
        "order_id", "order_created_date", "order_status", "product_id", "craftsman_id", "customer_id"
    )


def assign_new_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh surrogate ids, above all existing ones, for customer keys new to d_customer."""
    key = list(D_CUSTOMER.key)
    dim = read_star(spark, data_dir).d_customer
    canonical = union_sources(read_feeds(spark, data_dir))
    new = (
        canonical.select(*key)
        .filter(key_not_null(canonical, key))
        .distinct()
        .join(dim.select(*key), key, "left_anti")
    )
    return assign_identity(new, "customer_id", key, max_id(dim, "customer_id")).select(
        *key, "customer_id"
    )


def quarantine_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated orders set aside because a business-key column is NULL."""
    canonical = union_sources(read_feeds(spark, data_dir))
    _, held = wh.split_null_keys(canonical)
    return wh.write_table(held, work_dir(spark, "quarantine"), "quarantined_orders")


# --- reports and checks over the star ----------------------------------------


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.order_detail(read_star(spark, data_dir))


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to its dimensions, with duration, period and every load stamp."""
    return _detail(spark, data_dir)


def customer_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend, platform fee, order count and average order price per customer."""
    return an.customer_month_revenue(_detail(spark, data_dir))


def customer_month_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order counts by status per customer."""
    return an.customer_month_status_counts(_detail(spark, data_dir))


def customer_month_median_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median completion days per customer and month."""
    return an.customer_month_median_completion(_detail(spark, data_dir))


def customer_month_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent category per month."""
    return an.customer_month_top_category(_detail(spark, data_dir))


def customer_month_popular_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent craftsman per month."""
    return an.customer_month_popular_craftsman(_detail(spark, data_dir))


def craftsman_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per craftsman and category across the star."""
    return an.craftsman_category_counts(_detail(spark, data_dir))


def customer_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of each customer-month ranked by order count."""
    return an.customer_category_rank(_detail(spark, data_dir))


def top_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten biggest spenders of each month, ties included."""
    return an.top_customers_per_month(_detail(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-order cohort and month."""
    return an.customer_cohorts(_detail(spark, data_dir))


def platform_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform earnings per month."""
    return an.platform_monthly_revenue(_detail(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product category and month."""
    return an.category_monthly_sales(_detail(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's whole history in one row."""
    return an.customer_lifetime_summary(_detail(spark, data_dir))


def completion_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion-time statistics per product category."""
    return an.completion_time_by_category(_detail(spark, data_dir))


def star_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential and id-uniqueness violations in the star."""
    return an.star_referential_check(read_star(spark, data_dir))


def mart_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report totals reconciled against the fact."""
    detail = _detail(spark, data_dir)
    return an.mart_fact_reconciliation(detail, rpt.report_metrics(detail))


def mart_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-constraint violations of the built report."""
    return an.mart_constraint_check(customer_report(spark, data_dir))


def approx_median_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median completion days per customer and month."""
    return an.approx_median_completion(_detail(spark, data_dir))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return an.approx_distinct_customers_monthly(_detail(spark, data_dir))


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with at least a tenth of each month's orders."""
    return an.approx_top_categories(_detail(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that most of its customers also ordered."""
    return bsk.bought_together(bsk.customer_products(read_star(spark, data_dir)))


def customer_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's unbroken runs of months with orders."""
    return act.customer_active_runs(_detail(spark, data_dir))


def customers_by_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different customers in every range of months."""
    return act.customers_by_month_range(_detail(spark, data_dir))


def craftsman_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly customers and median completion days per craftsman, from written monthly summaries alone."""
    path = table_path(work_dir(spark, "craftsman_months"), "craftsman_month_summary")
    act.craftsman_month_summary(_detail(spark, data_dir)).write.parquet(path)
    return act.craftsman_year_summary(spark.read.parquet(path))


# --- audits of the feeds and of what a load changes --------------------------


def _canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sources(read_feeds(spark, data_dir))


def union_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four feeds consolidated into distinct canonical order rows."""
    return _canonical(spark, data_dir)


def conform_wide_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 1 read into the canonical record; fails on a schema mismatch."""
    return conform_wide(read_table(spark, table_path(data_dir, "craft_market_wide"), CANONICAL))


def conform_paired_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 2 conformed: orders joined to the catalogue on product and craftsman id."""
    f = read_feeds(spark, data_dir)
    return conform_paired(f.craft_market_masters_products, f.craft_market_orders_customers)


def conform_normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 3 conformed: orders joined to its craftsman and customer tables."""
    f = read_feeds(spark, data_dir)
    return conform_normalized(f.craft_market_orders, f.craft_market_craftsmans, f.craft_market_customers)


def conform_external_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 4 conformed: external product orders joined to its customer list."""
    f = read_feeds(spark, data_dir)
    return conform_external(f.craft_products_orders, f.external_customers)


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of every raw feed table."""
    return au.feed_null_profile(read_feeds(spark, data_dir))


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ids that are NULL or repeated."""
    return au.source_key_violations(read_feeds(spark, data_dir))


def orphan_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source orders dropped by the conform joins."""
    return au.orphan_feed_orders(read_feeds(spark, data_dir))


def cross_feed_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids arriving through more than one source."""
    return au.cross_feed_duplicate_orders(read_feeds(spark, data_dir))


def feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source before and after consolidation."""
    return au.feed_volume(read_feeds(spark, data_dir))


def dimension_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys arriving with more than one attribute version."""
    return au.dimension_version_conflicts(stage_orders(spark, data_dir))


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys delivered more than once in the batch."""
    return au.fact_key_collisions(_canonical(spark, data_dir))


def near_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose names differ only in case, blanks, ё/е or Unicode form."""
    return au.near_duplicate_people(_canonical(spark, data_dir), read_star(spark, data_dir).d_customer)


def merge_duplicate_customers(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Repair the loaded star: customers kept apart by spelling become one; orders and spend per person.

    The repaired customers and orders are written, and which customer id became which.
    """
    folder = work_dir(spark, "merge_customers")
    star = wh.load_warehouse(read_star(spark, data_dir), read_feeds(spark, data_dir), run_ts, f"{folder}/load").star
    merged = ppl.merge_duplicate_customers(star)
    wh.write_table(merged.id_map, folder, "customer_id_map")
    repaired = star.with_tables(
        d_customer=wh.write_table(merged.d_customer, folder, D_CUSTOMER), f_order=wh.write_table(merged.f_order, folder, F_ORDER)
    )
    return ppl.orders_per_person(merged.people, repaired)


def probable_same_customers(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Customers who are probably one person although typing errors in their names keep them apart."""
    return ppl.probable_same_customers(merge_dim_customer(spark, data_dir, run_ts))


def dimension_change_audit(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Attributes of existing dimension rows the batch load changes, old and new."""
    given = read_star(spark, data_dir)
    dims, _ = wh.load_dimensions(given, stage_orders(spark, data_dir), run_ts, work_dir(spark, "audit"))
    return au.dimension_change_audit(given.tables(), dims.tables())


def reopened_report_months(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Fact rows inserted or updated per creation month by the batch."""
    given, _, touched = _fact_merge(spark, data_dir, run_ts)
    return au.reopened_report_months(touched, given.f_order)


def repriced_products(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Products the warehouse holds at more than one price after the batch."""
    return au.repriced_products(merge_dim_product(spark, data_dir, run_ts))


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing orders whose batch status moves backwards in the life cycle.

    An order that the fact already holds has its ids in the dimensions as given, so
    nothing needs to be merged first.
    """
    given = read_star(spark, data_dir)
    orders = wh.consolidated_keys(read_feeds(spark, data_dir))
    return au.status_regressions(wh.staged_facts(orders, given), given.f_order)


def export_fact_by_month(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Write the loaded fact partitioned by creation month; rows per written partition."""
    folder = work_dir(spark, "export")
    loaded = wh.load_warehouse(read_star(spark, data_dir), read_feeds(spark, data_dir), run_ts, folder)
    exported = wh.export_by_month(loaded.star.f_order, f"{folder}/f_order_by_month")
    return exported.groupBy("report_period").agg(F.count(F.lit(1)).alias("rows"))


# --- incremental refresh of the report ----------------------------------------

# The load-time mark the two-run refresh jobs start from: the first run sees the
# star as it stood at this mark, the second sees all of it.
REFRESH_MARK = "2023-12-01 00:00:00"


def _mark_dt(text: str):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


def _two_runs(spark, data_dir, second_ts=BATCH_RUN_TS, interrupt_second=False):
    star = read_star(spark, data_dir)
    folder = work_dir(spark, "refresh")
    first = inc.refresh(
        star.as_of(REFRESH_MARK), inc.empty_report(spark), inc.empty_log(spark),
        f"{folder}/run1", REFRESH_MARK,
    )
    second = inc.refresh(
        star, first.report, first.log, f"{folder}/run2", second_ts, stop_before_log=interrupt_second
    )
    return star, folder, first, second


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after a refresh at the mark and an incremental refresh over the whole star."""
    _, _, _, second = _two_runs(spark, data_dir)
    return second.report


def refresh_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log entries the two-run refresh appends, with the run that appended each."""
    _, _, first, second = _two_runs(spark, data_dir)
    return first.entry.select(F.lit(1).alias("run"), "load_dttm").unionByName(
        second.entry.select(F.lit(2).alias("run"), "load_dttm")
    )


def mart_refresh_restart(
    spark: SparkSession, data_dir: str, restart_ts: str = "2024-01-02 11:00:00"
) -> DataFrame:
    """A second refresh interrupted before its log entry, then run again."""
    star, folder, first, second = _two_runs(spark, data_dir, interrupt_second=True)
    again = inc.refresh(star, second.report, first.log, f"{folder}/restart", restart_ts)
    return again.report


def changed_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders changed since the mark, flagging customers the report already holds."""
    return inc.changed_since_mark(_detail(spark, data_dir), _mark_dt(REFRESH_MARK))


def affected_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months a refresh after the mark must recompute."""
    return inc.affected_customer_months(_detail(spark, data_dir), _mark_dt(REFRESH_MARK))


def incremental_rebuild_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-level differences between the incremental report and a full rebuild (none expected)."""
    incremental = mart_incremental_refresh(spark, data_dir)
    full = rpt.report_metrics(_detail(spark, data_dir))
    cols = [c for c in REPORT_METRIC_COLS if c not in REPORT_KEY]
    return table_diff(incremental, full, REPORT_KEY, cols)


def rebuild_report_period(spark: SparkSession, data_dir: str, period: str = "2023-11") -> DataFrame:
    """Recompute one month of a stored report and replace only that month's partition.

    The stored report here is the report as it stood before that month's
    orders arrived: built from the star without the month's fact rows.
    """
    star = read_star(spark, data_dir)
    folder = work_dir(spark, "rebuild_period")
    start = F.lit(f"{period}-01").cast("date")
    before = star.f_order.filter(
        (F.col("order_created_date") < start)
        | (F.col("order_created_date") >= F.add_months(start, 1))
    )
    stored = rpt.customer_report(rpt.order_detail(star, before))
    path = table_path(folder, "report")
    inc.write_report(stored, path)
    return inc.rebuild_period(star, path, period)


def insert_new_customer_reports(spark: SparkSession, data_dir: str, mark: str = "2023-12-01 00:00:00") -> DataFrame:
    """Insert report rows of customers that the stored report does not hold; stored rows stay as they are.

    The stored report here is the one built from what the star held at ``mark``.
    """
    star, folder = read_star(spark, data_dir), work_dir(spark, "insert_new_customers")
    before = rpt.customer_report(rpt.order_detail(star.as_of(mark)))
    stored = inc.write_report(before, table_path(folder, "stored"))
    new = rpt.report_metrics(rpt.order_detail(star)).join(stored.select("customer_id"), "customer_id", "left_anti")
    numbered = rpt.with_report_schema(assign_identity(new, "id", REPORT_KEY, max_id(stored, "id")))
    return inc.write_report(insert_rows(stored, numbered), table_path(folder, "report"))


def update_report_customers(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """Carry the batch's customer details into the stored report; figures and ids stay as stored."""
    folder = work_dir(spark, "update_report_customers")
    stored = inc.write_report(
        rpt.customer_report(rpt.order_detail(read_star(spark, data_dir))), table_path(folder, "stored")
    )
    customers = merge_dim_customer(spark, data_dir, run_ts)
    details = ["customer_name", "customer_address", "customer_birthday", "customer_email"]
    return inc.write_report(update_from(stored, customers, ["customer_id"], details), table_path(folder, "report"))


def customer_report_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each month's partition of the written customer report."""
    return customer_report(spark, data_dir).groupBy("report_period").agg(F.count(F.lit(1)).alias("rows"))


def replay_daily_loads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The report left by one refresh per load night, from an empty report.

    Name a ``folder`` on shared storage to go on from the last commit of a replay that was stopped.
    """
    star = read_star(spark, data_dir)
    return inc.replay_nightly_refreshes(star, folder or work_dir(spark, "replay")).report


def nightly_load_and_refresh(spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS) -> DataFrame:
    """The nightly job: load the batch into the star, then refresh the report from the mark.

    Before the run the report is the full report over the given star and its
    log holds the newest stamp that report consumed.
    """
    given = read_star(spark, data_dir)
    folder = work_dir(spark, "nightly")
    detail = rpt.order_detail(given)
    report = inc.write_report(rpt.customer_report(detail), table_path(folder, "report_before"))
    newest = detail.agg(F.max(inc.newest_stamp())).first()[0]
    log = spark.createDataFrame([(1, newest)], inc.LOAD_LOG) if newest else inc.empty_log(spark)
    loaded = wh.load_warehouse(given, read_feeds(spark, data_dir), run_ts, f"{folder}/load")
    return inc.refresh(loaded.star, report, log, f"{folder}/refresh", run_ts).report


def craftsman_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report per craftsman."""
    return rpt.craftsman_report(read_star(spark, data_dir))


# --- the refresh as the original statement selects it -------------------------


def mart_as_written_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original insert branch for a first refresh where every customer is new."""
    return aw.insert_candidates(_detail(spark, data_dir))


def mart_as_written_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original update branch's candidate rows for existing, changed customers."""
    detail = _detail(spark, data_dir)
    mark = _mark_dt(REFRESH_MARK)
    return aw.update_candidates(detail, aw.existing_customers(detail, mark), mark)


def mart_as_written_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report after the original insert and update statements.

    A first refresh sees the star as of the mark and inserts every customer;
    the second reads its mark as the newest dimension stamp the first
    consumed, inserts the new customers of the dimension delta, and updates
    stored rows matched on the customer alone.
    """
    star = read_star(spark, data_dir)
    first_detail = rpt.order_detail(star.as_of(REFRESH_MARK))
    first = aw.insert_candidates(first_detail)
    stored = aw.apply_refresh(inc.empty_report(spark), first, inc.empty_report(spark).drop("id"))
    mark = first_detail.agg(aw.consumed_mark(first_detail)).first()[0] or inc.EMPTY_MARK
    detail = rpt.order_detail(star)
    delta = aw.dimension_delta(detail, mark)
    held = stored.select("customer_id").distinct()
    new_rows = delta.join(held, "customer_id", "left_anti")
    inserts = aw.insert_candidates(new_rows, delta)
    updates = aw.update_candidates(detail, held, mark)
    return aw.apply_refresh(stored, inserts, updates)


# --- two batches in a row -------------------------------------------------------


def _load_both(spark, data_dir, folder, stamps, touch="always"):
    """The star as given, and the results of loading the current and the next batch."""
    given = read_star(spark, data_dir)
    return given, *load_two_batches(given, read_feeds(spark, data_dir), read_next_feeds(spark, data_dir), stamps, folder, touch)


def load_warehouse_second_batch(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS, next_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """Load the current and then the next batch; one row per fact row afterwards, with business attributes."""
    _, _, second = _load_both(spark, data_dir, work_dir(spark, "second_batch"), (run_ts, next_ts))
    return wh.fact_view(second.star)


def customer_version_history(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS, next_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """Every version of each customer's address and birthday over two loads, with its validity."""
    folder = work_dir(spark, "customer_versions")
    customers = read_star(spark, data_dir).d_customer
    history = hist.start_history(customers, D_CUSTOMER)
    for ts, feeds in ((run_ts, read_feeds(spark, data_dir)), (next_ts, read_next_feeds(spark, data_dir))):
        step = f"{folder}/{ts[:10]}"
        merged = wh.load_dimension(customers, wh.stage_dimension(feeds, D_CUSTOMER, step), D_CUSTOMER, ts, touch="changed")
        customers = wh.write_table(merged.table, step, D_CUSTOMER)
        history = wh.write_table(hist.advance_history(history, customers, D_CUSTOMER, ts), step, "customer_versions")
    return history.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email", "valid_from", "valid_to"
    )


def order_address_at_creation(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS, next_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """Every order with the address its customer had when ordering, and the latest one."""
    folder = work_dir(spark, "order_address")
    given, first, second = _load_both(spark, data_dir, folder, (run_ts, next_ts), touch="changed")
    history = hist.start_history(given.d_customer, D_CUSTOMER)
    for load, ts in ((first, run_ts), (second, next_ts)):
        history = hist.advance_history(history, load.star.d_customer, D_CUSTOMER, ts)
    history = wh.write_table(history, folder, "customer_versions")
    orders = second.star.f_order.join(second.star.d_customer.drop("load_dttm"), "customer_id", "left")
    placed = hist.value_at(orders, history, D_CUSTOMER, "order_created_date", "customer_address", "address")
    return placed.select(
        "order_id", "customer_name", "customer_email", "order_created_date",
        F.col("address").alias("address_at_creation"), "current_address",
    )


def second_night_report_changes(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS, next_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """Report rows that the refresh after a second load inserts or alters, with old and new figures.

    The change feed is written whole, so it can be replayed on the report before it.
    """
    folder = work_dir(spark, "report_changes")
    _, first, second = _load_both(spark, data_dir, folder, (run_ts, next_ts))
    before = inc.refresh(first.star, inc.empty_report(spark), inc.empty_log(spark), f"{folder}/night1", run_ts)
    after = inc.refresh(second.star, before.report, before.log, f"{folder}/night2", next_ts)
    feed = table_path(folder, "report_changes")
    ch.report_changes(before.report, after.report).write.parquet(feed)
    changes = spark.read.parquet(feed)
    named = F.filter("columns", lambda c: c != "popular_craftsman_id")
    return changes.select(
        "change", "new.customer_name", "new.customer_email", "new.report_period",
        F.col("old.count_order").alias("old_count_order"), "new.count_order",
        F.col("old.customer_money").alias("old_customer_money"), "new.customer_money",
        F.when(F.col("change") == "update", F.array_join(named, ",")).alias("changed_columns"),
    )


def craftsman_payouts(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS, next_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """What craftsmen are paid for newly finished orders after each of two loads; no order is paid twice.

    Orders finished in the star as given count as paid.  Each run adds the orders it
    pays to the ledger before the next one reads it.
    """
    folder = work_dir(spark, "payouts")
    given, first, second = _load_both(spark, data_dir, folder, (run_ts, next_ts))
    ledger = table_path(folder, "paid_orders")
    pay.due_orders(first.star, pay.finished_orders(given), run_ts).write.parquet(ledger)
    paid = pay.finished_orders(given).select("order_id").unionByName(spark.read.parquet(ledger).select("order_id"))
    pay.due_orders(second.star, paid, next_ts).write.mode("append").parquet(ledger)
    return pay.payouts(second.star, spark.read.parquet(ledger))


# --- streaming ----------------------------------------------------------------


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per creation month and status over source 1 read as a stream."""
    return sj.stream_status_counts(spark, data_dir, work_dir(spark, "stream_status_counts"))


def stream_dedup_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four order tables as streams, consolidated into distinct canonical rows."""
    return sj.stream_dedup_canonical(spark, data_dir, work_dir(spark, "stream_dedup"))


def stream_paired_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 2 conformed while its orders and its catalogue both still arrive as streams."""
    return sj.stream_paired_feed(spark, data_dir, work_dir(spark, "stream_paired"))


def stream_stuck_orders(
    spark: SparkSession, data_dir: str, run_ts: str = BATCH_RUN_TS, next_ts: str = NEXT_RUN_TS
) -> DataFrame:
    """An alert for each order that stays unfinished in one status for over a week, from order changes as a stream.

    Published are the fact as given, then the rows that each of two loads wrote.
    """
    folder = work_dir(spark, "stuck_orders")
    given, first, second = _load_both(spark, data_dir, folder, (run_ts, next_ts))
    newest = F.lit(given.f_order.agg(F.max("load_dttm")).first()[0]).cast("timestamp_ntz")
    publications = ((given.f_order, newest), (first.touched_facts, stamp(run_ts)), (second.touched_facts, stamp(next_ts)))
    for rows, published_at in publications:
        changes = rows.select("order_id", "order_status", "load_dttm", published_at.alias("published_at"))
        changes.write.mode("append").parquet(table_path(folder, "order_changes"))
    alerts = sj.stream_stuck_orders(spark, folder, f"{folder}/watch")
    orders = second.star.f_order.select("order_id", "customer_id", "order_created_date")
    customers = second.star.d_customer.select("customer_id", "customer_email")
    return alerts.join(orders, "order_id").join(customers, "customer_id").select(
        "order_id", "customer_email", "order_created_date", "order_status", "stuck_since",
        (F.col("stuck_since") + F.expr("INTERVAL 7 DAYS")).alias("alert_at"),
    )


def stream_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly customer report maintained over the fact read as a stream."""
    return sj.stream_customer_report(spark, data_dir, work_dir(spark, "stream_report"))


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 1 streamed into the star; the fact afterwards with business attributes."""
    star = sj.stream_feed_ingest(
        spark, data_dir, read_star(spark, data_dir), work_dir(spark, "stream_ingest")
    )
    return wh.fact_view(star)


# --- single operators of the load and the refresh, each run over the batch ----


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated batch written once as a staging table and read back."""
    return wh.stage_canonical(read_feeds(spark, data_dir), work_dir(spark, "stage"))


def distinct_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business key and attribute tuples of each dimension in the batch.

    One row per (dimension, tuple) in a shared layout: people fill name,
    e-mail, address and birthday; products fill name, description, price and
    type; columns that do not apply are NULL.
    """
    canonical = stage_orders(spark, data_dir)
    layout = {
        "name": "string", "email": "string", "description": "string",
        "price": "decimal(15,2)", "address": "string", "birthday": "date", "type": "string",
    }
    sources = {
        "craftsman": (D_CRAFTSMAN, {"name": "craftsman_name", "email": "craftsman_email",
                                    "address": "craftsman_address", "birthday": "craftsman_birthday"}),
        "product": (D_PRODUCT, {"name": "product_name", "description": "product_description",
                                "price": "product_price", "type": "product_type"}),
        "customer": (D_CUSTOMER, {"name": "customer_name", "email": "customer_email",
                                  "address": "customer_address", "birthday": "customer_birthday"}),
    }
    parts = []
    for dim, (spec, cols) in sources.items():
        rows = wh.dimension_rows(canonical, spec)
        parts.append(
            rows.select(
                F.lit(dim).alias("dimension"),
                *[
                    (F.col(cols[c]) if c in cols else F.lit(None)).cast(t).alias(c)
                    for c, t in layout.items()
                ],
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_affected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers already in the report whose craftsman, customer or product row changed."""
    detail = _detail(spark, data_dir)
    mark = _mark_dt(REFRESH_MARK)
    delta = aw.dimension_delta(detail, mark).select("customer_id").distinct()
    return delta.join(aw.existing_customers(detail, mark), "customer_id", "left_semi")


def order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original refresh's delta at order grain: one row per order and its own craftsman."""
    return aw.order_grain(_detail(spark, data_dir))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report in period order, customers ascending within a period, with its position."""
    report = customer_report(spark, data_dir)
    return assign_identity(report, "position", ["report_period", "customer_id"])
