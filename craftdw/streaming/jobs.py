"""Streaming jobs over the feeds and the fact.

Each job reads its source tables as file streams, runs until everything
available is consumed (``availableNow``), and returns its final result read
back from the sink.  Checkpoints live in the job's folder, so starting the
same job on the same folder again resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from craftdw.functions.columns import report_period
from craftdw.operators.merge import merge_upsert, survivors
from craftdw.plans import report as rpt
from craftdw.plans import warehouse as wh
from craftdw.plans.incremental import empty_report, read_report, write_report
from craftdw.schemas import (
    CANONICAL,
    DIMENSIONS,
    F_ORDER,
    FEED_SCHEMAS,
    REPORT_KEY,
    REPORT_METRIC_COLS,
    SPECS,
)
from craftdw.sources.feeds import conform_external, conform_normalized, conform_paired, conform_wide
from craftdw.sources.tables import Star, read_table, table_path
from craftdw.streaming.commits import CommitLog
from craftdw.streaming.watch import CHANGES, STRETCHES, follow_orders, stuck_orders


def read_stream(spark: SparkSession, data_dir: str, table: str, schema, max_files: int | None = None):
    """A file stream over ``<data_dir>/<table>.parquet`` (a file or a folder of files)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a pattern, since file streams take a plain path for a folder; it works in any store
    path = table_path(data_dir, table)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_status_counts(
    spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Orders per creation month and status over source 1 as a stream, exact repeats once.

    Deduplication keeps every distinct row ever seen in state (no watermark:
    repeats may arrive arbitrarily late); the count is a complete-mode
    aggregate written per micro-batch as a committed version.
    """
    rows = read_stream(spark, data_dir, "craft_market_wide", CANONICAL, max_files)
    counts = (
        rows.dropDuplicates()
        .groupBy(report_period("order_created_date").alias("report_period"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    commits = CommitLog(f"{folder}/status_counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = commits.new_folder(batch_id)
        batch.write.parquet(out)
        commits.commit(batch.sparkSession, batch_id, out)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    latest = commits.latest(spark)
    if latest is None:  # the stream has had no rows yet
        return spark.createDataFrame([], "report_period string, order_status string, orders long")
    return spark.read.parquet(latest).select("report_period", "order_status", "orders")


def stream_dedup_canonical(
    spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Consolidate the four order tables arriving as streams into distinct canonical rows.

    Catalogue, craftsman and customer tables are static; the stream-static
    joins match the batch conformers, and ``dropDuplicates`` over the union
    emits each distinct row once however far apart repeats arrive.
    """

    def static(name):
        return read_table(spark, table_path(data_dir, name), FEED_SCHEMAS[name], name)

    def stream(name):
        return read_stream(spark, data_dir, name, FEED_SCHEMAS[name], max_files)

    parts = [
        conform_wide(stream("craft_market_wide")),
        conform_paired(static("craft_market_masters_products"), stream("craft_market_orders_customers")),
        conform_normalized(
            stream("craft_market_orders"), static("craft_market_craftsmans"), static("craft_market_customers")
        ),
        conform_external(stream("craft_products_orders"), static("external_customers")),
    ]
    rows = reduce(DataFrame.unionByName, parts).dropDuplicates()
    return spark.read.schema(CANONICAL).parquet(_append_to_files(rows, folder, "canonical"))


def _append_to_files(rows: DataFrame, folder: str, name: str) -> str:
    """Consume a stream into Parquet files below ``folder``.

    The file sink's own log makes the output exactly-once across restarts.
    """
    out = f"{folder}/{name}"
    q = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return out


def stream_paired_feed(
    spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Conform source 2 while its orders and its catalogue both still arrive.

    Either side may come first and any time apart, so both stay in state, one entry per
    distinct arrival; no watermark may drop them.  Each pair is emitted when its later
    half arrives.
    """
    offers, orders = (
        read_stream(spark, data_dir, name, FEED_SCHEMAS[name], max_files)
        for name in ("craft_market_masters_products", "craft_market_orders_customers")
    )
    return spark.read.schema(CANONICAL).parquet(_append_to_files(conform_paired(offers, orders), folder, "canonical"))


def stream_stuck_orders(spark: SparkSession, changes_dir: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Alerts (order_id, order_status, stuck_since) for the order changes stored as ``order_changes`` in ``changes_dir``.

    Publications must arrive in order; how they are split into micro-batches does not
    matter.  Each micro-batch commits a new version of the stretches, so a restart goes on
    from the last one and neither loses nor repeats an alert.
    """
    changes = read_stream(spark, changes_dir, "order_changes", CHANGES, max_files)
    commits = CommitLog(f"{folder}/stretches")

    def load(session: SparkSession, path: str | None) -> DataFrame:
        return session.read.schema(STRETCHES).parquet(path) if path else session.createDataFrame([], STRETCHES)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        published_at = batch.agg(F.max("published_at")).first()[0]
        if published_at is None:
            return
        out = commits.new_folder(batch_id)
        before = load(session, commits.latest(session, before=batch_id))
        follow_orders(before, batch, published_at).write.parquet(out)
        commits.commit(session, batch_id, out)

    q = (
        changes.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return stuck_orders(load(spark, commits.latest(spark)))


def stream_customer_report(
    spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Maintain the monthly customer report over the fact arriving as a stream.

    The fact stream is joined to the static dimensions and aggregated per
    customer-month with the report's own aggregates (no watermark: late orders
    update their creation month whenever they arrive).  Each micro-batch's
    changed groups are upserted into a new report version; ids of existing
    rows never change and new rows get ids above all earlier ones.
    """
    static = {
        n: read_table(spark, table_path(data_dir, n), SPECS[n].schema, n)
        for n in ("d_craftsman", "d_product", "d_customer")
    }
    facts = read_stream(spark, data_dir, "f_order", F_ORDER.schema, max_files)
    star = Star(f_order=facts, **static)
    metrics = rpt.report_metrics(rpt.order_detail(star))
    commits = CommitLog(f"{folder}/report")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = commits.latest(session, before=batch_id)
        current = read_report(session, table_path(previous, "report")) if previous else empty_report(session)
        batch = batch.persist()  # each action would run the stateful query again
        merged = merge_upsert(
            current,
            batch,
            id_col="id",
            key=REPORT_KEY,
            update_cols=[c for c in REPORT_METRIC_COLS if c not in REPORT_KEY],
            run_ts=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            duplicates="unique",
        )
        out = commits.new_folder(batch_id)
        write_report(merged.table, table_path(out, "report"))
        batch.unpersist()
        commits.commit(session, batch_id, out)

    q = (
        metrics.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    latest = commits.latest(spark)
    return read_report(spark, table_path(latest, "report")) if latest else empty_report(spark)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, star: Star, folder: str, max_files: int | None = None
) -> Star:
    """Upsert source 1 arriving as a stream into the star, one table version per micro-batch.

    Across micro-batches every dimension and fact key resolves as within one
    batch: the greatest version seen in the stream wins, never compared with
    the given star.  The greatest versions seen so far are kept as a state
    table next to each star version; a micro-batch merges its own versions
    with that state and upserts the keys it carries.  Dimensions are written
    before the fact rows that use them; rows are stamped with the processing
    time of their micro-batch.
    """
    rows = read_stream(spark, data_dir, "craft_market_wide", CANONICAL, max_files)
    commits = CommitLog(f"{folder}/star")

    def load(session: SparkSession, path: str) -> Star:
        return Star(**{n: read_table(session, table_path(path, n), SPECS[n].schema, n) for n in SPECS})

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        previous = commits.latest(session, before=batch_id)
        current = load(session, previous) if previous else star
        out = commits.new_folder(batch_id)
        canonical = wh.write_table(conform_wide(batch), out, "staged_orders", CANONICAL)
        staged, _ = wh.split_null_keys(canonical)
        written = {}
        for spec in DIMENSIONS:
            seen = _seen(session, previous, spec)
            mine = wh.dimension_rows(canonical, spec)
            best = survivors(mine.unionByName(seen), spec.key, spec.updated)
            wh.write_table(best, out, f"seen_{spec.name}", best.schema)
            touched = best.join(mine.select(*spec.key).distinct(), list(spec.key), "left_semi")
            result = merge_upsert(
                current.tables()[spec.name], touched, id_col=spec.id_col, key=spec.key,
                update_cols=spec.updated, run_ts=run_ts,
            )
            written[spec.name] = wh.write_table(result.table, out, spec)
        dims = current.with_tables(**written)
        facts = wh.staged_facts(staged, dims)
        seen = _seen(session, previous, F_ORDER)
        best = survivors(facts.unionByName(seen), F_ORDER.key, F_ORDER.updated)
        wh.write_table(best, out, "seen_f_order", best.schema)
        touched = best.join(facts.select(*F_ORDER.key).distinct(), list(F_ORDER.key), "left_semi")
        result = wh.load_fact(current.f_order, touched, run_ts)
        wh.write_table(result.table, out, F_ORDER)
        commits.commit(session, batch_id, out)

    def _seen(session, previous, spec):
        schema = T.StructType([spec.schema[c] for c in (*spec.key, *spec.updated)])
        if previous:
            return read_table(session, table_path(previous, f"seen_{spec.name}"), schema)
        return session.createDataFrame([], schema)

    q = (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    latest = commits.latest(spark)
    return load(spark, latest) if latest else star



# DuckDB statement over the raw feed stating the final streamed status counts.
STREAM_STATUS_COUNTS_SQL = """
SELECT strftime(order_created_date, '%Y-%m') AS report_period, order_status,
       CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT * FROM craft_market_wide)
GROUP BY 1, 2
"""
