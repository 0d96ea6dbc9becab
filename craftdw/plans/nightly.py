"""The nightly pipeline over explicit table locations.

One run reads the batch's feed tables, the current star, and (when they
exist) the current report and its load log; it writes a complete new set of
versions into a fresh output folder:

    <out>/star/{d_craftsman,d_product,d_customer,f_order}.parquet
    <out>/star/{staged_orders,repeated_orders,quarantined_orders,load_stats}.parquet
    <out>/report/{report,report_load_log}.parquet

The next night passes ``<out>/star`` and ``<out>/report`` back in.  Nothing is
ever written where it is read, so a failed run leaves the previous versions
intact and is simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from craftdw.plans import incremental as inc
from craftdw.plans import warehouse as wh
from craftdw.schemas import LOAD_LOG
from craftdw.sources.tables import Star, read_feeds, read_star, read_table, table_path


@dataclass
class NightlyResult:
    star: Star
    report: DataFrame
    log: DataFrame
    folder: str


def create_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write an empty report (declared schema and column descriptions) and an empty log."""
    report = inc.write_report(inc.empty_report(spark), table_path(folder, "report"))
    log_path = table_path(folder, "report_load_log")
    inc.empty_log(spark).write.mode("errorifexists").parquet(log_path)
    return report, read_table(spark, log_path, LOAD_LOG, "report_load_log")


def nightly(
    spark: SparkSession,
    feeds_dir: str,
    star_dir: str,
    out_dir: str,
    run_ts: dt.datetime | str,
    report_dir: str | None = None,
    touch: str = "always",
) -> NightlyResult:
    """Load the batch into the star, then refresh the report from its logged mark.

    ``touch="changed"`` recomputes only customers whose rows the batch really changed.
    """
    loaded = wh.load_warehouse(
        read_star(spark, star_dir), read_feeds(spark, feeds_dir), run_ts, f"{out_dir}/star", touch=touch
    )
    if report_dir:
        report = inc.read_report(spark, table_path(report_dir, "report"))
        log = read_table(spark, table_path(report_dir, "report_load_log"), LOAD_LOG)
    else:
        report, log = inc.empty_report(spark), inc.empty_log(spark)
    result = inc.refresh(loaded.star, report, log, f"{out_dir}/report", run_ts)
    if result.newest is None:
        # Nothing changed: carry the current versions forward so the output
        # folder is always complete.
        report = inc.write_report(report, table_path(f"{out_dir}/report", "report"))
        log_path = table_path(f"{out_dir}/report", "report_load_log")
        log.write.mode("errorifexists").parquet(log_path)
        return NightlyResult(loaded.star, report, read_table(spark, log_path, LOAD_LOG), out_dir)
    return NightlyResult(loaded.star, result.report, result.log, out_dir)
