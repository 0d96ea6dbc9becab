import pytest

from craftdw.plans import as_written as aw
from craftdw.plans import incremental as inc
from craftdw.plans import jobs

from tests.compare import assert_same_rows
from tests.test_plans import plan_text

CASES = [
    ("mart_incremental_refresh", inc.MART_INCREMENTAL_REFRESH_SQL),
    ("mart_refresh_restart", inc.MART_REFRESH_RESTART_SQL),
    ("refresh_load_log", inc.REFRESH_LOAD_LOG_SQL),
    ("changed_since_mark", inc.CHANGED_SINCE_MARK_SQL),
    ("affected_customer_months", inc.AFFECTED_CUSTOMER_MONTHS_SQL),
    ("incremental_rebuild_check", inc.INCREMENTAL_REBUILD_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


MORE = [
    ("mart_as_written_insert", aw.MART_AS_WRITTEN_INSERT_SQL),
    ("mart_as_written_update", aw.MART_AS_WRITTEN_UPDATE_SQL),
    ("rebuild_report_period", inc.REBUILD_REPORT_PERIOD_SQL),
    ("replay_daily_loads", inc.REPLAY_DAILY_LOADS_SQL),
    ("nightly_load_and_refresh", inc.NIGHTLY_LOAD_AND_REFRESH_SQL),
]


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_more_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_refresh_without_new_stamps_changes_nothing(spark, odd_dir):
    import tempfile

    from craftdw.sources.tables import read_star

    star = read_star(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = inc.refresh(star, inc.empty_report(spark), inc.empty_log(spark), f"{folder}/1", "2024-01-02 10:00:00")
    again = inc.refresh(star, first.report, first.log, f"{folder}/2", "2024-01-03 10:00:00")
    assert again.newest is None
    assert again.log.count() == first.log.count() == 1
    assert sorted(map(tuple, again.report.collect()), key=repr) == sorted(
        map(tuple, first.report.collect()), key=repr
    )


def test_a_first_refresh_is_not_joined_to_the_empty_report(spark):
    rows = spark.createDataFrame([(1, "2024-01")], "customer_id long, report_period string")
    new = rows.join(inc.empty_report(spark), ["customer_id", "report_period"], "left_anti")
    assert "Join" not in plan_text(new) and new.count() == 1
