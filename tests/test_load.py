from dataclasses import replace

from craftdw.plans import jobs
from craftdw.plans import warehouse as wh
from craftdw.schemas import CANONICAL, CANONICAL_COLS
from craftdw.sources.feeds import UNION_SOURCES_SQL, all_orders, union_sources
from craftdw.sources.tables import read_feeds

from tests.compare import assert_same_rows


def test_union_sources(spark, odd_dir):
    assert_same_rows(union_sources(read_feeds(spark, odd_dir)), odd_dir, UNION_SOURCES_SQL)


def test_merge_dimensions(spark, odd_dir):
    assert_same_rows(jobs.merge_dim_craftsman(spark, odd_dir), odd_dir, wh.MERGE_DIM_CRAFTSMAN_SQL)
    assert_same_rows(jobs.merge_dim_product(spark, odd_dir), odd_dir, wh.MERGE_DIM_PRODUCT_SQL)
    assert_same_rows(jobs.merge_dim_customer(spark, odd_dir), odd_dir, wh.MERGE_DIM_CUSTOMER_SQL)
    assert_same_rows(
        jobs.merge_dims_changed_only(spark, odd_dir), odd_dir, wh.MERGE_DIMS_CHANGED_ONLY_SQL
    )


def test_load_warehouse(spark, sf_small):
    assert_same_rows(jobs.load_warehouse(spark, sf_small), sf_small, wh.LOAD_WAREHOUSE_SQL)


def test_merge_fact_order(spark, odd_dir):
    assert_same_rows(jobs.merge_fact_order(spark, odd_dir), odd_dir, wh.MERGE_FACT_ORDER_SQL)


def test_restart_equals_clean_load(spark, odd_dir):
    assert_same_rows(jobs.load_warehouse_restart(spark, odd_dir), odd_dir, wh.LOAD_WAREHOUSE_RESTART_SQL)


def test_export_reads_back_as_the_fact(spark, sf_small):
    import tempfile

    from craftdw.sources.tables import read_star

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loaded = wh.load_warehouse(
        read_star(spark, sf_small), read_feeds(spark, sf_small), "2024-01-02 10:00:00", folder
    )
    exported = wh.export_by_month(loaded.star.f_order, f"{folder}/by_month")
    fact = loaded.star.f_order
    assert sorted(map(tuple, exported.drop("report_period").collect()), key=repr) == sorted(
        map(tuple, fact.collect()), key=repr
    )
    stats = {r.statistic: r.value for r in loaded.stats.collect()}
    assert set(stats) == {"collapsed_rows", "quarantined_rows"}
    assert stats["quarantined_rows"] == loaded.quarantined.count()


def test_staging_moves_only_orders_that_repeat(spark, odd_dir, tmp_path):
    """Repeated orders, also with NULLs, stay once; all others are read where they were written."""
    feeds = read_feeds(spark, odd_dir)
    some = [{**r.asDict(), "order_completion_date": None} for r in feeds.craft_market_wide.take(20)]
    wide = spark.createDataFrame(some, CANONICAL)
    feeds = replace(feeds, craft_market_wide=feeds.craft_market_wide.unionByName(wide).unionByName(wide))
    staged = wh.stage_canonical(feeds, str(tmp_path))
    expected = union_sources(feeds)
    assert staged.count() == expected.count()
    assert staged.exceptAll(expected).isEmpty()
    moved = spark.read.parquet(wh.table_path(str(tmp_path), "repeated_orders"))
    repeated = all_orders(feeds).groupBy(*CANONICAL_COLS).count().where("count > 1")
    assert 0 < repeated.count() <= moved.count() < staged.count() / 2
    assert repeated.drop("count").exceptAll(moved).isEmpty()
