from craftdw.plans import jobs
from craftdw.plans.report import CUSTOMER_REPORT_SQL, ORDER_DETAIL_SQL, order_detail
from craftdw.sources.tables import read_star

from tests.compare import assert_same_rows


def test_customer_report_matches_sql(spark, sf_small):
    assert_same_rows(jobs.customer_report(spark, sf_small), sf_small, CUSTOMER_REPORT_SQL)


def test_customer_report_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.customer_report(spark, odd_dir), odd_dir, CUSTOMER_REPORT_SQL)


def test_order_detail_matches_sql(spark, sf_small):
    detail = order_detail(read_star(spark, sf_small))
    assert_same_rows(detail, sf_small, ORDER_DETAIL_SQL)
