import pytest

from craftdw.plans import audits as au
from craftdw.plans import jobs
from craftdw.sources import feeds as fd

from tests.compare import assert_same_rows

CASES = [
    ("conform_wide_feed", fd.CONFORM_WIDE_SQL),
    ("conform_paired_feed", fd.CONFORM_PAIRED_SQL),
    ("conform_normalized_feed", fd.CONFORM_NORMALIZED_SQL),
    ("conform_external_feed", fd.CONFORM_EXTERNAL_SQL),
    ("feed_null_profile", au.FEED_NULL_PROFILE_SQL),
    ("source_key_violations", au.SOURCE_KEY_VIOLATIONS_SQL),
    ("orphan_feed_orders", au.ORPHAN_FEED_ORDERS_SQL),
    ("cross_feed_duplicate_orders", au.CROSS_FEED_DUPLICATE_ORDERS_SQL),
    ("feed_volume", au.FEED_VOLUME_SQL),
    ("dimension_version_conflicts", au.DIMENSION_VERSION_CONFLICTS_SQL),
    ("fact_key_collisions", au.FACT_KEY_COLLISIONS_SQL),
    ("quarantine_null_keys", au.QUARANTINE_NULL_KEYS_SQL),
    ("resolve_surrogate_keys", au.RESOLVE_SURROGATE_KEYS_SQL),
    ("assign_new_customer_ids", au.ASSIGN_NEW_CUSTOMER_IDS_SQL),
    ("near_duplicate_people", au.NEAR_DUPLICATE_PEOPLE_SQL),
    ("dimension_change_audit", au.DIMENSION_CHANGE_AUDIT_SQL),
    ("reopened_report_months", au.REOPENED_REPORT_MONTHS_SQL),
    ("repriced_products", au.REPRICED_PRODUCTS_SQL),
    ("status_regressions", au.STATUS_REGRESSIONS_SQL),
    ("export_fact_by_month", au.EXPORT_FACT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)
