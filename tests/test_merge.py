"""Edge cases of the upsert, the identity assignment and the strict readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from craftdw.operators.identity import assign_identity
from craftdw.operators.merge import DuplicateSourceKey, key_digest, merge_upsert, row_digest
from craftdw.plans import jobs
from craftdw.plans import warehouse as wh
from craftdw.sources.tables import SchemaMismatch, check_schema
from craftdw.schemas import CANONICAL, D_CUSTOMER

from tests.test_plans import plan_text

OLD = dt.datetime(2023, 1, 1)
RUN = dt.datetime(2024, 1, 2, 10, 0, 0)
DIM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("load_dttm", T.TimestampNTZType()),
    ]
)
SRC = T.StructType([f for f in DIM.fields if f.name not in ("id", "load_dttm")])


def merge(spark, target, source, **kw):
    t = spark.createDataFrame(target, DIM)
    s = spark.createDataFrame(source, SRC)
    result = merge_upsert(
        t, s, id_col="id", key=["name", "email"], update_cols=["address"], run_ts=RUN, **kw
    )
    out = sorted(tuple(r) for r in result.table.collect())
    return out


def test_empty_target_inserts_in_key_order(spark):
    got = merge(spark, [], [("b", "x", "a1"), ("a", "x", None)])
    assert got == [(1, "a", "x", None, RUN), (2, "b", "x", "a1", RUN)]


def test_empty_source_keeps_target(spark):
    target = [(5, "a", "x", "old", OLD)]
    assert merge(spark, target, []) == target


def test_match_updates_and_null_overwrites(spark):
    target = [(5, "a", "x", "old", OLD), (6, "b", "x", "keep", OLD)]
    got = merge(spark, target, [("a", "x", None)])
    assert got == [(5, "a", "x", None, RUN), (6, "b", "x", "keep", OLD)]


def test_unchanged_match_touch_modes(spark):
    target = [(5, "a", "x", "same", OLD)]
    assert merge(spark, target, [("a", "x", "same")]) == [(5, "a", "x", "same", RUN)]
    assert merge(spark, target, [("a", "x", "same")], touch="changed") == target
    assert merge(spark, target, [("a", "x", "new")], touch="changed") == [(5, "a", "x", "new", RUN)]


def test_case_and_email_make_new_keys(spark):
    target = [(1, "Anna", "a@x", "h", OLD)]
    got = merge(spark, target, [("anna", "a@x", "h"), ("Anna", "b@x", "h"), ("Anna", "a@x", "h")])
    assert [r[:3] for r in got] == [(1, "Anna", "a@x"), (2, "Anna", "b@x"), (3, "anna", "a@x")]


def test_duplicate_versions(spark):
    source = [("a", "x", "v1"), ("a", "x", "v2")]
    assert merge(spark, [], source) == [(1, "a", "x", "v2", RUN)]
    assert [r[3] for r in merge(spark, [], source, duplicates="strict")] == ["v1", "v2"]
    with pytest.raises(DuplicateSourceKey):
        merge(spark, [(1, "a", "x", "old", OLD)], source, duplicates="strict")
    assert merge(spark, [(1, "a", "x", "old", OLD)], source) == [(1, "a", "x", "v2", RUN)]


def test_null_key_never_matches(spark):
    target = [(1, None, "x", "old", OLD)]
    got = merge(spark, target, [(None, "x", "new")])
    assert got == [(1, None, "x", "old", OLD), (2, None, "x", "new", RUN)]


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_ids_do_not_depend_on_partitioning(spark, partitions):
    rows = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.lit("v").alias("v")
    ).repartition(partitions)
    single = assign_identity(rows, "id", ["k"], start=100)
    spread = assign_identity(rows, "id", ["k"], start=100)
    a = sorted(tuple(r) for r in single.collect())
    b = sorted(tuple(r) for r in spread.collect())
    assert a == b
    assert [r[0] for r in a] == list(range(101, 5101))
    assert all(r[0] == r[1] + 101 for r in a)


def test_schema_mismatch_fails(spark):
    df = spark.createDataFrame([], CANONICAL).withColumn("order_id", F.col("order_id").cast("string"))
    with pytest.raises(SchemaMismatch, match="order_id"):
        check_schema(df, CANONICAL, "wide")
    with pytest.raises(SchemaMismatch, match="missing column customer_email"):
        check_schema(spark.createDataFrame([], CANONICAL).drop("customer_email"), CANONICAL, "wide")


def test_key_lookup_moves_no_texts(spark, sf_small):
    """Names and descriptions stay where they are when orders look up their ids."""
    text = plan_text(jobs.resolve_surrogate_keys(spark, sf_small))
    joins = [line for line in text.splitlines() if line.startswith(("Left keys", "Right keys"))]
    assert sum("_product" in line for line in joins) == 2
    assert not any(c in line for line in joins for c in ("product_name", "craftsman_name", "customer_name"))


@pytest.mark.parametrize("job", [jobs.resolve_surrogate_keys, jobs.status_regressions])
def test_lookups_tell_repeated_orders_by_digests(spark, sf_small, job):
    """No shuffle spreads whole orders by all their columns."""
    lines = plan_text(job(spark, sf_small)).splitlines()
    assert not any("hashpartitioning" in line and "product_description" in line for line in lines)


def test_row_digests_tell_nulls_from_texts(spark):
    rows = spark.createDataFrame([("-", None), (None, "-"), (None, None), ("ab", "c"), ("a", "bc"), (None, "-")], "x string, y string")
    digests = [r[0] for r in rows.select(row_digest(["x", "y"])).collect()]
    assert digests[1] == digests[5] and len(set(digests)) == 5 and None not in digests


def test_keys_with_equal_joined_text_have_different_digests(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("1:a", "b"), ("a", None), ("ab", "c")], "x string, y string")
    digests = [r[0] for r in rows.select(key_digest(["x", "y"])).collect()]
    assert digests[0] == digests[4] and digests[3] is None and len(set(digests)) == 4


def test_a_dimension_merge_stages_only_its_own_columns(spark, sf_small, monkeypatch):
    staged = []
    keep = wh.write_table
    monkeypatch.setattr(wh, "write_table", lambda df, *args: staged.append((df.columns, plan_text(df))) or keep(df, *args))
    monkeypatch.setattr(wh, "stage_canonical", None)  # whole orders
    assert jobs.merge_dim_customer(spark, sf_small).count() > 0
    columns, plan = staged[0]
    assert columns == [*D_CUSTOMER.key, *D_CUSTOMER.updated]
    assert "product_description" not in plan
