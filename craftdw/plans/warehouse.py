"""Load a batch of the four feeds into the star schema.

1. Conform and consolidate the feeds, and write the canonical rows once to the
   run folder: they are read by three dimension loads, the fact load and the
   audits, and a written table cuts the lineage back to the raw feeds.
2. Set aside rows with a NULL business-key column; they can never match a
   dimension row, so they would be re-inserted on every run and never reach
   the fact.
3. Upsert each dimension (type 1) on its business key, keeping surrogate ids.
4. Look the staged orders up in the dimensions *as written*, collapse batch
   versions of one fact key, and upsert the fact.

Every table is written as a new version into the run folder; the previous
version stays readable until the new one is complete, so a restart simply runs
the load again on whatever was written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.functions.columns import report_period, stamp
from craftdw.operators.hash_bits import hash_bits, mark_listed
from craftdw.operators.merge import MergeResult, key_digest, key_not_null, merge_upsert, row_digest
from craftdw.schemas import (
    CANONICAL_COLS,
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    ORDER_BUSINESS_KEY,
    ORDER_COLS,
    TableSpec,
)
from craftdw.sources.feeds import all_orders, union_sources
from craftdw.sources.tables import Feeds, Star, read_table, table_path

FACT_VIEW_COLS = [
    "order_id",
    "customer_name",
    "customer_email",
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "load_dttm",
]


def stage_canonical(feeds: Feeds, folder: str) -> DataFrame:
    """Consolidate the feeds: each different canonical row once, read from tables in ``folder``.

    Whole orders are wide and few repeat, so they are written as delivered
    (``staged_orders``).  Only rows whose hash may occur twice are then moved to
    remove repeats (``repeated_orders``).
    """
    hashed = all_orders(feeds).withColumn("row_hash", F.xxhash64(*CANONICAL_COLS))
    path = table_path(folder, "staged_orders")
    hashed.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    rows = hashed.sparkSession.read.schema(hashed.schema).parquet(path)
    twice = rows.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_hash")
    bits = write_table(hash_bits(twice), folder, "repeated_order_bits")
    marked = mark_listed(rows, bits, F.col("row_hash"))
    repeated = write_table(marked.where("listed").select(*CANONICAL_COLS).distinct(), folder, "repeated_orders")
    return marked.where("not listed").select(*CANONICAL_COLS).unionByName(repeated)


def split_null_keys(canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every business key present, rows set aside with ``missing_key``).

    ``missing_key`` lists the NULL key columns in key order, joined by ','.
    """
    complete = key_not_null(canonical, ORDER_BUSINESS_KEY)
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in ORDER_BUSINESS_KEY]
    )
    return (
        canonical.filter(complete),
        canonical.filter(~complete).withColumn("missing_key", missing),
    )


def dimension_rows(canonical: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct business key and attribute tuples of one dimension in the batch."""
    cols = [*spec.key, *spec.updated]
    return canonical.select(*cols).filter(key_not_null(canonical, spec.key)).distinct()


def stage_dimension(feeds: Feeds, spec: TableSpec, folder: str) -> DataFrame:
    """Write the batch's rows of one dimension, for merges that need nothing else of the orders.

    Only that dimension's own columns leave the feeds.
    """
    return write_table(dimension_rows(union_sources(feeds), spec), folder, f"batch_{spec.kind}")


def load_dimension(
    dim: DataFrame,
    canonical: DataFrame,
    spec: TableSpec,
    run_ts: dt.datetime | str,
    touch: str = "always",
) -> MergeResult:
    """Type-1 upsert of the batch's rows of one dimension.

    Of several batch versions of one key the greatest attribute tuple wins
    (NULL lowest); a matched row takes it (NULL overwrites) and the run stamp.
    Versions are told apart first, so only different ones are sorted, not every order.
    """
    return merge_upsert(
        dim,
        dimension_rows(canonical, spec),
        id_col=spec.id_col,
        key=spec.key,
        update_cols=spec.updated,
        run_ts=run_ts,
        touch=touch,
    )


_LOOKUPS = (D_PRODUCT, D_CRAFTSMAN, D_CUSTOMER)


def consolidated_keys(feeds: Feeds) -> DataFrame:
    """Each different canonical row once, as digests of its business keys with dates and status.

    For lookups that need no names: repeats are told by a digest of the whole row, so
    texts stay where they are.
    """
    digests = [key_digest(spec.key).alias(f"_{spec.kind}") for spec in _LOOKUPS]
    rows = all_orders(feeds).select(*ORDER_COLS, row_digest(CANONICAL_COLS).alias("_row"), *digests)
    return rows.distinct().drop("_row")


def resolve_keys(canonical: DataFrame, star: Star, how: str = "inner") -> DataFrame:
    """Attach warehouse ids to canonical rows by exact business key.

    Source ids are dropped: they are local to one feed.  A key held by two
    dimension rows yields one row per match; with ``how="left"`` a key missing
    from a dimension gives a NULL id.

    Rows meet on digests of their keys, so the joins move names and descriptions only
    where the caller asks for those columns.  ``canonical`` may hold the digests already,
    as ``consolidated_keys`` gives them.
    """
    digests = {f"_{spec.kind}": key_digest(spec.key) for spec in _LOOKUPS}
    rows = canonical.drop(*[spec.id_col for spec in _LOOKUPS])
    rows = rows.withColumns({name: d for name, d in digests.items() if name not in canonical.columns})
    for spec in _LOOKUPS:
        name = f"_{spec.kind}"
        rows = rows.join(star.tables()[spec.name].select(spec.id_col, digests[name].alias(name)), name, how)
    return rows.drop(*digests)


def staged_facts(staged: DataFrame, star: Star) -> DataFrame:
    """Staged orders as fact rows: surrogate ids, dates and status."""
    return resolve_keys(staged, star).select(
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
    )


def load_stats(facts: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Counts a load reports: (statistic, value) rows.

    ``collapsed_rows`` are staged fact rows that collapse into another on the
    fact key; ``quarantined_rows`` are canonical rows set aside for a NULL key.
    """
    collapsed = facts.agg(
        F.lit("collapsed_rows").alias("statistic"),
        (F.count(F.lit(1)) - F.count_distinct(*F_ORDER.key)).alias("value"),
    )
    held = quarantined.agg(
        F.lit("quarantined_rows").alias("statistic"), F.count(F.lit(1)).alias("value")
    )
    return collapsed.unionByName(held)


def load_fact(
    fact: DataFrame, facts: DataFrame, run_ts: dt.datetime | str, touch: str = "always"
) -> MergeResult:
    """Upsert staged fact rows; batch versions collapse to the greatest (completion, status)."""
    return merge_upsert(
        fact,
        facts,
        id_col=F_ORDER.id_col,
        key=F_ORDER.key,
        update_cols=F_ORDER.updated,
        run_ts=run_ts,
        touch=touch,
    )


def fact_view(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the business attributes of their customer, craftsman and product."""
    f = fact if fact is not None else star.f_order
    extra = [c for c in f.columns if c not in F_ORDER.columns]
    cust = star.d_customer.select("customer_id", "customer_name", "customer_email")
    craft = star.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email")
    prod = star.d_product.select(
        "product_id", "product_name", "product_description", "product_price"
    )
    joined = f.join(cust, "customer_id", "left").join(craft, "craftsman_id", "left").join(
        prod, "product_id", "left"
    )
    return joined.select(*FACT_VIEW_COLS, *extra)


@dataclass
class LoadResult:
    """What one warehouse load wrote, read back from the run folder."""

    star: Star
    staged: DataFrame
    quarantined: DataFrame
    touched_facts: DataFrame  # fact rows written by this load (stamped with its run time)
    stats: DataFrame
    folder: str


def write_table(df: DataFrame, folder: str, spec_or_name, schema=None) -> DataFrame:
    """Write a table version into ``folder`` and read it back with its declared schema."""
    name = spec_or_name.name if isinstance(spec_or_name, TableSpec) else spec_or_name
    schema = spec_or_name.schema if isinstance(spec_or_name, TableSpec) else (schema or df.schema)
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return read_table(df.sparkSession, path, schema, name)


def load_dimensions(
    star: Star,
    staged: DataFrame,
    run_ts: dt.datetime | str,
    folder: str,
    touch: str = "always",
) -> tuple[Star, dict[str, DataFrame]]:
    """Upsert and write the three dimensions; returns the star with the written versions.

    The three merges are independent, so their jobs are submitted from three
    threads and share the cluster instead of running one after another.
    """

    def one(spec: TableSpec):
        result = load_dimension(star.tables()[spec.name], staged, spec, run_ts, touch)
        table = write_table(result.table, folder, spec)
        return spec.name, table, result.touched

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        done = list(pool.map(one, DIMENSIONS))
    written = {name: table for name, table, _ in done}
    touched = {name: t for name, _, t in done}
    return star.with_tables(**written), touched


def load_warehouse(
    star: Star,
    feeds: Feeds,
    run_ts: dt.datetime | str,
    folder: str,
    stop_after_dimensions: bool = False,
    touch: str = "always",
) -> LoadResult:
    """Load one batch into the star and write every table version into ``folder``.

    ``stop_after_dimensions`` ends the run once the dimensions are written, as
    an interrupted load would; running the load again on the written
    dimensions and the previous fact completes it.  With ``touch="changed"`` only
    rows that the batch really changes get its stamp, so a refresh has less to redo.
    """
    staged_all = stage_canonical(feeds, folder)
    staged, quarantined = split_null_keys(staged_all)
    quarantined = write_table(quarantined, folder, "quarantined_orders")
    dims, _ = load_dimensions(star, staged_all, run_ts, folder, touch)
    if stop_after_dimensions:
        return LoadResult(dims, staged_all, quarantined, None, None, folder)
    facts = write_table(staged_facts(staged, dims), folder, "staged_facts")  # read three times
    stats = write_table(load_stats(facts, quarantined), folder, "load_stats")
    result = load_fact(star.f_order, facts, run_ts, touch)
    fact = write_table(result.table, folder, F_ORDER)
    touched = fact.filter(F.col("load_dttm") == stamp(run_ts))
    return LoadResult(dims.with_tables(f_order=fact), staged_all, quarantined, touched, stats, folder)


# DuckDB statements over the raw feeds and the given star that state what the
# load jobs return.  They are assembled from one template per dimension so the
# three dimension merges read alike; the test suite runs them against the
# Spark jobs.


def _and(parts):
    return " AND ".join(parts)


def _dimension_merge_cte(spec: TableSpec, run_ts: str, touch: str = "always") -> str:
    d, k, a, i = spec.name, list(spec.key), list(spec.updated), spec.id_col
    key_not_null_sql = _and([f"{c} IS NOT NULL" for c in k])
    order_desc = ", ".join(f"{c} DESC NULLS LAST" for c in a)
    new_order = ", ".join(f"{c} NULLS FIRST" for c in k + a)
    if touch == "always":
        restamp = "b._s IS NOT NULL"
    else:
        restamp = "b._s IS NOT NULL AND (" + " OR ".join(
            f"t.{c} IS DISTINCT FROM b.{c}" for c in a
        ) + ")"
    return f"""
{d}_batch AS (
  SELECT {", ".join(k + a)}, TRUE AS _s FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(k)} ORDER BY {order_desc}) AS _rn
    FROM (SELECT DISTINCT {", ".join(k + a)} FROM canon WHERE {key_not_null_sql})
  ) WHERE _rn = 1
),
{d}_joined AS (
  SELECT t.{i} AS {i},
         {", ".join(f"coalesce(t.{c}, b.{c}) AS {c}" for c in k)},
         {", ".join(f"CASE WHEN b._s IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}" for c in a)},
         CASE WHEN t.{i} IS NULL OR ({restamp}) THEN TIMESTAMP '{run_ts}' ELSE t.load_dttm END AS load_dttm,
         CASE WHEN t.{i} IS NULL THEN 'insert' WHEN b._s IS NOT NULL THEN 'update' END AS action
  FROM {d} t FULL JOIN {d}_batch b ON {_and([f"t.{c} = b.{c}" for c in k])}
),
{d}_out AS (
  SELECT CAST(coalesce({i}, (SELECT coalesce(max({i}), 0) FROM {d})
           + row_number() OVER (PARTITION BY {i} IS NULL ORDER BY {new_order})) AS BIGINT) AS {i},
         {", ".join(c for c in spec.columns if c != i)}, action
  FROM {d}_joined
)"""


def _fact_merge_cte(run_ts: str) -> str:
    k = list(F_ORDER.key)
    staged_filter = _and([f"s.{c} IS NOT NULL" for c in ORDER_BUSINESS_KEY])
    return f"""
staged_facts AS (
  SELECT p.product_id, k.craftsman_id, c.customer_id,
         s.order_created_date, s.order_completion_date, s.order_status
  FROM canon s
  JOIN d_product_out p ON p.product_name = s.product_name
       AND p.product_description = s.product_description AND p.product_price = s.product_price
  JOIN d_craftsman_out k ON k.craftsman_name = s.craftsman_name AND k.craftsman_email = s.craftsman_email
  JOIN d_customer_out c ON c.customer_name = s.customer_name AND c.customer_email = s.customer_email
  WHERE {staged_filter}
),
fact_batch AS (
  SELECT {", ".join(k)}, order_completion_date, order_status, TRUE AS _s FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(k)}
              ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS _rn
    FROM staged_facts
  ) WHERE _rn = 1
),
fact_joined AS (
  SELECT t.order_id,
         {", ".join(f"coalesce(t.{c}, b.{c}) AS {c}" for c in k)},
         CASE WHEN b._s IS NOT NULL THEN b.order_completion_date ELSE t.order_completion_date END AS order_completion_date,
         CASE WHEN b._s IS NOT NULL THEN b.order_status ELSE t.order_status END AS order_status,
         CASE WHEN b._s IS NOT NULL THEN TIMESTAMP '{run_ts}' ELSE t.load_dttm END AS load_dttm,
         CASE WHEN t.order_id IS NULL THEN 'insert' WHEN b._s IS NOT NULL THEN 'update' END AS action
  FROM f_order t FULL JOIN fact_batch b ON {_and([f"t.{c} = b.{c}" for c in k])}
),
f_order_out AS (
  SELECT CAST(coalesce(order_id, (SELECT coalesce(max(order_id), 0) FROM f_order)
           + row_number() OVER (PARTITION BY order_id IS NULL
                                ORDER BY {", ".join(c + " NULLS FIRST" for c in k)})) AS BIGINT) AS order_id,
         {", ".join(c for c in F_ORDER.columns if c != "order_id")}, action
  FROM fact_joined
)"""


def _fact_view_sql(fact: str, extra: str = "") -> str:
    return f"""
SELECT f.order_id, c.customer_name, c.customer_email, k.craftsman_name, k.craftsman_email,
       p.product_name, p.product_description, p.product_price,
       f.order_created_date, f.order_completion_date, f.order_status, f.load_dttm{extra}
FROM {fact} f
LEFT JOIN d_customer_out c ON c.customer_id = f.customer_id
LEFT JOIN d_craftsman_out k ON k.craftsman_id = f.craftsman_id
LEFT JOIN d_product_out p ON p.product_id = f.product_id"""


def _load_ctes(run_ts: str, touch: str = "always") -> str:
    from craftdw.sources.feeds import UNION_SOURCES_SQL

    dims = ",".join(_dimension_merge_cte(s, run_ts, touch) for s in DIMENSIONS)
    return f"WITH canon AS ({UNION_SOURCES_SQL}),{dims},{_fact_merge_cte(run_ts)}"


def _dimension_sql(spec: TableSpec, run_ts: str, touch: str = "always") -> str:
    from craftdw.sources.feeds import UNION_SOURCES_SQL

    cols = ", ".join(spec.columns)
    return (
        f"WITH canon AS ({UNION_SOURCES_SQL}),{_dimension_merge_cte(spec, run_ts, touch)}\n"
        f"SELECT {cols} FROM {spec.name}_out"
    )


_RUN_TS = "2024-01-02 10:00:00"
LOAD_WAREHOUSE_SQL = _load_ctes(_RUN_TS) + _fact_view_sql("f_order_out")
MERGE_FACT_ORDER_SQL = (
    _load_ctes(_RUN_TS)
    + _fact_view_sql("f_order_out", ", f.action")
    + "\nWHERE f.action IS NOT NULL"
)
MERGE_DIM_CRAFTSMAN_SQL = _dimension_sql(D_CRAFTSMAN, _RUN_TS)
MERGE_DIM_PRODUCT_SQL = _dimension_sql(D_PRODUCT, _RUN_TS)
MERGE_DIM_CUSTOMER_SQL = _dimension_sql(D_CUSTOMER, _RUN_TS)
MERGE_DIMS_CHANGED_ONLY_SQL = _dimension_sql(D_CUSTOMER, _RUN_TS, touch="changed")


def export_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact as one folder per creation month and read it back.

    Rows are range-partitioned on (month, order id) before the write, so each
    task writes one contiguous slice: a month spreads over several tasks when
    it is large, and small months do not scatter into a file per task.
    """
    out = fact.withColumn("report_period", report_period("order_created_date"))
    (
        out.repartitionByRange("report_period", "order_id")
        .write.mode("errorifexists")
        .partitionBy("report_period")
        .parquet(path)
    )
    schema = F_ORDER.schema.add("report_period", "string")
    return fact.sparkSession.read.schema(schema).parquet(path)
# A load restarted at 11:00 on the written dimensions equals one clean load then.
LOAD_WAREHOUSE_RESTART_SQL = _load_ctes("2024-01-02 11:00:00") + _fact_view_sql("f_order_out")


def _distinct_dimension_rows_sql() -> str:
    from craftdw.sources.feeds import UNION_SOURCES_SQL

    return f"""WITH canon AS ({UNION_SOURCES_SQL})
SELECT DISTINCT 'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS email,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DECIMAL(15,2)) AS price,
       craftsman_address AS address, craftsman_birthday AS birthday, CAST(NULL AS VARCHAR) AS type
FROM canon WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
UNION ALL
SELECT DISTINCT 'product', product_name, NULL, product_description, product_price, NULL, NULL, product_type
FROM canon WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
UNION ALL
SELECT DISTINCT 'customer', customer_name, customer_email, NULL, NULL, customer_address, customer_birthday, NULL
FROM canon WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL"""


DISTINCT_DIMENSION_ROWS_SQL = _distinct_dimension_rows_sql()
