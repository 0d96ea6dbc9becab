"""Data-quality audits of the raw feeds and of what a load changes.

Whole-row comparisons ("distinct rows", "the same row in two sources") are
two-level aggregations: first group by the whole row, then by the id or
source, so NULLs compare equal and every step combines on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.functions.columns import report_period, status_stage
from craftdw.functions.text import normal_name
from craftdw.operators.merge import key_not_null, survivors
from craftdw.schemas import (
    CANONICAL_COLS,
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    ORDER_BUSINESS_KEY,
)
from craftdw.sources.feeds import conformed_feeds
from craftdw.sources.tables import Feeds


def feed_null_profile(feeds: Feeds) -> DataFrame:
    """Rows and NULLs per column of every raw feed table (one aggregate per table)."""
    parts = []
    for name, df in feeds.tables().items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)"),
                F.col("_rows").alias("rows"),
            ).select("table_name", "column_name", "rows", "nulls")
        )
    return reduce(DataFrame.unionByName, parts)


# Identifying id checked in each source table.
SOURCE_IDS = {
    "craft_market_craftsmans": "craftsman_id",
    "craft_market_customers": "customer_id",
    "external_customers": "customer_id",
    "craft_market_wide": "order_id",
    "craft_market_orders_customers": "order_id",
    "craft_market_orders": "order_id",
    "craft_products_orders": "order_id",
}


def source_key_violations(feeds: Feeds) -> DataFrame:
    """Source ids that are NULL or on two or more rows, with rows and distinct whole rows."""
    parts = []
    tables = feeds.tables()
    for name, id_col in SOURCE_IDS.items():
        df = tables[name]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = whole.groupBy(id_col).agg(
            F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_id.filter(F.col(id_col).isNull() | (F.col("rows") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col(id_col).alias("id_value"),
                "rows",
                "distinct_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_feed_orders(feeds: Feeds) -> DataFrame:
    """Source orders the conform joins drop, with the partner that is missing."""

    def missing(orders, partner, on, source, what):
        return orders.join(partner.select(*on).distinct(), on, "left_anti").select(
            F.lit(source).alias("source"), "order_id", F.lit(what).alias("missing")
        )

    parts = [
        missing(
            feeds.craft_market_orders_customers,
            feeds.craft_market_masters_products,
            ["product_id", "craftsman_id"],
            2,
            "catalogue",
        ),
        missing(feeds.craft_market_orders, feeds.craft_market_craftsmans, ["craftsman_id"], 3, "craftsman"),
        missing(feeds.craft_market_orders, feeds.craft_market_customers, ["customer_id"], 3, "customer"),
        missing(feeds.craft_products_orders, feeds.external_customers, ["customer_id"], 4, "customer"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _tagged(feeds: Feeds) -> DataFrame:
    parts = [df.withColumn("source", F.lit(n)) for n, df in conformed_feeds(feeds).items()]
    return reduce(DataFrame.unionByName, parts)


def cross_feed_duplicate_orders(feeds: Feeds) -> DataFrame:
    """Source order ids arriving through two or more sources after conforming.

    Each distinct conformed row keeps a bitmask of the sources holding it
    (``bit_or``, combined map-side); per order id the masks are OR-ed again and
    their set bits counted, so no group ever gathers a list of rows.
    """
    per_row = _tagged(feeds).groupBy(*CANONICAL_COLS).agg(
        F.bit_or(F.expr("shiftleft(1, source - 1)")).alias("mask")
    )
    return (
        per_row.groupBy("order_id")
        .agg(
            F.bit_count(F.bit_or("mask")).cast("long").alias("sources"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_status").alias("statuses"),
        )
        .filter(F.col("sources") >= 2)
    )


def feed_volume(feeds: Feeds) -> DataFrame:
    """Rows per source before and after deduplication, and rows no other source holds.

    One shuffle: each distinct canonical row is grouped once with its count
    per source; a single global aggregate then sums those per source.
    """
    sources = [1, 2, 3, 4]
    per_row = _tagged(feeds).groupBy(*CANONICAL_COLS).agg(
        *[F.count_if(F.col("source") == n).alias(f"n{n}") for n in sources]
    )
    holders = reduce(lambda a, b: a + b, [(F.col(f"n{n}") > 0).cast("int") for n in sources])
    totals = per_row.agg(
        *[F.sum(f"n{n}").alias(f"conformed{n}") for n in sources],
        *[F.count_if(F.col(f"n{n}") > 0).alias(f"distinct{n}") for n in sources],
        *[F.count_if((F.col(f"n{n}") > 0) & (holders == 1)).alias(f"exclusive{n}") for n in sources],
        F.count(F.lit(1)).alias("distinct0"),
    )
    rows = ", ".join(
        f"{n}, conformed{n}, distinct{n}, exclusive{n}" for n in sources
    ) + ", 0, conformed1 + conformed2 + conformed3 + conformed4, distinct0, CAST(NULL AS BIGINT)"
    return totals.select(
        F.expr(f"stack(5, {rows}) as (source, conformed_rows, distinct_rows, exclusive_rows)")
    ).select(
        F.col("source").cast("int"),
        F.col("conformed_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("exclusive_rows").cast("long"),
    )


def dimension_version_conflicts(canonical: DataFrame) -> DataFrame:
    """Dimension keys arriving with two or more attribute versions in the batch."""
    shape = {
        "craftsman": (D_CRAFTSMAN, "craftsman_name", "craftsman_email", None, None),
        "customer": (D_CUSTOMER, "customer_name", "customer_email", None, None),
        "product": (D_PRODUCT, "product_name", None, "product_description", "product_price"),
    }
    parts = []
    for dim, (spec, name, email, desc, price) in shape.items():
        rows = canonical.filter(key_not_null(canonical, spec.key))
        versions = (
            rows.select(*spec.key, *spec.updated)
            .distinct()
            .groupBy(*spec.key)
            .agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2)
        )

        def pick(c, t):
            return F.col(c) if c else F.lit(None).cast(t)

        parts.append(
            versions.select(
                F.lit(dim).alias("dimension"),
                pick(name, "string").alias("name"),
                pick(email, "string").alias("email"),
                pick(desc, "string").alias("description"),
                pick(price, "decimal(15,2)").alias("price"),
                "versions",
            )
        )
    return reduce(DataFrame.unionByName, parts)


FACT_BUSINESS_KEY = [
    "customer_name",
    "customer_email",
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "order_created_date",
]


def fact_key_collisions(canonical: DataFrame) -> DataFrame:
    """Fact keys delivered more than once, with the number of (completion, status) versions."""
    staged = canonical.filter(key_not_null(canonical, ORDER_BUSINESS_KEY))
    per_version = staged.groupBy(
        *FACT_BUSINESS_KEY, "order_completion_date", "order_status"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*FACT_BUSINESS_KEY)
        .agg(F.sum("n").cast("long").alias("batch_rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("batch_rows") >= 2)
    )


def near_duplicate_people(canonical: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Customers kept apart by exact matching although their names normalise alike."""
    people = (
        canonical.select("customer_name", "customer_email")
        .unionByName(d_customer.select("customer_name", "customer_email"))
        .filter(F.col("customer_email").isNotNull() & F.col("customer_name").isNotNull())
        .distinct()
    )
    return (
        people.withColumn("normal_name", normal_name("customer_name"))
        .groupBy("customer_email", "normal_name")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .filter(F.col("spellings") >= 2)
    )


def dimension_change_audit(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Attributes of existing dimension rows that a load changed, old and new as text."""
    parts = []
    for spec in DIMENSIONS:
        old = before[spec.name].select(spec.id_col, *[F.col(c).alias(f"o_{c}") for c in spec.updated])
        new = after[spec.name].select(spec.id_col, *[F.col(c).alias(f"n_{c}") for c in spec.updated])
        j = old.join(new, spec.id_col)
        changes = F.array_compact(
            F.array(
                *[
                    F.when(
                        ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")),
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"o_{c}").cast("string").alias("old_value"),
                            F.col(f"n_{c}").cast("string").alias("new_value"),
                        ),
                    )
                    for c in spec.updated
                ]
            )
        )
        parts.append(
            j.select(
                F.lit(spec.kind).alias("dimension"),
                F.col(spec.id_col).alias("surrogate_id"),
                F.explode(changes).alias("c"),
            ).select("dimension", "surrogate_id", "c.column_name", "c.old_value", "c.new_value")
        )
    return reduce(DataFrame.unionByName, parts)


def reopened_report_months(touched: DataFrame, given_fact: DataFrame) -> DataFrame:
    """Fact rows a load inserted or updated per creation month, and how many really changed."""
    old = given_fact.select(
        "order_id",
        F.col("order_completion_date").alias("o_completion"),
        F.col("order_status").alias("o_status"),
    )
    j = touched.join(old, "order_id", "left")
    really = (F.col("action") == "update") & (
        ~F.col("order_completion_date").eqNullSafe(F.col("o_completion"))
        | ~F.col("order_status").eqNullSafe(F.col("o_status"))
    )
    return (
        j.withColumn("report_period", report_period("order_created_date"))
        .groupBy("report_period")
        .agg(
            F.count_if(F.col("action") == "insert").alias("inserted"),
            F.count_if(F.col("action") == "update").alias("updated"),
            F.count_if(really).alias("changed"),
        )
    )


def repriced_products(d_product: DataFrame) -> DataFrame:
    """Products (name and description) held by two or more product rows, with their prices."""
    return (
        d_product.groupBy("product_name", "product_description")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("product_price").alias("prices"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
        )
        .filter(F.col("_rows") >= 2)
        .drop("_rows")
    )


def status_regressions(facts: DataFrame, given_fact: DataFrame) -> DataFrame:
    """Existing orders whose surviving batch status is earlier in the life cycle than before."""
    batch = survivors(facts, F_ORDER.key, F_ORDER.updated).select(
        *F_ORDER.key, F.col("order_status").alias("new_status")
    )
    old = given_fact.select("order_id", *F_ORDER.key, F.col("order_status").alias("old_status"))
    j = old.join(batch, list(F_ORDER.key))
    regress = status_stage("new_status") < status_stage("old_status")
    return j.filter(regress).select("order_id", "old_status", "new_status")


# DuckDB statements over the raw feeds and the given star stating what the
# audits return; the test suite runs them against the Spark jobs.
def _build_sql() -> dict[str, str]:
    from craftdw.plans.warehouse import _dimension_merge_cte, _load_ctes
    from craftdw.schemas import CANONICAL_COLS as C
    from craftdw.schemas import FEED_SCHEMAS
    from craftdw.sources.feeds import TAGGED_SOURCES_SQL, UNION_SOURCES_SQL

    cols = ", ".join(C)
    canon = f"WITH canon AS ({UNION_SOURCES_SQL})\n"
    out = {}
    out["feed_null_profile"] = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {t}"
        for t, schema in FEED_SCHEMAS.items()
        for c in schema.fieldNames()
    )
    out["source_key_violations"] = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, {i} AS id_value, CAST(sum(n) AS BIGINT) AS rows, "
        f"CAST(count(*) AS BIGINT) AS distinct_rows FROM ("
        f"SELECT {i}, count(*) AS n FROM {t} GROUP BY {', '.join(FEED_SCHEMAS[t].fieldNames())}) "
        f"GROUP BY {i} HAVING sum(n) > 1 OR {i} IS NULL"
        for t, i in SOURCE_IDS.items()
    )
    out["orphan_feed_orders"] = """
SELECT DISTINCT * FROM (
  SELECT CAST(2 AS INTEGER) AS source, o.order_id, 'catalogue' AS missing
  FROM craft_market_orders_customers o WHERE NOT EXISTS (
    SELECT 1 FROM craft_market_masters_products c
    WHERE c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id)
  UNION ALL
  SELECT 3, o.order_id, 'craftsman' FROM craft_market_orders o WHERE NOT EXISTS (
    SELECT 1 FROM craft_market_craftsmans k WHERE k.craftsman_id = o.craftsman_id)
  UNION ALL
  SELECT 3, o.order_id, 'customer' FROM craft_market_orders o WHERE NOT EXISTS (
    SELECT 1 FROM craft_market_customers u WHERE u.customer_id = o.customer_id)
  UNION ALL
  SELECT 4, o.order_id, 'customer' FROM craft_products_orders o WHERE NOT EXISTS (
    SELECT 1 FROM external_customers u WHERE u.customer_id = o.customer_id)
)"""
    out["cross_feed_duplicate_orders"] = f"""
WITH tagged AS ({TAGGED_SOURCES_SQL}),
s AS (SELECT order_id, count(DISTINCT source) AS sources FROM tagged GROUP BY order_id
      HAVING count(DISTINCT source) >= 2),
r AS (SELECT order_id, count(*) AS rows, count(DISTINCT order_status) AS statuses
      FROM (SELECT DISTINCT {cols} FROM tagged) GROUP BY order_id)
SELECT s.order_id, CAST(s.sources AS BIGINT) AS sources, CAST(r.rows AS BIGINT) AS rows,
       CAST(r.statuses AS BIGINT) AS statuses
FROM s JOIN r USING (order_id)"""
    out["feed_volume"] = f"""
WITH tagged AS ({TAGGED_SOURCES_SQL}),
g AS (SELECT source, {cols}, count(*) AS n FROM tagged GROUP BY source, {cols}),
h AS (SELECT *, count(*) OVER (PARTITION BY {cols}) AS holders FROM g)
SELECT CAST(source AS INTEGER) AS source, CAST(sum(n) AS BIGINT) AS conformed_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE holders = 1) AS BIGINT) AS exclusive_rows
FROM h GROUP BY source
UNION ALL
SELECT 0, CAST(sum(n) AS BIGINT), (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM tagged)),
       CAST(NULL AS BIGINT)
FROM g"""
    out["dimension_version_conflicts"] = canon + """
SELECT 'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS email,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DECIMAL(15,2)) AS price,
       CAST(count(*) AS BIGINT) AS versions
FROM (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday
      FROM canon WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL)
GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_name, customer_email, NULL, NULL, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday
      FROM canon WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL)
GROUP BY customer_name, customer_email HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_name, NULL, product_description, product_price, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT product_name, product_description, product_price, product_type FROM canon
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL)
GROUP BY product_name, product_description, product_price HAVING count(*) >= 2"""
    key_filter = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_BUSINESS_KEY)
    fk = ", ".join(FACT_BUSINESS_KEY)
    out["fact_key_collisions"] = canon + f"""
SELECT {fk}, CAST(sum(n) AS BIGINT) AS batch_rows, CAST(count(*) AS BIGINT) AS versions FROM (
  SELECT {fk}, order_completion_date, order_status, count(*) AS n FROM canon WHERE {key_filter}
  GROUP BY {fk}, order_completion_date, order_status
) GROUP BY {fk} HAVING sum(n) >= 2"""
    missing = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ORDER_BUSINESS_KEY)
    out["quarantine_null_keys"] = canon + f"""
SELECT {cols}, concat_ws(',', {missing}) AS missing_key FROM canon WHERE NOT ({key_filter})"""
    out["resolve_surrogate_keys"] = canon + """
SELECT s.order_id, s.order_created_date, s.order_status, p.product_id, k.craftsman_id, c.customer_id
FROM canon s
LEFT JOIN d_product p ON p.product_name = s.product_name
     AND p.product_description = s.product_description AND p.product_price = s.product_price
LEFT JOIN d_craftsman k ON k.craftsman_name = s.craftsman_name AND k.craftsman_email = s.craftsman_email
LEFT JOIN d_customer c ON c.customer_name = s.customer_name AND c.customer_email = s.customer_email"""
    out["assign_new_customer_ids"] = canon + """
SELECT customer_name, customer_email,
       CAST((SELECT coalesce(max(customer_id), 0) FROM d_customer)
            + row_number() OVER (ORDER BY customer_name, customer_email) AS BIGINT) AS customer_id
FROM (SELECT DISTINCT customer_name, customer_email FROM canon
      WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL) n
WHERE NOT EXISTS (SELECT 1 FROM d_customer d
                  WHERE d.customer_name = n.customer_name AND d.customer_email = n.customer_email)"""
    out["near_duplicate_people"] = canon + r"""
, people AS (
  SELECT DISTINCT customer_name, customer_email FROM (
    SELECT customer_name, customer_email FROM canon
    UNION ALL SELECT customer_name, customer_email FROM d_customer)
  WHERE customer_email IS NOT NULL AND customer_name IS NOT NULL
)
SELECT customer_email, normal_name, CAST(count(*) AS BIGINT) AS spellings FROM (
  SELECT customer_email,
         regexp_replace(regexp_replace(replace(lower(nfc_normalize(customer_name)), 'ё', 'е'),
                        '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS normal_name
  FROM people)
GROUP BY customer_email, normal_name HAVING count(*) >= 2"""
    ts = "2024-01-02 10:00:00"
    load = _load_ctes(ts)
    audit_parts = []
    for spec in DIMENSIONS:
        for c in spec.updated:
            audit_parts.append(
                f"SELECT '{spec.kind}' AS dimension, o.{spec.id_col} AS surrogate_id, "
                f"'{c}' AS column_name, CAST(o.{c} AS VARCHAR) AS old_value, "
                f"CAST(n.{c} AS VARCHAR) AS new_value "
                f"FROM {spec.name} o JOIN {spec.name}_out n ON n.{spec.id_col} = o.{spec.id_col} "
                f"WHERE o.{c} IS DISTINCT FROM n.{c}"
            )
    out["dimension_change_audit"] = load + "\n" + "\nUNION ALL\n".join(audit_parts)
    out["reopened_report_months"] = load + """
SELECT strftime(n.order_created_date, '%Y-%m') AS report_period,
       CAST(count(*) FILTER (WHERE n.action = 'insert') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE n.action = 'update') AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE n.action = 'update' AND (
            n.order_completion_date IS DISTINCT FROM o.order_completion_date
            OR n.order_status IS DISTINCT FROM o.order_status)) AS BIGINT) AS changed
FROM f_order_out n LEFT JOIN f_order o ON o.order_id = n.order_id
WHERE n.action IS NOT NULL GROUP BY 1"""
    out["repriced_products"] = (
        canon.rstrip("\n") + "," + _dimension_merge_cte(D_PRODUCT, ts) + """
SELECT product_name, product_description, CAST(count(DISTINCT product_price) AS BIGINT) AS prices,
       min(product_price) AS min_price, max(product_price) AS max_price
FROM d_product_out GROUP BY product_name, product_description HAVING count(*) >= 2"""
    )
    stage = "CASE {s} WHEN 'created' THEN 0 WHEN 'in progress' THEN 1 WHEN 'delivery' THEN 2 WHEN 'done' THEN 3 END"
    fkey = " AND ".join(f"o.{c} = b.{c}" for c in F_ORDER.key)
    out["status_regressions"] = load + f"""
SELECT o.order_id, o.order_status AS old_status, b.order_status AS new_status
FROM f_order o JOIN fact_batch b ON {fkey}
WHERE {stage.format(s='b.order_status')} < {stage.format(s='o.order_status')}"""
    out["export_fact_by_month"] = load + """
SELECT strftime(order_created_date, '%Y-%m') AS report_period, CAST(count(*) AS BIGINT) AS rows
FROM f_order_out GROUP BY 1"""
    return out


AUDIT_SQL = _build_sql()
FEED_NULL_PROFILE_SQL = AUDIT_SQL["feed_null_profile"]
SOURCE_KEY_VIOLATIONS_SQL = AUDIT_SQL["source_key_violations"]
ORPHAN_FEED_ORDERS_SQL = AUDIT_SQL["orphan_feed_orders"]
CROSS_FEED_DUPLICATE_ORDERS_SQL = AUDIT_SQL["cross_feed_duplicate_orders"]
FEED_VOLUME_SQL = AUDIT_SQL["feed_volume"]
DIMENSION_VERSION_CONFLICTS_SQL = AUDIT_SQL["dimension_version_conflicts"]
FACT_KEY_COLLISIONS_SQL = AUDIT_SQL["fact_key_collisions"]
QUARANTINE_NULL_KEYS_SQL = AUDIT_SQL["quarantine_null_keys"]
RESOLVE_SURROGATE_KEYS_SQL = AUDIT_SQL["resolve_surrogate_keys"]
ASSIGN_NEW_CUSTOMER_IDS_SQL = AUDIT_SQL["assign_new_customer_ids"]
NEAR_DUPLICATE_PEOPLE_SQL = AUDIT_SQL["near_duplicate_people"]
DIMENSION_CHANGE_AUDIT_SQL = AUDIT_SQL["dimension_change_audit"]
REOPENED_REPORT_MONTHS_SQL = AUDIT_SQL["reopened_report_months"]
REPRICED_PRODUCTS_SQL = AUDIT_SQL["repriced_products"]
STATUS_REGRESSIONS_SQL = AUDIT_SQL["status_regressions"]
EXPORT_FACT_BY_MONTH_SQL = AUDIT_SQL["export_fact_by_month"]
