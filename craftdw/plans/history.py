"""Every version of dimension rows that the warehouse itself overwrites.

A version table holds a row per dimension row and version, valid from one load until
the next one that changed it.  It is carried forward after each load from the rows
that the load stamped, so loads must stamp changed rows only (``touch="changed"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.functions.columns import stamp
from craftdw.plans.second_batch import two_loads_sql
from craftdw.schemas import TableSpec


def start_history(dimension: DataFrame, spec: TableSpec) -> DataFrame:
    """One open version of each dimension row, valid from its load stamp."""
    kept = [c for c in spec.columns if c != "load_dttm"]
    return dimension.select(*kept, F.col("load_dttm").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def advance_history(history: DataFrame, dimension: DataFrame, spec: TableSpec, run_ts: str) -> DataFrame:
    """The version table after a load at ``run_ts`` that left ``dimension``.

    Rows stamped by the load start a version and end the open one of the same id.
    Everything else stays, so only changed rows are looked up.
    """
    at = stamp(run_ts)
    new = start_history(dimension.where(F.col("load_dttm") == at), spec)
    changed = new.select(spec.id_col).distinct().withColumn("_changed", F.lit(True))
    ends = F.col("valid_to").isNull() & F.col("_changed").isNotNull()
    kept = history.join(changed, spec.id_col, "left").withColumn("valid_to", F.when(ends, at).otherwise(F.col("valid_to")))
    return kept.select(*history.columns).unionByName(new)


def value_at(rows: DataFrame, history: DataFrame, spec: TableSpec, date: str, column: str, name: str) -> DataFrame:
    """Add ``name``, the value that ``column`` had on ``date``, and ``current_<name>``, its latest value.

    The version that applies is the latest one that starts on or before the date; with
    none, the first.  A NULL in it stays NULL.  A dimension row's versions travel as one
    array, at most one entry per load, so no row is paired with more than one partner.
    """
    version = F.struct("valid_from", F.col(column).alias("value"))
    versions = history.groupBy(spec.id_col).agg(F.array_sort(F.collect_list(version)).alias("_versions"))
    earlier = F.filter("_versions", lambda v: v["valid_from"].cast("date") <= F.col(date))
    applies = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.get("_versions", F.lit(0)))
    latest = F.try_element_at("_versions", F.lit(-1))
    joined = rows.join(versions, spec.id_col, "left")
    return joined.withColumns({name: applies["value"], f"current_{name}": latest["value"]}).drop("_versions")


_VERSIONS = """
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM (
  SELECT * EXCLUDE (load_dttm), load_dttm AS valid_from FROM given_d_customer
  UNION ALL
  SELECT n.* EXCLUDE (load_dttm), TIMESTAMP '2024-01-02 10:00:00'
  FROM d_customer n LEFT JOIN given_d_customer o USING (customer_id)
  WHERE o.customer_email IS NULL OR n.customer_address IS DISTINCT FROM o.customer_address
     OR n.customer_birthday IS DISTINCT FROM o.customer_birthday
  UNION ALL
  SELECT n.* EXCLUDE (load_dttm, action), TIMESTAMP '2024-01-16 10:00:00'
  FROM d_customer_out n LEFT JOIN d_customer o USING (customer_id)
  WHERE o.customer_email IS NULL OR n.customer_address IS DISTINCT FROM o.customer_address
     OR n.customer_birthday IS DISTINCT FROM o.customer_birthday
)"""
CUSTOMER_VERSION_HISTORY_SQL = two_loads_sql(_VERSIONS)

ORDER_ADDRESS_AT_CREATION_SQL = two_loads_sql(f"""
SELECT f.order_id, c.customer_name, c.customer_email, f.order_created_date,
       CASE WHEN count(v.customer_id) FILTER (WHERE CAST(v.valid_from AS DATE) <= f.order_created_date) > 0
            THEN arg_max_null(v.customer_address, v.valid_from) FILTER (WHERE CAST(v.valid_from AS DATE) <= f.order_created_date)
            ELSE arg_min_null(v.customer_address, v.valid_from) END AS address_at_creation,
       c.customer_address AS current_address
FROM f_order_out f JOIN d_customer_out c USING (customer_id) JOIN ({_VERSIONS}) v USING (customer_id)
GROUP BY ALL""")
