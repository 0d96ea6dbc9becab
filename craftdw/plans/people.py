"""Customers that the exact-match load keeps apart although they are one person."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftdw.functions.text import clean_name, normal_name
from craftdw.operators.graph import components
from craftdw.plans.warehouse import _RUN_TS, _load_ctes
from craftdw.sources.tables import Star

# --- same e-mail, same name but for its spelling --------------------------------


@dataclass
class MergedCustomers:
    """The repaired tables, which id became which, and the people before the repair."""

    d_customer: DataFrame
    f_order: DataFrame
    id_map: DataFrame
    people: DataFrame


def merge_duplicate_customers(star: Star) -> MergedCustomers:
    """Keep one dimension row per person and move the others' orders to it.

    A person is an e-mail (exact) and a normal name.  The row loaded last remains, of
    several the one with the smallest id.  ``id_map`` holds only ids that disappear, so
    the fact is joined to a small table whatever the dimension's size.  Rows without
    e-mail or name stay as they are.
    """
    named = star.d_customer.withColumn("normal_name", normal_name("customer_name"))
    alone = F.when(F.col("customer_email").isNull() | F.col("customer_name").isNull(), F.col("customer_id"))
    person = ["customer_email", "normal_name", "_alone"]
    remaining = F.max_by("customer_id", F.struct("load_dttm", -F.col("customer_id"))).alias("remaining_id")
    people = named.withColumn("_alone", alone).groupBy(*person).agg(
        remaining, F.count(F.lit(1)).alias("merged_rows"), F.collect_set("customer_id").alias("ids")
    )
    moved = people.where("merged_rows > 1").select("remaining_id", F.explode("ids").alias("customer_id"))
    id_map = moved.where("customer_id <> remaining_id").select("customer_id", "remaining_id")
    orders = star.f_order.join(id_map, "customer_id", "left")
    orders = orders.withColumn("customer_id", F.coalesce("remaining_id", "customer_id")).select(star.f_order.columns)
    customers = star.d_customer.join(id_map, "customer_id", "left_anti").select(star.d_customer.columns)
    return MergedCustomers(customers, orders, id_map, people.drop("ids", "_alone"))


def orders_per_person(people: DataFrame, star: Star) -> DataFrame:
    """Orders and spend of each person in the repaired star; 0 for those without orders."""
    prices = star.d_product.select("product_id", "product_price")
    spent = star.f_order.join(prices, "product_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("count_order"), F.sum("product_price").alias("customer_money")
    )
    joined = people.join(spent, F.col("remaining_id") == F.col("customer_id"), "left")
    return joined.select(
        "customer_email",
        "normal_name",
        "merged_rows",
        F.coalesce("count_order", F.lit(0)).cast("long").alias("count_order"),
        F.coalesce("customer_money", F.lit(0)).cast("decimal(18,2)").alias("customer_money"),
    )


_NORMAL_NAME = r"""regexp_replace(regexp_replace(replace(lower(nfc_normalize(customer_name)), 'ё', 'е'),
                        '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"""
MERGE_DUPLICATE_CUSTOMERS_SQL = _load_ctes(_RUN_TS) + f"""
SELECT customer_email, normal_name, CAST(count(*) AS BIGINT) AS merged_rows,
       CAST(sum(orders) AS BIGINT) AS count_order, CAST(sum(money) AS DECIMAL(18,2)) AS customer_money
FROM (
  SELECT c.customer_email, {_NORMAL_NAME} AS normal_name, count(f.order_id) AS orders,
         coalesce(sum(p.product_price), 0) AS money
  FROM d_customer_out c LEFT JOIN f_order_out f USING (customer_id) LEFT JOIN d_product_out p USING (product_id)
  GROUP BY c.customer_id, c.customer_email, c.customer_name
) GROUP BY customer_email, normal_name"""


# --- names that differ by typing errors ------------------------------------------

ERRORS = 2


def _part(name: Column, length: Column, i: int, shift: int = 0) -> Column:
    """Hash of part i of a name of ``length`` characters cut into ERRORS + 1, read ``shift`` characters further on."""
    edge = [F.floor(length * k / (ERRORS + 1)).cast("int") for k in (i, i + 1)]
    return F.xxhash64(length, F.lit(i), F.substring(name, edge[0] + shift + 1, edge[1] - edge[0]))


def _shifts(shorter: int, i: int) -> range:
    """How far part i may have moved in a name ``shorter`` characters longer.

    Edits before a part move it and edits behind it make up for the rest of the difference
    in length.  Of the parts that stayed as they were, one has at most i edits before it
    and ERRORS - i behind it, so no other places need to be searched.
    """
    after = ERRORS - i
    return range(max(-i, shorter - after), min(i, shorter + after) + 1)


def _similar_names(named: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows (vertex, shared, name) with equal ``shared`` and names at most ERRORS edits apart.

    Two edits leave one of three parts of the shorter name as it was.  Names are compared
    only where such a part agrees, so a shared birthday does not pair all who have it.
    Equal hashes of different parts and parts sought beyond either end of a name only add
    candidates, which the edit distance then rejects.

    A name has many parts, which the planner does not see in its estimates; the merge
    hint keeps it from broadcasting them.
    """
    several = named.groupBy("shared").agg(F.count(F.lit(1)).alias("names")).where("names > 1").hint("merge")
    alike = named.join(several, "shared", "left_semi").checkpoint()
    length = F.length("name")
    kept = F.array(*[_part(F.col("name"), length, i) for i in range(ERRORS + 1)])
    sought = F.array(
        *[
            _part(F.col("name"), length - shorter, i, shift)
            for shorter in range(ERRORS + 1)
            for i in range(ERRORS + 1)
            for shift in _shifts(shorter, i)
        ]
    )
    left = alike.select("shared", F.col("vertex").alias("a"), F.col("name").alias("name_a"), F.explode(kept).alias("key"))
    right = alike.select("shared", F.col("vertex").alias("b"), F.col("name").alias("name_b"), F.explode(F.array_distinct(sought)).alias("key"))
    met = left.join(right.hint("merge"), ["shared", "key"]).where("a <> b")
    return met.where(F.levenshtein("name_a", "name_b", ERRORS) >= 0).select("a", "b").distinct()


def probable_same_customers(customers: DataFrame) -> DataFrame:
    """Group customers whose names are at most two edits apart and who share an e-mail or a birthday.

    Names are compared in Unicode NFC form and lower case, with single blanks inside.
    Everybody with the same name and e-mail, or the same name and birthday, meets in one
    vertex, so a common name costs no more than a rare one.  Returns one row per customer
    in a group of two or more: name and e-mail, those of the group's smallest row
    (group_email, group_name), and group_size.  Rows without a name are in no group.
    """
    named = customers.where("customer_name IS NOT NULL").select(
        "customer_name", "customer_email", clean_name("customer_name").alias("name"), F.col("customer_birthday").cast("string").alias("birthday")
    )

    def vertex(kind: str, value: str) -> Column:
        shared = F.concat(F.lit(f"{kind}:"), F.col(value))
        return F.when(shared.isNotNull(), F.struct(F.md5(F.concat_ws("\n", shared, "name")).alias("vertex"), shared.alias("shared"), "name"))

    rows = named.withColumns({"email": vertex("email", "customer_email"), "born": vertex("birthday", "birthday")}).checkpoint()
    vertices = rows.select(F.explode(F.array_compact(F.array("email", "born"))).alias("v")).select("v.*").distinct()
    both = rows.select(F.col("email.vertex").alias("a"), F.col("born.vertex").alias("b")).dropna()
    groups = components(_similar_names(vertices).unionByName(both))

    own = F.coalesce("email.vertex", "born.vertex").alias("vertex")
    member = rows.select("customer_name", "customer_email", own).where("vertex IS NOT NULL").join(groups, "vertex", "left")
    member = member.withColumn("component", F.coalesce("component", "vertex"))
    first = F.min(F.struct("customer_email", "customer_name")).alias("first")
    sizes = member.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"), first).where("group_size > 1")
    return member.join(sizes, "component").select(
        "customer_name",
        "customer_email",
        F.col("first.customer_email").alias("group_email"),
        F.col("first.customer_name").alias("group_name"),
        "group_size",
    )
