"""Conform the four order feeds into the 19-column canonical order record.

Source ids are local to one source system, so every join here stays inside one
feed.  All joins are inner equi-joins: a NULL id never matches and an order
without a partner drops out.  The planner chooses broadcast or sort-merge from
the measured size of each side; with adaptive execution on, a join key held by
one very busy craftsman is split by the skew-join handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.schemas import (
    CANONICAL,
    CANONICAL_COLS,
    CRAFTSMAN_COLS,
    CUSTOMER_COLS,
    ORDER_COLS,
    PRODUCT_COLS,
)
from craftdw.sources.tables import Feeds, check_schema


def _canonical(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(CANONICAL[c].dataType).alias(c) for c in CANONICAL_COLS])


def conform_wide(wide: DataFrame) -> DataFrame:
    """Source 1: the denormalised order table, already one row per order.

    Fails on a missing column or a type mismatch; rows and values pass unchanged.
    """
    return check_schema(wide, CANONICAL, "craft_market_wide")


def conform_paired(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Source 2: orders with customers, joined to the craftsman-product catalogue.

    The join is on product id and craftsman id together.  Order and customer
    columns come from the order table, craftsman and product columns from the
    catalogue; an offer listed twice (two prices) yields two rows.
    """
    o = orders_customers.select(*ORDER_COLS, "craftsman_id", "product_id", *CUSTOMER_COLS)
    c = masters_products.select(*CRAFTSMAN_COLS, *PRODUCT_COLS)
    return _canonical(o.join(c, ["product_id", "craftsman_id"], "inner"))


def conform_normalized(
    orders: DataFrame, craftsmen: DataFrame, customers: DataFrame
) -> DataFrame:
    """Source 3: orders joined to their craftsman and customer tables.

    Order and product columns come from the order table, craftsman and customer
    columns from their own tables; orders missing either partner drop out.
    """
    o = orders.select(*ORDER_COLS, *PRODUCT_COLS, "craftsman_id", "customer_id")
    joined = o.join(craftsmen.select(*CRAFTSMAN_COLS), "craftsman_id", "inner").join(
        customers.select(*CUSTOMER_COLS), "customer_id", "inner"
    )
    return _canonical(joined)


def conform_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Source 4: external product orders joined to their own customer list."""
    o = products_orders.select(*ORDER_COLS, *CRAFTSMAN_COLS, *PRODUCT_COLS, "customer_id")
    return _canonical(o.join(customers.select(*CUSTOMER_COLS), "customer_id", "inner"))


def conformed_feeds(feeds: Feeds) -> dict[int, DataFrame]:
    """Each source's conformed rows, keyed by source number 1-4."""
    return {
        1: conform_wide(feeds.craft_market_wide),
        2: conform_paired(feeds.craft_market_masters_products, feeds.craft_market_orders_customers),
        3: conform_normalized(
            feeds.craft_market_orders, feeds.craft_market_craftsmans, feeds.craft_market_customers
        ),
        4: conform_external(feeds.craft_products_orders, feeds.external_customers),
    }


def all_orders(feeds: Feeds) -> DataFrame:
    """The conformed rows of the four feeds, exact repeats included."""
    return reduce(DataFrame.unionByName, conformed_feeds(feeds).values())


def union_sources(feeds: Feeds) -> DataFrame:
    """Consolidate the four feeds into distinct canonical order rows.

    Rows equal in all 19 columns (NULLs equal, text compared exactly, source
    ids included) are kept once.  The four unions flatten into one plan and a
    single hash aggregate removes repeats, with map-side combining before the
    one shuffle; hashing all 19 columns spreads even a hot craftsman evenly.
    """
    return all_orders(feeds).distinct()


# DuckDB statement for union_sources over the raw feed tables, used by the
# test suite as an independent statement of what consolidation returns.
_CANON_LIST = ", ".join(CANONICAL_COLS)


def _prefixed(groups: list[tuple[str, list[str]]]) -> str:
    return ", ".join(f"{alias}.{c}" for alias, cols in groups for c in cols)


CONFORM_WIDE_SQL = f"SELECT {_CANON_LIST} FROM craft_market_wide"
CONFORM_PAIRED_SQL = f"""
SELECT {_prefixed([("o", ORDER_COLS), ("c", CRAFTSMAN_COLS), ("c", PRODUCT_COLS), ("o", CUSTOMER_COLS)])}
FROM craft_market_orders_customers o
JOIN craft_market_masters_products c ON c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id
"""
CONFORM_NORMALIZED_SQL = f"""
SELECT {_prefixed([("o", ORDER_COLS), ("k", CRAFTSMAN_COLS), ("o", PRODUCT_COLS), ("u", CUSTOMER_COLS)])}
FROM craft_market_orders o
JOIN craft_market_craftsmans k ON k.craftsman_id = o.craftsman_id
JOIN craft_market_customers u ON u.customer_id = o.customer_id
"""
CONFORM_EXTERNAL_SQL = f"""
SELECT {_prefixed([("o", ORDER_COLS), ("o", CRAFTSMAN_COLS), ("o", PRODUCT_COLS), ("u", CUSTOMER_COLS)])}
FROM craft_products_orders o
JOIN external_customers u ON u.customer_id = o.customer_id
"""
CONFORM_SQL = {
    1: CONFORM_WIDE_SQL,
    2: CONFORM_PAIRED_SQL,
    3: CONFORM_NORMALIZED_SQL,
    4: CONFORM_EXTERNAL_SQL,
}
UNION_SOURCES_SQL = "\nUNION\n".join(CONFORM_SQL.values())
TAGGED_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT {n} AS source, * FROM ({q})" for n, q in CONFORM_SQL.items()
)
