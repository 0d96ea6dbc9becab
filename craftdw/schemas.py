"""Table schemas and table specifications.

Every table the library reads or writes is described here once: the canonical
order record, the eight raw feed tables, the star schema, the monthly customer
report and its load log.  Dimension and fact specs carry their business key and
updatable attributes so one merge routine can load every table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ORDER_COLS = ["order_id", "order_created_date", "order_completion_date", "order_status"]
CRAFTSMAN_COLS = [
    "craftsman_id",
    "craftsman_name",
    "craftsman_address",
    "craftsman_birthday",
    "craftsman_email",
]
PRODUCT_COLS = [
    "product_id",
    "product_name",
    "product_description",
    "product_type",
    "product_price",
]
CUSTOMER_COLS = [
    "customer_id",
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
]
CANONICAL_COLS = ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + CUSTOMER_COLS

MONEY = T.DecimalType(15, 2)

_TYPES: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "order_created_date": T.DateType(),
    "order_completion_date": T.DateType(),
    "order_status": T.StringType(),
    "craftsman_id": T.LongType(),
    "craftsman_name": T.StringType(),
    "craftsman_address": T.StringType(),
    "craftsman_birthday": T.DateType(),
    "craftsman_email": T.StringType(),
    "product_id": T.LongType(),
    "product_name": T.StringType(),
    "product_description": T.StringType(),
    "product_type": T.StringType(),
    "product_price": MONEY,
    "customer_id": T.LongType(),
    "customer_name": T.StringType(),
    "customer_address": T.StringType(),
    "customer_birthday": T.DateType(),
    "customer_email": T.StringType(),
    "load_dttm": T.TimestampNTZType(),
}


def struct_of(cols: list[str]) -> T.StructType:
    """Nullable StructType for the named columns, using the shared column types."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in cols])


CANONICAL = struct_of(CANONICAL_COLS)

# Raw feed tables, as the four source systems deliver them.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "craft_market_wide": CANONICAL,
    "craft_market_masters_products": struct_of(CRAFTSMAN_COLS + PRODUCT_COLS),
    "craft_market_orders_customers": struct_of(
        ORDER_COLS + ["craftsman_id", "product_id"] + CUSTOMER_COLS
    ),
    "craft_market_orders": struct_of(
        ORDER_COLS + PRODUCT_COLS + ["craftsman_id", "customer_id"]
    ),
    "craft_market_craftsmans": struct_of(CRAFTSMAN_COLS),
    "craft_market_customers": struct_of(CUSTOMER_COLS),
    "craft_products_orders": struct_of(
        ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + ["customer_id"]
    ),
    "external_customers": struct_of(CUSTOMER_COLS),
}
FEED_TABLES = list(FEED_SCHEMAS)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: surrogate id, business key and attributes a merge overwrites."""

    name: str
    id_col: str
    key: tuple[str, ...]
    updated: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return struct_of(list(self.columns))

    @property
    def kind(self) -> str:
        return self.name.removeprefix("d_").removeprefix("f_")


D_CRAFTSMAN = TableSpec(
    "d_craftsman",
    "craftsman_id",
    ("craftsman_name", "craftsman_email"),
    ("craftsman_address", "craftsman_birthday"),
    tuple(CRAFTSMAN_COLS + ["load_dttm"]),
)
D_PRODUCT = TableSpec(
    "d_product",
    "product_id",
    ("product_name", "product_description", "product_price"),
    ("product_type",),
    tuple(PRODUCT_COLS + ["load_dttm"]),
)
D_CUSTOMER = TableSpec(
    "d_customer",
    "customer_id",
    ("customer_name", "customer_email"),
    ("customer_address", "customer_birthday"),
    tuple(CUSTOMER_COLS + ["load_dttm"]),
)
F_ORDER = TableSpec(
    "f_order",
    "order_id",
    ("product_id", "craftsman_id", "customer_id", "order_created_date"),
    ("order_completion_date", "order_status"),
    (
        "order_id",
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "load_dttm",
    ),
)
DIMENSIONS = (D_CRAFTSMAN, D_PRODUCT, D_CUSTOMER)
STAR_TABLES = ("d_craftsman", "d_product", "d_customer", "f_order")
SPECS = {s.name: s for s in (*DIMENSIONS, F_ORDER)}

# Business-key columns an order needs before it can reach the fact table.
ORDER_BUSINESS_KEY = [
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "customer_name",
    "customer_email",
]

# The monthly customer report: column, type, nullable, description.
REPORT_COLUMNS: list[tuple[str, T.DataType, bool, str]] = [
    ("id", T.LongType(), False, "record id"),
    ("customer_id", T.LongType(), False, "customer id"),
    ("customer_name", T.StringType(), False, "customer full name"),
    ("customer_address", T.StringType(), False, "customer address"),
    ("customer_birthday", T.DateType(), False, "customer date of birth"),
    ("customer_email", T.StringType(), False, "customer e-mail"),
    ("customer_money", MONEY, False, "amount the customer spent in the month"),
    (
        "platform_money",
        T.LongType(),
        False,
        "platform earnings from the customer's purchases in the month (10% of the amount spent)",
    ),
    ("count_order", T.LongType(), False, "number of the customer's orders in the month"),
    ("avg_price_order", T.DecimalType(10, 2), False, "average price of one order in the month"),
    (
        "median_time_order_completed",
        T.DecimalType(10, 1),
        True,
        "median days from order creation to completion in the month",
    ),
    (
        "top_product_category",
        T.StringType(),
        False,
        "the customer's most popular product category in the month",
    ),
    ("popular_craftsman_id", T.LongType(), True, "id of the customer's most popular craftsman"),
    ("count_order_done", T.LongType(), False, "completed orders in the month"),
    ("count_order_not_done", T.LongType(), False, "uncompleted orders in the month"),
    ("count_order_created", T.LongType(), False, "created orders in the month"),
    ("count_order_in_progress", T.LongType(), False, "orders being made in the month"),
    ("count_order_delivery", T.LongType(), False, "orders in delivery in the month"),
    ("report_period", T.StringType(), False, "report period (year and month)"),
]
REPORT_COLS = [c for c, _, _, _ in REPORT_COLUMNS]
REPORT_METRIC_COLS = REPORT_COLS[1:]
REPORT = T.StructType(
    [T.StructField(c, t, True, {"comment": d}) for c, t, _, d in REPORT_COLUMNS]
)
REPORT_REQUIRED = [c for c, _, nullable, _ in REPORT_COLUMNS if not nullable]
REPORT_KEY = ["customer_id", "report_period"]

# The report's load log: one row per refresh that consumed changes.
LOAD_LOG = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("load_dttm", T.TimestampNTZType(), True),
    ]
)
