"""Small hand-built stars for exact tests.  All names, e-mails and addresses
are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from craftdw.schemas import SPECS
from craftdw.sources.tables import Star

T1 = dt.datetime(2024, 1, 1, 10, 0, 0)
T2 = dt.datetime(2024, 1, 2, 10, 0, 0)
D = dt.date


def golden_star(spark, craftsman2_ts=T1, extra_orders=()) -> Star:
    """Seven orders of three customers, two craftsmen and three products."""
    craftsmen = [
        (1, "Craftsman One", "addr c1", D(1980, 1, 1), "c1@example.com", T1),
        (2, "Craftsman Two", "addr c2", D(1981, 2, 2), "c2@example.com", craftsman2_ts),
    ]
    products = [
        (1, "Shirt", "linen shirt", "clothes", Decimal("100.00"), T1),
        (2, "Bear", "wooden bear", "toys", Decimal("45.00"), T1),
        (3, "Vase", "clay vase", "decor", Decimal("20.25"), T1),
    ]
    customers = [
        (1, "Customer One", "addr 1", D(1990, 1, 1), "u1@example.com", T1),
        (2, "Customer Two", "addr 2", D(1991, 1, 1), "u2@example.com", T1),
        (3, "Customer Three", "addr 3", D(1992, 1, 1), "u3@example.com", T1),
    ]
    orders = [
        (1, 1, 1, 1, D(2022, 1, 3), D(2022, 1, 5), "done", T1),
        (2, 1, 1, 1, D(2022, 1, 10), D(2022, 1, 15), "done", T1),
        (3, 2, 2, 1, D(2022, 1, 20), None, "in progress", T1),
        (4, 2, 2, 1, D(2022, 2, 1), None, "created", T1),
        (5, 1, 1, 2, D(2022, 1, 7), None, "delivery", T1),
        (6, 3, 2, 2, D(2022, 1, 8), D(2022, 1, 9), "done", T1),
        (7, 3, 2, 3, D(2022, 1, 11), None, None, T1),
        *extra_orders,
    ]
    return Star(
        d_craftsman=spark.createDataFrame(craftsmen, SPECS["d_craftsman"].schema),
        d_product=spark.createDataFrame(products, SPECS["d_product"].schema),
        d_customer=spark.createDataFrame(customers, SPECS["d_customer"].schema),
        f_order=spark.createDataFrame(orders, SPECS["f_order"].schema),
    )
