"""Jobs over two batches in a row: each compared with its DuckDB statement, and the laws they keep."""

import pytest
from craftdw.plans import history as hist
from craftdw.plans import jobs
from craftdw.plans import payouts as pay
from craftdw.schemas import D_CUSTOMER

from tests.compare import assert_same_rows
from tests.fixtures import T1, T2, D, golden_star

STAMPS = ("2024-01-02 10:00:00", "2024-01-16 10:00:00")


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.customer_version_history, hist.CUSTOMER_VERSION_HISTORY_SQL),
        (jobs.order_address_at_creation, hist.ORDER_ADDRESS_AT_CREATION_SQL),
        (jobs.craftsman_payouts, pay.CRAFTSMAN_PAYOUTS_SQL),
    ],
)
def test_job_equals_its_statement(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


def test_versions_start_only_with_changes(spark):
    """Customer 1 moves twice, 2 loses an address, 3 stays, 4 appears."""
    first = golden_star(spark).d_customer
    cols = first.columns

    def state(rows):
        return spark.createDataFrame(rows, first.schema).select(*cols)

    one, two, three = sorted(map(tuple, first.collect()))
    history = hist.start_history(first, D_CUSTOMER)
    moved = [(*one[:2], "new", *one[3:5], T2), (*two[:2], None, *two[3:5], T2), three, (4, "Four", "a", None, "u4@example.com", T2)]
    history = hist.advance_history(history, state(moved), D_CUSTOMER, str(T2))
    again = [(*one[:2], "newer", *one[3:5], T2.replace(day=5)), *moved[1:]]
    history = hist.advance_history(history, state(again), D_CUSTOMER, "2024-01-05 10:00:00")
    got = [(r.customer_id, r.customer_address, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()]
    assert sorted(got, key=lambda r: (r[0], r[2])) == [
        (1, "addr 1", 1, 2), (1, "new", 2, 5), (1, "newer", 5, None), (2, "addr 2", 1, 2), (2, None, 2, None),
        (3, "addr 3", 1, None), (4, "a", 2, None),
    ]
    orders = spark.createDataFrame(
        [(1, 1, D(2020, 1, 1)), (2, 1, D(2024, 1, 2)), (3, 1, D(2024, 2, 1)), (4, 2, D(2024, 1, 3)), (5, 9, D(2024, 1, 3))],
        "order_id long, customer_id long, day date",
    )
    placed = hist.value_at(orders, history, D_CUSTOMER, "day", "customer_address", "address")
    assert sorted((r.order_id, r.address, r.current_address) for r in placed.collect()) == [
        (1, "addr 1", "newer"), (2, "new", "newer"), (3, "newer", "newer"), (4, None, None), (5, None, None)
    ]


def test_no_order_is_paid_twice(spark):
    star = golden_star(spark, extra_orders=[(8, 1, 2, 3, D(2022, 2, 2), None, "done", T1)])
    paid = spark.createDataFrame([(1,), (6,)], "order_id long")
    ledger = pay.due_orders(star, paid, str(T1))
    assert sorted(r.order_id for r in ledger.collect()) == [2, 8]
    assert pay.due_orders(star, paid.unionByName(ledger.select("order_id")), str(T2)).isEmpty()
    assert sorted((r.craftsman_name, r.count_order, str(r.craftsman_money)) for r in pay.payouts(star, ledger).collect()) == [
        ("Craftsman One", 1, "90.00"), ("Craftsman Two", 1, "90.00")
    ]
