"""Merged and probably equal customers, active months and yearly summaries, against statements and plain Python."""

from collections import defaultdict

import pytest

from craftdw.plans import activity as act
from craftdw.plans import baskets as bsk
from craftdw.plans import jobs
from craftdw.plans import people as ppl
from craftdw.sources.tables import read_star

from tests.compare import assert_same_rows
from tests.fixtures import T1, T2, D, golden_star
from tests.test_plans import plan_text


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.merge_duplicate_customers, ppl.MERGE_DUPLICATE_CUSTOMERS_SQL),
        (jobs.customer_active_runs, act.CUSTOMER_ACTIVE_RUNS_SQL),
        (jobs.products_bought_together, bsk.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (jobs.customers_by_month_range, act.CUSTOMERS_BY_MONTH_RANGE_SQL),
    ],
)
def test_job_equals_its_statement(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


def test_large_baskets_are_paired_in_parts(spark, odd_dir):
    """One made-up customer ordered every product; small parts give the same pairs as whole baskets."""
    baskets = bsk.customer_products(read_star(spark, odd_dir))
    assert_same_rows(bsk.bought_together(baskets, part=3), odd_dir, bsk.PRODUCTS_BOUGHT_TOGETHER_SQL)
    rows = [(0, p) for p in range(60)] + [(c, p) for c in range(1, 9) for p in range(c, 60, 7)]
    table = spark.createDataFrame(rows, "customer_id long, product_id long")
    common = defaultdict(int)
    for c in range(9):
        own = [p for k, p in rows if k == c]
        for p in own:
            for q in own:
                common[p, q] += 1
    got = defaultdict(list)
    for r in bsk.bought_together(table, part=7).orderBy("place").collect():
        got[r.product_id].append((-r.common_customers, r.other_product_id))
    assert got == {p: sorted((-common[p, q], q) for q in range(60) if q != p)[:5] for p in range(60)}
    assert bsk.bought_together(table.limit(0)).isEmpty()


def test_merged_customers_lose_no_order(spark):
    star = golden_star(spark)
    extra = [
        (4, "customer  ONE ", "later", D(1990, 1, 1), "u1@example.com", T2),
        (5, "Customer One", "other", None, "u9@example.com", T1),
        (6, None, "no name", None, "u1@example.com", T2),
    ]
    star = star.with_tables(d_customer=star.d_customer.union(spark.createDataFrame(extra, star.d_customer.schema)))
    merged = ppl.merge_duplicate_customers(star)
    assert [tuple(r) for r in merged.id_map.collect()] == [(1, 4)]
    assert sorted(r.customer_id for r in merged.d_customer.collect()) == [2, 3, 4, 5, 6]
    moved = {r.order_id: r.customer_id for r in merged.f_order.collect()}
    assert moved == {r.order_id: 4 if r.customer_id == 1 else r.customer_id for r in star.f_order.collect()}
    assert merged.f_order.drop("customer_id").exceptAll(star.f_order.drop("customer_id")).isEmpty()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_probable_same_customers_equal_all_pairs(spark):
    """Names and e-mails are made up; many share one name or one birthday."""
    names = ["Anna Berg", "anna  berg", "Ana Berg", "Anna Bergh", "nna Bergx", "Anna Burk", "Hanna Berg", "Bo", "B", "Boo", "x", "",
             "Maria Stone", "Maria Stone", "Marya Stona", "Mari Ston", "aMaria Stone", "Peter Hill", "Pet Hill", "Peters Hills", None, "Ёлка", "елка"]
    days = [D(1990, 1, 1), D(1990, 1, 1), D(1985, 5, 5), None]
    rows = [(n, f"u{i % 9}@example.com" if i % 7 else None, days[i * 5 % 4]) for i, n in enumerate(names * 3)]
    table = spark.createDataFrame(rows, "customer_name string, customer_email string, customer_birthday date").repartition(3)
    clean = [None if r[0] is None else " ".join(r[0].lower().split()) for r in rows]
    low = list(range(len(rows)))
    links = [
        (a, b) for a in low for b in range(a)
        if None not in (clean[a], clean[b]) and distance(clean[a], clean[b]) <= 2
        and ((rows[a][1] and rows[a][1] == rows[b][1]) or (rows[a][2] and rows[a][2] == rows[b][2]))
    ]
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    groups = defaultdict(list)
    for i, c in enumerate(low):
        groups[c].append(rows[i])
    order = lambda r: (r[1] is not None, r[1] or "", r[0])
    wanted = [
        (r[0], r[1], min(g, key=order)[1], min(g, key=order)[0], len(g)) for g in groups.values() if len(g) > 1 for r in g
    ]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, ppl.probable_same_customers(table).collect()), key=key) == sorted(wanted, key=key)


def test_year_summary_keeps_its_bounds(spark, sf_mid):
    detail = jobs.order_detail(spark, sf_mid).select("craftsman_id", "customer_id", "order_created_date", "days_to_complete").collect()
    customers, days = defaultdict(set), defaultdict(list)
    for r in detail:
        key = r.craftsman_id, r.order_created_date.year
        customers[key].add(r.customer_id)
        if r.days_to_complete is not None:
            days[key].append(r.days_to_complete)
    got = {(r.craftsman_id, r.report_year): r for r in jobs.craftsman_year_summary(spark, sf_mid).collect()}
    assert got.keys() == customers.keys()
    for key, r in got.items():
        assert abs(r.approx_customers - len(customers[key])) <= 0.05 * len(customers[key])
        d, n = sorted(days[key]), len(days[key])
        assert (r.approx_median_days is None) == (n == 0)
        if n:
            ranks = [i for i, x in enumerate(d, 1) if x == r.approx_median_days]
            assert min(abs(i - (n + 1) / 2) for i in ranks) <= 0.01 * n + 1


def test_no_orders_give_no_ranges_or_runs(spark, sf_small):
    star = read_star(spark, sf_small)
    from craftdw.plans.report import order_detail

    none = order_detail(star, star.f_order.where("false"))
    assert act.customers_by_month_range(none).isEmpty()
    assert act.customer_active_runs(none).isEmpty()


def test_name_parts_are_not_broadcast(spark):
    """A name is looked up by many parts, so a small table of names makes a large one of parts."""
    named = spark.createDataFrame([("v", "birthday:1990-01-01", "anna")], "vertex string, shared string, name string")
    assert "BroadcastExchange" not in plan_text(ppl._similar_names(named))
