"""Traffic, mix, portfolio and basket reports on made-up lines, a few for each rule, with results worked out by hand."""

from decimal import Decimal

import pytest
from comanda.operators import mix as mx
from comanda.operators import portfolio as pf
from comanda.operators import traffic as tr
from comanda.plans.inputs import with_times

SCHEMA = (
    "id bigint, company_id bigint, restaurant_id bigint, order_ref string, date_open string, product_name string, "
    "name string, category string, quantity decimal(10,2), diners int, price_with_tax decimal(12,2)"
)


def sold(spark, lines):
    """Mapped lines of one restaurant from (ticket, opened, diners, name, category, units, line total)."""
    rows = [(i, 1, 1, ref, opened, name, name, category, Decimal(units), diners, Decimal(total))
            for i, (ref, opened, diners, name, category, units, total) in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def night(spark):
    """A ticket that goes on past midnight, a line without a ticket, and one without a readable time."""
    return with_times(sold(spark, [
        ("N1", "2026-02-01 23:50:00", 2, "snack", "", 1, "4.50"),
        ("N1", "2026-02-02 00:10:00", 2, "nightcap", "", 1, 6),
        ("", "2026-02-02 00:30:00", 0, "nightcap", "", 5, 10),
        ("N2", "2026-02-02 00:40:00", 5, "water", "", 7, 1),
        ("N3", "soon", 9, "water", "", 90, 90),
    ]))


@pytest.fixture(scope="module")
def menu(spark):
    """One product for each corner of the menu: the means are 20 units and 449.75 of revenue."""
    corners = [("loved", "food", 30, 900), ("dear", "drink", 10, 700), ("cheap", "drink", 30, 100), ("ignored", "food", 10, 99)]
    return sold(spark, [("M", "", 1, *corner) for corner in corners])


@pytest.fixture(scope="module")
def baskets(spark):
    """Six tickets, each letter a product."""
    return sold(spark, [(f"B{k}", "", 1, name, "", 1, 1) for k, names in enumerate(["ab", "abcc", "c", "d", "ef", "a"]) for name in names])


def test_cells_of_the_traffic_grid(night):
    cells = tr.traffic_grid(night).collect()
    assert len(cells) == 7 * 24
    busy = {(r.weekday, r.hour): (float(r.sales), r.orders, round(r.avg_diners, 4), r.top_product) for r in cells if r.sales}
    assert busy == {(6, 23): (4.5, 1, 2, "snack"), (0, 0): (17, 2, 2.3333, "water")}  # diners are averaged over lines
    assert {r.top_product for r in cells if not r.sales} == {"-"}


def test_tickets_belong_to_the_hour_of_their_first_line(night):
    assert {r.hour: r.pct for r in tr.hourly_traffic_share(night).collect() if r.pct} == {23: 25, 0: 75}
    assert {r.weekday: r.lines for r in tr.weekday_volume(night).collect() if r.lines} == {6: 1, 0: 3}
    tickets = tr.ticket_rollup(night)
    assert {r.hour: (r.avg_ticket, r.orders, r.r) for r in tr.hourly_ticket_profile(tickets).collect()} == {23: (10.5, 1, 2), 0: (1, 1, 2)}
    k = tr.traffic_kpis(night, tickets).first()
    assert (float(k.total_sales), k.total_orders, k.avg_ticket, k.avg_diners, k.peak_hour) == (11.5, 2, 5.75, 3.5, 0)


def test_menu_quadrants_and_categories(menu):
    assert {r.category: (r.qty, r.revenue) for r in mx.category_mix(menu).collect()} == {"food": (40, 999), "drink": (40, 800)}
    quadrants = mx.menu_quadrants(mx.product_mix(menu))
    assert {r.name: r.classification for r in quadrants.collect()} == {
        "loved": "Star", "dear": "Puzzle", "cheap": "Workhorse", "ignored": "Underperformer"}
    summary = {r.classification: (r.revenue, r.qty, r.products, r.golden_share) for r in mx.quadrant_summary(quadrants).collect()}
    assert summary[None] == (1799, 80, 4, 50) and summary["Star"] == (900, 30, 1, 50)


def test_abc_classes_follow_the_running_share(menu):
    classes = pf.abc_classes(pf.key_totals(menu), "revenue").where("scope = 'total'").orderBy("rank").collect()
    assert [(r.name, round(r.cumulative * 1799), r.abc) for r in classes] == [
        ("loved", 900, "A"), ("dear", 1600, "B"), ("cheap", 1700, "B"), ("ignored", 1799, "C")]


def test_abc_thresholds_and_lone_key(spark):
    rows = [(1, "1", "a", Decimal(80), Decimal(1)), (1, "1", "b", Decimal(15), Decimal(1)),
            (1, "1", "c", Decimal(5), Decimal(1)), (1, "2", "x", Decimal(7), Decimal(1)),
            (1, "3", "z", Decimal(0), Decimal(0))]
    totals = spark.createDataFrame(rows, "company_id bigint, scope string, name string, revenue decimal(22,2), "
                                         "quantity decimal(20,2)")
    got = {(r.scope, r.name): (r.abc, r.share) for r in pf.abc_classes(totals, "revenue").collect()}
    assert got[("1", "a")][0] == "A" and got[("1", "b")][0] == "B" and got[("1", "c")][0] == "C"
    assert got[("2", "x")][0] == "C"
    assert got[("3", "z")] == ("A", 0.0)


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_pair_cooccurrence_matches_brute_force(spark, min_count):
    import itertools
    import random

    rnd = random.Random(7)
    rows, i = [], 0
    names = [f"p{k}" for k in range(260)]
    for t in range(40):
        ref = "" if t % 9 == 0 else f"T{t % 25}"
        rest = 1 + t % 3
        for name in rnd.sample(names, 210 if t % 8 == 0 else rnd.randint(1, 7)):
            i += 1
            rows.append((i, 1, rest, ref, "2026-05-01 12:00:00", name, name, "c", Decimal(1), 1, Decimal(1)))
    mapped = spark.createDataFrame(rows, SCHEMA)
    got = {(r.scope, r.p1, r.p2, r["count"]) for r in pf.pair_cooccurrence(mapped, min_count=min_count).collect()}
    tickets = {}
    for r in rows:
        for scope in ("total", str(r[2])):
            tickets.setdefault((scope, r[3]), set()).add(r[6])
    counts = {}
    for (scope, _), s in tickets.items():
        for a, b in itertools.combinations(sorted(s), 2):
            counts[(scope, a, b)] = counts.get((scope, a, b), 0) + 1
    assert got == {(k[0], k[1], k[2], v) for k, v in counts.items() if v >= min_count}


def test_pairs_are_made_ticket_by_ticket_without_a_join(baskets):
    plan = pf.pair_cooccurrence(baskets, min_count=1)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_pairs_need_a_tenant_and_a_ticket_number(spark):
    line = lambda i, company, restaurant, ref, name: (i, company, restaurant, ref, None, name, name, "c", Decimal(1), 1, Decimal(1))
    keys = [(None, 1, "T"), (1, 1, None), (1, None, "T"), (1, 2, "T"), (1, 3, "U")]
    lines = spark.createDataFrame([line(10 * i + j, *k, name) for i, k in enumerate(keys) for j, name in enumerate("ab")], SCHEMA)
    got = {(r.company_id, r.scope, r["count"]) for r in pf.pair_cooccurrence(lines, min_count=1).collect()}
    assert got == {(1, "total", 2), (1, "2", 1), (1, "3", 1)}
