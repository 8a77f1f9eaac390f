"""Forecast, quarantine, spellings, rated products and per-branch figures, on lines made up for these tests."""

import datetime as dt
import itertools
import statistics
import unicodedata
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from compare import rows_of, write_tables
from pyspark.sql import functions as F

from comanda.operators import forecast
from comanda.operators.supply import order_sheet_for_day
from comanda.plans import reports, sales


def test_forecast_is_the_median_of_the_same_weekday(spark):
    start, first_day = dt.date(2026, 1, 5), dt.date(2026, 4, 20)  # Mondays, 15 weeks apart
    sold = {(1, start + dt.timedelta(d)): (d * 37) % 101 for d in range(105) if d % 5}
    sold |= {(2, first_day - dt.timedelta(10)): 50, (2, first_day - dt.timedelta(3)): 70, (2, first_day): 9000, (3, first_day): 1}
    daily = spark.createDataFrame([(9, r, d, s) for (r, d), s in sold.items()], "company_id long, restaurant_id long, date date, sales int")
    found = {(r.restaurant_id, r.date): r.forecast for r in forecast.forecast(daily, first_day, 14).collect()}
    assert len(found) == 28  # restaurant 3 has no past
    for day in (first_day + dt.timedelta(n) for n in range(14)):
        earlier = [first_day - dt.timedelta(7 * week) + dt.timedelta(day.weekday()) for week in range(1, 13)]
        assert found[1, day] == statistics.median(sold.get((1, d), 0) for d in earlier)
        assert found[2, day] == {4: 60}.get(day.weekday(), 0)  # two weeks of history, both with a Friday
    assert forecast.backtest(daily.limit(0)).collect() == []


def test_forecast_beats_the_sales_of_four_weeks_before(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    rows = sales.sales_forecast(spark, base).toPandas()
    assert len(rows) == 28 * rows.restaurant_id.nunique() and rows.forecast.notna().all()
    daily = forecast.daily_sales(reports.inputs.timed(spark, base)).toPandas().set_index(["restaurant_id", "date"]).sales.astype(float)
    before = [daily.get((r.restaurant_id, r.date - dt.timedelta(28)), 0) for r in rows.itertuples()]
    actual = rows.actual.astype(float)
    assert (rows.forecast - actual).abs().sum() < 0.9 * (actual - before).abs().sum()
    ahead = sales.run_sales_forecast(spark, base, f"{tmp_path}/forecast")
    assert ahead.agg(F.min("date")).first()[0] == rows.date.max() + dt.timedelta(1)


def test_every_issue_of_a_line_is_quarantined(spark, tmp_path):
    fine = {"upload_id": 1, "restaurant_id": 2, "source_file": "a.csv", "product_name": "Soup", "date_open": " 1/2/2026  9:05", "quantity": "1,00",
            "diners": ".5", "price_with_tax": "0", "total_tip": None}
    broken = [
        {}, {"product_name": " \t "}, {"product_name": None, "quantity": "x"}, {"product_name": "a ===", "date_open": None},
        {"date_open": "31/02/2026 9:05", "quantity": " n/a", "diners": "two", "price_with_tax": "$1", "total_tip": "1.234.567"},
        {"date_open": "", "quantity": "", "diners": " ", "price_with_tax": "1.234,56"},
    ]
    lines = [{**fine, "line_id": k, "line_no": k, **changes} for k, changes in enumerate(broken)]
    base = write_tables(spark, tmp_path, pos_export_lines=lines)
    found = {(r.line_id, r.issue): r.value for r in sales.pos_quarantine(spark, base).collect()}
    assert found == {
        (1, "blank_product"): " \t ", (2, "blank_product"): None, (3, "separator"): "a ===", (4, "unreadable_time"): "31/02/2026 9:05",
        (4, "unreadable_quantity"): " n/a", (4, "unreadable_diners"): "two", (4, "unreadable_price"): "$1", (4, "unreadable_tip"): "1.234.567",
        (5, "unreadable_time"): "",
    }
    counts = {(r.upload_id, r.issue): r.lines for r in sales.run_pos_quarantine(spark, base, f"{tmp_path}/out").collect()}
    assert counts[1, "blank_product"] == counts[1, "unreadable_time"] == 2 and len(counts) == 7


RESTAURANTS = [{"id": k, "company_id": k // 10, "production_plant_id": 1, "name": f"R{k}"} for k in (11, 12, 21)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Three restaurants, two of one tenant, with equal ticket numbers and the same dishes in changing company."""
    lines, menu = [], ["Soup", "Beer", "Cake", "Wine", "Rice"]
    for k, (branch, ticket) in enumerate(itertools.product((11, 12, 21), range(40))):
        for place, dish in enumerate(menu):
            if (ticket * (place + 2) + branch) % (place + 3) < 2:
                lines.append({"restaurant_id": branch, "order_ref": f"T{ticket}" if ticket % 13 else "", "product_name": dish, "price_with_tax": f"{ticket}.50",
                              "diners": str(ticket % 4), "quantity": "1", "date_open": f"2026-03-0{1 + ticket % 7} {10 + k % 5}:00"})
    spellings = ["Café  Con Leche", "Café Con Leche", "Cafe Con Leche", "Café Con Leche", "Café Solo"]
    lines += [{"restaurant_id": 21, "order_ref": "", "product_name": name, "price_with_tax": "3"} for name in spellings]
    lines = [{**line, "line_id": k, "upload_id": 1, "uploaded_at": dt.datetime(2026, 3, 9), "line_no": k, "source_file": "a.csv"} for k, line in enumerate(lines)]
    questions = [{"id": 1, "company_id": c, "question_type": "score"} for c in (1, 2)]
    refs = [(11, " # T3 "), (11, "T3"), (12, "T3"), (12, "##T3"), (21, ""), (21, "T38"), (11, "T999")]
    responses = [{"id": k, "restaurant_id": r, "receipt_ref": ref, "answers": [(k, 1, str(10 - 3 * k))]} for k, (r, ref) in enumerate(refs)]
    return write_tables(spark, tmp_path_factory.mktemp("base"), restaurants=RESTAURANTS, pos_export_lines=lines, pos_product_mappings=[],
                        nps_questions=questions, nps_responses=responses)


def test_suggested_aliases_unite_all_spellings(spark, base):
    found = sales.alias_suggestions(spark, base)
    combined = "Café Con Leche"
    assert {(r.company_id, r.product_name, r.suggested_name, r.lines, int(r.revenue)) for r in found.collect()} == {
        (2, "Café  Con Leche", combined, 1, 3), (2, "Cafe Con Leche", combined, 1, 3)}
    saved = found.select(F.lit(1).alias("seq"), "company_id", "product_name", F.col("suggested_name").alias("alternative_name"),
                         F.lit("").alias("category_name"), F.lit(False).alias("is_ignored"))
    mappings = sales.mp.mapping_upsert(rows_of(spark, "pos_product_mappings", []), saved)
    assert sales.mp.alias_suggestions(sales.inputs.sales(spark, base), mappings).collect() == []
    assert unicodedata.normalize("NFC", combined) != combined


def test_each_branch_has_its_own_baskets(spark, base):
    baskets = defaultdict(lambda: defaultdict(set))
    for r in reports.inputs.mapped(spark, base).collect():
        if r.order_ref:
            baskets[r.restaurant_id][r.order_ref].add(r.name)
    expected = {}
    for branch, tickets in baskets.items():
        count = lambda *names: sum(set(names) <= held for held in tickets.values())
        for p1, p2 in itertools.combinations(sorted(set().union(*tickets.values())), 2):
            if (n := count(p1, p2)) and Fraction(n * len(tickets), count(p1) * count(p2)) > Fraction(11, 10):
                expected[branch, p1, p2] = (n, n / len(tickets), n / count(p1), n / count(p2))
    found = {(r.restaurant_id, r.p1, r.p2): (r.frequency, r.support, r.conf_1_2, r.conf_2_1) for r in reports.branch_basket_report(spark, base).collect()}
    assert found == expected and len({branch for branch, *_ in found}) == 3


def test_equal_ticket_numbers_of_branches_stay_apart(spark, base):
    tickets = defaultdict(list)
    for r in reports.inputs.timed(spark, base).orderBy("id").collect():
        if r.order_ref:
            tickets[r.restaurant_id, r.order_ref].append(r)
    figures = {(r.company_id, r.scope): (r.total_orders, r.total_sales, round(r.avg_diners, 9)) for r in reports.traffic_kpis_by_branch(spark, base).collect()}
    for scope, inside in {(1, "total"): (11, 12), (1, "11"): (11,), (1, "12"): (12,), (2, "total"): (21,), (2, "21"): (21,)}.items():
        held = [lines for (branch, _), lines in tickets.items() if branch in inside]
        assert figures.pop(scope) == (len(held), sum(r.price_with_tax for lines in held for r in lines), round(sum(lines[0].diners for lines in held) / len(held), 9))
    assert figures == {}
    hours = defaultdict(list)
    for (branch, _), lines in tickets.items():
        hours[branch, lines[0].hour].append(float(sum(r.price_with_tax for r in lines)))
    profile = {(r.restaurant_id, r.hour): (r.orders, r.r, round(r.avg_ticket, 9)) for r in reports.hourly_ticket_profile_by_branch(spark, base).collect()}
    assert profile == {key: (len(v), min(2 * len(v), 30), round(sum(v) / len(v), 9)) for key, v in hours.items()}


def test_a_sheet_for_a_day_without_orders(spark):
    day = dt.date(2026, 3, 2)
    table = lambda name, rows: rows_of(spark, name, rows)
    orders = [{"id": 5, "restaurant_id": 11, "order_date": day, "status": "Submitted", "delivery_date": day}, {"id": 4, "restaurant_id": 11, "order_date": day, "status": "Draft"},
              {"id": 1, "restaurant_id": 12, "order_date": dt.date(2026, 3, 1), "status": "Draft"}]
    items = [{"id": k, "order_id": order, "product_id": 1, "required_quantity": Decimal(k), "edited_by_id": 3} for k, order in ((1, 4), (2, 4), (3, 5), (4, 1))]
    products = [{"id": k, "company_id": c, "is_active": k != 2, "name": f"P{k}", "sku": f"S{k}"} for k, c in ((1, 1), (2, 1), (3, 1), (4, 2))]
    users = table("app_users", [{"id": 3, "username": "ana"}])
    sheet = order_sheet_for_day(table("requisitions", orders), table("requisition_items", items), table("restaurants", RESTAURANTS), users, table("products", products), day)
    found = {(r.restaurant_id, r.product_id): (r.status, r.editable, r.required_quantity, r.edited_by) for r in sheet.collect()}
    assert found == {(11, 1): ("Draft", True, 2, "ana"), (11, 3): ("Draft", True, None, None), (12, 1): ("None", True, None, None),
                     (12, 3): ("None", True, None, None), (21, 4): ("None", True, None, None)}
