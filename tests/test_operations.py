"""Surveys, supply ledger transitions, catalog uploads, settings and master data on small built rows."""

import datetime
from decimal import Decimal

from comanda import schemas
from comanda.operators import masterdata as md
from comanda.operators import settings as st
from comanda.operators import supply as sp
from comanda.operators import surveys as sv

D = datetime.date(2026, 5, 1)
AT = datetime.datetime(2026, 5, 1, 9, 0)


def _restaurants(spark):
    return spark.createDataFrame(
        [(1, "north", None, True, 7, 70), (2, "south", "", True, 7, 71), (3, "east", None, False, 8, None)],
        schemas.RESTAURANTS,
    )


def test_scores_skip_unreadable_answers(spark):
    questions = spark.createDataFrame(
        [(1, 7, "score?", "score", True, 1), (2, 7, "why?", "text", True, 2), (3, 7, "old score", "score", False, 3)],
        schemas.NPS_QUESTIONS,
    )
    responses = spark.createDataFrame(
        [
            (1, 1, "501", AT, [(10, 1, "9.0"), (11, 1, "7")]),  # '9.0' is skipped: passive
            (2, 1, "502", AT, [(12, 2, "10"), (13, 3, " 10")]),  # text answer ignored, retired score counts
            (3, 2, "", AT, [(14, 1, "diez")]),  # unscored, still counted
            (4, 2, "#9", AT, [(15, 1, "3")]),
            (5, 2, "N/A", AT, [(16, 1, "11")]),  # no range check: promoter
            (6, 1, "x", AT, []),
        ],
        schemas.NPS_RESPONSES,
    )
    scores = {r.id: (r.score, r.segment) for r in sv.response_scores(responses, questions, _restaurants(spark)).collect()}
    assert scores == {1: (7, "passive"), 2: (10, "promoter"), 3: (None, None), 4: (3, "detractor"),
                      5: (11, "promoter"), 6: (None, None)}


def test_nps_counts_unscored_and_rounds_half_even(spark):
    rows = [(i, 7, 1, s) for i, s in enumerate(["promoter", "detractor", "promoter", None])]
    scores = spark.createDataFrame(rows, "id bigint, company_id bigint, restaurant_id bigint, segment string")
    r = sv.nps_summary(scores).first()
    assert (r.total, r.promoters, r.detractors, r.nps_score) == (4, 2, 1, 25.0)
    # 100 * 1 / 16 = 6.25 -> 6.2 (half to even); 100 * 3 / 16 = 18.75 -> 18.8
    for promoters, want in ((1, 6.2), (3, 18.8)):
        rows = [(i, 7, 1, "promoter" if i < promoters else "passive") for i in range(16)]
        df = spark.createDataFrame(rows, "id bigint, company_id bigint, restaurant_id bigint, segment string")
        assert sv.nps_summary(df).first().nps_score == want


def test_answer_matrix_last_duplicate_wins(spark):
    questions = spark.createDataFrame(
        [(1, 7, "q1", "score", True, 2), (2, 7, "q2", "text", True, None), (3, 7, "q3", "yes_no", False, 1)],
        schemas.NPS_QUESTIONS,
    )
    responses = spark.createDataFrame(
        [(1, 1, "501", AT, [(10, 1, "5"), (12, 1, "8"), (11, 1, "9"), (13, 2, None), (14, 99, "other tenant")])],
        schemas.NPS_RESPONSES,
    )
    row = sv.answer_matrix(responses, questions, _restaurants(spark)).first()
    assert row.question_ids == [3, 1, 2]
    assert row.answers == {1: "8", 2: None, 3: "-"}


def _ledger(spark):
    reqs = spark.createDataFrame(
        [
            (1, 1, D, None, "Draft", None, None, None, AT, AT, None, None, None),
            (2, 1, D + datetime.timedelta(days=1), D, "Submitted", "n", None, None, AT, AT, 5, None, None),
            (3, 2, D, D, "Shipped", None, "p", None, AT, AT, 5, 6, None),
        ],
        schemas.REQUISITIONS,
    )
    items = spark.createDataFrame(
        [
            (10, 1, 100, Decimal("0"), Decimal("2"), None, None, 5),
            (11, 1, 101, Decimal("3"), Decimal("0"), None, None, 5),
            (20, 2, 100, Decimal("1"), Decimal("4"), None, None, 5),
            (21, 2, 101, Decimal("1"), Decimal("5"), None, None, 5),
            (30, 3, 100, Decimal("1"), Decimal("4"), Decimal("4"), None, 5),
        ],
        schemas.REQUISITION_ITEMS,
    )
    return reqs, items


def test_ship_rejects_wrong_status_and_other_plants(spark):
    reqs, items = _ledger(spark)
    cmds = spark.createDataFrame(
        [
            (1, 1, 70, 9, "x", [(10, Decimal("2"))]),  # a Draft cannot be shipped
            (2, 2, 71, 9, "x", [(20, Decimal("4"))]),  # not this plant's restaurant
            (3, 2, 70, 9, "ok", [(20, Decimal("3")), (20, Decimal("4")), (999, Decimal("1"))]),
            (4, 2, 70, 9, "again", []),  # already shipped in this batch
        ],
        "seq bigint, order_id bigint, plant_id bigint, user_id bigint, production_notes string, "
        "items array<struct<order_item_id:bigint,shipped_quantity:decimal(10,2)>>",
    )
    results, new_reqs, new_items, rejects = sp.requisitions_ship(reqs, items, _restaurants(spark), cmds)
    assert {r.seq: (r.accepted, r.status) for r in results.collect()} == {
        1: (False, "Draft"), 2: (False, "Shipped"), 3: (True, "Shipped"), 4: (False, "Shipped")}
    shipped = {r.id: r.shipped_quantity for r in new_items.collect()}
    assert shipped[20] == Decimal("4.00") and shipped[21] is None  # last repeat wins; unmentioned stays NULL
    assert {r.seq: r.reason for r in rejects.collect()}[1] == "wrong status"
    order = {r.id: r for r in new_reqs.collect()}[2]
    assert (order.shipped_by_id, order.production_notes) == (9, "ok")


def test_submit_sets_delivery_date_from_settings(spark):
    reqs, _ = _ledger(spark)
    companies = spark.createDataFrame([(7, "a", "a.example", True), (8, "b", "b.example", True)], schemas.COMPANIES)
    settings = spark.createDataFrame([(None, "eta_days", "5"), (7, "eta_days", "")], schemas.SYSTEM_SETTINGS)
    eta = st.resolve_settings(companies, settings, {"eta_days": "2"})
    cmds = spark.createDataFrame(
        [(1, 1, D, 5, "sent"), (2, 1, D + datetime.timedelta(days=1), 5, "sent")],
        "seq bigint, restaurant_id bigint, order_date date, user_id bigint, restaurant_notes string",
    )
    results, new_reqs, rejects = sp.requisitions_submit(reqs, cmds, eta, _restaurants(spark))
    assert {r.seq: r.accepted for r in results.collect()} == {1: True, 2: False}
    order = {r.id: r for r in new_reqs.collect()}[1]
    # tenant 7 has eta_days '' (hides the global 5): the built-in 2; Friday + 2 = Tuesday
    assert (order.status, order.delivery_date) == ("Submitted", datetime.date(2026, 5, 5))


def test_draft_replace_and_lines(spark):
    reqs, items = _ledger(spark)
    drafts = spark.createDataFrame(
        [
            (1, 1, D, 5, [(100, Decimal("1"), Decimal("9"))]),
            (2, 1, D, 5, [(100, Decimal("1"), Decimal("3")), (102, Decimal("0"), Decimal("1"))]),  # wins
            (3, 2, D, 5, [(100, Decimal("1"), Decimal("1"))]),  # order is Shipped: rejected
            (4, 3, D, 5, [(100, Decimal("1"), Decimal("1"))]),  # new order
        ],
        "seq bigint, restaurant_id bigint, order_date date, user_id bigint, "
        "items array<struct<product_id:bigint,current_inventory:decimal(10,2),required_quantity:decimal(10,2)>>",
    )
    outcomes, new_reqs, new_items, rejects = sp.draft_replace(reqs, items, drafts)
    got = {(r.restaurant_id, r.order_date): (r.outcome, r.item_count) for r in outcomes.collect()}
    assert got == {(1, D): ("replaced", 2), (2, D): ("rejected", 1), (3, D): ("created", 1)}
    assert sorted(r.product_id for r in new_items.where("order_id = 1").collect()) == [100, 102]
    assert new_reqs.count() == 4 and rejects.count() == 1
    lines = {r.item_id: (r.zero_stock, r.any_zero_stock) for r in sp.draft_lines(reqs, items).collect()}
    assert lines == {10: (True, True)}
    assert [r.order_id for r in sp.empty_drafts(reqs, items.where("id != 10")).collect()] == [1]


def test_settings_resolution_and_upsert(spark):
    companies = spark.createDataFrame([(1, "a", "a", True), (2, "b", "b", True), (3, "c", "c", True)],
                                      schemas.COMPANIES)
    settings = spark.createDataFrame(
        [(None, "eta_days", "5"), (1, "eta_days", ""), (2, "eta_days", "3"), (None, "default_language", "")],
        schemas.SYSTEM_SETTINGS,
    )
    got = {(r.company_id, r.setting_key): r.value for r in st.resolve_settings(companies, settings).collect()}
    assert got[(1, "eta_days")] == "2" and got[(2, "eta_days")] == "3" and got[(3, "eta_days")] == "5"
    assert got[(3, "default_language")] == "en"
    changes = spark.createDataFrame(
        [(None, "eta_days", None), (None, "default_language", "pt"), (3, "eta_days", "4")],
        "company_id bigint, setting_key string, setting_value string",
    )
    new = {(r.company_id, r.setting_key): r.setting_value for r in st.settings_upsert(settings, changes).collect()}
    assert new == {(None, "eta_days"): "5", (1, "eta_days"): "", (2, "eta_days"): "3",
                   (None, "default_language"): "pt", (3, "eta_days"): "4"}


def test_master_data_rules_and_scopes(spark):
    companies = spark.createDataFrame(
        [(7, "a", "a.example", True), (8, "b", " A.example ", True)], schemas.COMPANIES)
    plants = spark.createDataFrame([(70, "p", 7, True), (71, "q", 7, True)], schemas.PRODUCTION_PLANTS)
    restaurants = _restaurants(spark).union(spark.createDataFrame([(4, "w", None, True, 8, 70)], schemas.RESTAURANTS))
    users = spark.createDataFrame(
        [
            (1, "root", "SuperAdmin", None, None, None, None),
            (2, "boss", "CompanyAdmin", None, 7, None, None),
            (3, "cook", "Restaurant", None, 7, None, None),
            (4, "plant", "Production Plant", None, 7, None, 70),
            (5, "bu", "Business User", None, 8, 1, None),
            (6, "boss", "Chef", None, 7, None, None),
        ],
        schemas.APP_USERS,
    )
    products = spark.createDataFrame(
        [(1, "x", "S1", "u", True, None, 7), (2, "y", "S1", "u", True, None, 7), (3, "z", "S1", "u", True, None, 8)],
        schemas.PRODUCTS,
    )
    got = {(r.entity, r.id, r.rule) for r in md.master_data_violations(
        companies, plants, restaurants, users, products).collect()}
    assert got == {
        ("company", 7, "duplicate_domain"), ("company", 8, "duplicate_domain"),
        ("restaurant", 4, "plant_of_other_company"), ("user", 5, "restaurant_of_other_company"),
        ("user", 3, "missing_restaurant"), ("user", 6, "bad_role"),
        ("user", 2, "duplicate_username"), ("user", 6, "duplicate_username"),
        ("product", 1, "duplicate_sku"), ("product", 2, "duplicate_sku"),
    }
    seen = {(r.user_id, r.restaurant_id) for r in md.scope_rows(users, restaurants).collect()}
    assert seen == {(2, 1), (2, 2), (4, 1), (4, 4), (5, 1)}


def test_requisition_history_nests_items_and_defaults(spark):
    reqs, items = _ledger(spark)
    reqs = reqs.union(spark.createDataFrame(
        [(4, 99, D, None, "Draft", None, None, None, AT, AT, None, None, None)], schemas.REQUISITIONS))
    companies = spark.createDataFrame([(7, "a", "a.example", True), (8, "b", "b.example", True)], schemas.COMPANIES)
    users = spark.createDataFrame([(5, "cook", "Restaurant", None, 7, 1, None)], schemas.APP_USERS)
    products = spark.createDataFrame([(100, "Leche", "S1", "l", True, None, 7)], schemas.PRODUCTS)
    hist = sp.requisition_history(reqs, items, _restaurants(spark), companies, users, products).collect()
    assert [r.order_id for r in hist] == [2, 4, 3, 1]
    by_id = {r.order_id: r for r in hist}
    assert by_id[4].restaurant_name == "Unknown" and by_id[4]["items"] == []
    assert [i.item_id for i in by_id[1]["items"]] == [10, 11]
    assert by_id[3]["items"][0].shipped_quantity == Decimal("4.00") and by_id[3]["items"][0].received_quantity == 0
    assert by_id[2].submitted_by == "cook" and by_id[2].company_name == "a"
    plant = sp.requisition_history(reqs, items, _restaurants(spark), companies, users, products,
                                   plant_id=70, hide_drafts=True).collect()
    assert [r.order_id for r in plant] == [2]
