"""Hand-made cases for rules the generated data rarely reaches: rounding, dirty
codes, NULLs, ties, kits and calendar edges. All rows are invented for the test."""

from __future__ import annotations

from decimal import Decimal

from orderwise.operators import catalogue
from orderwise.plans import finance, fulfilment, margins, partners, sales, stock
from orderwise.sources.tables import Tables
from tests.helpers import D, bundle, day, header, line, ts


def test_cash_commission_is_exact_before_rounding(spark):
    t = bundle(
        spark,
        doc_headers=[header(1, 502, "2025-11-20", total="220", freight="20", seller_id=3)],
        ledger_entries=[dict(entry_id=9, doc_id=1, partner_id=5, sign=1, amount=D("110"), due_date=day("2025-12-05"),
                             settled_at=ts("2025-12-05 09:00:00"), is_forecast=False, account="A", instrument="CARD",
                             centre_id=100, category_id=1)],
    )
    row = margins.commissions_cash_basis(spark, t).collect()[0]
    assert (row.seller_id, row.n_instalments, row.commission) == (3, 1, Decimal("1.00"))
    assert margins.commission_statement(spark, t).collect()[0].commission == Decimal("1.00")


def test_split_entry_spreads_by_percent(spark):
    t = bundle(spark, ledger_entries=[dict(
        entry_id=1, partner_id=1, sign=-1, amount=D("100"), due_date=day("2025-03-01"), is_forecast=False, account="A",
        instrument="PIX", centre_id=110, category_id=4,
        splits=[dict(centre_id=210, percent=D("60")), dict(centre_id=320, percent=D("40"))],
    )])
    rows = sorted((r.parent, r.centre_id, r.amount) for r in finance.allocated_ledger(spark, t).collect())
    assert rows == [(200, 210, Decimal("-60.00")), (300, 320, Decimal("-40.00"))]


def test_kit_capacity_takes_the_scarcest_component(spark):
    t = bundle(
        spark,
        products=[dict(product_id=p, name=f"p{p}", unit="UN", group_id=1, active=True, weight=D("1"), has_variants=False)
                  for p in (7, 9, 50)],
        stock_levels=[dict(product_id=7, on_hand=D("7"), reserved=D("0")), dict(product_id=9, on_hand=D("9"), reserved=D("0"))],
        kit_components=[dict(kit_id=50, component_id=7, qty=D("2")), dict(kit_id=50, component_id=9, qty=D("3"))],
    )
    row = stock.kit_capacity(spark, t).collect()[0]
    assert (row.kit_id, row.capacity, row.n_components, row.limiting_component) == (50, Decimal("3"), 2, 7)
    avail = {r.product_id: (r.kind, r.available) for r in catalogue.available_stock(spark, t).collect()}
    assert avail[50] == ("KIT", Decimal("3")) and avail[7] == ("ITEM", Decimal("7"))


def test_purchase_cadence_days_between_receipts(spark):
    t = bundle(
        spark,
        doc_headers=[header(i, 100, d) for i, d in ((1, "2025-01-01"), (2, "2025-01-11"), (3, "2025-01-14"), (4, "2025-01-14"))],
        doc_lines=[line(i, 1, 77, qty="2", stock_sign=1) for i in (1, 2, 3, 4)],
    )
    rows = sorted((r.doc_date, r.days_since, r.qty, r.is_last) for r in stock.purchase_cadence(spark, t, as_of=day("2025-03-01")).collect())
    assert [(r[1], r[2], r[3]) for r in rows] == [(0, Decimal("2"), False), (10, Decimal("2"), False), (3, Decimal("4"), True)]


def test_slip_rate_keeps_equal_subtotals(spark):
    t = bundle(spark, doc_headers=[
        header(1, 502, "2025-05-01", total="100", instrument="slip ", pay_state="e"),
        header(2, 502, "2025-05-02", total="50", instrument="SLIP", pay_state=" P"),
        header(3, 502, "2025-05-03", total="50", instrument="SLIP", pay_state="P", cancelled_at=ts("2025-05-04 00:00:00")),
    ])
    rows = {r.month: r.rate for r in finance.slip_conversion(spark, t).collect()}
    assert rows == {"2025-05": Decimal("50.00"), None: Decimal("50.00")}


def test_payables_week_is_the_monday_after_saturday(spark):
    entries = [dict(entry_id=i, partner_id=4, sign=-1, amount=D("10"), due_date=day(d), is_forecast=False, account="A",
                    instrument="SLIP", centre_id=100, category_id=1) for i, d in ((1, "2024-01-06"), (2, "2024-01-12"), (3, "2024-01-13"))]
    t = bundle(spark, ledger_entries=entries)
    rows = sorted((r.week, r.n_entries) for r in finance.payables_calendar(spark, t, as_of=day("2024-01-01"), until=day("2024-01-31")).collect())
    assert rows == [(day("2024-01-08"), 2), (day("2024-01-15"), 1)]


def test_sales_totals_empty_filter_gives_one_zero_row(spark):
    row = sales.sales_totals(spark, bundle(spark)).collect()[0]
    assert tuple(row) == (0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_payment_state_codes_are_cleaned(spark):
    t = bundle(spark, doc_headers=[
        header(1, 500, "2025-02-01", total="10", pay_state=" e"), header(2, 500, "2025-02-01", total="5", pay_state=None),
        header(3, 500, "2025-02-01", total="7", pay_state="X"),
    ])
    assert sales.sales_totals(spark, t).collect()[0].n_orders == 2
    rows = {r.label: r.n_orders for r in sales.payment_mix(spark, t, by="state").collect()}
    assert rows == {"E": 1, None: 1}


def test_terms_lose_card_brands(spark):
    t = bundle(spark, doc_headers=[
        header(1, 502, "2025-02-01", total="10", terms="cartao  visa 3x"), header(2, 502, "2025-02-01", total="10", terms="CARTAO MASTER 3X"),
    ])
    rows = {r.label: r.n_orders for r in sales.payment_mix(spark, t).collect()}
    assert rows == {"CARTAO 3X": 2}


def test_order_margin_zero_cost_becomes_one_cent(spark):
    t = bundle(
        spark,
        doc_headers=[header(1, 500, "2025-12-02", total="30", freight="10")],
        doc_lines=[line(1, 1, 5, qty="1", total="20"), line(1, 2, 6, qty="1", unit="KT", role="R")],
    )
    row = margins.order_margin(spark, t).collect()[0]
    assert (row.cost, row.goods, row.markup_goods) == (Decimal("0.01"), Decimal("20.00"), Decimal("2000.0000"))


def test_normalize_signups_is_idempotent_and_splits_phones(spark):
    # Invented sign-up with dirty text.
    t = bundle(spark, signup_requests=[dict(
        signup_id=1, name="  ana  maria ", tax_id=" 123.456.789-09 ", street="rua das flores", number=" 0 ", district="centro",
        city="são paulo", state=" sp", phone="(11) 98765-4321", total=D("10"), unit_price=D("10"), received_at=ts("2025-01-01 00:00:00"),
    ), dict(
        signup_id=2, name="x", tax_id="1", street="s", number="s/n", district="d", city="c", state="rj", phone="8765-4321",
        total=D("1"), unit_price=D("1"), received_at=ts("2025-01-01 00:00:00"),
    )])
    once = partners.normalize_signups(spark, t)
    rows = {r.signup_id: r for r in once.collect()}
    assert (rows[1].name, rows[1].tax_id, rows[1].number, rows[1].city, rows[1].state) == ("ANA  MARIA", "12345678909", "S/N", "SÃO PAULO", "SP")
    assert (rows[1].area_code, rows[1].phone) == ("11", "987654321")
    assert (rows[2].area_code, rows[2].phone, rows[2].number) == (None, "87654321", "S/N")
    twice = partners.normalize_signups_frame(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_duplicate_groups_are_transitive(spark):
    # Invented partners: 1 and 2 share a tax id in two formats, 2 and 3 an e-mail.
    t = bundle(spark, partners=[
        dict(partner_id=1, kind="CUSTOMER", name="A", tax_id="123.456", registered=day("2024-01-01")),
        dict(partner_id=2, kind="CUSTOMER", name="a", tax_id="123456", email=" X@Y.COM", registered=day("2024-01-01")),
        dict(partner_id=3, kind="CUSTOMER", name="b", email="x@y.com ", registered=day("2024-01-01")),
        dict(partner_id=4, kind="CUSTOMER", name="c", email="", registered=day("2024-01-01")),
        dict(partner_id=5, kind="CUSTOMER", name="d", registered=day("2024-01-01")),
    ])
    rows = sorted((r.partner_id, r.group_id, r.group_size) for r in partners.partner_duplicate_groups(spark, t).collect())
    assert rows == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_stalled_orders_ignore_closed_and_old_flows(spark):
    log = [
        dict(root_id=1, code="e", at=ts("2025-12-20 08:00:00"), source="FLOW", received_at=ts("2025-12-20 08:00:00")),
        dict(root_id=1, code="e", at=ts("2025-12-20 08:00:00"), source="FLOW", received_at=ts("2025-12-21 08:00:00")),
        dict(root_id=2, code="E", at=ts("2025-12-10 08:00:00"), source="FLOW", received_at=ts("2025-12-10 08:00:00")),
        dict(root_id=2, code=" v", at=ts("2025-12-11 08:00:00"), source="FLOW", received_at=ts("2025-12-11 08:00:00")),
        dict(root_id=3, code="E", at=ts("2025-10-01 08:00:00"), source="FLOW", received_at=ts("2025-10-01 08:00:00")),
    ]
    rows = fulfilment.stalled_orders(spark, bundle(spark, order_log=log)).collect()
    assert [(r.root_id, r.age_hours, r.rank, r.backlog) for r in rows] == [(1, 279, 1, 1)]


def test_approximate_monthly_counts_stay_within_five_percent(spark, sf01):
    from tests.oracle import sql_rows

    got = {r.month: (r.buyers, r.products) for r in sales.approx_monthly_buyers(spark, sf01).collect()}
    _, _, exact = sql_rows(sf01, sales.EXACT_MONTHLY_BUYERS_SQL)
    assert set(got) == {m for m, _, _ in exact}
    for month, buyers, products in exact:
        assert abs(got[month][0] - buyers) <= 0.05 * buyers
        assert abs(got[month][1] - products) <= 0.05 * products


def test_carrier_events_ignore_case_and_later_pickups(spark):
    log = [
        dict(root_id=1, code=" w", at=ts("2025-12-30 00:00:00"), source="CARRIER", received_at=ts("2025-12-30 00:00:00")),
        dict(root_id=2, code="W", at=ts("2025-12-29 00:00:00"), source="CARRIER", received_at=ts("2025-12-29 00:00:00")),
        dict(root_id=2, code="k", at=ts("2025-12-30 00:00:00"), source="CARRIER", received_at=ts("2025-12-30 00:00:00")),
    ]
    t = bundle(spark, order_log=log, doc_headers=[header(1, 502, "2025-12-28", seller_id=3)])
    rows = [(r.root_id, r.seller_id, r.hours_waiting) for r in fulfilment.awaiting_pickup(spark, t).collect()]
    assert rows == [(1, 3, 47)]


def test_media_exposure_counts_a_slot_once_per_product(spark):
    slots = [
        dict(slot_id=1, product_id=50, medium="TV", phone_number="1", at=ts("2025-12-28 10:00:00"), status=" done", calls=1, orders=0),
        dict(slot_id=2, product_id=7, medium="TV", phone_number="1", at=ts("2026-01-05 10:00:00"), status="planned", calls=0, orders=0),
        dict(slot_id=3, product_id=7, medium="TV", phone_number="1", at=ts("2026-01-05 10:00:00"), status="cancelled ", calls=0, orders=0),
    ]
    kits = [dict(kit_id=50, component_id=7, qty=D("1")), dict(kit_id=50, component_id=9, qty=D("2"))]
    t = bundle(spark, media_slots=slots, kit_components=kits)
    rows = {r.product_id: (r.past_7, r.past_30, r.ahead_7, r.ahead_15) for r in sales.media_exposure(spark, t).collect()}
    assert rows == {50: (1, 1, 0, 0), 7: (1, 1, 1, 1), 9: (1, 1, 0, 0)}


def test_cancellation_summary_of_nothing_is_zeros(spark):
    row = sales.cancellation_summary(spark, bundle(spark)).collect()[0]
    assert tuple(row) == (0, Decimal("0.00"), 0, 0, 0, 0)


def test_find_customers_uses_only_the_first_key(spark):
    # Invented partners and phone numbers.
    t = bundle(
        spark,
        partners=[
            dict(partner_id=1, kind="CUSTOMER", name=" Maria Silva ", tax_id="111.222.333-44", phone="(11) 91234-5678", registered=day("2024-01-01")),
            dict(partner_id=2, kind="CUSTOMER", name="JOAO SOUZA", tax_id="55566677788", phone="11 3333-4444", registered=day("2024-01-01")),
        ],
        doc_headers=[header(10, 500, "2025-01-05", partner_id=2), header(11, 505, "2025-01-06", partner_id=2)],
    )
    by_name = {r.partner_id: r.n_orders for r in sales.find_customers(spark, t, name="silva", tax_id="55566677788").collect()}
    assert by_name == {1: 0}
    assert [r.partner_id for r in sales.find_customers(spark, t, tax_id="555.666.777-88").collect()] == [2]
    assert [r.partner_id for r in sales.find_customers(spark, t, phone="33334444").collect()] == [2]
    assert [(r.partner_id, r.n_orders) for r in sales.find_customers(spark, t, doc_id=11).collect()] == [(2, 1)]
    assert [r.partner_id for r in sales.find_customers(spark, t, name="m%sil").collect()] == [1]
    assert sales.find_customers(spark, t).count() == 0


def test_replenishment_modes_and_open_purchases(spark):
    base = dict(unit="UN", group_id=1, active=True, weight=D("1"), has_variants=False)
    t = bundle(
        spark,
        products=[dict(product_id=1, name="a", min_stock=D("5"), **base), dict(product_id=2, name="b", **base)],
        stock_levels=[dict(product_id=1, on_hand=D("4"), reserved=D("0")), dict(product_id=2, on_hand=D("1"), reserved=D("2"))],
        doc_headers=[header(7, 52, "2025-11-01", is_open=True, expected_date=day("2025-12-20")),
                     header(8, 53, "2025-11-02", is_open=True, expected_date=day("2025-12-10"))],
        doc_lines=[line(7, 1, 1, qty="10", delivered_qty=D("4")), line(8, 1, 1, qty="3", delivered_qty=D("5"))],
    )
    rows = {r.product_id: (r.available, r.open_qty, r.next_date, r.projected) for r in stock.replenishment(spark, t).collect()}
    assert rows == {
        1: (Decimal("4"), Decimal("6"), day("2025-12-10"), Decimal("10")),
        2: (Decimal("-1"), Decimal("0"), None, Decimal("-1")),
    }
    assert [r.product_id for r in stock.replenishment(spark, t, mode="negative").collect()] == [2]


def test_invoice_tax_sums_non_kit_lines(spark):
    t = bundle(
        spark,
        doc_headers=[header(1, 550, "2025-12-03", einvoice_state=" a", tax_base=D("100"), tax=D("18")),
                     header(2, 550, "2025-12-03", einvoice_state="A", tax_base=D("10"), tax=D("1.8"))],
        doc_lines=[line(1, 1, 5, tax_base=D("90"), tax=D("16.2")), line(1, 2, 6, unit="kt ", tax_base=D("10"), tax=D("1.8"))],
    )
    rows = {r.doc_id: (r.line_base, r.line_tax, r.diff_tax) for r in finance.invoice_tax(spark, t).collect()}
    assert rows == {1: (Decimal("90.00"), Decimal("16.20"), Decimal("1.80")), 2: (Decimal("0.00"), Decimal("0.00"), Decimal("1.80"))}


def test_import_groups_new_partners_and_rejects_missing_quantity(spark, scratch):
    # Invented sign-ups and partners.
    def signup(i, name, tax, qty=1):
        return dict(signup_id=i, name=name, tax_id=tax, street="rua a", number="1", district="d", city="c", state="sp",
                    phone="(11) 91234-5678", email="x@y.z", qty=qty, unit_price=D("10"), total=D("10"), pending=None,
                    received_at=ts("2025-03-01 10:00:00"))
    t = bundle(
        spark,
        partners=[dict(partner_id=40, kind="CUSTOMER", name="OLD CLIENT", tax_id="999", registered=day("2020-01-01"))],
        products=[dict(product_id=1001, name="magazine", unit="UN", group_id=1, active=True, weight=D("0.2"), has_variants=False)],
        price_history=[dict(product_id=1001, kind="PRICE", valid_from=ts("2024-01-01 00:00:00"), amount=D("12.5"))],
        doc_headers=[header(70, 500, "2025-01-01")],
        signup_requests=[
            signup(5, "ana", "123.456"), signup(3, " Ana ", "123456"), signup(8, "bia", "123-456", qty=None),
            signup(9, "old client", "777"), signup(11, "caio", ""), signup(12, "CAIO", None),
        ],
    )
    rows = {r.signup_id: (r.outcome, r.partner_id, r.partner_created, r.doc_id)
            for r in partners.import_subscriptions(spark, t, out=f"{scratch}/s").collect()}
    assert rows[3] == ("IMPORTED", 41, True, 71) and rows[5][:3] == ("IMPORTED", 41, False)
    assert rows[8] == ("REJECTED", 41, False, None)
    assert rows[9][:3] == ("IMPORTED", 40, False)
    assert rows[11][:3] == ("IMPORTED", 42, True) and rows[12][:3] == ("IMPORTED", 42, False)
    docs = {r[3] for r in rows.values() if r[0] == "IMPORTED"}
    assert docs == {71, 72, 73, 74, 75}
    lines = Tables(spark, f"{scratch}/s").doc_lines.filter("doc_id > 70").collect()
    assert {(l.product_id, l.unit_price) for l in lines} == {(1001, Decimal("12.5000"))}
