"""Tariff pricing and penalty assessment against plain-Python versions, on generated inputs."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from aqualedger.operators import penalties, tariffs
from aqualedger.sources.schemas import SCHEMAS

AS_OF = datetime(2025, 1, 15, 2, 0, 0)
CENT = D("0.01")


def cents(x):
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def price_reference(c, bands):
    """Price ``c`` on active bands (id, lo, hi, rate, fixed), following the pricing rules literally."""
    if c is None:
        return None
    active = sorted(bands, key=lambda b: (b[1], b[0]))
    match = next((b for b in active if b[1] <= c and (b[2] is None or c <= b[2])), None)
    price = D(0)
    if match is not None:
        price = match[4] if match[4] is not None else (c * match[3] if match[3] is not None else D(0))
    elif c > 100:
        over = next((b for b in active if b[1] > 100), None)
        if over is not None and over[3] is not None:
            base_band = next((b for b in active if b[1] == 100 and b[2] == 100), None)
            base = base_band[4] if base_band is not None and base_band[4] is not None else D(3235)
            price = (c - 100) * over[3] + base
        elif active:
            last = active[-1]
            price = last[4] if last[4] is not None else (c * last[3] if last[3] is not None else D(0))
    if match is None and price == 0:
        price = c * 30
    return cents(price)


money = st.one_of(st.none(), st.decimals(min_value=0, max_value=500, places=2))
band = st.tuples(st.integers(0, 160), st.one_of(st.none(), st.integers(0, 200)), money, money)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bands=st.lists(band, max_size=6),
       values=st.lists(st.one_of(st.none(), st.decimals(min_value=0, max_value=250, places=2)), min_size=1, max_size=12))
def test_tariff_matches_reference(spark, bands, values):
    rows = [(i + 1, lo, hi, rate, fixed, True, None, None, AS_OF, AS_OF) for i, (lo, hi, rate, fixed) in enumerate(bands)]
    rates = spark.createDataFrame(rows, SCHEMAS["water_rates"])
    bills = spark.createDataFrame(list(enumerate(values)), "bill_id bigint, consumption decimal(12,2)")
    got = {r.bill_id: r.price for r in tariffs.rate_by_tariff(bills, rates).collect()}
    active = [(i + 1, lo, hi, rate, fixed) for i, (lo, hi, rate, fixed) in enumerate(bands)]
    assert got == {i: price_reference(v, active) for i, v in enumerate(values)}


def penalty_reference(amount, due, fee, grace):
    """(days_overdue, penalty, rate, has_penalty, in_grace) following the penalty rules literally."""
    if due is None:
        return (None, None, None, None, None)
    d = math.ceil((AS_OF - datetime.combine(due, datetime.min.time())) / timedelta(days=1))
    g = grace
    in_grace = g > 0 and 0 < d <= g
    if in_grace or d <= 0:
        pen = D(0)
    elif fee is not None and fee > 0:
        pen = fee
    elif amount is None:
        pen = D(0)
    else:
        e = d - g
        rate = min(D("0.50"), D("0.10") + D("0.02") * max(0, math.floor((e - 30) / 30)))
        pen = cents(amount * rate)
    if fee is not None:
        rate_out = 0
    elif amount is None or amount == 0:
        rate_out = None
    else:
        rate_out = int((pen * 100 / amount).quantize(D(1), rounding=ROUND_HALF_UP))
    return (0 if d <= 0 else d, cents(pen), rate_out, pen > 0, in_grace)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.decimals(min_value=0, max_value=9999, places=2)),
                               st.one_of(st.none(), st.dates(min_value=date(2020, 1, 1), max_value=date(2025, 3, 1)))),
                     min_size=1, max_size=15),
       fee=st.one_of(st.none(), st.decimals(min_value=0, max_value=200, places=2)),
       grace=st.integers(0, 40))
def test_penalties_match_reference(spark, rows, fee, grace):
    bills = spark.createDataFrame(
        [(i, 1, None, None, None, None, a, None, d, "Unpaid", None, None, None, AS_OF, AS_OF) for i, (a, d) in enumerate(rows)],
        SCHEMAS["billing"])
    settings_rows = [("due_date_grace_period", str(grace), None, AS_OF),
                     ("late_payment_fee", "" if fee is None else f" {fee} ", None, AS_OF)]
    cfg = spark.createDataFrame(settings_rows, SCHEMAS["system_settings"])
    got = {r.bill_id: tuple(r)[1:] for r in penalties.assess_penalties_report(bills, cfg, "2025-01-15 02:00:00").collect()}
    want = {i: penalty_reference(a, d, fee, grace) for i, (a, d) in enumerate(rows)}
    assert got == want


def phone_reference(p):
    if p is None:
        return None, False
    bare = "".join(ch for ch in p if not (ch.isspace() or ch == "-"))
    for prefix, repl in (("+63", "63"), ("09", "639"), ("63", None), ("9", "639")):
        if bare.startswith(prefix):
            key = bare if repl is None else repl + bare[len(prefix):]
            break
    else:
        key = bare
    return key, len(key) == 12 and key.startswith("63") and all(ch in "0123456789" for ch in key)


READING_TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "N/A", "12abc", "-3", "0", " 45.00 ", "10.5", "7"]),
                         st.decimals(min_value=0, max_value=300, places=2).map(str))


def billing_reference(readings, accounts, bands, month_bills):
    """Outcome per seq of a billing run, following the billing rules literally."""
    import re
    out, spent, first_encoder = {}, {}, {}
    parsed = {}
    for seq, cust, prev, curr, due, role in readings:
        def num(t):
            t = None if t is None else t.strip()
            return D(t) if t and re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None
        blank = lambda t: t is None or t.strip() == ""
        if cust is None or blank(prev) or blank(curr) or due is None:
            reason = "missing_field"
        elif num(prev) is None or num(curr) is None:
            reason = "invalid_reading"
        elif num(curr) < num(prev):
            reason = "reading_decrease"
        elif cust not in accounts:
            reason = "unknown_customer"
        else:
            reason = None
        parsed[seq] = (reason, num(prev), num(curr))
        if reason is None and role == "encoder":
            first_encoder[cust] = min(first_encoder.get(cust, seq), seq)
    for seq, cust, prev, curr, due, role in sorted(readings):
        reason, p, c = parsed[seq]
        if reason is None and role == "encoder" and (cust in month_bills or seq > first_encoder[cust]):
            reason = "already_billed"
        consumption = None if p is None or c is None else c - p
        if reason is not None:
            out[seq] = (reason, consumption, None, None, None, None)
            continue
        birthdate, opening = accounts[cust]
        price = price_reference(consumption, bands)
        age = None if birthdate is None else 2025 - birthdate.year - ((1, 15) < (birthdate.month, birthdate.day))
        gross = cents(price * D("0.95")) if age is not None and age >= 60 else price
        available = max(D(0), (opening or D(0)) - spent.get(cust, D(0)))
        applied = min(gross, available)
        status = "Unpaid" if available == 0 else ("Paid" if available >= gross else "Partially Paid")
        spent[cust] = spent.get(cust, D(0)) + gross
        out[seq] = (None, consumption, gross, applied, gross - applied, status)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), READING_TEXT, READING_TEXT,
                                   st.one_of(st.none(), st.just(date(2025, 1, 31))),
                                   st.sampled_from(["encoder", "admin", None])), min_size=1, max_size=25),
       openings=st.lists(st.one_of(st.none(), st.decimals(min_value=-50, max_value=3000, places=2)), min_size=4, max_size=4),
       births=st.lists(st.one_of(st.none(), st.dates(min_value=date(1940, 1, 1), max_value=date(2010, 1, 1))),
                       min_size=4, max_size=4))
def test_billing_run_matches_reference(spark, readings, openings, births):
    from aqualedger.operators import billing
    rows = [(i + 1, cust, None, prev, curr, due, role, 2) for i, (cust, prev, curr, due, role) in enumerate(readings)]
    rd = spark.createDataFrame(rows, SCHEMAS["readings"])
    acct_rows = []
    base = dict.fromkeys(SCHEMAS["customer_accounts"].fieldNames())
    for cid in range(1, 5):    # customer 5 has no account
        acct_rows.append(tuple(dict(base, id=cid, birthdate=births[cid - 1], credit_balance=openings[cid - 1],
                                    created_at=AS_OF)[f] for f in SCHEMAS["customer_accounts"].fieldNames()))
    accounts = spark.createDataFrame(acct_rows, SCHEMAS["customer_accounts"])
    bands = [(1, 0, 10, None, D("240.00")), (2, 11, 50, D("28.50"), None), (3, 51, None, D("35.00"), None)]
    rates = spark.createDataFrame([(i, lo, hi, r, f, True, None, None, AS_OF, AS_OF) for i, lo, hi, r, f in bands],
                                  SCHEMAS["water_rates"])
    # Customer 2 already has a bill this month.
    stored = spark.createDataFrame([(900, 2, None, None, None, None, D("1"), None, None, "Unpaid", None, None, None,
                                     datetime(2025, 1, 3), datetime(2025, 1, 3))], SCHEMAS["billing"])
    run = billing.billing_run(rd, accounts, rates, stored, "2025-01-15 02:00:00")
    got = {r.seq: (r.reason, r.consumption, r.gross_amount, r.credit_applied, r.amount_due, r.status)
           for r in run.outcomes.collect()}
    accts = {cid: (births[cid - 1], openings[cid - 1]) for cid in range(1, 5)}
    want = billing_reference([(i + 1, *r) for i, r in enumerate(readings)], accts, bands, {2})
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cmds=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(1, 4)),
                               st.sampled_from([None, "", " ", "OR-1", "OR-2"]),     # made-up receipt numbers
                               st.sampled_from([D("0"), D("10.00"), D("-5.00"), D("0.50")]),
                               st.integers(0, 3)), min_size=1, max_size=20))
def test_counter_payments_match_reference(spark, cmds):
    from aqualedger.operators import payments
    rows = [(i + 1, cust, bill, None, None, amt, None, None, rec, None, 1, datetime(2024, 1, 1, t))
            for i, (cust, bill, rec, amt, t) in enumerate(cmds)]
    df = spark.createDataFrame(rows, SCHEMAS["cashier_billing"]).withColumn("seq", F.col("id"))
    got = {r.seq: r.reason for r in payments.post_payments(df, None, "2025-01-15 02:00:00", order=("created_at", "seq")).collect()}
    want, paid = {}, set()
    for seq, cust, bill, _, _, amt, _, _, rec, _, _, created in sorted(rows, key=lambda r: (r[11], r[0])):
        if cust is None or bill is None or rec is None or rec.strip() == "":
            want[seq] = "missing_field"
        elif amt == 0:
            want[seq] = "invalid_amount"
        elif bill in paid:
            want[seq] = "duplicate_payment"
        else:
            want[seq] = None
            paid.add(bill)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cmds=st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["Paid", "Rejected", "Pending", "paid", None, "Overdue"]),
                               st.integers(0, 3)), min_size=1, max_size=20),
       stored=st.lists(st.sampled_from(["Unpaid", "Paid", None]), min_size=3, max_size=3))
def test_bill_status_commands_match_reference(spark, cmds, stored):
    from aqualedger.operators import bills as BL
    bills = spark.createDataFrame(
        [(i + 1, 1, None, None, None, None, None, None, None, st_, None, None, None, AS_OF, AS_OF) for i, st_ in enumerate(stored)],
        SCHEMAS["billing"])   # bills 1-3 exist; 4 and 5 do not
    rows = [(i + 1, bill, status, datetime(2024, 1, 1, t)) for i, (bill, status, t) in enumerate(cmds)]
    df = spark.createDataFrame(rows, "seq bigint, bill_id bigint, status string, created_at timestamp_ntz")
    got = {r.seq: (r.reason, r.audit_action, r.final_status)
           for r in BL.set_bill_status(df, bills, order=("created_at", "seq")).collect()}
    actions = {"Paid": "payment_approved", "Rejected": "payment_rejected", "Pending": "bill_status_updated"}
    final = {i + 1: s for i, s in enumerate(stored)}
    verdict = {}
    for seq, bill, status, created in sorted(rows, key=lambda r: (r[3], r[0])):
        if bill not in final:
            verdict[seq] = ("unknown_bill", None)
        elif status not in actions:
            verdict[seq] = ("invalid_status", None)
        else:
            verdict[seq] = (None, actions[status])
            final[bill] = status
    want = {seq: (*verdict[seq], final.get(bill)) for seq, bill, _, _ in rows}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cmds=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["GCash", "Cash", " ", "", None])),
                     min_size=1, max_size=15))
def test_mark_paid_matches_reference(spark, cmds):
    from aqualedger.operators import bills as BL
    bills = spark.createDataFrame(
        [(i, 1, None, None, None, None, None, None, None, "Unpaid", None, None, None, AS_OF, AS_OF) for i in (1, 2, 3)],
        SCHEMAS["billing"])   # bill 4 does not exist
    rows = [(i + 1, bill, method) for i, (bill, method) in enumerate(cmds)]
    df = spark.createDataFrame(rows, "seq bigint, bill_id bigint, payment_method string")
    got = {r.seq: (r.reason, r.final_method) for r in BL.mark_bills_paid(df, bills).collect()}
    reasons, last = {}, {}
    for seq, bill, method in rows:
        if bill is None or method is None or method.strip() == "":
            reasons[seq] = "missing_field"
        elif bill not in (1, 2, 3):
            reasons[seq] = "unknown_bill"
        else:
            reasons[seq] = None
            last[bill] = method
    assert got == {seq: (reasons[seq], last.get(bill) if bill is not None else None) for seq, bill, _ in rows}
