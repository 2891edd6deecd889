"""Edge cases on small rows built here, with odd values included."""

import random
from datetime import date, datetime
from decimal import Decimal as D

from aqualedger.operators import credits, penalties, tariffs
from aqualedger.operators.ordered import keyed_row_number, keyed_running_sum
from aqualedger.sources.schemas import SCHEMAS

AS_OF = "2025-01-15 02:00:00"


def _rates(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["water_rates"])


def _band(i, lo, hi, rate, fixed, active=True):
    return (i, lo, hi, None if rate is None else D(rate), None if fixed is None else D(fixed), active, None, None,
            datetime(2024, 1, 1), datetime(2024, 1, 1))


def _price(spark, rates, values):
    bills = spark.createDataFrame([(i, None if v is None else D(v)) for i, v in enumerate(values)],
                                  "bill_id bigint, consumption decimal(12,2)")
    out = tariffs.rate_by_tariff(bills, rates).orderBy("bill_id").collect()
    return [r.price for r in out]


def test_tariff_first_match_overflow_and_gaps(spark):
    rates = _rates(spark, [_band(1, 0, 10, None, "240"), _band(2, 11, 40, "28.50", None), _band(3, 41, 99, "31", None),
                           _band(4, 100, 100, None, "3000"), _band(5, 101, 150, "35", None), _band(6, 0, 10, "1", "1", False)])
    prices = _price(spark, rates, ["5", "10.50", "20", "100", "120", "151.25", None, "0"])
    assert prices[0] == D("240.00")            # fixed amount of the first band
    assert prices[1] == D("315.00")            # between integer bands: 10.5 * 30
    assert prices[2] == D("570.00")            # whole consumption at the band's rate
    assert prices[3] == D("3000.00")           # band [100, 100]
    assert prices[4] == D("4200.00")           # matched band 101-150: 120 * 35
    assert prices[5] == D("4793.75")           # overflow: (151.25 - 100) * 35 + 3000
    assert prices[6] is None
    assert prices[7] == D("240.00")


def test_tariff_overflow_without_rate_uses_last_band(spark):
    rates = _rates(spark, [_band(1, 0, 50, "10", None), _band(2, 51, 100, None, "900")])
    assert _price(spark, rates, ["150"]) == [D("900.00")]


def test_default_schedule_vectors(spark):
    bills = spark.createDataFrame([(i, None if v is None else D(v)) for i, v in
                                   enumerate(["9.99", "10", "11", "20", "40", "41", "100", "100.5", "-3", None])],
                                  "bill_id bigint, consumption decimal(12,2)")
    got = [r.price for r in tariffs.rate_by_default_schedule(bills).orderBy("bill_id").collect()]
    assert got == [D("0.00"), D("267.00"), D("295.00"), D("547.00"), D("1167.00"), D("1202.00"), D("3235.00"),
                   D("3252.23"), D("0.00"), None]


def test_schedule_matches_unit_by_unit_sum(spark):
    extra = set(tariffs.SCHEDULE_35_UNITS)

    def brute(f):
        total = 267
        for u in range(11, f + 1):
            total += 28 if u <= 20 else 30 if u <= 30 else 32 if u <= 40 else (35 if u in extra else 34)
        return total

    bills = spark.createDataFrame([(f, D(f)) for f in range(10, 101)], "bill_id bigint, consumption decimal(12,2)")
    got = {r.bill_id: r.price for r in tariffs.rate_by_default_schedule(bills).collect()}
    assert all(got[f] == D(brute(f)) for f in range(10, 101))


def _settings(spark, fee, grace):
    rows = [("late_payment_fee", fee, None, datetime(2024, 1, 1)), ("due_date_grace_period", grace, None, datetime(2024, 1, 1))]
    return spark.createDataFrame(rows, SCHEMAS["system_settings"])


def _bills(spark, rows):
    full = [(i, 1, None, None, None, None, None if a is None else D(a), None, d, s, None, None, None,
             datetime(2024, 1, 1), datetime(2024, 1, 1)) for i, a, d, s in rows]
    return spark.createDataFrame(full, SCHEMAS["billing"])


def test_penalty_cases(spark):
    bills = _bills(spark, [(1, "1000", date(2025, 1, 14), "Unpaid"),     # d = 2, in grace of 5
                           (2, "1000", date(2025, 1, 16), "Unpaid"),     # d = 0
                           (3, "1000", date(2024, 11, 10), "Unpaid"),    # d = 67, e = 62: 12%
                           (4, "1000", date(2023, 1, 1), "Pending"),     # capped at 50%
                           (5, None, date(2024, 1, 1), "Unpaid"),        # no amount
                           (6, "1000", None, "Unpaid")])
    out = {r.bill_id: r for r in penalties.assess_penalties_report(bills, _settings(spark, " ", " 5 days"), AS_OF).collect()}
    assert out[1].in_grace and out[1].penalty == 0 and out[1].days_overdue == 2
    assert out[2].days_overdue == 0 and out[2].penalty == 0 and not out[2].in_grace
    assert out[3].penalty == D("120.00") and out[3].rate == 12
    assert out[4].penalty == D("500.00") and out[4].rate == 50
    assert out[5].penalty == 0 and out[5].rate is None
    assert out[6].penalty is None and out[6].in_grace is None


def test_flat_fee_and_sweep_idempotent(spark):
    bills = _bills(spark, [(1, "1000", date(2024, 12, 1), "Unpaid"), (2, "1000", date(2024, 12, 1), "Pending"),
                           (3, "1000", date(2024, 12, 1), "Overdue"), (4, "1000", date(2025, 2, 1), "Unpaid")])
    settings = _settings(spark, "50.00", "0")
    first = penalties.penalty_sweep(bills, settings, AS_OF)
    rows = {r.bill_id: r for r in first.collect()}
    assert rows[1].status == "Overdue" and rows[1].penalty == D("50.00") and rows[1].changed
    assert rows[2].status == "Pending" and rows[2].penalty == D("50.00")
    assert not rows[3].changed and not rows[4].changed
    second = {r.bill_id: r for r in penalties.penalty_sweep(first.drop("changed"), settings, AS_OF).collect()}
    assert all((second[i].status, second[i].penalty) == (rows[i].status, rows[i].penalty) for i in rows)
    assert not any(r.changed for r in second.values())


def _fold_brute(cmds):
    balances, out = {}, {}
    for seq, cust, kind, amount, target in sorted(cmds, key=lambda c: (c[1], c[0])):
        b = balances.get(cust, D(0))
        if kind == "adjustment":
            if target is None or target < 0:
                out[seq] = ("invalid_amount", None, None)
                continue
            out[seq] = (None, b, target)
            balances[cust] = target
        elif amount is None or amount <= 0:
            out[seq] = ("invalid_amount", None, None)
        elif kind == "debit" and amount > b:
            out[seq] = ("insufficient_credit", None, None)
        else:
            nb = b + amount if kind == "credit" else b - amount
            out[seq] = (None, b, nb)
            balances[cust] = nb
    return out


def test_credit_fold_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    cmds = []
    for seq in range(1, 400):
        cust = rng.choice([1, 1, 1, 2, 3, 4])     # customer 1 holds half of the commands
        kind = rng.choice(["credit", "debit", "debit", "adjustment"])
        amount = D(rng.randint(-50, 500)) / 4
        target = D(rng.randint(-20, 300))
        cmds.append((seq, cust, kind, amount, target))
    df = spark.createDataFrame(cmds, "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2)")
    got = {r.seq: (r.reason, r.previous_balance, r.new_balance)
           for r in credits.post_credit_commands(df).collect()}
    assert got == _fold_brute(cmds)


def test_skew_safe_ranks_and_running_sums(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", D(i % 11)) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "id bigint, key string, v decimal(18,2)")
    ranked = {r.id: r.rn for r in keyed_row_number(df, ["key"], "id", chunk=64).collect()}
    sums = {r.id: r.s for r in keyed_running_sum(df, ["key"], ["id"], "v", "s", chunk_col="id", chunk=64).collect()}
    seen, acc = {}, {}
    for i, k, v in rows:
        seen[k] = seen.get(k, 0) + 1
        assert ranked[i] == seen[k]
        assert sums[i] == acc.get(k, D(0))
        acc[k] = acc.get(k, D(0)) + v


def test_apply_credit_to_bills(spark):
    bills = spark.createDataFrame([(10, 1, "Unpaid"), (11, 1, "Paid"), (12, 2, "Unpaid")],
                                  "bill_id bigint, customer_id bigint, status string")
    cmds = spark.createDataFrame([
        (1, 1, "credit", D("100"), None, None),
        (2, 1, "apply", D("60"), None, 10),     # pays bill 10
        (3, 1, "apply", D("10"), None, 10),     # bill 10 already paid in this batch
        (4, 1, "apply", D("10"), None, 11),     # stored as paid
        (5, 1, "apply", D("10"), None, 12),     # another customer's bill
        (6, 1, "apply", D("10"), None, 99),     # unknown bill
        (7, 1, "apply", D("50"), None, 10),     # rule order: not enough credit comes before paid
        (8, 1, "apply", D("0"), None, 10),
    ], "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2), bill_id bigint")
    got = {r.seq: (r.reason, r.new_balance) for r in credits.post_credit_commands(cmds, bills=bills).collect()}
    assert got == {1: (None, D("100.00")), 2: (None, D("40.00")), 3: ("already_paid", None), 4: ("already_paid", None),
                   5: ("foreign_bill", None), 6: ("unknown_bill", None), 7: ("insufficient_credit", None),
                   8: ("invalid_amount", None)}


def test_credit_fold_with_openings_and_leading_adjustments(spark):
    cmds = spark.createDataFrame([
        (1, 1, "adjustment", None, D("50")),     # opens a segment: replaces the opening 20
        (2, 1, "debit", D("60"), None),          # rejected
        (3, 1, "debit", D("10"), None),
        (4, 1, "adjustment", None, D("-1")),     # rejected, does not open a segment
        (5, 1, "adjustment", None, D("5")),
        (6, 2, "credit", D("1"), None),          # customer 2 opens at 7
        (7, 3, "adjustment", None, D("0")),      # customer 3 has no opening row: 0
    ], "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2)")
    openings = spark.createDataFrame([(1, D("20")), (2, D("7"))], "customer_id bigint, credit_balance decimal(18,2)")
    got = {r.seq: (r.reason, r.previous_balance, r.new_balance, r.moved)
           for r in credits.post_credit_commands(cmds, openings).collect()}
    assert got == {1: (None, D("20.00"), D("50.00"), D("30.00")), 2: ("insufficient_credit", None, None, None),
                   3: (None, D("50.00"), D("40.00"), D("10.00")), 4: ("invalid_amount", None, None, None),
                   5: (None, D("40.00"), D("5.00"), D("-35.00")), 6: (None, D("7.00"), D("8.00"), D("1.00")),
                   7: (None, D("0.00"), D("0.00"), D("0.00"))}


def test_chunks_of_credit_commands_match_brute_force(spark):
    """Customers over many chunks: one whose credit mostly suffices, one who keeps running short, one with adjustments."""
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        customer = rng.choice([1, 1, 1, 2, 3])
        kind = "credit" if rng.random() < (0.4 if customer == 1 else 0.15) else "adjustment" if customer == 3 and rng.random() < 0.05 else "debit"
        amount = D(rng.randrange(-2, 60 if kind == "debit" else 120)) if rng.random() > 0.01 else None
        rows.append((i * 9000, customer, kind, amount, D(rng.randrange(-5, 300)) if kind == "adjustment" else None))
    cmds = spark.createDataFrame(rows, "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2)")
    openings = {1: D(500), 2: D(40), 3: D(0)}
    expected, balances = {}, dict(openings)
    for seq, customer, kind, amount, target in rows:
        balance = balances[customer]
        new = target if kind == "adjustment" else None if amount is None or amount <= 0 else balance + (amount if kind == "credit" else -amount)
        if kind == "adjustment" and target < 0 or new is None:
            expected[seq] = ("invalid_amount", None, None, None)
        elif new < 0:
            expected[seq] = ("insufficient_credit", None, None, None)
        else:
            expected[seq] = (None, balance, new, new - balance if kind == "adjustment" else amount)
            balances[customer] = new
    assert sum(reason == "insufficient_credit" for reason, *_ in expected.values()) > 100
    opened = spark.createDataFrame(list(openings.items()), "customer_id bigint, credit_balance decimal(18,2)")
    found = credits.post_credit_commands(cmds, opened).collect()
    assert {r.seq: (r.reason, r.previous_balance, r.new_balance, r.moved) for r in found} == expected and len(found) == len(rows)
