"""Unassigned online payments against a plain queue, and consumption estimates, on generated and made-up rows."""

import random
from datetime import datetime, timedelta
from decimal import Decimal as D

from aqualedger.operators import matching, meters, tariffs
from tests.test_worked_examples import rows

START = datetime(2024, 1, 1)


def test_submissions_take_free_bills_like_a_queue(spark):
    pick = random.Random(5)
    time = lambda: START + timedelta(hours=12 * pick.randrange(40))
    bills = [{"bill_id": n, "customer_id": pick.choice([1, 1, 2]), "amount_due": pick.choice([D(5), D(7), D(0), None]), "created_at": time(),
              "status": pick.choice(["Unpaid", "Unpaid", None, "Cancelled"])} for n in range(1, 161)]
    sent = [{"id": n, "customer_id": pick.choice([1, 1, 2, 3]), "amount": pick.choice([D(5), D(7), D(-7), None]), "created_at": time(),
             "bill_id": pick.choice([None, None, 999, n]), "status": pick.choice(["pending", None, "Rejected"])} for n in range(1, 161)]
    paid = [{"id": n, "customer_id": 1, "bill_id": 3 * n} for n in range(1, 20)]

    known = {bill["bill_id"] for bill in bills}
    named = {row["bill_id"] for row in sent + paid}
    free = sorted((bill["created_at"], bill["bill_id"], bill["customer_id"], bill["amount_due"]) for bill in bills
                  if (bill["amount_due"] or 0) > 0 and bill["status"] != "Cancelled" and bill["bill_id"] not in named)
    expected = {}
    for row in sorted(sent, key=lambda row: (row["created_at"], row["id"])):
        if (row["amount"] or 0) > 0 and row["bill_id"] not in known and row["status"] != "Rejected":
            fits = [bill for bill in free if bill[2:] == (row["customer_id"], row["amount"]) and bill[0] <= row["created_at"]]
            expected[row["id"]] = fits[0][1] if fits else None
            free = [bill for bill in free if bill not in fits[:1]]
    found = matching.match_unassigned_payments(
        rows(spark, "payment_submissions", *sent), rows(spark, "billing", *bills), rows(spark, "cashier_billing", *paid)).collect()
    assert len(found) == len(expected) and {row.submission_id: row.matched_bill_id for row in found} == expected
    assert None in expected.values() and len(set(expected.values())) > 20


def test_only_bills_that_a_submission_waits_for_are_queued(spark):
    bill = lambda number, customer, due: {"bill_id": number, "customer_id": customer, "amount_due": due, "created_at": START}
    bills = rows(spark, "billing", bill(1, 1, D(5)), bill(2, 1, D(5)), bill(3, 1, D(6)), bill(4, 2, D(5)), bill(5, None, D(5)), bill(6, 1, None))
    sent = [{"id": number, "customer_id": customer, "amount": amount, "created_at": START} for number, customer, amount in
            [(1, 1, D(5)), (1, 1, D(5)), (2, 1, D(5)), (3, None, D(5)), (4, 9, D(5)), (5, 1, None)]]
    paid = rows(spark, "cashier_billing").limit(0)
    found = matching.match_unassigned_payments(rows(spark, "payment_submissions", *sent), bills, paid)
    assert sorted((row.submission_id, row.matched_bill_id or 0) for row in found.collect()) == [(1, 1), (1, 2), (2, 0), (3, 0), (4, 0)]
    queued = [file for file in found.inputFiles() if "free-bills" in file]
    assert sorted(row.number for row in spark.read.parquet(*queued).collect()) == [1, 2]
    nothing = matching.match_unassigned_payments(rows(spark, "payment_submissions").limit(0), bills, paid)
    assert nothing.isEmpty()


def test_estimates_follow_steady_customers_and_else_everyone(spark):
    pick = random.Random(3)
    month = lambda n: START + timedelta(days=30 * n)
    steady = [{"bill_id": n, "customer_id": 1, "consumption": D(200), "created_at": month(n)} for n in range(12)]
    varied = [{"bill_id": 100 + n, "customer_id": 2 + n % 40, "consumption": D(pick.randrange(10, 40)), "created_at": month(n % 12)} for n in range(400)]
    later = [{"bill_id": 900, "customer_id": 1, "consumption": D(9999), "created_at": month(20)}]
    bills = rows(spark, "billing", *steady, *varied, *later)
    wanted = spark.createDataFrame([(1, 1), (2, 2), (3, 77), (4, None)], "bill_id long, customer_id long")
    found = {row.bill_id: row.estimate for row in meters.estimate_consumption(wanted, bills, str(month(15))).collect()}
    assert found[1] == 200 and 15 < found[2] < 35 and 20 <= found[3] == found[4] <= 30
    assert {row.estimate for row in meters.estimate_consumption(wanted, bills.limit(0), str(START)).collect()} == {0}


def test_unreadable_meters_of_known_customers(spark):
    readings = rows(spark, "readings", *[{"seq": seq, "customer_id": customer, "previous_reading": before, "current_reading": after} for
                                         seq, customer, before, after in [(1, 1, "5", "4"), (1, 1, "5", "4"), (2, 1, "5", "9"), (3, 1, None, "9"),
                                                                          (4, 1, "x", "9"), (5, 8, "5", "4"), (6, None, "5", "")]])
    assert sorted(row.seq for row in meters.unreadable_meters(readings, rows(spark, "customer_accounts", {"id": 1})).collect()) == [1, 3, 4]


def test_tariff_impact_compares_active_and_inactive_bands(spark):
    rates = rows(spark, "water_rates", {"id": 1, "consumption_min": 0, "rate_per_cubic_meter": D("2"), "is_active": True},
                 {"id": 2, "consumption_min": 0, "consumption_max": 10, "fixed_amount": D("15"), "is_active": False},
                 {"id": 3, "consumption_min": 11, "rate_per_cubic_meter": D("1.5"), "is_active": False})
    bill = lambda number, customer, used, status=None, at=START: {
        "bill_id": number, "customer_id": customer, "consumption": used, "status": status, "created_at": at}
    bills = rows(spark, "billing", bill(1, 1, D(10)), bill(2, 1, D("20.5")), bill(3, 1, None), bill(4, 2, D(5), "Cancelled"),
                 bill(5, 2, D(5), at=START - timedelta(seconds=1)), bill(6, 3, D(4), "Paid"))
    found = tariffs.tariff_impact(bills, rates, "2024-01-01 00:00:00", "2025-01-01 00:00:00").collect()
    assert sorted(map(tuple, found)) == [(1, 2, D("61.00"), D("45.75"), D("-15.25")), (3, 1, D("8.00"), D("15.00"), D("7.00"))]
