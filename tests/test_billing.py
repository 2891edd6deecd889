"""The billing run on odd readings and balances, worked out by hand."""

from datetime import date
from decimal import Decimal as D

from aqualedger.operators import billing
from tests.test_worked_examples import rows


def test_readings_are_priced_once_and_only_credit_is_drawn_down(spark):
    balances = {1: D(50), 2: None, 3: D(-5), 4: D(0)}
    customers = rows(spark, "customer_accounts", *[{"id": number, "credit_balance": balance} for number, balance in balances.items()])
    rates = rows(spark, "water_rates", {"id": 1, "consumption_min": 0, "rate_per_cubic_meter": D(2), "is_active": True})
    due = date(2025, 2, 1)
    read = [(1, 1, "0", "20", due), (2, 1, " 0", "10 ", due), (3, 1, "0", "7", due), (4, 1, "0", "　", due), (5, 1, "1", "x", due),
            (6, 1, "2", "1", due), (7, 9, "0", "1", due), (8, None, "0", "1", due), (9, 1, "0", "1", None), (10, 1, "", "x", due),
            (11, 2, "0", "3", due), (12, 3, "0", "3", due), (13, 4, "0", "3", due), (13, 4, "0", "3", due)]
    readings = rows(spark, "readings", *[{"seq": seq, "customer_id": customer, "previous_reading": before, "current_reading": after, "due_date": until}
                                         for seq, customer, before, after, until in read])
    stored = rows(spark, "billing", {"bill_id": 100, "customer_id": 1})
    priced = billing.price_readings(readings, customers, rates, stored, "2025-01-15 02:00:00")
    found = {row.seq: (row.reason, row.bill_id, row.gross_amount, row.credit_applied, row.amount_due, row.status) for row in priced.collect()}
    rejected = lambda reason: (reason, None, None, None, None, None)
    unpaid = lambda seq: (None, 100 + seq, D(6), D(0), D(6), "Unpaid")
    assert priced.count() == len(found) and found == {
        1: (None, 101, D(40), D(40), D(0), "Paid"), 2: (None, 102, D(20), D(10), D(10), "Partially Paid"), 3: (None, 103, D(14), D(0), D(14), "Unpaid"),
        4: rejected("missing_field"), 5: rejected("invalid_reading"), 6: rejected("reading_decrease"), 7: rejected("unknown_customer"),
        8: rejected("missing_field"), 9: rejected("missing_field"), 10: rejected("missing_field"), 11: unpaid(11), 12: unpaid(12), 13: unpaid(13)}
    assert priced.inputFiles() and all("priced-readings" in file for file in priced.inputFiles())
    assert billing.price_readings(readings.limit(0), customers, rates, stored, "2025-01-15 02:00:00").isEmpty()
