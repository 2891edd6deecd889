"""Accounts over time and published command runs, on small made-up tables and against a plain-Python version."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aqualedger.operators import accounts, credits
from aqualedger.operators.reports import customer_balances
from aqualedger.plans import publish
from aqualedger.sources.schemas import SCHEMAS
from aqualedger.sources.snapshots import publish as publish_tables
from aqualedger.sources.tables import Tables

AS_OF = "2025-01-15 02:00:00"


def table(spark, name, rows):
    """Rows given as dicts, other columns NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema.fields) for row in rows], schema)


@pytest.fixture()
def stored(spark, root):
    return Tables(spark, root)


def test_money_fills_the_oldest_bills_first(stored):
    money, bills = defaultdict(list), defaultdict(list)
    for r in stored.cashier_billing.collect():
        if (r.status or "").lower() == "paid" and (r.amount_paid or 0) > 0:
            money[r.customer_id].append((r.created_at, r.amount_paid))
    for r in stored.payment_submissions.collect():
        if (r.status or "").lower() == "approved" and (r.amount or 0) > 0:
            money[r.customer_id].append((r.created_at, r.amount))
    for r in stored.billing.collect():
        if r.status != "Cancelled":
            bills[r.customer_id].append((r.created_at, r.bill_id, max(r.amount_due or Decimal(0), Decimal(0))))
    expected = {}
    for customer, owed in bills.items():
        level = Decimal(0)
        for _, bill, amount in sorted(owed):
            level += amount
            received, reached = Decimal(0), None
            for time, paid in sorted(money[customer]):
                received += paid
                if reached is None and received >= level:
                    reached = time
            covered = max(Decimal(0), min(amount, received - level + amount))
            expected[bill] = (amount, covered, reached if covered == amount > 0 else None)
    found = accounts.allocate_payments(stored.billing, stored.cashier_billing, stored.payment_submissions).collect()
    assert {r.bill_id: (r.owed, r.covered, r.settled_at) for r in found} == expected
    left = accounts.unallocated_money(stored.billing, stored.cashier_billing, stored.payment_submissions).collect()
    assert {r.customer_id for r in left} == {customer for customer, paid in money.items() if paid}
    assert sum(r.left_over for r in left) + sum(r.covered for r in found) == sum(amount for paid in money.values() for _, amount in paid)


def test_rollforward_ends_at_the_outstanding_balance(stored):
    rows = accounts.receivables_rollforward(stored.billing, stored.cashier_billing).orderBy("customer_id", "month").collect()
    last = {}
    for r in rows:
        assert r.opening == last.get(r.customer_id, 0) and r.closing == r.opening + r.billed - r.paid
        last[r.customer_id] = r.closing
    for r in customer_balances(stored.customer_accounts, stored.billing, stored.cashier_billing).collect():
        assert last.get(r.customer_id, 0) == r.outstanding_balance


def test_accounts_linked_through_others(spark):
    rows = [dict(id=1, phone_number="0917 123-4567"), dict(id=2, phone_number="+639171234567", email=" A@x.ph"),
            dict(id=3, email="a@X.ph ", meter_number="M1"), dict(id=4, meter_number="M1 "), dict(id=5, meter_number="m1"),
            dict(id=6, email="", phone_number="12"), dict(id=7, email=" ", phone_number="12")]
    found = accounts.link_duplicate_accounts(table(spark, "customer_accounts", rows)).collect()
    assert {r.id: (r.group_id, r.accounts) for r in found} == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_dangling_references(spark):
    names = {name for _, columns in accounts.REFERENCES.values() for name in columns}
    tables = {name: table(spark, name, []) for name in names}
    tables["customer_accounts"] = table(spark, "customer_accounts", [dict(id=1)])
    tables["billing"] = table(spark, "billing", [dict(bill_id=7, customer_id=1), dict(bill_id=8, customer_id=2)])
    tables["cashier_billing"] = table(spark, "cashier_billing", [dict(id=3, customer_id=9, bill_id=99), dict(id=4, customer_id=1)])
    tables["customer_credit_transactions"] = table(spark, "customer_credit_transactions", [
        dict(id=5, customer_id=1, reference_type="bill_payment", reference_id=6), dict(id=6, customer_id=1, reference_type="manual", reference_id=6)])
    assert sorted(map(tuple, accounts.dangling_references(tables).collect())) == [
        ("billing", 8, "customer_id", 2), ("cashier_billing", 3, "bill_id", 99), ("cashier_billing", 3, "customer_id", 9),
        ("customer_credit_transactions", 5, "reference_id", 6)]


def test_risk_knows_nothing_of_the_future(stored):
    span = ("2024-07-01 00:00:00", "2024-10-01 00:00:00")
    risks = {r.bill_id: r.risk for r in accounts.late_payment_risk(stored.billing, stored.cashier_billing, *span).collect()}
    earlier = stored.cashier_billing.filter(F.col("created_at") < F.lit(datetime(2024, 7, 1)))
    changed = stored.billing.withColumns({"status": F.lit("Paid"), "penalty": F.lit(5)})
    again = {r.bill_id: r.risk for r in accounts.late_payment_risk(changed, earlier, *span).collect()}
    assert again == pytest.approx(risks) and len(set(risks.values())) > 10 and all(0 <= risk <= 1 for risk in risks.values())


def test_risk_without_earlier_bills(spark):
    new = table(spark, "billing", [dict(bill_id=1, customer_id=1, due_date=date(2024, 8, 1), created_at=datetime(2024, 7, 5))])
    found = accounts.late_payment_risk(new, table(spark, "cashier_billing", []), "2024-07-01 00:00:00", "2024-10-01 00:00:00").collect()
    assert [r.risk for r in found] == [0.5]


def test_credit_applications(spark):
    people = table(spark, "customer_accounts", [dict(id=1, credit_balance=Decimal(100)), dict(id=2)])
    bills = table(spark, "billing", [dict(bill_id=10, customer_id=1, status="Unpaid"), dict(bill_id=11, customer_id=1, status="Paid"),
                                     dict(bill_id=12, customer_id=1), dict(bill_id=20, customer_id=2)])
    asked = [(1, 1, 10, 60), (1, 1, 10, 60), (2, 1, 12, 50), (3, 1, 12, 40), (4, 1, 10, 0), (5, 1, None, 5), (6, 9, 10, 5), (7, 1, 99, 5),
             (8, 1, 20, 5), (9, 2, 20, 5)]
    requests = table(spark, "credit_applications", [
        dict(seq=s, customer_id=c, bill_id=b, amount=Decimal(a)) for s, c, b, a in asked] + [dict(seq=10, customer_id=1, bill_id=11)])
    found = {r.seq: (r.reason, r.new_balance) for r in credits.apply_credit_to_bills(requests, people, bills).collect()}
    assert found == {1: (None, 40), 2: ("insufficient_credit", None), 3: (None, 0), 4: ("invalid_amount", None), 5: ("missing_field", None),
                     6: ("unknown_customer", None), 7: ("unknown_bill", None), 8: ("foreign_bill", None), 9: ("insufficient_credit", None),
                     10: ("missing_field", None)}


def test_published_credit_applications_agree(spark, stored, scratch_dir):
    out = publish_tables(spark, publish.apply_credit_to_bills(stored.credit_applications, stored, AS_OF), scratch_dir, "run")
    done = out["outcomes"].filter("reason is null").collect()
    assert done and len({r.bill_id for r in done}) == len(done)
    paid = {r.bill_id for r in out["billing"].filter("status = 'Paid'").select("bill_id").collect()}
    assert {r.bill_id for r in done} <= paid
    moves = out["movements"].collect()
    assert sorted((r.reference_id, r.amount, r.new_balance) for r in moves) == sorted((r.bill_id, r.amount, r.new_balance) for r in done)
    last = stored.customer_credit_transactions.agg(F.max("id")).first()[0]
    assert len({r.id for r in moves}) == len(moves) and min(r.id for r in moves) > last
    assert sorted((r.bill_id, r.amount_paid, r.payment_method) for r in out["payments"].collect()) == sorted(
        (r.bill_id, r.amount, "Credit") for r in done)
    lowest = {}
    for r in done:
        lowest[r.customer_id] = min(r.new_balance, lowest.get(r.customer_id, r.new_balance))
    balances = {r.id: r.credit_balance for r in out["customer_accounts"].collect()}
    assert len(balances) == stored.customer_accounts.count() and all(balances[customer] == low for customer, low in lowest.items())
    assert out["rejected"].count() + len(done) == out["outcomes"].count()


def test_published_payments_agree(spark, stored, scratch_dir):
    cmds = stored.cashier_billing.withColumn("seq", F.col("id"))
    out = publish_tables(spark, publish.post_payments(cmds, None, stored, AS_OF, order=("created_at", "seq")), scratch_dir, "run")
    done = out["outcomes"].filter("reason is null")
    assert sorted(r.id for r in out["payments"].collect()) == sorted(r.seq for r in done.collect())
    assert out["billing"].join(done.select("bill_id"), "bill_id", "left_semi").filter("status <> 'Paid' or status is null").count() == 0
    assert out["audit_logs"].filter("id is not null").select("id").distinct().count() == done.count()
    assert out["rejected"].count() == out["outcomes"].count() - done.count()


def test_billing_movements_form_an_unbroken_ledger(spark, root, scratch_dir):
    out = publish.publish_billing_run(spark, root, scratch_dir, "run")
    moves = out["credit_movements"].orderBy("customer_id", "id").collect()
    balance = {r.id: r.credit_balance for r in Tables(spark, root).customer_accounts.collect()}
    assert moves
    for r in moves:
        assert r.previous_balance == balance[r.customer_id] and r.new_balance == r.previous_balance - r.amount
        balance[r.customer_id] = r.new_balance
    assert all(balance[r.customer_id] == r.credit_balance for r in out["credit_balances"].collect())


def test_published_credit_commands_agree(spark, stored, scratch_dir):
    cmds = stored.customer_credit_transactions.select(
        F.col("id").alias("seq"), "customer_id", F.col("transaction_type").alias("kind"), "amount", F.col("new_balance").alias("target"), "created_at")
    out = publish_tables(spark, publish.post_credit_commands(cmds, None, stored, AS_OF, order=("created_at", "seq")), scratch_dir, "run")
    assert out["movements"].count() == out["outcomes"].filter("reason is null").count()
    last = {}
    when = {r.seq: r.created_at for r in cmds.collect()}
    for r in sorted(out["outcomes"].filter("reason is null").collect(), key=lambda r: (when[r.seq], r.seq)):
        last[r.customer_id] = r.new_balance
    stored_now = {r.id: r.credit_balance for r in out["customer_accounts"].collect()}
    assert all(stored_now[customer] == amount for customer, amount in last.items() if customer in stored_now)
