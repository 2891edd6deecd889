from datetime import date

import pyarrow as pa
import pytest

from aqualedger.plans import reports as jobs
from aqualedger.plans.oracle import reference_sql
from tests.compare import assert_same

REPORTS = ["daily_collections", "collection_summary", "collection_stats",
           "transaction_log", "outstanding_balances", "monthly_revenue", "monthly_stats", "overview", "ledger",
           "billing_report", "payments_report", "personal_billing", "payment_history", "due_urgency",
           "proof_history", "dashboard_stats", "export_collections", "export_outstanding", "export_revenue",
           "customer_statement", "customer_balances", "payment_feed", "transaction_register", "rows_for_role"]


def expected_balances(duck) -> pa.Table:
    """The rows of outstanding_balances, worked out row by row."""
    bills, accounts, payments = (duck.table(name).to_arrow_table().to_pylist() for name in ("billing", "customer_accounts", "cashier_billing"))
    people, newest, today, found = {person["id"]: person for person in accounts}, {}, date(2025, 1, 15), []
    for paid in payments:
        if paid["payment_date"]:
            newest[paid["customer_id"]] = max(paid["payment_date"], newest.get(paid["customer_id"], paid["payment_date"]))
    for bill in bills:
        late = (today - bill["due_date"]).days if bill["due_date"] else 0
        if late > 0 or bill["status"] in ("Unpaid", "Overdue"):
            person = people.get(bill["customer_id"], {})
            names = [person.get("first_name"), person.get("last_name")]
            found.append({name: bill[name] for name in ("bill_id", "amount_due", "due_date", "status")} | {
                "customer_name": None if None in names else " ".join(names), "account_number": person.get("meter_number"),
                "days_overdue": max(0, late), "last_payment": newest.get(bill["customer_id"])})
    return pa.Table.from_pylist(found)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, duck, root, name):
    df = getattr(jobs, name)(spark, root)
    if name == "outstanding_balances":
        duck.register("expected_balances", expected_balances(duck))
        expected = "FROM expected_balances"
    else:
        expected = reference_sql(name)
    assert_same(df, duck, expected, min_rows=1)
