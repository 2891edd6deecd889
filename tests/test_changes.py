"""New table versions written by the command operators, on small rows built here."""

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from aqualedger.operators import bills as BL
from aqualedger.operators import credits, payments
from aqualedger.sources.schemas import SCHEMAS

AS_OF = "2025-01-15 02:00:00"
T0 = datetime(2024, 1, 1)


def _bills(spark):
    rows = [(i, c, None, None, None, None, D("100"), None, None, st, None, None, None, T0, T0)
            for i, c, st in [(1, 10, "Unpaid"), (2, 10, "Pending"), (3, 11, None), (4, 11, "paid")]]
    return spark.createDataFrame(rows, SCHEMAS["billing"])


def test_bill_status_commands_and_new_table(spark):
    cmds = spark.createDataFrame([(1, 1, "Paid"), (2, 1, "Rejected"), (3, 2, "Overdue"), (4, 99, "Paid")],
                                 "seq bigint, bill_id bigint, status string")
    out = {r.seq: r for r in BL.set_bill_status(cmds, _bills(spark)).collect()}
    assert out[1].audit_action == "payment_approved" and out[2].audit_action == "payment_rejected"
    assert out[1].final_status == "Rejected" and out[3].reason == "invalid_status" and out[3].final_status == "Pending"
    assert out[4].reason == "unknown_bill" and out[4].final_status is None
    new = {r.bill_id: r for r in BL.apply_bill_status(BL.set_bill_status(cmds, _bills(spark)), _bills(spark), AS_OF).collect()}
    assert new[1].status == "Rejected" and new[1].updated_at == datetime(2025, 1, 15, 2)
    assert new[2].status == "Pending" and new[2].updated_at == T0
    assert len(new) == 4


def test_mark_paid_and_counter_payments_update_bills(spark):
    cmds = spark.createDataFrame([(1, 1, "GCash"), (2, 1, "Cash"), (3, None, "Cash"), (4, 3, "  ")],
                                 "seq bigint, bill_id bigint, payment_method string")
    outcomes = BL.mark_bills_paid(cmds, _bills(spark))
    reasons = {r.seq: (r.reason, r.final_method) for r in outcomes.collect()}
    assert reasons == {1: (None, "Cash"), 2: (None, "Cash"), 3: ("missing_field", None), 4: ("missing_field", None)}
    new = {r.bill_id: r for r in BL.apply_marked_paid(outcomes, _bills(spark), AS_OF).collect()}
    assert new[1].status == "Paid" and new[1].payment_method == "Cash" and new[1].payment_date == datetime(2025, 1, 15, 2)
    assert new[3].status is None

    pay = spark.createDataFrame(
        [(1, 10, 2, None, None, D("50"), None, None, "OR-1", None, 1, T0),       # made-up receipts for the test
         (2, 10, 2, None, "cash", D("50"), D("5"), None, "OR-2", "paid", 1, T0),
         (3, 11, 3, None, None, D("0"), None, None, "OR-3", None, 1, T0),
         (4, 11, 4, None, None, D("-20"), None, None, "", None, 1, T0)],
        SCHEMAS["cashier_billing"]).withColumn("seq", F.col("id"))
    posted = {r.seq: r for r in payments.post_payments(pay, None, AS_OF).collect()}
    assert posted[1].reason is None and posted[1].payment_method == "Cash" and posted[1].status == "Paid"
    assert posted[1].paid_total == D("50.00") and posted[1].payment_date == datetime(2025, 1, 15, 2)
    assert posted[2].reason == "duplicate_payment" and posted[3].reason == "invalid_amount"
    assert posted[4].reason == "missing_field"
    new = {r.bill_id: r.status for r in payments.bills_paid_by(payments.post_payments(pay, None, AS_OF), _bills(spark), AS_OF).collect()}
    assert new == {1: "Unpaid", 2: "Paid", 3: None, 4: "paid"}


def test_reviews_create_placeholders_and_settle(spark):
    files = spark.createDataFrame([(1, 10, "a.png", "payment-proofs/a.png", "image/png", 10, T0),
                                   (2, 10, "b.png", "payment-proofs/b.png", "image/png", 10, T0),
                                   (3, 11, "c.png", "payment-proofs/c.png", "image/png", 10, T0)], SCHEMAS["customer_files"])
    subs = spark.createDataFrame([(7, 1, 10, D("100"), "payment-proofs/a.png", "GCash", None, None, "pending", T0, T0, T0),
                                  (5, 2, 11, D("100"), "payment-proofs/c.png", "GCash", None, None, None, T0, T0, T0),
                                  (6, 4, 11, D("100"), "payment-proofs/c.png", "GCash", None, None, None, T0, T0, T0)],
                                 SCHEMAS["payment_submissions"])
    reviews = spark.createDataFrame([(1, 1, "approved"), (2, 2, "approved"), (3, 3, "rejected"), (4, 3, "approved")],
                                    "seq bigint, file_id bigint, status string")
    out = payments.review_proofs(reviews, files, subs)
    rows = {r.seq: r for r in out.collect()}
    assert rows[1].submission_id == 7 and rows[1].settled_bill_id == 1 and not rows[1].placeholder
    assert rows[2].placeholder and rows[2].submission_id is None and rows[2].settled_bill_id is None
    assert rows[3].submission_id == 5 and rows[3].settled_bill_id is None and rows[4].settled_bill_id == 2
    new_subs, new_bills, _ = payments.apply_reviews(out, files, subs, _bills(spark), AS_OF)
    by_id = {r.id: r for r in new_subs.collect()}
    assert by_id[7].status == "approved" and by_id[5].status == "approved" and by_id[6].status is None
    placeholder = [r for r in by_id.values() if r.payment_method == "Proof Upload"]
    assert len(placeholder) == 1 and placeholder[0].amount == 0 and placeholder[0].bill_id is None
    assert placeholder[0].payment_proof == "payment-proofs/b.png" and placeholder[0].id not in (5, 6, 7)
    assert {r.bill_id: r.status for r in new_bills.collect()} == {1: "Paid", 2: "Paid", 3: None, 4: "paid"}


def test_ledger_rows_and_closing_balances(spark):
    cmds = spark.createDataFrame([(1, 5, "credit", D("10"), None), (2, 5, "debit", D("30"), None),
                                  (3, 5, "adjustment", None, D("4")), (4, 6, "credit", D("1"), None)],
                                 "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2)")
    out = credits.post_credit_commands(cmds)
    moves = {r.seq: (r.transaction_type, r.amount) for r in credits.movements_from(out).collect()}
    assert moves == {1: ("credit", D("10.00")), 3: ("adjustment", D("-6.00")), 4: ("credit", D("1.00"))}
    actors = spark.createDataFrame([(1, 2, "top up", None), (3, 777, None, None), (4, None, None, "promo")],
                                   "seq bigint, created_by bigint, description string, reference_type string")
    staff = spark.createDataFrame([(2, "Cara", "Santos")], "id bigint, first_name string, last_name string")
    rows = {r.seq: r for r in credits.movements_from(out, actors, staff).collect()}
    assert (rows[1].created_by, rows[1].description, rows[1].reference_type) == (2, "top up", "manual_credit")
    assert rows[3].created_by is None and rows[3].reference_type == "manual_adjustment"
    assert rows[4].reference_type == "promo"
    assert {r.customer_id: r.credit_balance for r in credits.closing_balances(out).collect()} == {5: D("4.00"), 6: D("1.00")}


def test_audit_rows_for_commands(spark):
    import json
    cmds = spark.createDataFrame([(1, 1, "Paid"), (2, 2, "Pending"), (3, 2, "Bogus")], "seq bigint, bill_id bigint, status string")
    audit = BL.status_audit(BL.set_bill_status(cmds, _bills(spark)), AS_OF).collect()
    assert sorted((r.action, r.bill_id) for r in audit) == [("bill_status_updated", 2), ("payment_approved", 1)]
    assert all(json.loads(r.details)["status"] in ("Paid", "Pending") and r.timestamp == datetime(2025, 1, 15, 2) for r in audit)
    assert set(audit[0].asDict()) == set(SCHEMAS["audit_logs"].fieldNames()) - {"id"}


def test_payment_and_review_audit_rows(spark):
    import json
    pay = spark.createDataFrame([(1, 10, 1, None, None, D("50"), D("5"), None, "OR-9", None, 3, T0)],  # made-up receipt
                                SCHEMAS["cashier_billing"]).withColumn("seq", F.col("id"))
    rows = payments.payment_audit(payments.post_payments(pay, None, AS_OF), AS_OF).collect()
    assert len(rows) == 1 and rows[0].action == "payment_processed" and rows[0].user_id == 3
    assert json.loads(rows[0].details)["total"] == 55.0
    reviews = spark.createDataFrame([(1, 1, 7, False, "approved", 4), (2, 2, None, True, "rejected", None)],
                                    "seq bigint, file_id bigint, submission_id bigint, placeholder boolean, "
                                    "new_status string, settled_bill_id bigint")
    got = sorted((r.action, r.bill_id) for r in payments.review_audit(reviews, AS_OF).collect())
    assert got == [("payment_approved", 4), ("payment_rejected", None)]
