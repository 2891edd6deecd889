"""Reports and ledgers on a few rows made up for the test, with the results worked out by hand."""

import os
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import types as T

from aqualedger.operators import approvals, credits, penalties, reports, sheets
from aqualedger.plans import jobs
from aqualedger.plans.streams import table_stream
from aqualedger.sources.schemas import SCHEMAS

T1, T2 = datetime(2024, 12, 3, 8), datetime(2024, 12, 9, 17, 30)


def rows(spark, name, *given):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in SCHEMAS[name]])
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in given], schema)


def accounts(spark):
    return rows(spark, "customer_accounts",
                {"id": 1, "first_name": "Ana", "last_name": "Cruz", "username": "ana", "meter_number": "M1", "barangay": " Poblacion ",
                 "city": "Lipa", "province": "Batangas", "birthdate": date(1950, 5, 1), "status": "Active"},
                {"id": 2, "first_name": None, "last_name": "Reyes", "middle_name": "D", "barangay": " ", "city": "Lipa"})


def test_activity_feed(spark):
    bills = rows(spark, "billing", {"bill_id": 7, "customer_id": 1, "created_at": T1}, {"bill_id": 8, "customer_id": 9, "created_at": T1})
    paid = rows(spark, "cashier_billing", {"id": 3, "customer_id": 1, "amount_paid": D("12.50"), "status": "paid", "created_at": T2})
    sent = rows(spark, "payment_submissions", {"id": 4, "customer_id": 2, "amount": D("5"), "payment_method": "gcash", "status": None, "created_at": T2})
    found = reports.activity_feed(bills, paid, sent, accounts(spark)).select(
        "table_name", "source_id", "action", "user_name", "description", "ts", "status").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        ("cashier_billing", 3, "Payment Processed", "Cashier", "Processed payment of ₱12.50 for customer Ana Cruz", T2, "paid"),
        ("payment_submissions", 4, "Payment Submission", None, "Submitted online payment of ₱5.00 via gcash", T2, None),
        ("bills", 7, "Bill Created", "Admin", "Created bill ID: 7 for customer Ana Cruz", T1, "Success"),
        ("bills", 8, "Bill Created", "Admin", None, T1, "Success")]


def test_submission_approvals(spark):
    sent = rows(spark, "payment_submissions", *({"id": i, "customer_id": 1 + i % 2, "status": status, "created_at": T1, "updated_at": T2}
                                                for i, status in enumerate(["pending", "approved", "rejected", "Approved", None])))
    found = reports.submission_approvals(sent, accounts(spark)).orderBy("submission_id").select(
        "action", "approval_notes", "customer_name", "meter_number", "submission_date", "approval_date").collect()
    ana, reyes = ("Ana Cruz", "M1", T1, T2), (None, None, T1, T2)
    assert list(map(tuple, found)) == [
        ("Payment Pending", "Awaiting Review", *ana), ("Payment Approved", "Approved by Cashier", *reyes),
        ("Payment Rejected", "Rejected - Invalid Documentation", *ana), ("Payment Pending", "Approved", *reyes), ("Payment Pending", None, *ana)]


def test_collector_sheet(spark):
    bills = rows(spark, "billing",
                 {"bill_id": 7, "customer_id": 1, "created_at": T1, "previous_reading": D(10), "current_reading": D(25), "amount_due": D("200.10"), "due_date": date(2025, 1, 4)},
                 {"bill_id": 8, "customer_id": 2, "created_at": T1, "current_reading": D(5), "due_date": date(2025, 1, 5)},
                 {"bill_id": 9, "customer_id": 1, "created_at": datetime(2024, 11, 30, 23, 59)})
    paid = rows(spark, "cashier_billing", {"id": 3, "bill_id": 7, "customer_id": 1, "penalty_paid": D("4.00"), "receipt_number": "R1", "payment_date": T2})
    found = sheets.collector_sheet(bills, accounts(spark), paid, 12, 2024, "ALL", "2025-01-15 02:00:00").orderBy("bill_id").select(
        "bill_id", "payment_id", "zone", "name", "address", "status1", "status2", "used", "scd", "total_amount", "after_due", "or_number", "pay_date")
    assert list(map(tuple, found.collect())) == [
        (7, 3, "Poblacion", "Ana Cruz", "Batangas, Lipa,  Poblacion", "SC", "Active", D(15), D("10.01"), D("190.09"), D("194.09"), "R1", "12-09"),
        (8, None, "Lipa", "", "Lipa", "ACTIVE", "", D(5), D(0), D(0), D(0), "", "01-05")]


def test_a_bill_stays_paid_after_a_balance_adjustment(spark):
    commands = [(1, 1, "apply", D(10), None, 7), (2, 1, "adjustment", None, D(50), None), (3, 1, "apply", D(10), None, 7), (4, 2, "credit", D(3), None, None)]
    cmds = spark.createDataFrame(commands, "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2), bill_id bigint")
    openings = spark.createDataFrame([(1, D(20))], "customer_id bigint, credit_balance decimal(18,2)")
    bills = rows(spark, "billing", {"bill_id": 7, "customer_id": 1, "status": "Unpaid"})
    found = credits.post_credit_commands(cmds, openings, bills=bills).orderBy("seq").collect()
    assert [(r.reason, r.new_balance) for r in found] == [(None, D(10)), (None, D(50)), ("already_paid", None), (None, D(3))]


def test_closing_balance_follows_time_not_ids(spark):
    cmds = spark.createDataFrame([(2, 1, "credit", D(100), None, None, T1), (1, 1, "credit", D(5), None, None, T2)],
                                 "seq bigint, customer_id bigint, kind string, amount decimal(18,2), target decimal(18,2), bill_id bigint, created_at timestamp_ntz")
    order = ("created_at", "seq")
    closing = credits.closing_balances(credits.post_credit_commands(cmds, order=order), cmds, order)
    assert [tuple(r) for r in closing.collect()] == [(1, D(105))]


def test_sweep_counts_candidates_and_new_charges(spark):
    settings = rows(spark, "system_settings", {"setting_key": "due_date_grace_period", "setting_value": "10"})
    bills = rows(spark, "billing",
                 {"bill_id": 1, "status": "Pending", "due_date": date(2025, 1, 12), "amount_due": D(100), "penalty": D(9)},
                 {"bill_id": 2, "status": "Unpaid", "due_date": date(2024, 11, 1), "amount_due": D(100)},
                 {"bill_id": 3, "status": "Paid", "due_date": date(2024, 11, 1), "amount_due": D(100), "penalty": D(9)})
    swept = penalties.penalty_sweep(bills, settings, "2025-01-15 02:00:00")
    assert tuple(penalties.sweep_counts(swept).first()) == (2, 1)


def test_streams_read_single_files_and_folders_on_any_path(spark, root, scratch_dir):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in SCHEMAS["auth_events"]])
    spark.read.schema(schema).parquet(f"{root}/auth_events.parquet").limit(500).repartition(3).write.parquet(f"{scratch_dir}/auth_events.parquet")
    for number, (folder, count) in enumerate([(scratch_dir, 500), (f"file://{scratch_dir}", 500), (f"file://{root}", None)]):
        expected = count or spark.read.parquet(f"{folder}/auth_events.parquet").count()
        out = os.path.join(scratch_dir, f"out{number}")
        table_stream(spark, folder, "auth_events").writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{out}-state").format("parquet").start(out).awaitTermination()
        assert spark.read.parquet(out).count() == expected


def test_outstanding_balances(spark):
    bills = rows(spark, "billing",
                 {"bill_id": 1, "customer_id": 1, "status": "Unpaid", "due_date": date(2025, 1, 20), "amount_due": D("10.00")},
                 {"bill_id": 2, "customer_id": 1, "status": "Paid", "due_date": date(2025, 1, 14), "amount_due": D("20.00")},
                 {"bill_id": 3, "customer_id": 2, "status": "Overdue", "amount_due": D("30.00")},
                 {"bill_id": 4, "customer_id": 9, "status": None, "due_date": date(2024, 12, 31)},
                 {"bill_id": 5, "customer_id": 1, "status": "Pending", "due_date": date(2025, 1, 15)},
                 {"bill_id": 6, "customer_id": 1, "status": None})
    paid = rows(spark, "cashier_billing", {"id": 1, "customer_id": 1, "payment_date": T2}, {"id": 2, "customer_id": 1, "payment_date": T1, "status": "Rejected"})
    found = reports.outstanding_balances(bills, accounts(spark), paid, "2025-01-15 02:00:00").orderBy("bill_id")
    assert list(map(tuple, found.collect())) == [
        (1, "Ana Cruz", "M1", D("10.00"), date(2025, 1, 20), "Unpaid", 0, T2), (2, "Ana Cruz", "M1", D("20.00"), date(2025, 1, 14), "Paid", 1, T2),
        (3, None, None, D("30.00"), None, "Overdue", 0, None), (4, None, None, None, date(2024, 12, 31), None, 15, None)]


def test_bill_notices(spark):
    people = rows(spark, "customer_accounts", {"id": 1, "phone_number": "0917-123-4567"}, {"id": 2, "phone_number": "+63 918 000 1111"},
                  {"id": 3, "phone_number": "(02) 8123"}, {"id": 4, "phone_number": "9170000000"})
    settings = [{"setting_key": "company_name", "setting_value": "Lipa Water"}, {"setting_key": "email_notifications", "setting_value": "true"}]
    bills = spark.createDataFrame([
        (1, 71, 1, date(2025, 1, 5), D("12.50"), D("200.10"), D("0.00"), "Unpaid"), (2, 72, 2, date(2025, 1, 5), D("10.00"), D("0.00"), D("90.00"), "Paid"),
        (3, 73, 3, date(2025, 1, 5), D("1.00"), D("9.00"), D("0.00"), "Unpaid"), (4, 74, 4, date(2025, 11, 15), D("100.00"), D("5.00"), D("4.25"), "Partially Paid")],
        "seq bigint, bill_id bigint, customer_id bigint, due_date date, consumption decimal(12,2), amount_due decimal(18,2), credit_applied decimal(18,2), status string")
    found = jobs.bill_notice_texts(bills, people, rows(spark, "system_settings", *settings)).orderBy("seq")
    assert list(map(tuple, found.collect())) == [
        (1, 71, "639171234567", "Lipa Water: New bill #71 issued.\nAmount: ₱200.10\nDue Date: Jan 5, 2025\nConsumption: 12.5 cu.m."),
        (2, 72, "639180001111", "Lipa Water: New bill #72 issued.\nAmount: ₱0.00\nConsumption: 10 cu.m.\nCredit applied: ₱90.00\nStatus: FULLY PAID"),
        (4, 74, "639170000000", "Lipa Water: New bill #74 issued.\nAmount: ₱5.00\nDue Date: Nov 15, 2025\nConsumption: 100 cu.m.\nCredit applied: ₱4.25\nBalance: ₱5.00")]
    settings[1]["setting_value"] = "True"
    assert jobs.bill_notice_texts(bills, people, rows(spark, "system_settings", *settings)).isEmpty()


def test_approval_requests_report(spark):
    staff = rows(spark, "employees", {"id": 1, "first_name": "Bo", "last_name": "Lim"}, {"id": 2, "first_name": "Di", "last_name": "Uy"})
    last = datetime(2024, 12, 31)
    asked = rows(spark, "approval_requests",
                 {"id": 1, "requestor_id": 1, "approver_id": 2, "request_type": "void_payment", "status": "approved", "created_at": T1},
                 {"id": 2, "requestor_id": 2, "approver_id": 9, "status": "Pending", "created_at": last}, {"id": 3, "requestor_id": 2, "created_at": datetime(2024, 12, 31, 0, 0, 1)},
                 {"id": 4, "requestor_id": 9, "approver_id": 1, "created_at": T1}, {"id": 5, "requestor_id": None, "created_at": T1})
    found = approvals.approval_requests_report(asked, staff, ("2024-01-01 00:00:00", "2024-12-31 00:00:00")).orderBy("request_id")
    assert list(map(tuple, found.collect())) == [
        (1, T1, "Lim, Bo", "void_payment", "Uy, Di", "approved"), (2, last, "Uy, Di", None, None, "Pending")]
