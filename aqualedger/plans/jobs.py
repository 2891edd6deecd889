"""Operational jobs: billing, penalties, payments, credit, customers, audit and table checks.

Each job reads the tables under ``root`` and returns its result for the run
described by :func:`aqualedger.plans.config.run_config`.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.functions.dates import ts_lit
from aqualedger.functions.phones import is_valid_mobile, phone_key
from aqualedger.operators import accounts as AC
from aqualedger.operators import approvals
from aqualedger.operators import audit as A
from aqualedger.operators import billing as B
from aqualedger.operators import bills as BL
from aqualedger.operators import checks as CK
from aqualedger.operators import credits as CR
from aqualedger.operators import customers as C
from aqualedger.operators import matching, meters
from aqualedger.operators import payments as P
from aqualedger.operators import penalties as N
from aqualedger.operators import pseudonyms
from aqualedger.operators import receivables as RV
from aqualedger.operators import reports as R
from aqualedger.operators import sheets as S
from aqualedger.operators import tariffs as T
from aqualedger.operators.changes import keyed_update
from aqualedger.operators.common import one_row
from aqualedger.plans import publish
from aqualedger.plans.config import run_config
from aqualedger.plans.publish import published
from aqualedger.session import shared_output_dir
from aqualedger.sources import tables
from aqualedger.sources.exports import export_report as write_export
from aqualedger.sources.exports import read_export
from aqualedger.sources.tables import Tables

# --- tables -------------------------------------------------------------------------


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read every billing table under its declared schema and report rows and columns loaded."""
    return tables.load_tables(spark, root)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and row count of every billing table; three sample rows of each are written beside them."""
    return published(spark, publish.table_profile(spark, root))


# --- tariffs and settings -------------------------------------------------------------

def active_rates(spark: SparkSession, root: str) -> DataFrame:
    """The tariff bands in force."""
    return T.active_rates(Tables(spark, root).water_rates)


def settings_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The key/value settings as one typed record with defaults applied."""
    return T.settings_snapshot(Tables(spark, root).system_settings)


def rate_by_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Every bill's consumption priced on the tariff in force."""
    t = Tables(spark, root)
    return T.rate_by_tariff(t.billing.select("bill_id", "consumption"), t.water_rates)


def rate_by_default_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every bill's consumption priced on the built-in schedule."""
    return T.rate_by_default_schedule(Tables(spark, root).billing.select("bill_id", "consumption"))


# --- billing --------------------------------------------------------------------------

def billing_run(spark: SparkSession, root: str) -> DataFrame:
    """Bill the batch of readings, publish all that changes, and return one outcome per reading: reason or priced bill."""
    return published(spark, publish.billing_run(Tables(spark, root), run_config(spark).as_of))


def bill_notices(spark: SparkSession, root: str) -> DataFrame:
    """Text-message outbox for the bills of this run, written and read back (nothing is sent)."""
    t = Tables(spark, root)
    run = B.billing_run(t.readings, t.customer_accounts, t.water_rates, t.billing, run_config(spark).as_of)
    rows = run.accepted.select("seq", "bill_id", "customer_id", "due_date", "consumption", "amount_due",
                               "credit_applied", "status")
    return published(spark, {"outcomes": bill_notice_texts(rows, t.customer_accounts, t.system_settings)})


def bill_notice_texts(rows: DataFrame, customers: DataFrame, settings: DataFrame) -> DataFrame:
    """Compose (seq, bill_id, phone, text) for new bills of customers with a valid mobile number."""
    snap = one_row(T.settings_snapshot(settings))
    acc = customers.select(F.col("id").alias("_acct"), phone_key(F.col("phone_number")).alias("phone"))
    j = (rows.join(acc, rows["customer_id"] == acc["_acct"], "inner")
         .filter(F.lit(bool(snap.get("email_notifications"))) & is_valid_mobile(F.col("phone"))))
    company = F.lit(snap.get("company_name")).cast("string")
    peso = "₱"
    consumption = F.regexp_replace(F.regexp_replace(F.col("consumption").cast("string"), r"(\.[0-9]*?)0+$", "$1"),
                                   r"\.$", "")
    lines = [
        F.concat(company, F.lit(": New bill #"), F.col("bill_id").cast("string"), F.lit(" issued.")),
        F.concat(F.lit(f"Amount: {peso}"), F.col("amount_due").cast("string")),
        F.when(F.col("amount_due") > 0, F.concat(F.lit("Due Date: "), F.date_format("due_date", "MMM d, yyyy"))),
        F.concat(F.lit("Consumption: "), consumption, F.lit(" cu.m.")),
        F.when(F.col("credit_applied") > 0, F.concat(F.lit(f"Credit applied: {peso}"), F.col("credit_applied").cast("string"))),
        F.when(F.col("credit_applied") > 0, F.when(F.col("status") == "Paid", F.lit("Status: FULLY PAID"))
               .when(F.col("status") == "Partially Paid", F.concat(F.lit(f"Balance: {peso}"), F.col("amount_due").cast("string")))),
    ]
    text = F.substring(F.concat_ws("\n", *lines), 1, 1000)
    return j.select("seq", "bill_id", "phone", text.alias("text"))


def bill_register(spark: SparkSession, root: str) -> DataFrame:
    """Bills with customer details and one row per counter payment."""
    t = Tables(spark, root)
    return BL.bill_register(t.billing, t.customer_accounts, t.cashier_billing)


def find_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills with the configured status, with the customer's name."""
    t = Tables(spark, root)
    return BL.find_bills(t.billing, t.customer_accounts, status=run_config(spark).find_status)


def bill_statement(spark: SparkSession, root: str) -> DataFrame:
    """Bills as customers see them: amount owed including penalty, dates as text."""
    return BL.bill_statement(Tables(spark, root).billing)


def unpaid_queue(spark: SparkSession, root: str) -> DataFrame:
    """The cashier's queue of unpaid bills."""
    t = Tables(spark, root)
    return BL.unpaid_queue(t.billing, t.customer_accounts)


def pending_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills awaiting confirmation of a payment."""
    return BL.pending_bills(Tables(spark, root).billing)


def collector_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The field collector's sheet for the configured month and zone."""
    t = Tables(spark, root)
    cfg = run_config(spark)
    return S.collector_sheet(t.billing, t.customer_accounts, t.cashier_billing, cfg.sheet_month, cfg.sheet_year, cfg.zone, cfg.as_of)


def billing_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones that have bills in the configured month."""
    t = Tables(spark, root)
    cfg = run_config(spark)
    return S.billing_zones(t.billing, t.customer_accounts, cfg.sheet_month, cfg.sheet_year)


# --- penalties --------------------------------------------------------------------------

def penalty_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The nightly penalty pass as of the run time, published; returns every bill's new status and penalty."""
    swept = published(spark, publish.penalty_sweep(Tables(spark, root), run_config(spark).as_of))
    return swept.select("bill_id", "status", "penalty", "changed")


def assess_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Every bill's late penalty, days overdue, rate and grace state as of the run time."""
    t = Tables(spark, root)
    return N.assess_penalties_report(t.billing, t.system_settings, run_config(spark).as_of)


def penalty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored against recomputed penalty for every bill, with the total owed."""
    t = Tables(spark, root)
    return N.penalty_summary(t.billing, t.system_settings, run_config(spark).as_of)


def overdue_bills(spark: SparkSession, root: str) -> DataFrame:
    """Past-due open bills of known customers with recomputed penalties."""
    t = Tables(spark, root)
    return N.overdue_bills(t.billing, t.customer_accounts, t.system_settings, run_config(spark).as_of)


def arrears_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: open past-due bills, amount owed and recomputed penalties."""
    return N.arrears_by_customer(overdue_bills(spark, root))


# --- payments and proofs ------------------------------------------------------------------

def list_payments(spark: SparkSession, root: str) -> DataFrame:
    """All counter payments as recorded."""
    return P.list_payments(Tables(spark, root).cashier_billing)


def list_submissions(spark: SparkSession, root: str) -> DataFrame:
    """All online payment submissions as recorded."""
    return P.list_submissions(Tables(spark, root).payment_submissions)


def proof_register(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded proof files of known customers with the owner's name and email."""
    t = Tables(spark, root)
    return P.proof_register(t.customer_files, t.customer_accounts)


def proof_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Proof files still waiting for a review."""
    t = Tables(spark, root)
    return P.proof_review_queue(t.customer_files, t.customer_accounts, t.payment_submissions)


def proof_bill_link(spark: SparkSession, root: str) -> DataFrame:
    """The bill and payment details of the submission behind each uploaded file."""
    t = Tables(spark, root)
    return P.proof_bill_link(t.customer_files, t.payment_submissions)


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Bills paid more than once at the counter."""
    return CK.duplicate_payments(Tables(spark, root).cashier_billing)


def unsettled_paid_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills marked paid that no payment backs."""
    t = Tables(spark, root)
    return CK.unsettled_paid_bills(t.billing, t.cashier_billing, t.payment_submissions)


# --- credit -------------------------------------------------------------------------------

def credit_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's credit balance with the 20 newest movements."""
    t = Tables(spark, root)
    return CR.credit_history(t.customer_credit_transactions, t.customer_accounts, t.employees)


def credit_balances(spark: SparkSession, root: str) -> DataFrame:
    """Accounts holding a non-negative prepaid credit balance."""
    return CR.credit_balances(Tables(spark, root).customer_accounts, low=0)


def credit_ledger_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Check that credit movements chain balance to balance and move by their amount."""
    return CK.credit_ledger_breaks(Tables(spark, root).customer_credit_transactions)


# --- customers and staff --------------------------------------------------------------------

def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles without credentials."""
    return C.customer_directory(Tables(spark, root).customer_accounts)


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff with names, email and role."""
    return C.employee_directory(Tables(spark, root).employees)


def senior_flags(spark: SparkSession, root: str) -> DataFrame:
    """Age and senior-citizen flag of every customer as of the run time, and whether the stored flag is stale."""
    return C.senior_flags(Tables(spark, root).customer_accounts, run_config(spark).as_of)


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's phone number in one international mobile form, flagged when invalid."""
    return C.normalize_phones(Tables(spark, root).customer_accounts)


def match_accounts_by_phone(spark: SparkSession, root: str) -> DataFrame:
    """Password-reset code requests linked to accounts by phone."""
    t = Tables(spark, root)
    requests = (t.auth_events.filter((F.col("event_type") == "code_issue") & (F.col("purpose") == "password_reset"))
                .dropDuplicates(["seq"]))
    return C.match_accounts_by_phone(requests, t.customer_accounts)


def resolve_identities(spark: SparkSession, root: str) -> DataFrame:
    """Login names seen in the authentication log resolved to accounts."""
    t = Tables(spark, root)
    names = t.auth_events.filter(F.col("event_type").startswith("login_") & F.col("username").isNotNull()) \
        .select("username").distinct()
    return C.resolve_identities(names, t.customer_accounts, t.users, t.employees)


def backfill_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Usernames with the missing ones filled from the email address."""
    return C.backfill_usernames(Tables(spark, root).customer_accounts)


def dedupe_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Usernames made unique in one pass, with the renamed accounts written."""
    accounts = Tables(spark, root).customer_accounts
    return published(spark, {
        "outcomes": C.dedupe_usernames(accounts),
        "customer_accounts": lambda saved: keyed_update(accounts, saved["outcomes"], "id", ["username"])})


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values held more than once in the columns that should be unique."""
    t = Tables(spark, root)
    return C.duplicate_keys({
        "customer_accounts": (t.customer_accounts, ["username", "email", "meter_number", "phone_number"]),
        "employees": (t.employees, ["username", "email"]),
    })


# --- audit ------------------------------------------------------------------------------------

def audit_search(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows whose action matches the configured text, with the actor resolved."""
    t = Tables(spark, root)
    return A.audit_search(t.audit_logs, t.customer_accounts, t.employees, action=run_config(spark).audit_action)


def audit_extract(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the reporting range with the actor's username."""
    t = Tables(spark, root)
    return A.audit_extract(t.audit_logs, t.customer_accounts, t.employees, run_config(spark).span)


def approval_actions(spark: SparkSession, root: str) -> DataFrame:
    """Audit actions that approve, reject or request something, classed by outcome."""
    return A.approval_actions(Tables(spark, root).audit_logs)


def actor_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Audit activity per actor and day, with the actor's kind."""
    t = Tables(spark, root)
    return A.actor_daily_activity(t.audit_logs, t.customer_accounts, t.employees)


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue written as CSV under 'revenue-<as_of date>' in the shared output folder, read back."""
    cfg = run_config(spark)
    base = os.path.join(shared_output_dir(spark), "exports", uuid.uuid4().hex)
    folder = write_export(R.monthly_revenue(Tables(spark, root).billing), base, "revenue", cfg.as_of)
    return read_export(spark, folder, "month timestamp_ntz, revenue decimal(18,2), billed decimal(18,2), "
                                      "collected decimal(18,2), collection_rate double")


# --- accounts over time ------------------------------------------------------------------

def receivables_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's receivable from month to month."""
    t = Tables(spark, root)
    return AC.receivables_rollforward(t.billing, t.cashier_billing)


def allocate_payments(spark: SparkSession, root: str) -> DataFrame:
    """What every bill still owes once each customer's money is spread over their bills; also writes the money left over."""
    t = Tables(spark, root)
    return published(spark, {"outcomes": AC.allocate_payments(t.billing, t.cashier_billing, t.payment_submissions),
                             "left_over": AC.unallocated_money(t.billing, t.cashier_billing, t.payment_submissions)})


def apply_credit_to_bills(spark: SparkSession, root: str) -> DataFrame:
    """Requests to pay bills from prepaid credit, carried out and published."""
    t = Tables(spark, root)
    return published(spark, publish.apply_credit_to_bills(t.credit_applications, t, run_config(spark).as_of))


def late_payment_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of late payment of the bills of the third quarter of 2024, learned from earlier bills."""
    t = Tables(spark, root)
    return AC.late_payment_risk(t.billing, t.cashier_billing, "2024-07-01 00:00:00", "2024-10-01 00:00:00")


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows that name a customer or bill that doesn't exist."""
    return AC.dangling_references(Tables(spark, root))


def link_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by shared phones, emails and meters."""
    return AC.link_duplicate_accounts(Tables(spark, root).customer_accounts)


def approval_requests_report(spark: SparkSession, root: str) -> DataFrame:
    """Approval requests of the reporting range with the names of requestor and approver."""
    t = Tables(spark, root)
    return approvals.approval_requests_report(t.approval_requests, t.employees, run_config(spark).span)


# --- receivables ------------------------------------------------------------------------

def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """What open bills still owe per customer, by days past due."""
    return RV.receivables_aging(Tables(spark, root).billing, run_config(spark).as_of)


def cashier_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counter collections per day and cashier."""
    t = Tables(spark, root)
    return RV.cashier_daily_summary(t.cashier_billing, t.employees)


def billing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months billed after one or more months without a bill, per customer."""
    return RV.billing_gaps(Tables(spark, root).billing)


def collection_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Billed and collected amounts per month and zone, with the collection rate."""
    t = Tables(spark, root)
    return RV.collection_by_zone(t.billing, t.customer_accounts)


def consumption_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Bills far above the customer's usual consumption, as a sign of meter or reading trouble."""
    return RV.consumption_spikes(Tables(spark, root).billing)


def meter_reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Water that was never billed, or billed twice, between one bill of a meter and the next."""
    return meters.meter_reading_gaps(Tables(spark, root).billing)


def estimate_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for the bills since October 2024, to compare with their readings; also writes those for meters nobody could read."""
    t = Tables(spark, root)
    since = "2024-10-01 00:00:00"
    issued = t.billing.filter(F.col("created_at") >= ts_lit(since)).select("bill_id", "customer_id")
    unread = meters.unreadable_meters(t.readings, t.customer_accounts)
    return published(spark, {"outcomes": meters.estimate_consumption(issued, t.billing, since),
                             "unread_meters": meters.estimate_consumption(unread, t.billing, since)})


def tariff_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each customer would have paid more or less in 2024 under the tariff that isn't active."""
    t = Tables(spark, root)
    return T.tariff_impact(t.billing, t.water_rates, "2024-01-01 00:00:00", "2025-01-01 00:00:00")


def bill_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status each bill has had, and who set it."""
    return A.bill_status_history(Tables(spark, root).audit_logs)


def match_unassigned_payments(spark: SparkSession, root: str) -> DataFrame:
    """The bill that each online payment without a valid bill number was meant for; also writes the submissions with it filled in."""
    t = Tables(spark, root)

    def assigned(saved: dict[str, DataFrame]) -> DataFrame:
        found = saved["outcomes"].filter("matched_bill_id is not null").select(F.col("submission_id").alias("id"), F.col("matched_bill_id").alias("bill_id"))
        return keyed_update(t.payment_submissions, found, "id", ["bill_id"], run_config(spark).as_of)

    return published(spark, {"outcomes": matching.match_unassigned_payments(t.payment_submissions, t.billing, t.cashier_billing),
                             "payment_submissions": assigned})


def deidentify_tables(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail without names, written beside copies of the people tables with the same pseudonyms.

    The session setting ``spark.aqualedger.pseudonym_secret`` keeps pseudonyms
    equal from run to run; without it every run has a secret of its own, which is not kept.
    """
    t = Tables(spark, root)
    secret = spark.conf.get("spark.aqualedger.pseudonym_secret", None) or secrets.token_hex(32)
    people = {name: pseudonyms.deidentified_people(getattr(t, name), secret) for name in ("customer_accounts", "employees", "users")}
    return published(spark, {"outcomes": pseudonyms.deidentified_audit(t.audit_logs, secret)} | people)
