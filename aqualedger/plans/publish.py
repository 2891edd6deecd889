"""Jobs that carry out a batch of commands and publish every table it changes as one snapshot.

Each job returns its output tables for :func:`aqualedger.sources.snapshots.publish`.
``outcomes`` (what became of every command) comes first; the other tables are
derived from it as written, so commands are decided once. A stopped run is never
visible, and running the same ``run_id`` again returns the committed tables.
New rows (ledger, payments, audit trail, accounts) are written on their own, to be
appended; tables whose rows change are written whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.functions.dates import ts_lit
from aqualedger.operators import billing as B
from aqualedger.operators import bills as BL
from aqualedger.operators import credits as CR
from aqualedger.operators import customers as C
from aqualedger.operators import payments as P
from aqualedger.operators import penalties as N
from aqualedger.operators.changes import keyed_update, rows_to_append
from aqualedger.plans.config import run_config
from aqualedger.sources import profile
from aqualedger.sources.shared import shared_path
from aqualedger.sources.snapshots import Outputs, publish
from aqualedger.sources.tables import Tables


def published(spark: SparkSession, outputs: Outputs, base: str | None = None, run_id: str = "run") -> DataFrame:
    """Publish a job's tables, by default in a fresh folder, and return its outcomes read back."""
    return publish(spark, outputs, base or shared_path(spark, "published"), run_id)["outcomes"]


def _rejected(saved: dict[str, DataFrame]) -> DataFrame:
    return saved["outcomes"].filter(F.col("reason").isNotNull())


def table_profile(spark: SparkSession, root: str) -> Outputs:
    """The columns of every table, and sample rows of each."""
    samples = profile.table_samples(spark, root)
    return {"outcomes": profile.table_profile(spark, root)} | {f"sample_{name}": rows for name, rows in samples.items()}


def billing_run(t: Tables, as_of: str) -> Outputs:
    """Bills, balances, credit movements, credit payments, audit rows and rejects of the batch of readings."""
    def run(saved: dict[str, DataFrame]) -> B.BillingRun:
        return B.bills_from(saved["priced_readings"], t.readings.columns, as_of)

    return {
        "priced_readings": B.price_readings(t.readings, t.customer_accounts, t.water_rates, t.billing, as_of),
        "outcomes": lambda saved: run(saved).outcomes,
        "bills": lambda saved: run(saved).bills.select(*t.billing.columns),
        "credit_balances": lambda saved: run(saved).balances,
        "credit_movements": lambda saved: rows_to_append(run(saved).movements, t.customer_credit_transactions),
        "credit_payments": lambda saved: rows_to_append(run(saved).payments, t.cashier_billing),
        "audit_logs": lambda saved: rows_to_append(run(saved).audit, t.audit_logs),
        "rejected_readings": lambda saved: run(saved).rejects,
    }


def publish_billing_run(spark: SparkSession, root: str, base: str, run_id: str) -> dict[str, DataFrame]:
    """Bill the readings and publish what :func:`billing_run` lists."""
    return publish(spark, billing_run(Tables(spark, root), run_config(spark).as_of), base, run_id)


def penalty_sweep(t: Tables, as_of: str) -> Outputs:
    """The new billing table and the counts of bills processed and penalised."""
    swept = N.penalty_sweep(t.billing, t.system_settings, as_of)
    return {"outcomes": swept.select("bill_id", "status", "penalty", "changed", "candidate", "charged"),
            "billing": swept.drop("changed", "candidate", "charged"),
            "counts": lambda saved: N.sweep_counts(saved["outcomes"])}


def publish_penalty_sweep(spark: SparkSession, root: str, base: str, run_id: str) -> dict[str, DataFrame]:
    """Sweep penalties and publish the new billing table with the run's counts."""
    return publish(spark, penalty_sweep(Tables(spark, root), run_config(spark).as_of), base, run_id)


def post_payments(cmds: DataFrame, payments: DataFrame | None, t: Tables, as_of: str, order: tuple[str, ...] = ("seq",)) -> Outputs:
    """Accepted counter payments, the billing table with their bills 'Paid', audit rows and rejects."""
    stored = t.cashier_billing.limit(0) if payments is None else payments
    return {"outcomes": P.post_payments(cmds, payments, as_of, order=order),
            "payments": lambda saved: rows_to_append(saved["outcomes"].filter("reason is null"), stored),
            "billing": lambda saved: P.bills_paid_by(saved["outcomes"], t.billing, as_of),
            "audit_logs": lambda saved: rows_to_append(P.payment_audit(saved["outcomes"], as_of, number="seq"), t.audit_logs),
            "rejected": _rejected}


def _with_balances(t: Tables, balances: DataFrame, as_of: str) -> DataFrame:
    return keyed_update(t.customer_accounts.withColumnRenamed("id", "customer_id"), balances, "customer_id",
                        ["credit_balance"], as_of).withColumnRenamed("customer_id", "id")


def post_credit_commands(cmds: DataFrame, openings: DataFrame | None, t: Tables, as_of: str, order: tuple[str, ...] = ("seq",)) -> Outputs:
    """Credit movements of accepted commands, accounts with their closing balances, and rejects."""
    now = ts_lit(as_of)
    return {"outcomes": CR.post_credit_commands(cmds, openings, order=order),
            "movements": lambda saved: rows_to_append(
                CR.movements_from(saved["outcomes"], cmds, t.employees).withColumns({"created_at": now, "updated_at": now}),
                t.customer_credit_transactions),
            "customer_accounts": lambda saved: _with_balances(t, CR.closing_balances(saved["outcomes"], cmds, order), as_of),
            "rejected": _rejected}


def apply_credit_to_bills(requests: DataFrame, t: Tables, as_of: str) -> Outputs:
    """Debit movements and 'Credit' payments of accepted requests, their bills 'Paid', new balances and rejects."""
    now = ts_lit(as_of)

    def accepted(saved: dict[str, DataFrame]) -> DataFrame:
        actors = requests.groupBy(F.col("seq").alias("_seq")).agg(F.max("created_by").alias("created_by"))
        return saved["outcomes"].filter("reason is null").join(actors, F.col("seq") == F.col("_seq")).withColumns(
            {"created_at": now, "updated_at": now})

    return {
        "outcomes": CR.apply_credit_to_bills(requests, t.customer_accounts, t.billing),
        "movements": lambda saved: rows_to_append(accepted(saved).withColumns({
            "transaction_type": F.lit("debit"), "reference_type": F.lit("bill_payment"), "reference_id": F.col("bill_id"),
            "description": F.concat(F.lit("Applied to bill #"), "bill_id")}), t.customer_credit_transactions),
        "payments": lambda saved: rows_to_append(accepted(saved).withColumns({
            "payment_date": now, "payment_method": F.lit("Credit"), "amount_paid": F.col("amount"), "penalty_paid": F.lit(0),
            "change_given": F.lit(0), "status": F.lit("Paid"), "receipt_number": B.credit_receipt(F.col("bill_id"), as_of)}),
            t.cashier_billing),
        "billing": lambda saved: P.bills_paid_by(saved["outcomes"], t.billing, as_of),
        "customer_accounts": lambda saved: _with_balances(t, CR.closing_balances(saved["outcomes"]), as_of),
        "rejected": _rejected,
    }


def mark_bills_paid(cmds: DataFrame, t: Tables, as_of: str) -> Outputs:
    """The billing table with the accepted bills 'Paid'."""
    return {"outcomes": BL.mark_bills_paid(cmds, t.billing),
            "billing": lambda saved: BL.apply_marked_paid(saved["outcomes"], t.billing, as_of)}


def set_bill_status(outcomes: DataFrame, t: Tables, as_of: str) -> Outputs:
    """The billing table with every accepted status, and an audit row for each."""
    return {"outcomes": outcomes, "billing": lambda saved: BL.apply_bill_status(saved["outcomes"], t.billing, as_of),
            "audit_logs": lambda saved: rows_to_append(BL.status_audit(saved["outcomes"], as_of, number="seq"), t.audit_logs)}


def settle_by_file(file_ids: DataFrame, t: Tables, as_of: str) -> Outputs:
    """The billing table with the bills of the files' owners 'Paid'."""
    def settled(saved: dict[str, DataFrame]) -> DataFrame:
        changed = saved["outcomes"].filter("new_status <> old_status").select("bill_id", F.col("new_status").alias("status"))
        return keyed_update(t.billing, changed, "bill_id", ["status"], as_of)

    return {"outcomes": P.settle_by_file(file_ids, t.customer_files, t.billing), "billing": settled}


def review_proofs(reviews: DataFrame, t: Tables, as_of: str) -> Outputs:
    """Reviewed and placeholder submissions, the billing table with settled bills 'Paid', and audit rows."""
    def applied(saved: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
        return P.apply_reviews(saved["outcomes"], t.customer_files, t.payment_submissions, t.billing, as_of)

    return {"outcomes": P.review_proofs(reviews, t.customer_files, t.payment_submissions),
            "payment_submissions": lambda saved: applied(saved)[0], "billing": lambda saved: applied(saved)[1],
            "audit_logs": lambda saved: rows_to_append(P.review_audit(saved["outcomes"], as_of, number="seq"), t.audit_logs)}


def submit_payments(cmds: DataFrame, t: Tables, as_of: str) -> Outputs:
    """A submission row and a file row per accepted claim, sharing the proof's path."""
    def rows(saved: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
        return P.submission_and_file_rows(saved["outcomes"], t.payment_submissions, t.customer_files, as_of)

    return {"outcomes": P.submit_payments(cmds, t.billing, as_of),
            "payment_submissions": lambda saved: rows(saved)[0], "customer_files": lambda saved: rows(saved)[1]}


def remove_proofs(requests: DataFrame, t: Tables) -> Outputs:
    """The file catalogue without the rows that their owners removed."""
    outcomes, catalogue = P.remove_proofs(requests, t.customer_files)
    return {"outcomes": outcomes, "customer_files": catalogue}


def catalogue_proof_files(listing: DataFrame) -> Outputs:
    """Catalogue rows of the accepted files."""
    return {"outcomes": P.catalogue_proof_files(listing),
            "customer_files": lambda saved: saved["outcomes"].filter("reason is null").drop("reason")}


def add_customers(outcomes: DataFrame, t: Tables, as_of: str, trim: bool = False) -> Outputs:
    """Account rows of accepted new customers, and rejects; ``trim`` stores text without surrounding white space."""
    return {"outcomes": outcomes, "customer_accounts": lambda saved: C.new_accounts(saved["outcomes"], t.customer_accounts, as_of, trim),
            "rejected": _rejected}


def update_customers(cmds: DataFrame, t: Tables, as_of: str) -> Outputs:
    """The account table after the accepted profile updates."""
    return {"outcomes": C.update_customers(cmds, t.customer_accounts, as_of),
            "customer_accounts": lambda saved: C.apply_customer_updates(saved["outcomes"], t.customer_accounts, as_of)}


def add_employees(cmds: DataFrame, stored: DataFrame | None, t: Tables) -> Outputs:
    """Staff rows of the accepted commands."""
    return {"outcomes": C.onboard_employees(cmds, stored), "employees": lambda saved: C.new_staff(saved["outcomes"], t.employees)}
