"""Report jobs: each reads the tables under ``root`` and returns the report for the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.operators import reports as R
from aqualedger.plans.config import run_config
from aqualedger.sources.exports import export_report
from aqualedger.sources.shared import shared_path
from aqualedger.sources.tables import Tables


def daily_collections(spark: SparkSession, root: str) -> DataFrame:
    """Money collected per day and channel: every counter payment, and online submissions once approved."""
    t = Tables(spark, root)
    return R.daily_collections(t.cashier_billing, t.payment_submissions)


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly collections over both channels, counting submissions whatever their review status."""
    t = Tables(spark, root)
    return R.collection_summary(t.cashier_billing, t.payment_submissions, grain="week")


def collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, total, mean, smallest and largest counter payment."""
    return R.collection_stats(Tables(spark, root).cashier_billing)


def activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """Bill creations, counter payments and online submissions as one feed of readable sentences."""
    t = Tables(spark, root)
    return R.activity_feed(t.billing, t.cashier_billing, t.payment_submissions, t.customer_accounts)


def submission_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Online payment submissions with the customer, meter and readable review labels."""
    t = Tables(spark, root)
    return R.submission_approvals(t.payment_submissions, t.customer_accounts)


def transaction_log(spark: SparkSession, root: str) -> DataFrame:
    """Counter payments and online submissions as one log, with the time written out as text."""
    t = Tables(spark, root)
    return R.transaction_log(t.cashier_billing, t.payment_submissions, t.customer_accounts)


def outstanding_balances(spark: SparkSession, root: str) -> DataFrame:
    """Bills still open or already past due at the run time, with days late and the last counter payment."""
    t = Tables(spark, root)
    return R.outstanding_balances(t.billing, t.customer_accounts, t.cashier_billing, run_config(spark).as_of)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Billed and collected amounts per month of bill creation, with the collection rate in percent."""
    return R.monthly_revenue(Tables(spark, root).billing)


def monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month of bill creation: customers billed, amounts billed and collected, unpaid bills, average bill."""
    return R.monthly_stats(Tables(spark, root).billing)


def overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the reporting range: bills and amount due, pending approvals, active customers."""
    t = Tables(spark, root)
    return R.overview(t.billing, t.customer_accounts, run_config(spark).span)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Bills as debits and counter payments as credits for every known customer."""
    t = Tables(spark, root)
    return R.ledger(t.billing, t.cashier_billing, t.customer_accounts)


def billing_report(spark: SparkSession, root: str) -> DataFrame:
    """Bills of known customers with amount, status, due date and paid date."""
    t = Tables(spark, root)
    return R.billing_report(t.billing, t.customer_accounts)


def payments_report(spark: SparkSession, root: str) -> DataFrame:
    """Online submissions of known customers with amount, method, date and status."""
    t = Tables(spark, root)
    return R.payments_report(t.payment_submissions, t.customer_accounts)


def personal_billing(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's own bills with readings and billing date."""
    t = Tables(spark, root)
    return R.personal_billing(t.billing, t.customer_accounts)


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's payments on both channels."""
    t = Tables(spark, root)
    return R.payment_history(t.cashier_billing, t.payment_submissions, t.customer_accounts)


def due_urgency(spark: SparkSession, root: str) -> DataFrame:
    """Pending and overdue bills labelled by how urgent payment is at the run time."""
    t = Tables(spark, root)
    return R.due_urgency(t.billing, t.customer_accounts, run_config(spark).as_of)


def proof_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's payment submissions with the path of the uploaded proof."""
    t = Tables(spark, root)
    return R.proof_history(t.payment_submissions, t.customer_accounts)


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard: staff count, revenue of bills settled on the run date, bills awaiting confirmation."""
    t = Tables(spark, root)
    return R.dashboard_stats(t.employees, t.billing, run_config(spark).as_of)


def exported(report: DataFrame, name: str, as_of: str) -> DataFrame:
    """Write a report as CSV files with a header in the shared folder, and return it."""
    export_report(report, shared_path(report.sparkSession, "exports"), name, as_of)
    return report


def export_collections(spark: SparkSession, root: str) -> DataFrame:
    """Daily counter collections over the reporting range, for export."""
    cfg = run_config(spark)
    return exported(R.export_collections(Tables(spark, root).cashier_billing, cfg.span), "collections", cfg.as_of)


def export_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid bills due in the reporting range with days late and the last payment, for export."""
    t = Tables(spark, root)
    cfg = run_config(spark)
    return exported(R.export_outstanding(t.billing, t.customer_accounts, t.cashier_billing, cfg.span, cfg.as_of), "outstanding", cfg.as_of)


def export_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month of the due date over the reporting range, for export."""
    cfg = run_config(spark)
    return exported(R.export_revenue(Tables(spark, root).billing, cfg.span), "revenue", cfg.as_of)


def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer statement of bills (debits) and counter payments (credits)."""
    t = Tables(spark, root)
    return R.customer_statement(t.billing, t.cashier_billing, t.customer_accounts)


def customer_balances(spark: SparkSession, root: str) -> DataFrame:
    """Billed, paid and outstanding totals for every account."""
    t = Tables(spark, root)
    return R.customer_balances(t.customer_accounts, t.billing, t.cashier_billing)


def payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Both payment channels of known customers as one feed."""
    t = Tables(spark, root)
    return R.payment_feed(t.cashier_billing, t.payment_submissions, t.customer_accounts)


def transaction_register(spark: SparkSession, root: str) -> DataFrame:
    """Credit-ledger movements of the reporting range with the customer's name."""
    t = Tables(spark, root)
    return R.transaction_register(t.customer_credit_transactions, t.customer_accounts, run_config(spark).span)


def rows_for_role(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the credit transaction register each staff role may see."""
    register = transaction_register(spark, root)
    parts = [R.rows_for_role(register, role, "transactions")
             .select(F.lit(role).alias("role"), "transaction_id")
             for role in ("admin", "cashier", "encoder", "customer")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct customers billed per month, from a fixed-size sketch."""
    return R.approx_monthly_customers(Tables(spark, root).billing)


def consumption_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of consumption per month."""
    return R.consumption_quantiles(Tables(spark, root).billing)
