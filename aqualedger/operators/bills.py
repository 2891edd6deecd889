"""Bill listings and bill status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import ts_lit
from aqualedger.functions.text import is_blank, spaced_name
from aqualedger.operators.audit import audit_events
from aqualedger.operators.changes import keyed_update
from aqualedger.operators.common import with_account

MONEY = "decimal(18,2)"

# Audit action names of the cashier's status changes.
CASHIER_STATUS_ACTIONS = {"Paid": "payment_approved", "Rejected": "payment_rejected", "Pending": "bill_status_updated"}


def _name() -> Column:
    return spaced_name(F.col("acct_first_name"), F.col("acct_last_name"))


def bill_register(bills: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Bills of known customers with name, birthdate and address, one row per counter payment."""
    pay = payments.select(F.col("id").alias("payment_id"), F.col("bill_id").alias("p_bill_id"), "receipt_number",
                          F.col("payment_date").alias("p_payment_date"), "amount_paid", "penalty_paid")
    b = with_account(bills, customers, "first_name", "last_name", "birthdate", "province", "city", "barangay",
                     "street", how="inner")
    return (b.join(pay, b["bill_id"] == pay["p_bill_id"], "left")
            .select("bill_id", "payment_id", "customer_id", _name().alias("customer_name"),
                    F.col("acct_birthdate").alias("birthdate"), F.col("acct_province").alias("province"),
                    F.col("acct_city").alias("city"), F.col("acct_barangay").alias("barangay"),
                    F.col("acct_street").alias("street"), "amount_due", "status", "created_at", "receipt_number",
                    F.col("p_payment_date").alias("payment_date"), "amount_paid", "penalty_paid"))


def find_bills(bills: DataFrame, customers: DataFrame, customer_id: int | None = None, bill_id: int | None = None,
               status: str | None = None) -> DataFrame:
    """Bills of known customers filtered by customer, bill and exact status, with the customer's name."""
    rows = bills
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == customer_id)
    if bill_id is not None:
        rows = rows.filter(F.col("bill_id") == bill_id)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    return (with_account(rows, customers, "first_name", "last_name", how="inner")
            .select("bill_id", "customer_id", _name().alias("customer_name"), "amount_due", "penalty", "due_date",
                    "status", "created_at"))


def bill_statement(bills: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Bills with amount = due + penalty (NULLs as 0) and dates as 'yyyy-MM-dd' text."""
    rows = bills if customer_id is None else bills.filter(F.col("customer_id") == customer_id)
    zero = F.lit(0).cast(MONEY)
    return rows.select(
        "bill_id", "customer_id", "meter_number", "previous_reading", "current_reading", "consumption",
        (F.coalesce(F.col("amount_due"), zero) + F.coalesce(F.col("penalty"), zero)).cast(MONEY).alias("amount"),
        "penalty", "status", F.date_format("due_date", "yyyy-MM-dd").alias("due_text"),
        F.date_format("created_at", "yyyy-MM-dd").alias("created_text"),
        F.date_format("updated_at", "yyyy-MM-dd").alias("updated_text"))


def unpaid_queue(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Bills with status exactly 'Unpaid' of known customers, with readings and name."""
    return (with_account(bills.filter(F.col("status") == "Unpaid"), customers, "first_name", "last_name", how="inner")
            .select("bill_id", "customer_id", _name().alias("customer_name"), "meter_number", "previous_reading",
                    "current_reading", "consumption", "amount_due", "due_date"))


def pending_bills(bills: DataFrame) -> DataFrame:
    """Bills awaiting payment confirmation (status exactly 'Pending')."""
    return bills.filter(F.col("status") == "Pending").select(
        "bill_id", "customer_id", "amount_due", "penalty", "due_date", "created_at")


def set_bill_status(cmds: DataFrame, bills: DataFrame, allowed: tuple[str, ...] | None = tuple(CASHIER_STATUS_ACTIONS),
                    order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Validate status changes ``(seq, bill_id, status)`` applied in ``order``.

    ``reason`` is 'unknown_bill', then 'invalid_status' when ``allowed`` is
    given and the status is not in it. Accepted cashier changes are audited as
    'payment_approved', 'payment_rejected' or 'bill_status_updated'; the generic
    form (``allowed=None``) audits the status verbatim. ``final_status`` is the
    bill's status after all commands.
    """
    known = bills.select(F.col("bill_id").alias("_bid"), F.col("status").alias("_stored"))
    df = cmds.join(known, cmds["bill_id"] == known["_bid"], "left")
    valid = F.lit(True) if allowed is None else F.coalesce(F.col("status").isin(*allowed), F.lit(False))
    reason = F.when(F.col("_bid").isNull(), F.lit("unknown_bill")).when(~valid, F.lit("invalid_status"))
    df = df.withColumn("reason", reason)
    if allowed is None:
        action = F.col("status")
    else:
        action = None
        for st, name in CASHIER_STATUS_ACTIONS.items():
            action = F.when(F.col("status") == st, F.lit(name)) if action is None else action.when(F.col("status") == st, F.lit(name))
    df = df.withColumn("audit_action", F.when(F.col("reason").isNull(), action))
    key = F.struct(*[F.col(c) for c in order])
    finals = (df.filter(F.col("reason").isNull()).groupBy(F.col("bill_id").alias("_fb"))
              .agg(F.max_by(F.col("status"), key).alias("_final")))
    df = df.join(finals, F.col("bill_id") == F.col("_fb"), "left")
    # A bill's last accepted command decides, even when it sets no status.
    final = (F.when(F.col("_bid").isNull(), F.lit(None)).when(F.col("_fb").isNotNull(), F.col("_final"))
             .otherwise(F.col("_stored")))
    return df.withColumn("final_status", final).drop("_bid", "_stored", "_fb", "_final")


def apply_bill_status(outcomes: DataFrame, bills: DataFrame, as_of: str) -> DataFrame:
    """The billing table with the final status of every bill an accepted command touched."""
    finals = outcomes.filter(F.col("reason").isNull()).select("bill_id", F.col("final_status").alias("status")).distinct()
    return keyed_update(bills, finals, "bill_id", ["status"], as_of)


def archive_bills(ids: DataFrame, bills: DataFrame) -> DataFrame:
    """Set ``archived`` on the listed bills; unknown ids change nothing."""
    listed = ids.select(F.col("bill_id").alias("_aid")).filter(F.col("_aid").isNotNull()).distinct()
    out = bills.join(listed, bills["bill_id"] == listed["_aid"], "left")
    return out.withColumn("archived", F.when(F.col("_aid").isNotNull(), F.lit(True)).otherwise(F.col("archived"))) \
              .select(*bills.columns)


def mark_bills_paid(cmds: DataFrame, bills: DataFrame) -> DataFrame:
    """Validate ``(seq, bill_id, payment_method)`` commands that mark bills paid without a payment row.

    ``reason`` is 'missing_field' (no bill or blank method), else
    'unknown_bill'. ``final_method`` is the method of the highest accepted seq
    for the bill.
    """
    known = bills.select(F.col("bill_id").alias("_bid"))
    df = cmds.join(known, cmds["bill_id"] == known["_bid"], "left")
    reason = (F.when(F.col("bill_id").isNull() | is_blank(F.col("payment_method")), F.lit("missing_field"))
              .when(F.col("_bid").isNull(), F.lit("unknown_bill")))
    df = df.withColumn("reason", reason)
    finals = (df.filter(F.col("reason").isNull()).groupBy(F.col("bill_id").alias("_fb"))
              .agg(F.max_by("payment_method", "seq").alias("final_method")))
    return df.join(finals, F.col("bill_id") == F.col("_fb"), "left").drop("_bid", "_fb")


def apply_marked_paid(outcomes: DataFrame, bills: DataFrame, as_of: str) -> DataFrame:
    """The billing table with accepted bills 'Paid', their method and a payment date of as_of."""
    changes = (outcomes.filter(F.col("reason").isNull())
               .select("bill_id", F.lit("Paid").alias("status"), F.col("final_method").alias("payment_method"),
                       ts_lit(as_of).alias("payment_date")).distinct())
    return keyed_update(bills, changes, "bill_id", ["status", "payment_method", "payment_date"], as_of)


def status_audit(outcomes: DataFrame, as_of: str, actor: str | None = None, number: str | None = None) -> DataFrame:
    """One audit row per accepted status change, under the command's audit action name."""
    acc = outcomes.filter(F.col("reason").isNull())
    return audit_events(acc, F.col("audit_action"), "billing", as_of,
                        actor=F.col(actor) if actor else None, bill_id=F.col("bill_id"), entity_id=F.col("bill_id"),
                        details=["seq", "status"], number=number)
