"""Money owed and received per customer over time, links between accounts, and rows that lost their account."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aqualedger.functions.dates import ts_lit
from aqualedger.functions.phones import is_valid_mobile, phone_key
from aqualedger.functions.text import js_trim
from aqualedger.operators.components import connected_components
from aqualedger.operators.ordered import day_number, keyed_first_reaching, keyed_running_sum
from aqualedger.sources.schemas import KEYS

MONEY = "decimal(18,2)"

REFERENCES = {
    "customer_accounts": ("id", {name: "customer_id" for name in (
        "billing", "cashier_billing", "payment_submissions", "customer_files", "customer_credit_transactions")}),
    "billing": ("bill_id", {"cashier_billing": "bill_id", "payment_submissions": "bill_id", "audit_logs": "bill_id",
                            "customer_credit_transactions": "reference_id"}),
}
"""Columns that name a row of another table, by that table and its key."""


def _money_received(payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Positive amounts of paid counter payments and approved submissions, with a number that orders equal times."""
    counter = payments.filter(F.lower("status") == "paid").select(
        "customer_id", F.col("amount_paid").alias("amount"), "created_at", (F.col("id") * 2).alias("number"))
    online = submissions.filter(F.lower("status") == "approved").select(
        "customer_id", "amount", "created_at", (F.col("id") * 2 + 1).alias("number"))
    return counter.union(online).filter("amount > 0")


def _owed(bills: DataFrame) -> DataFrame:
    return bills.filter(~F.coalesce(F.col("status") == "Cancelled", F.lit(False))).select(
        "bill_id", "customer_id", "created_at", F.greatest(F.coalesce("amount_due", F.lit(0)), F.lit(0)).cast(MONEY).alias("owed"))


def allocate_payments(bills: DataFrame, payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Spread each customer's money over their bills, oldest first, whichever bill a payment names.

    ``covered`` is what the bill got of its ``owed`` amount (penalties stay
    out). ``settled_at`` is when the money received first reached the sum owed
    on this and all earlier bills; NULL while the bill is open or owes nothing.
    Cancelled bills take no money and have no row.
    """
    received = _money_received(payments, submissions)
    queued = keyed_running_sum(_owed(bills).withColumn("_day", day_number(F.col("created_at"))), ["customer_id"],
                               ["created_at", "bill_id"], "owed", "level", chunk_col="_day", chunk=1, inclusive=True)
    paid_up = keyed_running_sum(received.withColumn("_day", day_number(F.col("created_at"))), ["customer_id"],
                                ["created_at", "number"], "amount", "level", chunk_col="_day", chunk=1, inclusive=True)
    reached = keyed_first_reaching(queued, paid_up, ["customer_id"], "level", "created_at", "_reached")
    total = received.groupBy(F.col("customer_id").alias("_payer")).agg(F.sum("amount").alias("_money"))
    left = F.coalesce("_money", F.lit(0)) - (F.col("level") - F.col("owed"))
    out = reached.join(total, F.col("customer_id") == F.col("_payer"), "left").withColumn(
        "covered", F.greatest(F.least(F.col("owed"), left), F.lit(0)).cast(MONEY))
    settled = (F.col("owed") > 0) & (F.col("covered") == F.col("owed"))
    return out.select("bill_id", "customer_id", "owed", "covered", (F.col("owed") - F.col("covered")).cast(MONEY).alias("open_amount"),
                      F.when(settled, F.col("_reached")).alias("settled_at"))


def unallocated_money(bills: DataFrame, payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """What is left per paying customer once all their bills are covered, also for customers without bills."""
    total = _money_received(payments, submissions).groupBy("customer_id").agg(F.sum("amount").alias("_money"))
    owed = _owed(bills).groupBy(F.col("customer_id").alias("_debtor")).agg(F.sum("owed").alias("_owed"))
    left = F.greatest(F.col("_money") - F.coalesce("_owed", F.lit(0)), F.lit(0)).cast(MONEY)
    return total.join(owed, F.col("customer_id") == F.col("_debtor"), "left").select("customer_id", left.alias("left_over"))


def receivables_rollforward(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Opening balance, billed, paid and closing balance per customer and month with a bill or a counter payment.

    Rows are reduced to one per customer and month before anything is ordered.
    """
    month, zero = F.trunc(F.to_date("created_at"), "month").alias("month"), F.lit(0).cast(MONEY)
    moves = bills.select("customer_id", month, F.col("amount_due").alias("billed"), zero.alias("paid")).union(
        payments.select("customer_id", month, zero, F.col("amount_paid")))
    months = moves.groupBy("customer_id", "month").agg(
        *[F.coalesce(F.sum(name), zero).cast(MONEY).alias(name) for name in ("billed", "paid")])
    so_far = F.sum(F.col("billed") - F.col("paid")).over(Window.partitionBy("customer_id").orderBy("month"))
    return months.withColumn("closing", so_far.cast(MONEY)).select(
        "customer_id", "month", (F.col("closing") - F.col("billed") + F.col("paid")).cast(MONEY).alias("opening"),
        "billed", "paid", "closing")


def late_payment_risk(bills: DataFrame, payments: DataFrame, cut_off: str, until: str, weight: int = 10) -> DataFrame:
    """Chance that each bill created from ``cut_off`` until before ``until`` isn't paid by its due date.

    It is the customer's share of late bills among those due before the
    cut-off, drawn towards the share of all customers as if they had ``weight``
    further bills: customers with few earlier bills stay close to the average.
    Only bills and payments from before the cut-off are looked at.
    """
    start = ts_lit(cut_off)
    in_time = payments.filter(F.col("created_at") < start).groupBy(F.col("bill_id").alias("_paid")).agg(
        F.min("created_at").alias("_first"))
    earlier = bills.filter((F.col("created_at") < start) & (F.col("due_date") < F.to_date(start))).join(
        in_time, F.col("bill_id") == F.col("_paid"), "left")
    late = F.coalesce(F.to_date("_first") > F.col("due_date"), F.lit(True)).cast("int")
    records = earlier.groupBy(F.col("customer_id").alias("_customer")).agg(F.sum(late).alias("_late"), F.count("*").alias("_bills"))
    average = F.coalesce(records.agg(F.sum("_late") / F.sum("_bills")).scalar(), F.lit(0.5))
    scored = bills.filter((F.col("created_at") >= start) & (F.col("created_at") < ts_lit(until)) & F.col("due_date").isNotNull())
    return scored.join(records, F.col("customer_id") == F.col("_customer"), "left").select(
        "bill_id", "customer_id",
        ((F.coalesce("_late", F.lit(0)) + weight * average) / (F.coalesce("_bills", F.lit(0)) + weight)).alias("risk"))


def dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value that names a customer or bill that doesn't exist, with the table, row and column that hold it."""
    found = None
    for target, (key, columns) in REFERENCES.items():
        named = None
        for name, column in columns.items():
            rows = tables[name]
            if column == "reference_id":
                rows = rows.filter(F.col("reference_type") == "bill_payment")
            rows = rows.filter(F.col(column).isNotNull()).select(
                F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"), F.lit(column).alias("column_name"),
                F.col(column).alias("missing_id"))
            named = rows if named is None else named.union(rows)
        known = tables[target].select(F.col(key).alias("_known"))
        missing = named.join(known, F.col("missing_id") == F.col("_known"), "left_anti")
        found = missing if found is None else found.union(missing)
    return found


def link_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that share a phone, an email or a meter, directly or by way of other accounts.

    Each shared value links its accounts to the lowest id among them, so a value
    held by many accounts gives one link per account instead of all pairs.
    """
    phone, email, meter = phone_key(F.col("phone_number")), F.lower(js_trim(F.col("email"))), js_trim(F.col("meter_number"))
    values = F.array(F.when(is_valid_mobile(phone), F.concat(F.lit("phone "), phone)),
                     F.when(email != "", F.concat(F.lit("email "), email)), F.when(meter != "", F.concat(F.lit("meter "), meter)))
    held = customers.select("id", F.explode(values).alias("value")).filter(F.col("value").isNotNull())
    lowest = held.groupBy("value").agg(F.min("id").alias("low"))
    linked = connected_components(held.join(lowest, "value").select(F.col("id").alias("a"), F.col("low").alias("b")))
    grouped = customers.select("id").join(linked, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select("id", "group_id", "accounts")
