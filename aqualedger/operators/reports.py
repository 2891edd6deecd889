"""Collection, revenue, arrears, ledger and activity reports.

Each report is a lazy DataFrame plan over the stored tables. Ranges are
arguments: ``days`` is an inclusive range on a column's date, ``span`` an
inclusive range on the raw timestamp (so a bare end date stops at its
midnight). Reports are unordered unless cut to ``limit`` rows, in which case the
documented order becomes a top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import date_lit, month_start, timestamp_text, week_label
from aqualedger.functions.text import strict_name
from aqualedger.operators.common import Span, in_days, in_span, top, with_account

MONEY = "decimal(18,2)"

CASHIER = "Cashier Payment"
ONLINE = "Online Payment"


def _avg(col: Column) -> Column:
    """Mean of the non-NULL values as a double, from the exact decimal sum."""
    return F.sum(col).cast("double") / F.count(col)


def _acct_name() -> Column:
    return strict_name(F.col("acct_first_name"), F.col("acct_last_name"))


# --- collections -----------------------------------------------------------------

def daily_collections(payments: DataFrame, submissions: DataFrame, days: Span = None,
                      limit: int | None = None) -> DataFrame:
    """Per (date, channel): collected total, number of rows and mean amount.

    Counter payments count whatever their status; online submissions only when
    approved. Both channels are partially aggregated before the shuffle.
    """
    cash = (payments.filter(F.col("payment_date").isNotNull() & in_days(F.col("payment_date"), days))
            .select(F.to_date("payment_date").alias("date"), F.lit(CASHIER).alias("source"),
                    F.col("amount_paid").alias("amount")))
    online = (submissions.filter((F.col("status") == "approved") & F.col("created_at").isNotNull()
                                 & in_days(F.col("created_at"), days))
              .select(F.to_date("created_at").alias("date"), F.lit(ONLINE).alias("source"),
                      F.col("amount")))
    out = (cash.unionByName(online).groupBy("date", "source")
           .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("payments"),
                _avg(F.col("amount")).alias("average")))
    return top(out, [F.col("date").desc(), F.col("source")], limit)


def _period(ts: Column, grain: str) -> Column:
    if grain == "day":
        return F.date_format(ts, "yyyy-MM-dd")
    if grain == "week":
        return week_label(ts)
    if grain == "month":
        return F.date_format(ts, "yyyy-MM")
    if grain == "year":
        return F.date_format(ts, "yyyy")
    raise ValueError(f"unknown grain {grain!r}")


def collection_summary(payments: DataFrame, submissions: DataFrame, span: Span = None,
                       grain: str = "week", approved_only: bool = False,
                       limit: int | None = None) -> DataFrame:
    """Collections per period across both channels.

    Two aggregation levels, kept on purpose: per (period, channel) first, then
    per period the channel totals are added and their means averaged.
    Submissions of any status count unless ``approved_only``.
    """
    cash = (payments.filter(F.col("payment_date").isNotNull() & in_span(F.col("payment_date"), span))
            .select(_period(F.col("payment_date"), grain).alias("period"), F.lit(CASHIER).alias("source"),
                    F.col("amount_paid").alias("amount")))
    sub_filter = F.col("created_at").isNotNull() & in_span(F.col("created_at"), span)
    if approved_only:
        sub_filter = sub_filter & (F.col("status") == "approved")
    online = (submissions.filter(sub_filter)
              .select(_period(F.col("created_at"), grain).alias("period"), F.lit(ONLINE).alias("source"),
                      F.col("amount")))
    per_source = (cash.unionByName(online).groupBy("period", "source")
                  .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"),
                       _avg(F.col("amount")).alias("avg")))
    out = (per_source.groupBy("period")
           .agg(F.sum("total").cast(MONEY).alias("total"), F.sum("n").cast("bigint").alias("payments"),
                F.avg("avg").alias("average"), F.count(F.lit(1)).cast("int").alias("sources")))
    return top(out, [F.col("period").desc()], limit)


def collection_stats(payments: DataFrame, span: Span = None) -> DataFrame:
    """One row: count, sum, mean, min and max of counter payments with a payment date."""
    rows = payments.filter(F.col("payment_date").isNotNull() & in_span(F.col("payment_date"), span))
    return rows.agg(F.count(F.lit(1)).alias("total_transactions"),
                    F.sum("amount_paid").cast(MONEY).alias("total_collections"),
                    _avg(F.col("amount_paid")).alias("average_payment"),
                    F.min("amount_paid").cast(MONEY).alias("min_payment"),
                    F.max("amount_paid").cast(MONEY).alias("max_payment"))


def export_collections(payments: DataFrame, span: Span) -> DataFrame:
    """Daily counter collections in a timestamp range: sum, count and mean per day."""
    rows = payments.filter(F.col("payment_date").isNotNull() & in_span(F.col("payment_date"), span))
    return (rows.groupBy(F.to_date("payment_date").alias("date"))
            .agg(F.sum("amount_paid").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("payments"),
                 _avg(F.col("amount_paid")).alias("average")))


# --- activity and transaction logs -----------------------------------------------

def activity_feed(bills: DataFrame, payments: DataFrame, submissions: DataFrame, customers: DataFrame,
                  span: Span = None, limit: int | None = None) -> DataFrame:
    """Bill creations, counter payments and online submissions as one feed of sentences.

    The three sources are unioned first and joined to the accounts once, so
    the account table is shuffled (or broadcast) a single time. A NULL in any
    part of a sentence makes the sentence NULL.
    """
    def rows(df: DataFrame, table: str, source_id: str, action: str, user: Column | None, amount: Column | None,
             status: Column) -> DataFrame:
        return (df.filter(F.col("created_at").isNotNull() & in_span(F.col("created_at"), span))
                .select(F.lit(table).alias("table_name"), F.col(source_id).alias("source_id"), "customer_id",
                        F.lit(action).alias("action"), (user if user is not None else F.lit(None).cast("string")).alias("_user"),
                        (amount if amount is not None else F.lit(None).cast("string")).alias("_amount"),
                        F.col("payment_method").alias("_method") if "payment_method" in df.columns
                        else F.lit(None).cast("string").alias("_method"),
                        F.col("created_at").alias("ts"), status.alias("status")))

    union = (rows(bills, "bills", "bill_id", "Bill Created", F.lit("Admin"), None, F.lit("Success"))
             .unionByName(rows(payments, "cashier_billing", "id", "Payment Processed", F.lit("Cashier"),
                               F.col("amount_paid").cast("string"), F.col("status")))
             .unionByName(rows(submissions, "payment_submissions", "id", "Payment Submission", None,
                               F.col("amount").cast("string"), F.col("status"))))
    first, last = F.col("acct_first_name"), F.col("acct_last_name")
    table = F.col("table_name")
    person = F.concat(first, F.lit(" "), last)
    description = (F.when(table == "bills", F.concat(F.lit("Created bill ID: "), F.col("source_id").cast("string"),
                                                     F.lit(" for customer "), person))
                   .when(table == "cashier_billing", F.concat(F.lit("Processed payment of ₱"), F.col("_amount"),
                                                              F.lit(" for customer "), person))
                   .otherwise(F.concat(F.lit("Submitted online payment of ₱"), F.col("_amount"), F.lit(" via "),
                                       F.col("_method"))))
    out = (with_account(union, customers, "first_name", "last_name")
           .select("table_name", "source_id", "action",
                   F.when(table == "payment_submissions", person).otherwise(F.col("_user")).alias("user_name"),
                   description.alias("description"), "ts", "status"))
    return top(out, [F.col("ts").desc(), F.col("table_name"), F.col("source_id")], limit)


def submission_approvals(submissions: DataFrame, customers: DataFrame, span: Span = None,
                         limit: int | None = None) -> DataFrame:
    """Online submissions with the customer, meter and readable action and note labels."""
    st = F.col("status")
    out = (with_account(submissions.filter(in_span(F.col("created_at"), span)), customers,
                        "first_name", "last_name", "meter_number")
           .select(F.col("id").alias("submission_id"), "customer_id", "amount", "status", "payment_method",
                   F.col("created_at").alias("submission_date"), F.col("updated_at").alias("approval_date"),
                   _acct_name().alias("customer_name"), F.col("acct_meter_number").alias("meter_number"),
                   F.when(st == "approved", "Payment Approved").when(st == "rejected", "Payment Rejected")
                   .otherwise("Payment Pending").alias("action"),
                   F.when(st == "pending", "Awaiting Review").when(st == "approved", "Approved by Cashier")
                   .when(st == "rejected", "Rejected - Invalid Documentation").otherwise(st)
                   .alias("approval_notes")))
    return top(out, [F.col("approval_date").desc_nulls_first(), F.col("submission_date").desc_nulls_first(),
                     F.col("submission_id")], limit)


def transaction_log(payments: DataFrame, submissions: DataFrame, customers: DataFrame, days: Span = None,
                    limit: int | None = None) -> DataFrame:
    """Both payment channels, any status, with the time as text (sorted as text when cut)."""
    cash = payments.filter(F.col("payment_date").isNotNull() & in_days(F.col("payment_date"), days)).select(
        F.lit(CASHIER).alias("transaction_type"), F.col("id").alias("transaction_id"), "customer_id",
        "amount_paid", F.col("payment_date").alias("ts"), "payment_method", "receipt_number", "status")
    online = submissions.filter(F.col("created_at").isNotNull() & in_days(F.col("created_at"), days)).select(
        F.lit(ONLINE).alias("transaction_type"), F.col("id").alias("transaction_id"), "customer_id",
        F.col("amount").alias("amount_paid"), F.col("created_at").alias("ts"), "payment_method",
        F.concat(F.lit("Online-"), F.col("id").cast("string")).alias("receipt_number"), "status")
    out = (with_account(cash.unionByName(online), customers, "first_name", "last_name", "meter_number")
           .select("transaction_type", "transaction_id", "customer_id", "amount_paid",
                   timestamp_text(F.col("ts")).alias("payment_text"), "payment_method", "receipt_number",
                   _acct_name().alias("customer_name"), F.col("acct_meter_number").alias("meter_number"),
                   "status"))
    return top(out, [F.col("payment_text").desc(), F.col("transaction_type"), F.col("transaction_id")], limit)


def payment_feed(payments: DataFrame, submissions: DataFrame, customers: DataFrame,
                 span: Span = None) -> DataFrame:
    """Both payment channels for known customers as one feed."""
    cash = payments.filter(F.col("payment_date").isNotNull() & in_span(F.col("payment_date"), span)).select(
        F.lit(CASHIER).alias("type"), F.col("id").alias("transaction_id"), "customer_id",
        F.col("payment_date").alias("date"), F.col("amount_paid").alias("amount"), "status")
    online = submissions.filter(F.col("created_at").isNotNull() & in_span(F.col("created_at"), span)).select(
        F.lit("Customer Payment").alias("type"), F.col("id").alias("transaction_id"), "customer_id",
        F.col("created_at").alias("date"), "amount", "status")
    return (with_account(cash.unionByName(online), customers, "first_name", "last_name", how="inner")
            .select("type", "transaction_id", "date", _acct_name().alias("customer_name"), "amount", "status"))


# --- arrears ---------------------------------------------------------------------

def last_payment_per_customer(payments: DataFrame) -> DataFrame:
    """Latest counter payment date per customer (any status): aggregated before it is joined."""
    return payments.groupBy(F.col("customer_id").alias("lp_customer_id")).agg(
        F.max("payment_date").alias("last_payment"))


def outstanding_balances(bills: DataFrame, customers: DataFrame, payments: DataFrame, as_of: str,
                         days: Span = None, exclude_paid: bool = False, limit: int | None = None) -> DataFrame:
    """Open or past-due bills with days late and the customer's last counter payment.

    Bills past due are included whatever their status, paid ones too, unless
    ``exclude_paid``.
    """
    today = date_lit(as_of)
    cond = F.col("status").isin("Unpaid", "Overdue") | (F.col("due_date") < today)
    if exclude_paid:
        cond = cond & ~F.coalesce(F.col("status") == "Paid", F.lit(False))
    rows = bills.filter(F.coalesce(cond, F.lit(False)) & in_days(F.col("due_date"), days))
    lp = last_payment_per_customer(payments)
    out = (with_account(rows, customers, "first_name", "last_name", "meter_number")
           .join(lp, F.col("customer_id") == F.col("lp_customer_id"), "left")
           .select("bill_id", _acct_name().alias("customer_name"),
                   F.col("acct_meter_number").alias("account_number"), "amount_due", "due_date", "status",
                   F.coalesce(F.greatest(F.lit(0), F.datediff(today, F.col("due_date"))), F.lit(0))
                   .cast("int").alias("days_overdue"),
                   "last_payment"))
    return top(out, [F.col("days_overdue").desc(), F.col("bill_id")], limit)


def export_outstanding(bills: DataFrame, customers: DataFrame, payments: DataFrame, span: Span,
                       as_of: str) -> DataFrame:
    """Unpaid bills due in a range, days late (negative when not yet due), last payment."""
    today = date_lit(as_of)
    rows = bills.filter((F.col("status") == "Unpaid") & in_span(F.col("due_date").cast("timestamp_ntz"), span))
    lp = last_payment_per_customer(payments)
    return (with_account(rows, customers, "first_name", "last_name", "meter_number", how="inner")
            .join(lp, F.col("customer_id") == F.col("lp_customer_id"), "left")
            .select("bill_id", _acct_name().alias("customer_name"),
                    F.col("acct_meter_number").alias("account_number"), "amount_due",
                    F.datediff(today, F.col("due_date")).cast("int").alias("days_overdue"), "last_payment"))


# --- revenue ---------------------------------------------------------------------

def _revenue_aggs(paid: Column) -> list[Column]:
    return [F.sum("amount_due").cast(MONEY).alias("revenue"),
            F.sum("amount_due").cast(MONEY).alias("billed"),
            F.coalesce(F.sum(F.when(paid, F.col("amount_due"))), F.lit(0)).cast(MONEY).alias("collected")]


def monthly_revenue(bills: DataFrame, span: Span = None) -> DataFrame:
    """Per creation month: revenue and billed (sum due), collected (sum due of paid bills), rate in percent."""
    rows = bills.filter(in_span(F.col("created_at"), span))
    out = rows.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        *_revenue_aggs(F.col("status") == "Paid"))
    rate = F.when(F.col("billed") > 0,
                  F.col("collected").cast("double") * 100.0 / F.col("billed").cast("double")).otherwise(F.lit(0.0))
    return out.select("month", "revenue", "billed", "collected", rate.alias("collection_rate"))


def export_revenue(bills: DataFrame, span: Span) -> DataFrame:
    """Per due month in a range: revenue, collected, billed and the collection rate as a fraction."""
    due = F.col("due_date").cast("timestamp_ntz")
    out = (bills.filter(in_span(due, span)).groupBy(month_start(due).alias("month"))
           .agg(*_revenue_aggs(F.col("status") == "Paid")))
    rate = F.when(F.col("billed") != 0, F.col("collected").cast("double") / F.col("billed").cast("double"))
    return out.select("month", "revenue", "collected", "billed", rate.alias("collection_rate"))


def monthly_stats(bills: DataFrame, span: Span = None) -> DataFrame:
    """Per creation month: distinct customers, billed, collected, unpaid count, mean bill."""
    rows = bills.filter(in_span(F.col("created_at"), span))
    st = F.col("status")
    return rows.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.sum("amount_due").cast(MONEY).alias("total_billed"),
        F.coalesce(F.sum(F.when(st == "Paid", F.col("amount_due"))), F.lit(0)).cast(MONEY).alias("total_collected"),
        F.count_if(st.isNull() | (st == "Unpaid")).alias("unpaid_bills"),
        _avg(F.col("amount_due")).alias("average_bill"))


def approx_monthly_customers(bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers billed per creation month (HyperLogLog++, fixed memory per group)."""
    return bills.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def consumption_quantiles(bills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of consumption per creation month.

    ``percentile_approx`` keeps a bounded sketch per group, so a month holding a
    large share of the bills costs no more memory than any other; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the month's rows.
    """
    rows = bills.filter(F.col("consumption").isNotNull())
    q = F.percentile_approx("consumption", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        q.alias("q"), F.count(F.lit(1)).alias("values"))
    return out.select("month", F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(12,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(12,2)").alias("p99"), "values")


# --- ledgers and statements -------------------------------------------------------

def ledger(bills: DataFrame, payments: DataFrame, customers: DataFrame, days: Span = None,
           customer_id: int | None = None, limit: int | None = None) -> DataFrame:
    """Bills as debits and counter payments as credits, known customers only, no running balance."""
    zero = F.lit(0).cast(MONEY)
    b = bills.filter(F.col("created_at").isNotNull() & in_days(F.col("created_at"), days)).select(
        F.lit("Bill Generated").alias("description"), F.col("bill_id").alias("source_id"), "customer_id",
        F.to_date("created_at").alias("date"), F.col("amount_due").alias("debit"), zero.alias("credit"))
    p = payments.filter(F.col("payment_date").isNotNull() & in_days(F.col("payment_date"), days)).select(
        F.lit("Payment Received").alias("description"), F.col("id").alias("source_id"), "customer_id",
        F.to_date("payment_date").alias("date"), zero.alias("debit"), F.col("amount_paid").alias("credit"))
    rows = b.unionByName(p)
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == customer_id)
    out = (with_account(rows, customers, "first_name", "last_name", how="inner")
           .select("description", "source_id", "customer_id", "date", _acct_name().alias("customer_name"),
                   "debit", "credit"))
    return top(out, [F.col("date").desc(), F.col("description"), F.col("source_id")], limit)


def customer_statement(bills: DataFrame, payments: DataFrame, customers: DataFrame, days: Span = None,
                       customer_id: int | None = None, limit: int | None = None) -> DataFrame:
    """Bills (Debit) and counter payments (Credit) with reference, status and meter."""
    b = bills.filter(in_days(F.col("created_at"), days)).select(
        F.lit("Bill").alias("transaction_type"), F.col("bill_id").alias("reference_id"), "customer_id",
        F.to_date("created_at").alias("transaction_date"), F.col("amount_due").alias("amount"), "status",
        F.lit("Debit").alias("type"))
    p = payments.filter(in_days(F.col("payment_date"), days)).select(
        F.lit("Payment").alias("transaction_type"), F.col("id").alias("reference_id"), "customer_id",
        F.to_date("payment_date").alias("transaction_date"), F.col("amount_paid").alias("amount"), "status",
        F.lit("Credit").alias("type"))
    rows = b.unionByName(p)
    if customer_id is not None:
        rows = rows.filter(F.col("customer_id") == customer_id)
    out = (with_account(rows, customers, "first_name", "last_name", "meter_number")
           .select("transaction_type", "reference_id", "customer_id", "transaction_date", "amount", "status",
                   "type", _acct_name().alias("customer_name"), F.col("acct_meter_number").alias("meter_number")))
    return top(out, [F.col("transaction_date").desc_nulls_first(), F.col("transaction_type"),
                     F.col("reference_id")], limit)


def customer_balances(customers: DataFrame, bills: DataFrame, payments: DataFrame,
                      limit: int | None = None) -> DataFrame:
    """Billed, paid and outstanding per account.

    Each side is aggregated to one row per customer before the joins, so the
    bills never multiply the payments.
    """
    zero = F.lit(0).cast(MONEY)
    billed = bills.groupBy(F.col("customer_id").alias("b_customer_id")).agg(
        F.sum("amount_due").alias("b_total"))
    paid = payments.groupBy(F.col("customer_id").alias("p_customer_id")).agg(
        F.sum("amount_paid").alias("p_total"))
    out = (customers.select("id", "first_name", "last_name", "meter_number")
           .join(billed, F.col("id") == F.col("b_customer_id"), "left")
           .join(paid, F.col("id") == F.col("p_customer_id"), "left")
           .select(F.col("id").alias("customer_id"),
                   strict_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
                   "meter_number",
                   F.coalesce(F.col("b_total"), zero).cast(MONEY).alias("total_billed"),
                   F.coalesce(F.col("p_total"), zero).cast(MONEY).alias("total_paid")))
    out = out.withColumn("outstanding_balance", (F.col("total_billed") - F.col("total_paid")).cast(MONEY))
    return top(out, [F.col("outstanding_balance").desc(), F.col("customer_id")], limit)


# --- bill listings -----------------------------------------------------------------

def billing_report(bills: DataFrame, customers: DataFrame, span: Span = None) -> DataFrame:
    """Bills of known customers with amount, status, due and paid date; range on the due date."""
    rows = bills.filter(in_span(F.col("due_date").cast("timestamp_ntz"), span))
    return (with_account(rows, customers, "first_name", "last_name", how="inner")
            .select("bill_id", _acct_name().alias("customer"), F.col("amount_due").alias("amount"), "status",
                    "due_date", F.col("payment_date").alias("paid_date")))


def payments_report(submissions: DataFrame, customers: DataFrame, span: Span = None) -> DataFrame:
    """Online submissions of known customers with amount, method, date and status."""
    rows = submissions.filter(in_span(F.col("created_at"), span))
    return (with_account(rows, customers, "first_name", "last_name", how="inner")
            .select("id", _acct_name().alias("customer"), "amount", "payment_method",
                    F.col("created_at").alias("date"), "status"))


def personal_billing(bills: DataFrame, customers: DataFrame, user_id: int | None = None,
                     span: Span = None) -> DataFrame:
    """A customer's own bills with readings and billing date (every customer when ``user_id`` is None)."""
    rows = bills.filter(in_span(F.col("created_at"), span))
    if user_id is not None:
        rows = rows.filter(F.col("customer_id") == user_id)
    return (with_account(rows, customers, "first_name", "last_name", how="inner")
            .select("bill_id", "customer_id", "amount_due", "due_date",
                    F.to_date("created_at").alias("billing_date"), "status", "consumption", "current_reading",
                    "previous_reading", "meter_number", _acct_name().alias("customer_name")))


def payment_history(payments: DataFrame, submissions: DataFrame, customers: DataFrame,
                    user_id: int | None = None, span: Span = None) -> DataFrame:
    """A customer's payments on both channels, any status (every customer when ``user_id`` is None)."""
    cash = payments.filter(in_span(F.col("payment_date"), span)).select(
        F.lit(CASHIER).alias("payment_type"), F.col("id").alias("payment_id"), "customer_id", "amount_paid",
        "payment_date", "payment_method", "receipt_number")
    online = submissions.filter(in_span(F.col("created_at"), span)).select(
        F.lit(ONLINE).alias("payment_type"), F.col("id").alias("payment_id"), "customer_id",
        F.col("amount").alias("amount_paid"), F.col("created_at").alias("payment_date"), "payment_method",
        F.concat(F.lit("Online-"), F.col("id").cast("string")).alias("receipt_number"))
    rows = cash.unionByName(online)
    if user_id is not None:
        rows = rows.filter(F.col("customer_id") == user_id)
    return (with_account(rows, customers, "first_name", "last_name", "meter_number", how="inner")
            .select("payment_type", "payment_id", "customer_id", "amount_paid", "payment_date", "payment_method",
                    "receipt_number", _acct_name().alias("customer_name"),
                    F.col("acct_meter_number").alias("meter_number")))


def due_urgency(bills: DataFrame, customers: DataFrame, as_of: str, user_id: int | None = None) -> DataFrame:
    """Pending and overdue bills labelled Overdue, Due Soon (within 7 days) or Not Due."""
    today = date_lit(as_of)
    rows = bills.filter(F.col("status").isin("Pending", "Overdue"))
    if user_id is not None:
        rows = rows.filter(F.col("customer_id") == user_id)
    due = F.col("due_date")
    urgency = (F.when(due < today, "Overdue").when(due <= F.date_add(today, 7), "Due Soon").otherwise("Not Due"))
    return (with_account(rows, customers, "first_name", "last_name", how="inner")
            .select("bill_id", "customer_id", "amount_due", "due_date", "status",
                    _acct_name().alias("customer_name"), urgency.alias("urgency")))


def proof_history(submissions: DataFrame, customers: DataFrame, user_id: int | None = None) -> DataFrame:
    """A customer's payment submissions with the proof path (every customer when ``user_id`` is None)."""
    rows = submissions if user_id is None else submissions.filter(F.col("customer_id") == user_id)
    return (with_account(rows, customers, "first_name", "last_name", "meter_number", how="inner")
            .select("id", "customer_id", "amount", "payment_method", "status",
                    F.col("created_at").alias("submission_date"), F.col("payment_proof").alias("file_path"),
                    _acct_name().alias("customer_name"), F.col("acct_meter_number").alias("meter_number")))


# --- one-row overviews -------------------------------------------------------------

def overview(bills: DataFrame, customers: DataFrame, span: Span,
             approval_requests: DataFrame | None = None) -> DataFrame:
    """Bills and amount due in a range, pending approval requests, and active customers overall.

    The three sources are projected onto shared columns, unioned, and summed
    in one global aggregate: one row, no join.
    """
    zero = F.lit(0)
    none = F.lit(None).cast(MONEY)
    in_range = bills.filter(in_span(F.col("created_at"), span)) if span else bills.limit(0)
    parts = [in_range.select(F.lit(1).alias("_bill"), F.col("amount_due").alias("_due"), zero.alias("_pending"),
                             zero.alias("_active")),
             customers.select(zero.alias("_bill"), none.alias("_due"), zero.alias("_pending"),
                              F.when(F.col("status") == "Active", 1).otherwise(0).alias("_active"))]
    if approval_requests is not None and span:
        parts.append(approval_requests.filter((F.col("status") == "pending") & in_span(F.col("created_at"), span))
                     .select(zero.alias("_bill"), none.alias("_due"), F.lit(1).alias("_pending"), zero.alias("_active")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.agg(F.coalesce(F.sum("_bill"), zero).cast("bigint").alias("total_bills"),
                    F.coalesce(F.sum("_due"), zero).cast(MONEY).alias("total_revenue"),
                    F.coalesce(F.sum("_pending"), zero).cast("bigint").alias("pending_approvals"),
                    F.coalesce(F.sum("_active"), zero).cast("bigint").alias("active_customers"))


def dashboard_stats(employees: DataFrame, bills: DataFrame, as_of: str) -> DataFrame:
    """Staff count, sum due of bills paid today (by ``updated_at``), and bills pending: one aggregate over a union."""
    today = date_lit(as_of)
    zero = F.lit(0)
    staff = employees.select(F.lit(1).alias("_staff"), F.lit(None).cast(MONEY).alias("_paid"), zero.alias("_pending"))
    b = bills.select(zero.alias("_staff"),
                     F.when((F.col("status") == "Paid") & (F.to_date("updated_at") == today), F.col("amount_due"))
                     .alias("_paid"),
                     F.when(F.col("status") == "Pending", 1).otherwise(0).alias("_pending"))
    return staff.unionByName(b).agg(F.coalesce(F.sum("_staff"), zero).cast("bigint").alias("employees"),
                                     F.coalesce(F.sum("_paid"), zero).cast(MONEY).alias("revenue"),
                                     F.coalesce(F.sum("_pending"), zero).cast("bigint").alias("pending"))


# --- credit ledger register ---------------------------------------------------------

def transaction_register(movements: DataFrame, customers: DataFrame, span: Span) -> DataFrame:
    """Credit movements in a range with the customer's name as 'Last, First'."""
    rows = movements.filter(in_span(F.col("created_at"), span))
    return (with_account(rows, customers, "first_name", "last_name", how="inner")
            .select(F.col("id").alias("transaction_id"), F.col("created_at").alias("date"),
                    F.concat(F.col("acct_last_name"), F.lit(", "), F.col("acct_first_name")).alias("customer_name"),
                    F.col("transaction_type").alias("type"), "amount", F.lit(None).cast("string").alias("status")))


ROLE_HIDDEN_KINDS = {
    "admin": (),
    "cashier": ("audit", "approvals"),
    "encoder": ("audit", "approvals", "transactions"),
}


def rows_for_role(rows: DataFrame, role: str, kind: str) -> DataFrame:
    """Restrict a report's rows to what a staff role may see.

    Admins see all; cashiers all but audit and approval reports; encoders also
    lose transactions and otherwise keep only bill rows (type 'bill' or a
    description mentioning 'Bill'); other roles see nothing.
    """
    if role not in ROLE_HIDDEN_KINDS or kind in ROLE_HIDDEN_KINDS[role]:
        return rows.limit(0)
    if role != "encoder":
        return rows
    cond = F.lit(False)
    if "type" in rows.columns:
        cond = cond | F.coalesce(F.col("type") == "bill", F.lit(False))
    if "description" in rows.columns:
        cond = cond | F.coalesce(F.col("description").contains("Bill"), F.lit(False))
    return rows.filter(cond)
