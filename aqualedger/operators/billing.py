"""Meter-to-bill: validate readings, price them, discount seniors, draw down prepaid credit.

:func:`billing_run` turns a batch of readings into bills; priced readings are written once on the way. The
tariff is a one-row broadcast array, the monthly guard and the credit draw-down
are group-bys by customer (partially aggregated), and the running sum of
earlier charges per customer is computed per (customer, seq chunk) so that a
customer with very many readings does not serialise the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.ages import completed_years
from aqualedger.functions.dates import date_lit, ts_lit
from aqualedger.functions.text import is_blank, js_trim
from aqualedger.operators.audit import audit_events
from aqualedger.operators.common import max_value
from aqualedger.operators.ordered import keyed_running_sum
from aqualedger.operators.tariffs import rate_by_tariff
from aqualedger.sources.shared import written

MONEY = "decimal(18,2)"
QTY = "decimal(12,2)"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
SENIOR_AGE = 60
SENIOR_FACTOR = Decimal("0.95")


def validate_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """First failing rule as ``reason``: missing field, invalid reading, decrease, unknown customer.

    Adds parsed ``prev``, ``curr`` and ``consumption`` (where both parse) and the
    customer's ``_birthdate`` and ``_opening`` credit balance.
    """
    # Trimming is the dearest step: it is a column of its own, and only what isn't a number can be blank.
    prev_t, curr_t = F.col("_previous"), F.col("_current")
    df = readings.withColumns({"_previous": js_trim(F.col("previous_reading")), "_current": js_trim(F.col("current_reading"))}).withColumns({
        "prev": F.when(prev_t.rlike(PLAIN_DECIMAL), prev_t).try_cast(QTY),
        "curr": F.when(curr_t.rlike(PLAIN_DECIMAL), curr_t).try_cast(QTY),
    }).drop("_previous", "_current")
    acc = customers.select(F.col("id").alias("_acct"), F.col("birthdate").alias("_birthdate"),
                           F.col("credit_balance").alias("_opening"))
    df = df.join(acc, df["customer_id"] == acc["_acct"], "left")
    missing = (F.col("customer_id").isNull() | F.col("due_date").isNull() | (F.col("prev").isNull() & is_blank(F.col("previous_reading")))
               | (F.col("curr").isNull() & is_blank(F.col("current_reading"))))
    invalid = F.col("prev").isNull() | F.col("curr").isNull()
    reason = (F.when(missing, F.lit("missing_field")).when(invalid, F.lit("invalid_reading"))
              .when(F.col("curr") < F.col("prev"), F.lit("reading_decrease"))
              .when(F.col("_acct").isNull(), F.lit("unknown_customer")))
    return df.withColumns({"reason": reason, "consumption": (F.col("curr") - F.col("prev")).cast(QTY)})


def one_bill_per_month(checked: DataFrame, bills: DataFrame, as_of: str, role: str = "encoder") -> DataFrame:
    """Reject an encoder's reading when the customer already has a bill this month.

    A bill counts unless its status is 'Cancelled' (NULL counts). Within the
    batch, only the customer's earliest passing encoder reading is accepted.
    Other roles are exempt. Adds ``blocking_bill_id`` naming a stored bill.
    """
    start = datetime.fromisoformat(str(as_of)).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    end = (start + timedelta(days=31)).replace(day=1)
    stored = (bills.filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end))
                           & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False)))
              .groupBy(F.col("customer_id").alias("_bc")).agg(F.min("bill_id").alias("blocking_bill_id")))
    is_role = F.coalesce(F.col("role") == role, F.lit(False))
    first = (checked.filter(F.col("reason").isNull() & is_role).groupBy(F.col("customer_id").alias("_fc"))
             .agg(F.min("seq").alias("_first_seq")))
    df = (checked.join(stored, checked["customer_id"] == stored["_bc"], "left")
          .join(first, F.col("customer_id") == F.col("_fc"), "left"))
    billed = is_role & (F.col("blocking_bill_id").isNotNull() | (F.col("seq") > F.col("_first_seq")))
    return (df.withColumn("reason", F.when(F.col("reason").isNull() & F.coalesce(billed, F.lit(False)),
                                           F.lit("already_billed")).otherwise(F.col("reason")))
            .withColumn("blocking_bill_id", F.when(is_role, F.col("blocking_bill_id")))
            .drop("_bc", "_fc", "_first_seq"))


def senior_discount(price: "F.Column", birthdate: "F.Column", as_of: str) -> "F.Column":
    """Price times 0.95 when 60 or older in completed years on as_of's date, to the cent."""
    senior = F.coalesce(completed_years(birthdate, date_lit(as_of)) >= SENIOR_AGE, F.lit(False))
    return F.round(F.when(senior, price * F.lit(SENIOR_FACTOR)).otherwise(price), 2).cast(MONEY)


def auto_apply_credit(rated: DataFrame) -> DataFrame:
    """Draw each customer's opening credit down over accepted bills in seq order.

    available = max(0, opening - earlier gross), applied = min(gross, available);
    status 'Unpaid' when nothing is available, 'Paid' when it covers the bill,
    else 'Partially Paid'. ``_available`` is the credit left before the bill. Earlier
    bills are summed only for customers who have credit; for others it stays 0.
    """
    ok = F.col("reason").isNull()
    zero = F.lit(0).cast(MONEY)
    has_credit = ok & F.coalesce(F.col("_opening") > 0, F.lit(False))
    drawing = keyed_running_sum(rated.filter(has_credit), ["customer_id"], ["seq"], "gross_amount", "_earlier", chunk_col="seq")
    acc = drawing.withColumn("_available", F.greatest(zero, F.col("_opening") - F.col("_earlier"))).drop("_earlier").unionByName(
        rated.filter(~has_credit).withColumn("_available", F.when(ok, zero)))
    applied = F.least(F.col("gross_amount"), F.col("_available")).cast(MONEY)
    acc = acc.withColumns({
        "credit_applied": F.when(ok, applied),
        "status": F.when(ok, F.when(F.col("_available") == 0, "Unpaid")
                         .when(F.col("_available") >= F.col("gross_amount"), "Paid").otherwise("Partially Paid")),
    })
    acc = acc.withColumn("amount_due", F.when(ok, (F.col("gross_amount") - F.col("credit_applied")).cast(MONEY)))
    return acc


@dataclass
class BillingRun:
    """Everything one billing run produces."""

    outcomes: DataFrame      # one row per reading: reason, consumption, money, status
    bills: DataFrame         # new billing rows
    balances: DataFrame      # new credit balance per customer that used credit
    movements: DataFrame     # one debit per bill that used credit
    payments: DataFrame      # a 'Credit' counter payment per bill paid in full by credit
    audit: DataFrame         # one row per created bill
    rejects: DataFrame       # quarantined readings with their reason
    accepted: DataFrame      # accepted readings with bill id, prices, credit and customer columns


def credit_receipt(bill_id: "F.Column", as_of: str) -> "F.Column":
    """Receipt number of a bill paid from credit."""
    return F.concat(F.lit("CREDIT-"), bill_id.cast("string"), F.lit("-"), F.unix_seconds(ts_lit(as_of).cast("timestamp")).cast("string"))


def billing_run(readings: DataFrame, customers: DataFrame, rates: DataFrame, bills: DataFrame,
                as_of: str) -> BillingRun:
    """Turn a batch of readings into priced bills, drawing down prepaid credit."""
    return bills_from(price_readings(readings, customers, rates, bills, as_of), readings.columns, as_of)


def price_readings(readings: DataFrame, customers: DataFrame, rates: DataFrame, bills: DataFrame, as_of: str) -> DataFrame:
    """Every reading with its ``reason`` or its bill id, price, credit and status.

    Repeated seq counts once. Rules in order: missing field, invalid reading,
    decrease, unknown customer, already billed this month (encoders). Accepted
    readings are priced on the active tariff, discounted for seniors, and paid
    from prepaid credit first. New bill ids continue after the stored maximum
    (stored max + seq, so they are unique without a global ordering).
    """
    # Rows sharing a seq are identical copies, so a hash-based distinct removes them.
    checked = one_bill_per_month(validate_readings(readings.distinct(), customers), bills, as_of)
    accepted = F.when(F.col("reason").isNull(), F.col("consumption"))
    # Written once, because drawing down the credit reads the prices twice.
    priced = written(rate_by_tariff(checked.withColumn("_billed", accepted), rates, "_billed").withColumn(
        "gross_amount", senior_discount(F.col("price"), F.col("_birthdate"), as_of)).drop("_billed", "price"), "priced-readings")
    return auto_apply_credit(priced).withColumn(
        "bill_id", F.when(F.col("reason").isNull(), F.lit(max_value(bills, "bill_id")) + F.col("seq")))


def bills_from(credited: DataFrame, reading_columns: list[str], as_of: str) -> BillingRun:
    """Everything to write for priced readings."""
    outcomes = credited.select("seq", "customer_id", "reason", "consumption", "gross_amount", "credit_applied",
                               "amount_due", "status")
    now = ts_lit(as_of)
    acc = credited.filter(F.col("reason").isNull())
    new_bills = acc.select(
        "bill_id", "customer_id", "meter_number", F.col("prev").alias("previous_reading"),
        F.col("curr").alias("current_reading"), "consumption", "amount_due", F.lit(None).cast(MONEY).alias("penalty"),
        "due_date", "status", F.when(F.col("status") == "Paid", F.lit("Credit")).alias("payment_method"),
        F.when(F.col("status") == "Paid", now).alias("payment_date"), F.lit(False).alias("archived"),
        now.alias("created_at"), now.alias("updated_at"))
    used = acc.filter(F.col("credit_applied") > 0)
    balances = (used.groupBy("customer_id").agg(F.first("_opening").alias("_opening"),
                                               F.sum("credit_applied").alias("_used"))
                .select("customer_id", (F.coalesce(F.col("_opening"), F.lit(0)) - F.col("_used")).cast(MONEY)
                        .alias("credit_balance")))
    movements = used.select(
        "seq", "customer_id", F.lit("debit").alias("transaction_type"), F.col("credit_applied").alias("amount"),
        F.col("_available").cast(MONEY).alias("previous_balance"),
        (F.col("_available") - F.col("credit_applied")).cast(MONEY).alias("new_balance"),
        F.concat(F.lit("Applied to bill #"), F.col("bill_id").cast("string")).alias("description"),
        F.lit("bill_payment").alias("reference_type"), F.col("bill_id").alias("reference_id"),
        F.col("actor_id").alias("created_by"), now.alias("created_at"), now.alias("updated_at"))
    payments = acc.filter(F.col("status") == "Paid").select(
        "seq", "customer_id", "bill_id", now.alias("payment_date"), F.lit("Credit").alias("payment_method"),
        F.col("credit_applied").alias("amount_paid"), F.lit(0).cast(MONEY).alias("penalty_paid"),
        F.lit(0).cast(MONEY).alias("change_given"),
        credit_receipt(F.col("bill_id"), as_of).alias("receipt_number"),
        F.lit("Paid").alias("status"), F.col("actor_id").alias("created_by"), now.alias("created_at"))
    audit = audit_events(acc, "bill_created", "billing", as_of, actor=F.col("actor_id"), bill_id=F.col("bill_id"),
                         entity_id=F.col("bill_id"),
                         details=["customer_id", "consumption", "gross_amount", "credit_applied", "amount_due", "status"], number="seq")
    rejects = credited.filter(F.col("reason").isNotNull()).select(*reading_columns, "reason")
    return BillingRun(outcomes, new_bills, balances, movements, payments, audit, rejects, acc)
