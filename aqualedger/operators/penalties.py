"""Late-payment penalties: assessment, the nightly sweep, summaries and arrears.

Settings are reduced to one typed row (grace days and flat fee), read once and
used as literals, so penalties are a single shuffle-free projection over the
billing table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import date_lit, ts_lit
from aqualedger.functions.text import spaced_name
from aqualedger.operators.common import one_row, with_account
from aqualedger.operators.tariffs import settings_snapshot

MONEY = "decimal(18,2)"

# Percentage penalty: 10% after the grace period, plus 2 points for every
# further 30 days beyond the first 30, capped at 50%.
BASE_RATE = Decimal("0.10")
STEP_RATE = Decimal("0.02")
MAX_RATE = Decimal("0.50")
STEP_DAYS = 30


def penalty_settings(settings: DataFrame) -> tuple[Column, Column]:
    """Grace days (0 when unset) and flat fee (NULL when unset) as literals.

    The settings reduce to one row, read once; the penalty is then a pure
    projection of each bill with no join.
    """
    snap = one_row(settings_snapshot(settings))
    grace = F.lit(snap.get("due_date_grace_period") or 0).cast("int")
    fee = F.lit(snap.get("late_payment_fee")).cast(MONEY)
    return grace, fee


def days_overdue_ceil(due_date: Column, as_of: str) -> Column:
    """Whole days from the due date's midnight to ``as_of``, a started day counting in full."""
    micros = F.unix_micros(ts_lit(as_of).cast("timestamp")) - F.unix_micros(due_date.cast("timestamp_ntz").cast("timestamp"))
    return F.ceil(micros / F.lit(86_400_000_000.0)).cast("int")


def _percentage(amount: Column, e: Column) -> Column:
    steps = F.greatest(F.lit(0), F.floor((e - STEP_DAYS) / F.lit(float(STEP_DAYS))))
    rate = F.least(F.lit(MAX_RATE), F.lit(BASE_RATE) + F.lit(STEP_RATE) * steps.cast("decimal(10,0)"))
    return F.round(amount * rate, 2)


def _charge(amount: Column, d: Column, grace: Column, fee: Column) -> Column:
    """Penalty once past grace: the flat fee when positive, else the capped percentage of the amount."""
    e = d - grace
    pct = F.coalesce(_percentage(amount, e), F.lit(0))
    return F.when(F.coalesce(fee > 0, F.lit(False)), fee).otherwise(pct).cast(MONEY)


def assess_penalties(bills: DataFrame, settings: DataFrame, as_of: str) -> DataFrame:
    """Add ``days_overdue``, ``penalty``, ``rate``, ``has_penalty`` and ``in_grace`` to every bill.

    d = ceil((as_of - due_date) in days). Within a positive grace period
    (0 < d <= g) nothing is charged and the bill is in grace; d <= 0 charges
    nothing and reports 0 days. Otherwise the flat fee if positive, else
    amount_due * min(50%, 10% + 2% * max(0, floor((d - g - 30) / 30))), to the
    cent. ``rate`` is 0 whenever a fee is set, else the penalty as a rounded
    percentage of the amount (NULL for a zero or missing amount). A NULL due
    date gives NULL in all five columns.
    """
    d = days_overdue_ceil(F.col("due_date"), as_of)
    g, fee = penalty_settings(settings)
    in_grace = (g > 0) & (d > 0) & (d <= g)
    penalty = (F.when(in_grace | (d <= 0), F.lit(0).cast(MONEY))
               .otherwise(_charge(F.col("amount_due"), d, g, fee)))
    rate = F.when(fee.isNotNull(), F.lit(0)).otherwise(
        F.round(F.try_divide(penalty * 100, F.nullif(F.col("amount_due"), F.lit(0)))).cast("int"))
    nodue = F.col("due_date").isNull()

    def guard(c: Column) -> Column:
        return F.when(nodue, F.lit(None)).otherwise(c)

    out = bills.withColumns({
        "days_overdue": guard(F.when(d <= 0, F.lit(0)).otherwise(d)).cast("int"),
        "penalty_calc": guard(penalty).cast(MONEY),
        "rate": guard(rate).cast("int"),
        "in_grace": guard(in_grace),
    })
    return out.withColumn("has_penalty", guard(F.col("penalty_calc") > 0))


def assess_penalties_report(bills: DataFrame, settings: DataFrame, as_of: str) -> DataFrame:
    """The penalty assessment of every bill, reduced to its result columns."""
    return assess_penalties(bills, settings, as_of).select(
        "bill_id", "days_overdue", F.col("penalty_calc").alias("penalty"), "rate", "has_penalty", "in_grace")


def penalty_sweep(bills: DataFrame, settings: DataFrame, as_of: str, reassess_overdue: bool = False) -> DataFrame:
    """The nightly penalty pass over the whole billing table.

    Candidates are 'Unpaid' or 'Pending' bills (also 'Overdue' with
    ``reassess_overdue``) due before as_of's date. A positive charge replaces
    the stored penalty; 'Unpaid' candidates turn 'Overdue'. Returns every bill
    with its new ``status``, ``penalty``, ``updated_at`` (as_of when changed)
    and ``changed``, whether it was a ``candidate`` and whether it was ``charged``. Running it again with the same as_of changes nothing more.
    """
    statuses = ["Unpaid", "Pending"] + (["Overdue"] if reassess_overdue else [])
    d = days_overdue_ceil(F.col("due_date"), as_of)
    g, fee = penalty_settings(settings)
    candidate = F.coalesce(F.col("status").isin(*statuses) & (F.col("due_date") < date_lit(as_of)), F.lit(False))
    charge = F.when(d > g, _charge(F.col("amount_due"), d, g, fee)).otherwise(F.lit(0).cast(MONEY))
    charge = F.when(F.col("amount_due").isNull() & ~F.coalesce(fee > 0, F.lit(False)), F.lit(0).cast(MONEY)) \
        .otherwise(charge)
    new_penalty = F.when(candidate & (charge > 0), charge).otherwise(F.col("penalty")).cast(MONEY)
    new_status = F.when(candidate & (F.col("status") == "Unpaid"), F.lit("Overdue")).otherwise(F.col("status"))
    out = bills.withColumns({"_new_penalty": new_penalty, "_new_status": new_status, "candidate": candidate,
                             "charged": candidate & F.coalesce(charge > 0, F.lit(False))})
    changed = ~(F.col("_new_status").eqNullSafe(F.col("status")) & F.col("_new_penalty").eqNullSafe(F.col("penalty")))
    out = out.withColumn("changed", changed)
    return (out.withColumns({"status": F.col("_new_status"), "penalty": F.col("_new_penalty"),
                             "updated_at": F.when(F.col("changed"), ts_lit(as_of)).otherwise(F.col("updated_at"))})
            .drop("_new_status", "_new_penalty"))


def sweep_counts(swept: DataFrame) -> DataFrame:
    """Counts of bills processed (every candidate) and penalised (charged in this run)."""
    return swept.agg(F.count_if("candidate").alias("processed"), F.count_if("charged").alias("penalized"))


def penalty_summary(bills: DataFrame, settings: DataFrame, as_of: str, bill_id: int | None = None) -> DataFrame:
    """Stored against recomputed penalty for each bill, whatever its status, and the total owed.

    The total adds the stored penalty (NULLs as 0) to the amount due. Without a
    due date nothing is recomputed, and whether the penalties differ is unknown (NULL).
    """
    rows = bills if bill_id is None else bills.filter(F.col("bill_id") == bill_id)
    a = assess_penalties(rows, settings, as_of)
    zero = F.lit(0).cast(MONEY)
    stored = F.coalesce(F.col("penalty"), zero)
    return a.select(
        "bill_id", "status", "amount_due", F.col("penalty").alias("stored_penalty"),
        F.col("penalty_calc").alias("computed_penalty"), "days_overdue",
        (F.coalesce(F.col("amount_due"), zero) + stored).cast(MONEY).alias("total_due"),
        (F.abs(stored - F.col("penalty_calc")) > Decimal("0.01")).alias("differs"))


def overdue_bills(bills: DataFrame, customers: DataFrame, settings: DataFrame, as_of: str) -> DataFrame:
    """Past-due 'Unpaid', 'Overdue' and 'Pending' bills of known customers with recomputed penalties."""
    today = date_lit(as_of)
    rows = bills.filter(F.col("status").isin("Unpaid", "Overdue", "Pending") & (F.col("due_date") < today))
    a = with_account(assess_penalties(rows, settings, as_of), customers, "first_name", "last_name", how="inner")
    stored = F.coalesce(F.col("penalty"), F.lit(0).cast(MONEY))
    return a.select(
        "bill_id", "customer_id", spaced_name(F.col("acct_first_name"), F.col("acct_last_name")).alias("customer_name"),
        "meter_number", "amount_due", "penalty", "status", "due_date",
        F.datediff(today, F.col("due_date")).cast("int").alias("days_late"),
        (F.col("amount_due") + stored).cast(MONEY).alias("total_amount"),
        F.col("penalty_calc").alias("calculated_penalty"), "rate",
        (F.abs(stored - F.col("penalty_calc")) > Decimal("0.01")).alias("stale"))


def arrears_by_customer(overdue: DataFrame) -> DataFrame:
    """Per customer: open past-due bills, amount owed, recomputed penalties, oldest due date, most days late."""
    return overdue.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("amount_due").cast(MONEY).alias("amount_owed"),
        F.sum("calculated_penalty").cast(MONEY).alias("penalties"), F.min("due_date").alias("oldest_due"),
        F.max("days_late").cast("int").alias("max_days_late"))
