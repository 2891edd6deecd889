"""Meter readings over time: bills that don't follow on from each other, and consumption nobody could read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import ts_lit
from aqualedger.operators.billing import validate_readings
from aqualedger.operators.common import one_row
from aqualedger.operators.ordered import day_number, keyed_lag

YEAR_OF_BILLS = 12
"""Monthly bills after which a customer's own spread is known well enough."""


def meter_reading_gaps(bills: DataFrame) -> DataFrame:
    """Bills that don't start at the reading where the meter's last bill of that customer ended.

    ``gap`` above 0 is water that was never billed, below 0 water billed twice.
    Cancelled bills and bills without a meter are left out.
    """
    counted = bills.filter(F.col("meter_number").isNotNull() & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False))).select(
        "bill_id", "customer_id", "meter_number", "previous_reading", "created_at",
        F.struct("bill_id", "current_reading").alias("_read"))
    followed = keyed_lag(counted, ["customer_id", "meter_number"], ["created_at", "bill_id"], "_read", "_before", day_number(F.col("created_at")))
    expected = F.col("_before.current_reading")
    return followed.filter(F.col("previous_reading") != expected).select(
        "bill_id", "customer_id", "meter_number", F.col("_before.bill_id").alias("previous_bill_id"), expected.alias("expected_reading"),
        "previous_reading", (F.col("previous_reading") - expected).cast("decimal(13,2)").alias("gap"))


def estimate_consumption(wanted: DataFrame, bills: DataFrame, before: str) -> DataFrame:
    """Add ``estimate``, the expected consumption of each row's ``customer_id``, learned from bills created before ``before``.

    It lies between the customer's median and everyone's. The customer's own counts
    the more, the more bills it rests on, the less these vary, and the more customers
    differ from each other. With less than a year of bills, the average spread stands in
    for the customer's own. Without any earlier consumption the estimate is 0.
    """
    earlier = bills.filter((F.col("created_at") < ts_lit(before)) & F.col("consumption").isNotNull()).select(
        "customer_id", F.col("consumption").cast("double").alias("used"))
    own = earlier.groupBy(F.col("customer_id").alias("_customer")).agg(
        F.count("*").alias("n"), F.median("used").alias("middle"), F.avg("used").alias("mean"), F.coalesce(F.var_samp("used"), F.lit(0)).alias("spread"))
    known = one_row(own.agg((F.sum(F.col("spread") * (F.col("n") - 1)) / F.nullif(F.sum(F.col("n") - 1), F.lit(0))).alias("spread"),
                            F.var_samp("mean").alias("means"), F.avg(1 / F.col("n")).alias("share")))
    everyone = one_row(earlier.agg(F.median("used").alias("middle")))["middle"] or 0.0
    spread = known["spread"] or 0.0
    differ = F.lit(max((known["means"] or 0.0) - spread * (known["share"] or 0.0), 0.0)) * F.col("n")
    unsure = F.when(F.col("n") >= YEAR_OF_BILLS, F.col("spread")).otherwise(spread)
    weight = F.when(unsure == 0, 1.0).otherwise(differ / (differ + unsure))
    estimate = F.greatest(F.coalesce(everyone + weight * (F.col("middle") - everyone), F.lit(everyone)), F.lit(0.0))
    return wanted.join(own, F.col("customer_id") == F.col("_customer"), "left").select(*wanted.columns, estimate.alias("estimate"))


def unreadable_meters(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """(seq, customer_id) of readings with a missing, invalid or decreasing meter value whose customer exists."""
    unread = F.col("prev").isNull() | F.col("curr").isNull() | (F.col("curr") < F.col("prev"))
    return validate_readings(readings, customers).filter(unread & F.col("_acct").isNotNull()).select("seq", "customer_id").distinct()
