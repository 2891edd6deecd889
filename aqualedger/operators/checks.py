"""Consistency checks over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.operators.ordered import keyed_lag

MONEY = "decimal(18,2)"


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Bills held by two or more counter payments, any status."""
    order = F.struct("created_at", "id")
    return (payments.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").cast(MONEY).alias("total_paid"),
        F.min_by("id", order).alias("first_payment_id"), F.max_by("id", order).alias("last_payment_id"))
        .filter(F.col("payments") >= 2))


def unsettled_paid_bills(bills: DataFrame, payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Bills marked paid that no counter payment and no approved submission backs."""
    paid = bills.filter(F.col("status").isin("Paid", "paid"))
    counter = payments.select(F.col("bill_id").alias("_pb"))
    online = submissions.filter(F.col("status") == "approved").select(F.col("bill_id").alias("_sb"))
    return (paid.join(counter, paid["bill_id"] == counter["_pb"], "left_anti")
            .join(online, F.col("bill_id") == online["_sb"], "left_anti")
            .select("bill_id", "customer_id", "amount_due", "status", "payment_method"))


def credit_ledger_breaks(movements: DataFrame) -> DataFrame:
    """Check each movement starts at the previous closing balance and moves by its amount.

    The previous movement is found per (customer, day) with a window, and
    across days from one summary row per customer and day, so one very active
    customer is still spread over many tasks.
    """
    day = F.floor(F.unix_seconds(F.col("created_at").cast("timestamp")) / 86400).cast("bigint")
    lagged = keyed_lag(movements, ["customer_id"], ["created_at", "id"], "new_balance", "_prev", day)
    expected = F.coalesce(F.col("_prev"), F.lit(0).cast(MONEY))
    t = F.col("transaction_type")
    arith = (F.when(t.isin("credit", "adjustment"), F.col("new_balance") == F.col("previous_balance") + F.col("amount"))
             .when(t == "debit", F.col("new_balance") == F.col("previous_balance") - F.col("amount"))
             .otherwise(F.lit(False)))
    return lagged.select("id", "customer_id", expected.cast(MONEY).alias("expected_previous"),
                         (F.col("previous_balance") == expected).alias("chain_ok"),
                         F.coalesce(arith, F.lit(False)).alias("arith_ok"))
