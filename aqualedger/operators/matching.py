"""Finding the bill that an online payment without a valid bill number was meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.operators.ordered import day_number, keyed_earlier_max, keyed_running_sum
from aqualedger.sources.shared import written

SAME = ["customer_id", "amount"]


def unassigned_payments(submissions: DataFrame, bills: DataFrame) -> DataFrame:
    """Submissions of a positive amount that aren't rejected and name no known bill."""
    known = bills.select(F.col("bill_id").alias("_known"))
    rejected = F.coalesce(F.lower("status") == "rejected", F.lit(False))
    return submissions.filter((F.col("amount") > 0) & ~rejected).join(known, F.col("bill_id") == F.col("_known"), "left_anti")


def free_bills(bills: DataFrame, payments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Bills with an amount due that aren't cancelled and that no payment on either channel names."""
    named = payments.select(F.col("bill_id").alias("_named")).union(submissions.select("bill_id"))
    open_bills = bills.filter((F.col("amount_due") > 0) & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False)))
    return open_bills.join(named, F.col("bill_id") == F.col("_named"), "left_anti")


def match_unassigned_payments(submissions: DataFrame, bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Give each unassigned submission the customer's oldest free bill of exactly its amount, created no later than it.

    Submissions choose in (created_at, id) order, and a bill is taken once.

    Bills of one customer and amount form a queue that submissions take from, so
    the n-th successful submission gets the n-th bill. A submission finds the queue empty
    when submissions so far lead bills by more than ever before, and the largest lead is
    the number of those that failed. Running sums and maxima thus find all matches,
    also where one customer has very many rows.

    Only bills whose customer and amount some submission waits for are queued. Both
    sides are written once, because every running sum and maximum reads its rows twice.
    """
    waiting = written(unassigned_payments(submissions, bills).select(
        *SAME, "created_at", F.col("id").alias("number"), F.lit(1).alias("step")), "unassigned-payments")
    fits = (F.col("customer_id") == F.col("_customer_id")) & (F.col("amount_due") == F.col("_amount"))
    fitting = bills.join(waiting.select(*[F.col(name).alias(f"_{name}") for name in SAME]).distinct(), fits, "left_semi")
    offered = written(free_bills(fitting, payments, submissions).select(
        "customer_id", F.col("amount_due").alias("amount"), "created_at", F.col("bill_id").alias("number"), F.lit(-1).alias("step")), "free-bills")
    events = waiting.unionByName(offered).withColumns({"_day": day_number(F.col("created_at")), "_one": F.lit(1)})
    order = ["created_at", "step", "number"]
    for value, out in (("_one", "place"), ("step", "lead")):
        events = keyed_running_sum(events, SAME, order, value, out, chunk_col="_day", chunk=1, inclusive=True)
    events = keyed_earlier_max(events, SAME, "place", "lead", "_most")
    failed = F.greatest(F.coalesce("_most", F.lit(0)), F.lit(0))
    events = events.withColumn("turn", F.when(F.col("step") == -1, (F.col("place") - F.col("lead")) / 2).when(
        F.col("lead") <= failed, (F.col("place") + F.col("lead")) / 2 - failed).cast("bigint"))
    taken = events.filter("step = -1").select(*[F.col(name).alias(f"_{name}") for name in (*SAME, "turn")], F.col("number").alias("matched_bill_id"))
    same = (F.col("customer_id") == F.col("_customer_id")) & (F.col("amount") == F.col("_amount")) & (F.col("turn") == F.col("_turn"))
    return events.filter("step = 1").join(taken, same, "left").select(F.col("number").alias("submission_id"), *SAME, "matched_bill_id")
