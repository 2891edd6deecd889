"""Receivables views: aging of open bills, counter collections per cashier, billing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import date_lit, month_start
from aqualedger.operators.ordered import keyed_lag
from aqualedger.operators.sheets import sheet_zone

MONEY = "decimal(18,2)"
OPEN_STATUSES = ("Unpaid", "Overdue", "Pending", "Partially Paid")
# Aging buckets by days past due: (column, lowest day, highest day); a NULL bound is open.
AGING_BUCKETS = (("current", None, 0), ("days_1_30", 1, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90),
                 ("days_over_90", 91, None))


def receivables_aging(bills: DataFrame, as_of: str) -> DataFrame:
    """Per customer, what open bills still owe (amount due plus penalty) by days past due.

    A bill without a due date, or not yet due, counts as current. One
    partially aggregated group-by: a customer with very many bills stays cheap.
    """
    days = F.datediff(date_lit(as_of), F.col("due_date"))
    owed = F.coalesce(F.col("amount_due"), F.lit(0)) + F.coalesce(F.col("penalty"), F.lit(0))
    rows = bills.filter(F.col("status").isin(*OPEN_STATUSES)).select(
        "customer_id", F.coalesce(days, F.lit(0)).alias("_days"), owed.alias("_owed"))
    aggs = [F.count(F.lit(1)).alias("open_bills")]
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_days") >= lo)
        if hi is not None:
            cond = cond & (F.col("_days") <= hi)
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("_owed"))), F.lit(0)).cast(MONEY).alias(name))
    aggs.append(F.sum("_owed").cast(MONEY).alias("total_owed"))
    return rows.groupBy("customer_id").agg(*aggs)


def cashier_daily_summary(payments: DataFrame, employees: DataFrame) -> DataFrame:
    """Counter collections per day and recording cashier, with the cashier's name when staff."""
    daily = (payments.filter(F.col("payment_date").isNotNull())
             .groupBy(F.to_date("payment_date").alias("date"), F.col("created_by").alias("cashier_id"))
             .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").cast(MONEY).alias("collected"),
                  F.coalesce(F.sum("penalty_paid"), F.lit(0)).cast(MONEY).alias("penalties")))
    staff = employees.select(F.col("id").alias("_eid"),
                             F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("cashier_name"))
    return daily.join(staff, daily["cashier_id"] == staff["_eid"], "left").select(
        "date", "cashier_id", "cashier_name", "payments", "collected", "penalties")


def billing_gaps(bills: DataFrame) -> DataFrame:
    """Months a customer was billed after one or more months without a bill.

    Distinct (customer, month) pairs are compared with the customer's previous
    billed month; the previous month is found per (customer, year) with a
    window and across years from one summary row per customer and year.
    """
    months = (bills.filter(F.col("customer_id").isNotNull())
              .select("customer_id", month_start(F.col("created_at")).alias("month")).distinct())
    lagged = keyed_lag(months, ["customer_id"], ["month"], "month", "previous_month", F.year("month"))
    gap = (F.year("month") * 12 + F.month("month")) - (F.year("previous_month") * 12 + F.month("previous_month")) - 1
    return (lagged.filter(F.col("previous_month").isNotNull() & (gap > 0))
            .select("customer_id", "month", "previous_month", gap.cast("int").alias("missing_months")))


def collection_by_zone(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of bill creation and zone: bills, amount billed, amount of paid bills, collection rate.

    The zone is the account's space-trimmed barangay, else its city, else
    'Unspecified' (also for bills of missing accounts). Bills are joined to one
    zone per account and summed in one partially aggregated group-by.
    """
    acc = customers.select(F.col("id").alias("_acct"), sheet_zone(F.col("barangay"), F.col("city"), "Unspecified").alias("zone"))
    rows = bills.join(acc, bills["customer_id"] == acc["_acct"], "left")
    paid = F.col("status") == "Paid"
    out = rows.groupBy(month_start(F.col("created_at")).alias("month"),
                       F.coalesce(F.col("zone"), F.lit("Unspecified")).alias("zone")).agg(
        F.count(F.lit(1)).alias("bills"), F.coalesce(F.sum("amount_due"), F.lit(0)).cast(MONEY).alias("billed"),
        F.coalesce(F.sum(F.when(paid, F.col("amount_due"))), F.lit(0)).cast(MONEY).alias("collected"))
    rate = F.when(F.col("billed") > 0, F.col("collected").cast("double") / F.col("billed").cast("double"))
    return out.withColumn("collection_rate", rate)


def consumption_spikes(bills: DataFrame, factor: float = 3.0, min_history: int = 3) -> DataFrame:
    """Bills whose consumption is more than ``factor`` times the customer's median consumption.

    The median comes from a fixed-size quantile sketch per customer (a
    partially aggregated group-by, so one very busy customer stays cheap) and
    needs at least ``min_history`` bills with a consumption.
    """
    typical = (bills.filter(F.col("consumption").isNotNull() & F.col("customer_id").isNotNull())
               .groupBy(F.col("customer_id").alias("_c"))
               .agg(F.percentile_approx("consumption", 0.5, 10_000).alias("median_consumption"),
                    F.count(F.lit(1)).alias("history"))
               .filter(F.col("history") >= min_history))
    rows = bills.filter(F.col("consumption").isNotNull()).join(typical, F.col("customer_id") == F.col("_c"), "inner")
    spike = F.col("consumption") > F.col("median_consumption") * F.lit(factor)
    return rows.filter(spike & (F.col("median_consumption") > 0)).select(
        "bill_id", "customer_id", "created_at", "consumption", F.col("median_consumption").cast("decimal(12,2)"),
        (F.col("consumption") / F.col("median_consumption")).cast("double").alias("ratio"), "history")
