"""The field collector's monthly sheet and its zones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import date_lit, ts_lit

MONEY = "decimal(18,2)"
SENIOR_SHEET_AGE = 60
SENIOR_SHEET_RATE = Decimal("0.05")

# English month names accepted in place of month numbers.
MONTH_NAMES = ("JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST", "SEPTEMBER",
               "OCTOBER", "NOVEMBER", "DECEMBER")


def month_number(month: int | str) -> int:
    """A month given as 1-12 or an English name; anything else is an error."""
    if isinstance(month, int) or str(month).strip().isdigit():
        m = int(month)
    else:
        name = str(month).strip().upper()
        if name not in MONTH_NAMES:
            raise ValueError(f"unknown month {month!r}")
        m = MONTH_NAMES.index(name) + 1
    if not 1 <= m <= 12:
        raise ValueError(f"month out of range: {month!r}")
    return m


def _month_rows(bills: DataFrame, month: int | str, year: int) -> DataFrame:
    """Bills created in a calendar month, as a half-open timestamp range the Parquet scan can push down."""
    m = month_number(month)
    start = f"{int(year):04d}-{m:02d}-01 00:00:00"
    end = f"{int(year) + (m == 12):04d}-{(m % 12) + 1:02d}-01 00:00:00"
    return bills.filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))


def _blank_null(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)


def sheet_zone(barangay: Column, city: Column, default: str) -> Column:
    """Space-trimmed barangay, else space-trimmed city, else ``default`` (empty counts as missing)."""
    return F.coalesce(_blank_null(F.btrim(barangay, F.lit(" "))), _blank_null(F.btrim(city, F.lit(" "))), F.lit(default))


def collector_sheet(bills: DataFrame, customers: DataFrame, payments: DataFrame, month: int | str, year: int,
                    zone: str | None, as_of: str, senior_rate: Decimal = SENIOR_SHEET_RATE) -> DataFrame:
    """A month's bills as the 16-column field sheet, one row per (bill, counter payment).

    Seniors ('SC': the calendar-year difference to as_of is 60 or more) get
    ``senior_rate`` off. ``zone`` matches the untrimmed barangay or city;
    'ALL' or None disables the filter.
    """
    acc = customers.select(F.col("id").alias("_acct"), "first_name", "last_name", "province", "city", "barangay",
                           "birthdate", F.col("status").alias("acct_status"))
    pay = payments.select(F.col("id").alias("payment_id"), F.col("bill_id").alias("_pb"), "receipt_number",
                          F.col("payment_date").alias("_paid_at"), "penalty_paid")
    rows = _month_rows(bills, month, year)
    j = rows.join(acc, rows["customer_id"] == acc["_acct"], "left").join(pay, F.col("bill_id") == F.col("_pb"), "left")
    if zone and zone.upper() != "ALL":
        j = j.filter((F.col("barangay") == zone) | (F.col("city") == zone))
    today = date_lit(as_of)
    senior = F.coalesce(F.year(today) - F.year(F.col("birthdate")) >= SENIOR_SHEET_AGE, F.lit(False))
    zero = F.lit(0).cast(MONEY)
    amount = F.coalesce(F.col("amount_due"), zero)
    scd = F.when(senior, F.round(amount * F.lit(senior_rate), 2)).otherwise(zero).cast(MONEY)
    penalty = F.coalesce(F.col("penalty_paid"), zero)
    address = F.regexp_replace(F.concat_ws(", ", F.coalesce(F.col("province"), F.lit("")),
                                           F.coalesce(F.col("city"), F.lit("")), F.coalesce(F.col("barangay"), F.lit(""))),
                               r"^[, ]+|[, ]+$", "")
    present = F.coalesce(F.col("current_reading"), F.lit(0).cast("decimal(12,2)"))
    previous = F.coalesce(F.col("previous_reading"), F.lit(0).cast("decimal(12,2)"))
    return j.select(
        "bill_id", "payment_id", sheet_zone(F.col("barangay"), F.col("city"), "").alias("zone"),
        F.coalesce(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")), F.lit("")).alias("name"),
        address.alias("address"), F.when(senior, "SC").otherwise("ACTIVE").alias("status1"),
        F.coalesce(F.col("acct_status"), F.lit("")).alias("status2"),
        present.alias("present_reading"), previous.alias("previous_reading"),
        (present - previous).cast("decimal(12,2)").alias("used"), amount.cast(MONEY).alias("bill_amount"),
        scd.alias("scd"), F.greatest(amount - scd, zero).cast(MONEY).alias("total_amount"),
        F.coalesce(F.col("receipt_number"), F.lit("")).alias("or_number"),
        F.date_format(F.coalesce(F.col("_paid_at"), F.col("due_date").cast("timestamp_ntz")), "MM-dd").alias("pay_date"),
        penalty.cast(MONEY).alias("penalty"),
        F.greatest(amount + penalty - scd, zero).cast(MONEY).alias("after_due"), zero.alias("surcharge"))


def billing_zones(bills: DataFrame, customers: DataFrame, month: int | str, year: int) -> DataFrame:
    """Distinct zones with bills in a month: trimmed barangay, else city, else 'Unspecified'."""
    acc = customers.select(F.col("id").alias("_acct"), "barangay", "city")
    rows = _month_rows(bills, month, year).select("customer_id")
    j = rows.join(acc, rows["customer_id"] == acc["_acct"], "left")
    return j.select(sheet_zone(F.col("barangay"), F.col("city"), "Unspecified").alias("zone")).distinct()
