"""Tariff bands, the built-in price schedule and the key/value settings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aqualedger.functions.dates import ts_lit
from aqualedger.functions.settings import leading_decimal, leading_integer
from aqualedger.operators.common import max_value

MONEY = "decimal(18,2)"

# The twelve setting keys the general settings form accepts.
KNOWN_SETTING_KEYS = (
    "system_name", "company_name", "contact_email", "water_rate", "late_payment_fee", "due_date_grace_period",
    "senior_citizen_discount", "email_notifications", "maintenance_mode", "backup_frequency",
    "max_login_attempts", "session_timeout",
)

# Price of 100 units on the built-in schedule, used as the base of overflow pricing.
SCHEDULE_BASE_100 = Decimal("3235")
# Per-unit price above 100 units on the built-in schedule.
SCHEDULE_OVER_100 = Decimal("34.45")
# Unit price of consumption no band covers.
UNMATCHED_UNIT_PRICE = Decimal("30")

# Built-in schedule, 10 to 100 units: 10 units cost 267; units 11-20 add 28 each,
# 21-30 add 30, 31-40 add 32, 41-100 add 34 except the units below, which add 35.
SCHEDULE_35_UNITS = (41, 42, 45, 48, 50, 51, 53, 55, 58, 60, 63, 65, 67,
                     70, 72, 74, 76, 78, 80, 82, 84, 86, 88, 90, 92, 94, 96, 99)

def active_rates(rates: DataFrame) -> DataFrame:
    """The active tariff bands as stored (NULL ``is_active`` is not active)."""
    return rates.filter(F.col("is_active") == F.lit(True)).select(
        "id", "consumption_min", "consumption_max", "rate_per_cubic_meter", "fixed_amount")


BAND_TYPE = "array<struct<lo:int,id:bigint,hi:int,rate:decimal(18,2),fixed:decimal(18,2)>>"


def band_array(rates: DataFrame) -> Column:
    """The active bands as one array, ordered by (consumption_min, id).

    It is a scalar subquery: executors get the array as a constant, and every
    bill searches its band with array functions, without a join.
    """
    band = F.struct(F.col("consumption_min").alias("lo"), "id", F.col("consumption_max").alias("hi"),
                    F.col("rate_per_cubic_meter").alias("rate"), F.col("fixed_amount").alias("fixed"))
    return rates.filter("is_active").agg(F.sort_array(F.collect_list(band)).cast(BAND_TYPE)).scalar()


def matching_band(c: Column, bands: Column) -> Column:
    """The first band of a sorted array that covers consumption ``c``, else NULL."""
    return F.try_element_at(F.filter(bands, lambda b: (b["lo"] <= c) & (b["hi"].isNull() | (c <= b["hi"]))), F.lit(1))


def tariff_price(c: Column, bands: Column, match: Column) -> Column:
    """Price consumption ``c`` on its ``match`` in a sorted band array (see :func:`rate_by_tariff`)."""
    matched_price = F.coalesce(match["fixed"], c * match["rate"], F.lit(0))
    over = F.try_element_at(F.filter(bands, lambda b: b["lo"] > 100), F.lit(1))
    base_band = F.try_element_at(F.filter(bands, lambda b: (b["lo"] == 100) & (b["hi"] == 100)), F.lit(1))
    base = F.coalesce(base_band["fixed"], F.lit(SCHEDULE_BASE_100))
    last = F.try_element_at(bands, F.lit(-1))
    overflow = F.when(over["rate"].isNotNull(), (c - 100) * over["rate"] + base).otherwise(
        F.coalesce(last["fixed"], c * last["rate"]))
    price = F.when(match.isNotNull(), matched_price).when(c > 100, F.coalesce(overflow, F.lit(0))).otherwise(F.lit(0))
    price = F.when(match.isNull() & (price == 0), c * F.lit(UNMATCHED_UNIT_PRICE)).otherwise(price)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.round(price, 2)).cast(MONEY)


def rate_by_tariff(bills: DataFrame, rates: DataFrame, consumption: str = "consumption") -> DataFrame:
    """Add ``price``: consumption priced on the first matching active band.

    (1) The first band (by min, id) with min <= c and (max NULL or c <= max)
    prices c at its fixed amount, else c * rate, else 0. (2) No match and
    c > 100: if the first band starting above 100 has a rate, (c - 100) * rate
    plus the fixed amount of band [100, 100] (3235 without one); otherwise the
    last band's fixed amount, else c * its rate. (3) Still 0 and unmatched:
    c * 30. Rates apply to the whole consumption, not as tiers; prices round
    half-up to cents.

    The bands travel as one constant array in the plan, so each bill finds its
    band with array functions inside generated code: no range join and no shuffle.
    The band is a column of its own, so that it is searched once and not for every use in the price.
    """
    c, bands = F.col(consumption), F.col("_bands")
    return (bills.withColumn("_bands", band_array(rates)).withColumn("_band", matching_band(c, bands))
            .withColumn("price", tariff_price(c, bands, F.col("_band"))).drop("_bands", "_band"))


def tariff_impact(bills: DataFrame, rates: DataFrame, start: str, end: str) -> DataFrame:
    """What each customer's bills created from ``start`` until before ``end`` cost on the active tariff and on the inactive one.

    Both tariffs follow :func:`rate_by_tariff`. Cancelled bills and bills without
    a consumption are left out, and so are discounts, credit and penalties.
    """
    counted = bills.filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)) & F.col("consumption").isNotNull()
                           & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False))).select("customer_id", "consumption")
    other = rates.filter(~F.col("is_active")).withColumn("is_active", F.lit(True))
    priced = rate_by_tariff(rate_by_tariff(counted, rates).withColumnRenamed("price", "current"), other)
    return priced.groupBy("customer_id").agg(
        F.count("*").alias("bills"), F.sum("current").cast(MONEY).alias("current_charge"), F.sum("price").cast(MONEY).alias("other_charge")).withColumn(
        "change", (F.col("other_charge") - F.col("current_charge")).cast(MONEY))


def schedule_price(c: Column) -> Column:
    """Price on the built-in schedule (see :func:`rate_by_default_schedule`)."""
    f = F.floor(c)
    extra_35 = F.size(F.filter(F.array(*[F.lit(u) for u in SCHEDULE_35_UNITS]), lambda u: u <= f))
    table = (F.when(f <= 20, F.lit(267) + 28 * (f - 10))
             .when(f <= 30, F.lit(547) + 30 * (f - 20))
             .when(f <= 40, F.lit(847) + 32 * (f - 30))
             .otherwise(F.lit(1167) + 34 * (f - 40) + extra_35))
    over = F.round(F.lit(SCHEDULE_BASE_100) + F.lit(SCHEDULE_OVER_100) * (c - 100), 2)
    return (F.when(c.isNull(), F.lit(None))
            .when(c < 10, F.lit(0))
            .when(c <= 100, table)
            .otherwise(over)).cast(MONEY)


def rate_by_default_schedule(bills: DataFrame, consumption: str = "consumption") -> DataFrame:
    """Add ``price`` on the built-in schedule used when no tariff band is active.

    Below 10 units: 0. From 10 to 100: the schedule's price of floor(c).
    Above 100: 3235 + 34.45 * (c - 100), rounded half-up to cents.
    """
    return bills.withColumn("price", schedule_price(F.col(consumption)))


def replace_rates(new_bands: DataFrame, rates: DataFrame, as_of: str) -> DataFrame:
    """Deactivate and restamp every stored band, then append the new set as active.

    A numeric 0 rate or fixed amount is stored as NULL. New ids continue after
    the stored maximum in (min, max) order of the new bands.
    """
    now = ts_lit(as_of)
    old = rates.withColumns({"is_active": F.lit(False), "updated_at": now})
    max_id = max_value(rates, "id")
    order = Window.orderBy("consumption_min", "consumption_max", "rate_per_cubic_meter", "fixed_amount")
    new = (new_bands
           .select((F.lit(max_id) + F.row_number().over(order)).cast("bigint").alias("id"),
                   F.col("consumption_min").cast("int"), F.col("consumption_max").cast("int"),
                   F.nullif(F.col("rate_per_cubic_meter").cast(MONEY), F.lit(0).cast(MONEY)).alias("rate_per_cubic_meter"),
                   F.nullif(F.col("fixed_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("fixed_amount"),
                   F.lit(True).alias("is_active"), F.lit("system").alias("created_by"),
                   F.lit("system").alias("updated_by"), now.alias("created_at"), now.alias("updated_at")))
    return old.unionByName(new)


def settings_snapshot(settings: DataFrame) -> DataFrame:
    """Pivot the key/value settings into one typed row with the documented defaults."""
    def value(key: str) -> Column:
        return F.max(F.when(F.col("setting_key") == key, F.col("setting_value")))

    raw = settings.agg(*[value(k).alias(k) for k in
                         ("system_name", "company_name", "contact_email", "late_payment_fee",
                          "due_date_grace_period", "max_login_attempts", "email_notifications")])
    attempts = leading_integer(F.col("max_login_attempts"))
    return raw.select(
        "system_name", "company_name", "contact_email",
        F.when(F.col("late_payment_fee").isNull() | (F.col("late_payment_fee") == ""), F.lit(None))
        .otherwise(leading_decimal(F.col("late_payment_fee"))).cast(MONEY).alias("late_payment_fee"),
        F.coalesce(leading_integer(F.col("due_date_grace_period")), F.lit(0)).cast("int").alias("due_date_grace_period"),
        F.when(attempts.isNull() | (attempts == 0), F.lit(3)).otherwise(attempts).cast("int").alias("max_login_attempts"),
        F.coalesce(F.col("email_notifications") == "true", F.lit(False)).alias("email_notifications"))


def upsert_settings(cmds: DataFrame, settings: DataFrame, as_of: str,
                    allowed: tuple[str, ...] | None = KNOWN_SETTING_KEYS, default_actor: str = "system") -> DataFrame:
    """Insert or update settings by key; values are text and the actor defaults to 'system'.

    With ``allowed`` (the general form) keys outside the list are skipped; with
    ``allowed=None`` (the payment form) any key is taken. The last command per
    key wins. Returns the full new settings table.
    """
    c = cmds
    if allowed is not None:
        c = c.filter(F.col("setting_key").isin(*allowed))
    if "seq" in c.columns:
        c = c.groupBy("setting_key").agg(F.max_by(F.struct("setting_value", "updated_by"), F.col("seq")).alias("v")) \
             .select("setting_key", F.col("v.setting_value").alias("setting_value"), F.col("v.updated_by").alias("updated_by"))
    if "updated_by" not in c.columns:
        c = c.withColumn("updated_by", F.lit(None).cast("string"))
    c = c.select(F.col("setting_key").alias("k"), F.col("setting_value").cast("string").alias("v"),
                 F.coalesce(F.col("updated_by"), F.lit(default_actor)).alias("by"))
    joined = settings.join(c, settings["setting_key"] == c["k"], "full_outer")
    hit = F.col("k").isNotNull()
    return joined.select(
        F.coalesce(F.col("k"), F.col("setting_key")).alias("setting_key"),
        F.when(hit, F.col("v")).otherwise(F.col("setting_value")).alias("setting_value"),
        F.when(hit, F.col("by")).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(hit, ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))
