"""Helpers shared by the operators: ranges, customer lookups, top rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import date_lit, ts_lit

Span = tuple[str, str] | None


def in_span(col: Column, span: Span) -> Column:
    """Inclusive range on the raw timestamp; a bare end date means its midnight.

    The range applies only when both ends are given.
    """
    if not span or span[0] is None or span[1] is None:
        return F.lit(True)
    return col.between(ts_lit(span[0]), ts_lit(span[1]))


def in_days(col: Column, days: Span) -> Column:
    """Inclusive range on the date of ``col``; applies only when both ends are given."""
    if not days or days[0] is None or days[1] is None:
        return F.lit(True)
    return F.to_date(col).between(date_lit(days[0]), date_lit(days[1]))


def accounts(customers: DataFrame, *cols: str, prefix: str = "acct_") -> DataFrame:
    """The account columns needed by a report, renamed so joins stay unambiguous."""
    return customers.select(F.col("id").alias(f"{prefix}id"), *[F.col(c).alias(prefix + c) for c in cols])


def with_account(df: DataFrame, customers: DataFrame, *cols: str, how: str = "left",
                 key: str = "customer_id", prefix: str = "acct_") -> DataFrame:
    """Join account columns onto rows keyed by ``key``.

    The account table grows with the data, so no broadcast is forced: adaptive
    execution picks a broadcast when the runtime size is under the threshold and
    a sort-merge join (with skew splitting) otherwise.
    """
    acc = accounts(customers, *cols, prefix=prefix)
    return df.join(acc, df[key] == acc[f"{prefix}id"], how)


def top(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    """Apply a report's ordering only when it is cut to ``limit`` rows (a top-k)."""
    if limit is None:
        return df
    return df.orderBy(*order).limit(limit)


def one_row(df: DataFrame) -> dict:
    """The single row of a global aggregate (a bounded result) as a dict on the driver."""
    row = df.first()
    return {} if row is None else row.asDict()


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """The largest value of an id column, read once as a literal for numbering new rows."""
    value = one_row(df.agg(F.max(column).alias("_m"))).get("_m")
    return default if value is None else int(value)
