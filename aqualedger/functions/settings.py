"""Parsing text settings the way the billing service reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqualedger.functions.text import js_trim

LEADING_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
LEADING_INTEGER = r"^[+-]?[0-9]+"


def leading_decimal(value: Column) -> Column:
    """The leading decimal number of the trimmed text, NULL when there is none."""
    text = F.regexp_extract(js_trim(value), LEADING_DECIMAL, 0)
    return F.when(text == F.lit(""), F.lit(None)).otherwise(text).try_cast("decimal(18,2)")


def leading_integer(value: Column) -> Column:
    """The leading integer of the trimmed text, NULL when there is none."""
    text = F.regexp_extract(js_trim(value), LEADING_INTEGER, 0)
    return F.when(text == F.lit(""), F.lit(None)).otherwise(text).try_cast("int")
