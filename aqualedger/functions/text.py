"""Text expressions: names, trimming, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JavaScript's String.prototype.trim() treats as white space.
JS_WHITESPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def js_trim(col: Column) -> Column:
    """Trim all white space (tabs and Unicode spaces too) from both ends."""
    return F.regexp_replace(col, rf"^{JS_WHITESPACE}+|{JS_WHITESPACE}+$", "")


def space_trim(col: Column) -> Column:
    """Trim only the ASCII space, as SQL TRIM does; tabs stay."""
    return F.btrim(col, F.lit(" "))


def is_missing(col: Column) -> Column:
    """NULL or the empty string; a blank of spaces counts as given."""
    return col.isNull() | (col == F.lit(""))


def is_blank(col: Column) -> Column:
    """NULL, or nothing left after trimming white space."""
    return col.isNull() | (js_trim(col) == F.lit(""))


def spaced_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a NULL part is left out but the space stays."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def strict_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
