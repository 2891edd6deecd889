"""Copies of tables in which pseudonyms stand for people's names.

A pseudonym is a keyed hash (HMAC-SHA256) of the whole text. Equal texts keep equal
pseudonyms in every table and run that uses the same secret, so the copies can be
joined and counted. Without the secret a pseudonym can't be traced back, not even by trying out names.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_KEYS = frozenset(("username", "name", "full_name", "customer_name", "firstname", "lastname", "reviewed_by"))
"""Keys of audit details, in lower case, whose texts name a person."""

NAME_COLUMNS = ("first_name", "middle_name", "last_name", "username", "name")
PERSONAL_COLUMNS = ("email", "phone_number", "street", "birthdate")
"""Columns that copies leave out."""

STRING = r'"(?:[^"\\]|\\.)*+"'
STRING_OR_PAIR = re.compile(rf"({STRING})(?:(\s*:\s*)({STRING}))?")


def pseudonym(text: str, secret: str) -> str:
    """The pseudonym of a text; empty text stays empty."""
    return text and hmac.new(secret.encode(), text.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32]


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def details_without_names(text: str, secret: str) -> str | None:
    """JSON with pseudonyms for the texts directly under :data:`NAME_KEYS`, and all else as it was.

    Text that isn't JSON, or is nested too deeply to be checked, gives None, since it could hold names.
    """
    try:
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None

    def replaced(found: re.Match) -> str:
        key, between, value = found.groups()
        if value is None or json.loads(key).lower() not in NAME_KEYS:
            return found[0]
        return f"{key}{between}{json.dumps(pseudonym(json.loads(value), secret))}"

    return STRING_OR_PAIR.sub(replaced, text)


def _replaced(column: str, replace: Callable[[str, str], str | None], secret: str) -> Column:
    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: replace(text, secret), na_action="ignore")

    return apply(column)


def deidentified_audit(logs: DataFrame, secret: str) -> DataFrame:
    """The audit trail with pseudonyms for the names in its details; details that aren't JSON are NULL."""
    return logs.select("id", "user_id", "bill_id", "action", "timestamp",
                       _replaced("details", details_without_names, secret).alias("details"))


def deidentified_people(people: DataFrame, secret: str) -> DataFrame:
    """A table of people with pseudonyms for names and usernames, without emails, phones, streets and birthdates."""
    return people.select(*[_replaced(name, pseudonym, secret).alias(name) if name in NAME_COLUMNS else name
                           for name in people.columns if name not in PERSONAL_COLUMNS])
