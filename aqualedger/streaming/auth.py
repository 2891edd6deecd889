"""Login lockouts and one-time-code checks over the authentication log.

Both are per-key state machines applied in (event_time, seq) order: per
username for lockouts, per normalised phone for code checks. Each key's events
are cut into segments at the points where the state is known to start afresh (a
gap of over an hour between login attempts, a new code issue). Segments are
hash-partitioned, sorted within partitions and folded in one Arrow-batched pass
per partition, carrying one segment's state at a time, so a username or phone
with very many events still spreads over many tasks and memory stays bounded.

Events arrive out of order and none is dropped as late. :func:`marked_late`
tells which arrived after a later event of their username.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqualedger.functions.phones import phone_key
from aqualedger.operators.ordered import day_number, fold_partitions, keyed_earlier_max, keyed_lag, keyed_running_count

LOCK_MINUTES = 30
IDLE_RESET_MINUTES = 60
CODE_LIFE_MINUTES = 5
MICROS_PER_MINUTE = 60_000_000

LOCKOUT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("outcome", T.StringType()),
    T.StructField("failures", T.IntegerType()), T.StructField("locked_until", T.TimestampNTZType()),
])

CODE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("phone_key", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("outcome", T.StringType()),
])
NONE = -1


def _micros(ts: pd.Series) -> list[int]:
    """Wall-clock timestamps as microseconds since the epoch."""
    return ts.to_numpy(dtype="datetime64[us]").view("int64").tolist()


def _ts(values: list) -> np.ndarray:
    """Microseconds since the epoch (or None) as a datetime64[us] array, without a float step."""
    return np.array([np.datetime64("NaT") if v is None else np.datetime64(int(v), "us") for v in values],
                    dtype="datetime64[us]")


# --- segmented batch folds ----------------------------------------------------------------

def _segment_fold(sorted_events: DataFrame, key: str, fold_rows, fresh_state, schema) -> DataFrame:
    """Fold rows sorted by (key, _segment, event_time, seq), starting each segment from ``fresh_state``.

    Each Arrow batch is folded in one pass; the state restarts where the
    (key, segment) pair changes and carries over between batches.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), fresh_state
        for pdf in batches:
            boundaries = list(zip(pdf[key].tolist(), pdf["_segment"].tolist()))
            res, state, current = fold_rows(pdf, state, boundaries, current, fresh_state)
            yield res

    return sorted_events.mapInPandas(run, schema)


def _sorted_segments(events: DataFrame, key: str) -> DataFrame:
    """Hash-partition by (key, segment) into a fixed number of partitions, sorted within each."""
    n = fold_partitions(events.sparkSession)
    return (events.repartition(n, key, "_segment")
            .sortWithinPartitions(F.col(key).asc_nulls_first(), "_segment", "event_time", "seq"))


# --- login lockouts ----------------------------------------------------------------------

def lockout_step(state: tuple[int, int, int], event_type: str, t: int, max_attempts: int):
    """Apply one login event at time ``t`` (microseconds) to (failures, locked_until, last_time).

    Returns (outcome, new_state).
    """
    failures, locked_until, last = state
    if locked_until != NONE and locked_until <= t:
        failures, locked_until = 0, NONE
    if locked_until == NONE and last != NONE and t - last > IDLE_RESET_MINUTES * MICROS_PER_MINUTE:
        failures = 0
    last = max(last, t)
    if locked_until != NONE and t < locked_until:
        return "locked", (failures, locked_until, last)
    if event_type == "login_success":
        return "success", (0, NONE, last)
    if event_type == "login_failure":
        failures += 1
        if failures >= max_attempts and failures > 1:
            locked_until = t + LOCK_MINUTES * MICROS_PER_MINUTE
        return "failure", (failures, locked_until, last)
    return "ineligible", (failures, locked_until, last)


def _fold_lockouts(pdf: pd.DataFrame, state, max_attempts: int, boundaries, current, fresh):
    """Fold login rows in order; the state restarts from ``fresh`` where ``boundaries`` change."""
    times = _micros(pdf["event_time"])
    n = len(pdf)
    out_outcome, out_fail, out_lock = [None] * n, [0] * n, [None] * n
    for i, (etype, t) in enumerate(zip(pdf["event_type"].tolist(), times)):
        if boundaries[i] != current:
            current, state = boundaries[i], fresh
        outcome, state = lockout_step(state, etype, t, max_attempts)
        out_outcome[i], out_fail[i] = outcome, state[0]
        out_lock[i] = None if state[1] == NONE else state[1]
    result = pd.DataFrame({"seq": pdf["seq"].to_numpy(), "username": pdf["username"].to_numpy(),
                           "event_time": pdf["event_time"].to_numpy(), "outcome": out_outcome,
                           "failures": np.array(out_fail, dtype=np.int32), "locked_until": _ts(out_lock)}, copy=False)
    return result, state, current


def login_events(events: DataFrame) -> DataFrame:
    """Login rows of the authentication log, each seq once."""
    return (events.filter(F.col("event_type").startswith("login_"))
            .select("seq", "username", "event_time", "event_type").dropDuplicates(["seq"]))


def login_lockouts(events: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Label every login attempt and the lockout state after it.

    A gap of more than an hour since a username's previous attempt always
    starts from a clean state (any lock has run out and the count is cleared),
    so the attempts are folded per username and session between such gaps.
    """
    ev = login_events(events)

    def fold(pdf, st, boundaries, current, fresh):
        return _fold_lockouts(pdf, st, max_attempts, boundaries, current, fresh)

    day = day_number(F.col("event_time"))
    lagged = keyed_lag(ev, ["username"], ["event_time", "seq"], "event_time", "_prev", day)
    idle = (F.unix_micros(F.col("event_time").cast("timestamp")) - F.unix_micros(F.col("_prev").cast("timestamp"))
            > IDLE_RESET_MINUTES * MICROS_PER_MINUTE)
    starts = F.col("_prev").isNull() | idle
    sessions = keyed_running_count(lagged, ["username"], ["event_time", "seq"],
                                   starts, "_segment", day).drop("_prev")
    return _segment_fold(_sorted_segments(sessions, "username"), "username", fold, (0, NONE, NONE), LOCKOUT_SCHEMA)


def marked_late(outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """``outcomes`` with ``late``: whether the event arrived (in ``seq`` order) after a later login event of its username."""
    latest = keyed_earlier_max(login_events(events), ["username"], "seq", "event_time", "_latest")
    return outcomes.join(latest.select("seq", F.coalesce(F.col("event_time") < F.col("_latest"), F.lit(False)).alias("late")), "seq")


# --- one-time-code checks ----------------------------------------------------------------

def code_step(state, event_type: str, t: int, token, purpose):
    """Apply one code event to (token, purpose, expires, last_time); returns (outcome, new_state)."""
    s_token, s_purpose, expires, last = state
    last = max(last, t)
    if event_type == "code_issue":
        return "issued", (token, purpose, t + CODE_LIFE_MINUTES * MICROS_PER_MINUTE, last)
    if expires == NONE:
        return "not_found", (None, None, NONE, last)
    if t > expires:
        return "expired", (None, None, NONE, last)
    if token is None or s_token is None or token != s_token:
        return "invalid", (s_token, s_purpose, expires, last)
    if purpose is None or s_purpose is None or purpose != s_purpose:
        return "purpose_mismatch", (s_token, s_purpose, expires, last)
    return "verified", (None, None, NONE, last)


def _clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _fold_codes(pdf: pd.DataFrame, state, boundaries, current, fresh):
    """Fold code rows in order; the state restarts from ``fresh`` where ``boundaries`` change."""
    times = _micros(pdf["event_time"])
    n = len(pdf)
    outcomes = [None] * n
    rows = zip(pdf["event_type"].tolist(), times, pdf["code_token"].tolist(), pdf["purpose"].tolist())
    for i, (etype, t, tok, pur) in enumerate(rows):
        if boundaries[i] != current:
            current, state = boundaries[i], fresh
        outcomes[i], state = code_step(state, etype, t, _clean(tok), _clean(pur))
    result = pd.DataFrame({"seq": pdf["seq"].to_numpy(), "phone_key": pdf["phone_key"].to_numpy(),
                           "event_type": pdf["event_type"].to_numpy(), "outcome": outcomes}, copy=False)
    return result, state, current


def code_events(events: DataFrame) -> DataFrame:
    """Code issue and check rows, each seq once, keyed by the normalised phone."""
    return (events.filter(F.col("event_type").isin("code_issue", "code_check"))
            .select("seq", phone_key(F.col("phone_number")).alias("phone_key"), "event_time", "event_type",
                    "code_token", "purpose")
            .dropDuplicates(["seq"]))


def verification_outcomes(events: DataFrame) -> DataFrame:
    """The outcome of every code issue and check.

    Each issue replaces whatever state the phone had, so events are folded per
    phone and run of events starting at an issue.
    """
    ev = code_events(events)
    segments = keyed_running_count(ev, ["phone_key"], ["event_time", "seq"], F.col("event_type") == "code_issue",
                                   "_segment", day_number(F.col("event_time")))
    return _segment_fold(_sorted_segments(segments, "phone_key"), "phone_key", _fold_codes,
                         (None, None, NONE, NONE), CODE_SCHEMA)
