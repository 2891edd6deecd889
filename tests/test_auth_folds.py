"""The lockout and code-check folds against plain-Python versions written from the rules."""

import os
from datetime import datetime, timedelta

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from aqualedger.plans.streams import CODE_COLUMNS, LOCKOUT_COLUMNS
from aqualedger.sources.tables import Tables
from aqualedger.streaming import auth


def _events(spark, sf="sf0.01"):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    return Tables(spark, root).auth_events


def brute_lockouts(pdf, m):
    out = {}
    pdf = pdf[pdf.event_type.str.startswith("login_")].drop_duplicates("seq")
    for user, g in pdf.groupby(pdf.username.fillna("\0null"), sort=False):
        count, locked, last = 0, None, None
        for r in g.sort_values(["event_time", "seq"]).itertuples():
            t = r.event_time
            if locked is not None and locked <= t:
                count, locked = 0, None
            if locked is None and last is not None and t - last > timedelta(hours=1):
                count = 0
            last = t
            if locked is not None and t < locked:
                outcome = "locked"
            elif r.event_type == "login_success":
                outcome, count = "success", 0
            elif r.event_type == "login_failure":
                outcome, count = "failure", count + 1
                if count >= m and count > 1:
                    locked = t + timedelta(minutes=30)
            else:
                outcome = "ineligible"
            out[r.seq] = (outcome, count, locked)
    return out


def test_lockouts_match_brute_force(spark):
    events = _events(spark)
    pdf = events.toPandas()
    want = brute_lockouts(pdf, 3)
    got = {r.seq: (r.outcome, r.failures, None if r.locked_until is None else pd.Timestamp(r.locked_until))
           for r in auth.login_lockouts(events, 3).select(*LOCKOUT_COLUMNS).collect()}
    assert got == {k: (o, c, None if lk is None else pd.Timestamp(lk)) for k, (o, c, lk) in want.items()}
    assert {o for o, _, _ in want.values()} == {"failure", "success", "locked", "ineligible"}


def brute_codes(pdf, keys):
    out = {}
    pdf = pdf[pdf.event_type.isin(["code_issue", "code_check"])].drop_duplicates("seq").copy()
    pdf["k"] = pdf.seq.map(keys)
    for key, g in pdf.groupby(pdf.k.fillna("\0null"), sort=False):
        state = None
        for r in g.sort_values(["event_time", "seq"]).itertuples():
            tok = None if pd.isna(r.code_token) else r.code_token
            pur = None if pd.isna(r.purpose) else r.purpose
            if r.event_type == "code_issue":
                state, outcome = (tok, pur, r.event_time + timedelta(minutes=5)), "issued"
            elif state is None:
                outcome = "not_found"
            elif r.event_time > state[2]:
                state, outcome = None, "expired"
            elif tok is None or tok != state[0]:
                outcome = "invalid"
            elif pur is None or state[1] is None or pur != state[1]:
                outcome = "purpose_mismatch"
            else:
                state, outcome = None, "verified"
            out[r.seq] = outcome
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.sampled_from(["ana", "ben", None]),
                                 st.sampled_from([0, 1, 5, 29, 30, 31, 60, 61, 90, 120, 121, 200, 260, 261]),
                                 st.sampled_from(["login_failure", "login_failure", "login_success", "login_ineligible"])),
                       min_size=1, max_size=30),
       m=st.integers(1, 4))
def test_lockouts_on_generated_events(spark, events, m):
    base = datetime(2024, 12, 1, 8, 0, 0)
    rows = [(i + 1, base + timedelta(minutes=minute), kind, user, None, None, None, None)
            for i, (user, minute, kind) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq bigint, event_time timestamp_ntz, event_type string, username string, "
                                     "phone_number string, code_token string, purpose string, client_ip string")
    want = brute_lockouts(df.toPandas(), m)
    got = {r.seq: (r.outcome, r.failures, None if r.locked_until is None else pd.Timestamp(r.locked_until))
           for r in auth.login_lockouts(df, m).select(*LOCKOUT_COLUMNS).collect()}
    assert got == {k: (o, c, None if lk is None else pd.Timestamp(lk)) for k, (o, c, lk) in want.items()}
