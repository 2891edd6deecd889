"""Stream and batch forms agree, across micro-batches and a restart."""

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from aqualedger.plans import publish, streams
from aqualedger.sources.schemas import SCHEMAS
from aqualedger.sources.tables import Tables, conform
from aqualedger.streaming import auth, posting


def test_outcomes_equal_the_batch_result_after_restarts(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = Tables(spark, root)
    source = os.path.join(scratch_dir, "tables")
    tables.system_settings.write.parquet(os.path.join(source, "system_settings.parquet"))
    jobs = [(streams.login_lockouts, lambda events: auth.login_lockouts(events, 3).select(*streams.LOCKOUT_COLUMNS)),
            (streams.verification_outcomes, lambda events: auth.verification_outcomes(events).select(*streams.CODE_COLUMNS))]
    for arrived in range(3):  # every run finds a third more of the log, with events from before those seen already
        tables.auth_events.filter(F.col("seq") % 3 == arrived).coalesce(1).write.mode("append").parquet(os.path.join(source, "auth_events.parquet"))
        for number, (job, batch) in enumerate(jobs):
            found = job(spark, source, base=os.path.join(scratch_dir, f"run{number}"))
            assert sorted(map(str, found.collect())) == sorted(map(str, batch(tables.auth_events.filter(F.col("seq") % 3 <= arrived)).collect()))
    state = os.path.join(scratch_dir, "run0", "max-attempts-3")
    batches = lambda: sorted(os.listdir(os.path.join(state, "batches")))
    assert len(os.listdir(os.path.join(state, "checkpoint", "commits"))) >= 3 and len(batches()) == 3
    latest, late = {}, 0
    for row in sorted(auth.login_events(tables.auth_events).collect(), key=lambda row: row.seq):
        late += row.event_time < latest.get(row.username, row.event_time)
        latest[row.username] = max(row.event_time, latest.get(row.username, row.event_time))
    counts = spark.read.parquet(os.path.join(state, "late_events")).orderBy(F.desc("events")).first()
    assert counts.late_events == late > 0
    # One more event of one user: only that user's events are folded again.
    last = tables.auth_events.filter("event_type = 'login_failure' and username is not null").orderBy(F.desc("seq")).limit(1)
    more = last.withColumn("seq", F.col("seq") + 1_000_000)
    more.coalesce(1).write.mode("append").parquet(os.path.join(source, "auth_events.parquet"))
    found = streams.login_lockouts(spark, source, base=os.path.join(scratch_dir, "run0"))
    expected = auth.login_lockouts(tables.auth_events.unionByName(more), 3).select(*streams.LOCKOUT_COLUMNS)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    folded = spark.read.parquet(os.path.join(state, "batches", "batch=3", "outcomes"))
    assert [row.username for row in folded.select("username").distinct().collect()] == [last.first().username]
    known = batches()
    streams.login_lockouts(spark, source, base=os.path.join(scratch_dir, "run0"))
    assert batches() == known


def test_publish_is_idempotent(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = os.path.join(scratch_dir, "snapshots")
    first = publish.publish_penalty_sweep(spark, root, base, "2025-01-15")
    again = publish.publish_penalty_sweep(spark, root, base, "2025-01-15")
    a = sorted(first["billing"].collect())
    assert a == sorted(again["billing"].collect())
    assert len(a) == Tables(spark, root).billing.count()


def test_continuous_posting_across_batches_and_restart(spark, scratch_dir):
    from aqualedger.operators import payments as P
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    src = os.path.join(scratch_dir, "tables")
    t = Tables(spark, root)
    # Payments arrive as two files, so the stream posts them in two micro-batches.
    for i, cond in enumerate([F.col("created_at") < "2023-06-01", F.col("created_at") >= "2023-06-01"]):
        t.cashier_billing.filter(cond).coalesce(1).write.mode("append").parquet(os.path.join(src, "cashier_billing.parquet"))
    for name in ("customer_credit_transactions", "billing"):
        getattr(t, name).coalesce(1).write.parquet(os.path.join(src, f"{name}.parquet"))
    base = os.path.join(scratch_dir, "posting")
    first = streams.continuous_posting(spark, src, base=base, files_per_batch=1)
    pay = first.filter(F.col("kind") == "payment")
    assert pay.select("batch_id").distinct().count() == 2
    batch = P.post_payments(t.cashier_billing.withColumn("seq", F.col("id")), None, "2025-01-15 02:00:00",
                            order=("created_at", "seq"))
    assert sorted((r.seq, r.reason) for r in pay.collect()) == sorted((r.seq, r.reason) for r in batch.collect())
    again = streams.continuous_posting(spark, src, base=base, files_per_batch=1)
    assert sorted(again.collect()) == sorted(first.collect())


def test_bills_are_paid_once_at_the_counter_or_from_credit(spark, scratch_dir):
    """Commands made up for the test arrive in three batches; customer 1 owns bills 10 to 13, customer 2 bill 20."""
    day = lambda n: datetime(2024, 1, n)

    def add(name, rows, columns):
        table = spark.createDataFrame(rows, columns)
        conform(table, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "tables", f"{name}.parquet"))

    add("billing", [(10, 1), (11, 1), (12, 1), (13, 1), (20, 2)], "bill_id long, customer_id long")
    credit = "id long, customer_id long, transaction_type string, amount double, new_balance double, reference_id long, created_at timestamp_ntz"
    counter = "id long, customer_id long, bill_id long, payment_method string, amount_paid double, receipt_number string, created_at timestamp_ntz"
    batches = [
        ([(1, 1, "credit", 100.0, 0.0, None, day(1)), (2, 1, "debit", 30.0, 0.0, 10, day(2)), (3, 1, "debit", 5.0, 0.0, 20, day(3)),
          (4, 1, "debit", 80.0, 0.0, 11, day(4)), (5, None, "credit", 1.0, 0.0, None, None)],
         [(1, 1, 10, "Credit", 30.0, "a", day(2)), (2, 2, 12, "Cash", 9.0, "b", day(2)), (3, 1, 99, "Cash", 9.0, "c", day(2))]),
        ([(6, 1, "debit", 10.0, 0.0, 12, day(5)), (7, 1, "debit", 20.0, 0.0, None, day(6)), (8, 1, "debit", 1.0, 0.0, 77, day(6))],
         [(4, 1, 10, "Cash", 30.0, "d", day(5)), (5, 1, 11, None, 80.0, "e", day(5)), (6, 2, 99, "Cash", 9.0, "f", day(5)),
          (7, 1, 13, "Credit", 7.0, "g", day(5)), (8, 1, 13, "Cash", 7.0, "", day(5))]),
        ([(9, 1, "debit", 7.0, 0.0, 13, day(7)), (10, 1, "adjustment", None, 3.5, None, day(8)), (11, 1, None, 1.0, 1.0, None, day(9))],
         [(9, 1, 10, "Credit", 30.0, "h", day(9)), (10, 1, 13, "Cash", 7.0, "i", day(9))])]
    for credits, payments in batches:
        add("customer_credit_transactions", credits, credit)
        add("cashier_billing", payments, counter)
        found = streams.continuous_posting(spark, os.path.join(scratch_dir, "tables"), base=os.path.join(scratch_dir, "posting"))
    rows = found.collect()
    assert {row.seq: row.reason for row in rows if row.kind == "payment"} == {
        1: None, 2: None, 3: None, 4: "duplicate_payment", 5: None, 6: "duplicate_payment", 7: None, 8: "missing_field",
        9: "duplicate_payment", 10: "duplicate_payment"}
    assert {row.seq: row.reason or float(row.balance) for row in rows if row.kind != "payment"} == {
        1: 100, 2: 70, 3: "foreign_bill", 4: "insufficient_credit", 5: 1, 6: "already_paid", 7: 50, 8: "unknown_bill", 9: 43, 10: 3.5,
        11: "invalid_kind"}
    assert {row.batch_id for row in rows} == {0, 1, 2}


def test_posting_asks_a_new_account_once_and_writes_each_bill_once():
    """Every request to the state store takes time; the account's commands are made up for the test."""
    requests = []

    class State(dict):
        def exists(self):
            requests.append("exists")
            return bool(self)

        def getValue(self, key):
            requests.append(("get", *key))
            return self.get(key)

        def updateValue(self, key, value):
            requests.append(("update", *key))
            self[key] = value

    class Handle:
        getValueState = getMapState = lambda self, *schema: State()

    def post(*commands):
        requests.clear()
        rows = [Row(*posting.COMMAND)(None, seq, "payment", 1, bill, Decimal(5), None, None, way, "customer 1") for seq, bill, way in commands]
        return [row.reason for row in account.handleInputRows(("customer 1",), iter(rows), None)]

    account = posting.AccountPosting()
    account.init(Handle())
    large = 2**53 + 1
    assert post((2, 10, "receipt"), (1, 10, "deduction"), (3, large, "counter"), (4, large, "counter")) == [None, None, None, "duplicate_payment"]
    assert requests == ["exists", ("update", 10), ("update", large)]
    assert post((5, large, "receipt")) == ["duplicate_payment"] and requests == ["exists", ("get", large)]


def test_billing_run_publishes_one_consistent_snapshot(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    base = os.path.join(scratch_dir, "billing-runs")
    out = publish.publish_billing_run(spark, root, base, "2025-01-15")
    outcomes = out["outcomes"]
    accepted = outcomes.filter(F.col("reason").isNull())
    stored = Tables(spark, root).billing
    bills = out["bills"]  # only the new ones, to be appended
    assert bills.columns == stored.columns and bills.count() == accepted.count() > 0
    assert stored.unionByName(bills).groupBy("bill_id").count().filter("count > 1").isEmpty()
    assert out["credit_movements"].count() == accepted.filter(F.col("credit_applied") > 0).count()
    assert out["credit_payments"].count() == accepted.filter(F.col("status") == "Paid").count()
    assert out["audit_logs"].count() == accepted.count()
    assert out["rejected_readings"].count() == outcomes.filter(F.col("reason").isNotNull()).count()
    receipts = [r.receipt_number for r in out["credit_payments"].limit(5).collect()]
    assert all(r.startswith("CREDIT-") and r.endswith("-1736906400") for r in receipts)
    again = publish.publish_billing_run(spark, root, base, "2025-01-15")
    assert sorted(again["outcomes"].collect()) == sorted(outcomes.collect())
