"""The prepaid credit ledger: posting commands, history and balances.

Posting is order-dependent: a rejected debit leaves the balance unchanged, so
a later, smaller debit can still pass. Most commands can be decided without
walking through all earlier ones. A valid adjustment sets the balance whatever came
before, so it starts a new segment. Inside a segment the balance is never lower than
if every debit so far had passed. A chunk of commands whose debits all pass even from that
balance is therefore accepted whole, from its summary: its net change and the lowest
opening balance it needs. Only the other chunks are folded command by command, in
Arrow batches, with one summary row for each chunk between them. A customer with very many
commands spreads over many tasks as long as credit seldom runs short.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aqualedger.functions.text import spaced_name
from aqualedger.operators.ordered import day_number, fold_partitions, join_back, keyed_lag, keyed_running_count
from aqualedger.sources.shared import written

MONEY = "decimal(18,2)"

# Command kinds and the ledger movement type each one writes.
KIND_ALIASES = {"credit": "credit", "add": "credit", "debit": "debit", "deduct": "debit",
                "adjustment": "adjustment", "adjust": "adjustment", "apply": "apply"}

PASSED_ON = ["seq", "customer_id", "_segment", "_chunk", "_pos", "kind", "amount", "_starts"]
FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("customer_id", T.LongType()), T.StructField("_segment", T.LongType()),
    T.StructField("_chunk", T.LongType()), T.StructField("_pos", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("_starts", T.BooleanType()), T.StructField("reason", T.StringType()), T.StructField("previous_balance", T.DecimalType(18, 2)),
    T.StructField("new_balance", T.DecimalType(18, 2)), T.StructField("_after", T.DecimalType(18, 2)),
])
WHOLE_CHUNK = "_chunk"
"""Kind of the row that stands for a chunk whose commands all pass; its amount is the net change."""


def _num(v):
    return None if v is None or pd.isna(v) else Decimal(v)


def _fold_partition(batches):
    """Walk rows sorted by (customer_id, segment, order), carrying one balance and the bills paid.

    The first row of a segment tells the balance before it in ``_before``. ``_after`` is the balance after each row.
    """
    current, balance, paid = None, Decimal(0), set()
    for pdf in batches:
        n = len(pdf)
        reasons, prevs, news, afters = pdf["_static"].tolist(), [None] * n, [None] * n, [None] * n
        cust, segments = pdf["customer_id"].tolist(), pdf["_segment"].tolist()
        kinds, amounts, targets = pdf["kind"].tolist(), pdf["amount"].tolist(), pdf["target"].tolist()
        openings, bills, statuses = pdf["_before"].tolist(), pdf["bill_id"].tolist(), pdf["bill_status"].tolist()
        for i in range(n):
            key = (None if pd.isna(cust[i]) else cust[i], segments[i])
            if key != current:
                current, paid, balance = key, set(), Decimal(openings[i])
            kind, amount = kinds[i], _num(amounts[i])
            if kind in ("debit", "apply") and reasons[i] is None:
                if amount > balance:
                    reasons[i] = "insufficient_credit"
                elif kind == "apply" and (statuses[i] == "Paid" or bills[i] in paid):
                    reasons[i] = "already_paid"
            if reasons[i] is None:
                prevs[i] = balance
                if kind == "adjustment":
                    balance = _num(targets[i])
                elif kind in ("debit", "apply"):
                    balance -= amount
                else:
                    balance += amount
                if kind == "apply":
                    paid.add(bills[i])
                news[i] = balance
            afters[i] = balance
        yield pdf[PASSED_ON].assign(reason=reasons, previous_balance=prevs, new_balance=news, _after=afters)


def post_credit_commands(cmds: DataFrame, openings: DataFrame | None = None,
                         order: tuple[str, ...] = ("seq",), bills: DataFrame | None = None) -> DataFrame:
    """Replay credit commands per customer in ``order``, keeping balances non-negative.

    ``cmds`` has (seq, customer_id, kind, amount, target): 'credit' adds
    ``amount``, 'debit' deducts it, 'adjustment' sets the balance to ``target``.
    ``openings`` (customer_id, credit_balance) gives opening balances, 0 when
    absent. 'apply' pays the customer's own bill ``bill_id`` from credit (rules in
    order: positive amount, known bill, the customer's bill, enough credit,
    bill not already paid, also not earlier in the batch); ``bills`` gives the
    bills' owners and statuses. Rejected commands leave the balance unchanged
    and have NULL balances.

    Customers who ask for one bill more than once are folded whole, because
    whether the bill is already paid depends on all of their earlier commands.
    """
    c = cmds.select("seq", "customer_id", F.coalesce(F.element_at(
        F.create_map(*[F.lit(x) for kv in KIND_ALIASES.items() for x in kv]), F.lower("kind")), F.col("kind")).alias("kind"),
        F.col("amount").cast(MONEY), F.col("target").cast(MONEY),
        (F.col("bill_id") if "bill_id" in cmds.columns else F.lit(None)).cast("bigint").alias("bill_id"),
        *[F.col(o) for o in order if o != "seq"])
    if bills is not None:
        b = bills.select(F.col("bill_id").alias("_bb"), F.col("customer_id").alias("bill_owner"),
                         F.col("status").alias("bill_status"))
        c = c.join(b, c["bill_id"] == b["_bb"], "left").drop("_bb")
    else:
        c = c.withColumns({"bill_owner": F.lit(None).cast("bigint"), "bill_status": F.lit(None).cast("string")})
    if openings is not None:
        op = openings.select(F.col("customer_id").alias("_oc"), F.col("credit_balance").alias("opening"))
        c = c.join(op, c["customer_id"] == op["_oc"], "left").drop("_oc")
    else:
        c = c.withColumn("opening", F.lit(None).cast(MONEY))
    repeats = (c.filter(F.col("kind") == "apply").groupBy("customer_id", "bill_id").count().filter("count > 1")
               .select(F.col("customer_id").alias("_rc")).distinct())
    c = c.join(repeats, c["customer_id"] == repeats["_rc"], "left")
    first = order[0]
    chunk = (day_number(F.col(first)) if dict(c.dtypes)[first].startswith("timestamp")
             else F.floor(F.col(first) / F.lit(1 << 16)).cast("bigint"))
    kind, amount = F.col("kind"), F.col("amount")
    debits = kind.isin("debit", "apply")
    static = (F.when(~kind.isin("credit", "debit", "apply", "adjustment"), "invalid_kind")
              .when((kind == "adjustment") & F.coalesce(F.col("target") < 0, F.lit(True)), "invalid_amount")
              .when((kind != "adjustment") & F.coalesce(amount <= 0, F.lit(True)), "invalid_amount")
              .when((kind == "apply") & F.col("bill_owner").isNull(), "unknown_bill")
              .when((kind == "apply") & ~F.col("bill_owner").eqNullSafe(F.col("customer_id")), "foreign_bill"))
    c = c.withColumn("_static", F.coalesce(static, F.when(kind.isNull(), "invalid_kind")))
    valid = F.col("_static").isNull()
    starts = valid & (kind == "adjustment") & F.col("_rc").isNull()
    paid = (kind == "apply") & F.coalesce(F.col("bill_status") == "Paid", F.lit(False))
    change = (F.when(~valid | paid, 0).when(starts, F.col("target")).when(kind == "credit", amount)
              .when(debits, -amount).otherwise(0))
    keys = ["customer_id", "_segment"]
    c = keyed_running_count(c, ["customer_id"], list(order), starts, "_segment", chunk).withColumns(
        {"_chunk": chunk, "_change": change.cast(MONEY), "_starts": starts})
    in_order = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    c = written(c.withColumns({
        "_pos": F.row_number().over(in_order).cast("bigint"),
        "_running": F.sum("_change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)}), "credit-commands")

    # What each chunk needs, and whether the lowest balance it can start from suffices.
    short = F.when(valid & debits, amount - F.col("_running") + F.col("_change"))
    summary = c.groupBy(*keys, "_chunk").agg(
        F.sum("_change").alias("_net"), F.max(short).alias("_need"), F.count("_rc").alias("_repeats"), F.max("opening").alias("_opening"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = F.when(F.col("_segment") == 0, F.coalesce("_opening", F.lit(0))).otherwise(0)
    summary = summary.withColumn("_before", (base + F.coalesce(F.sum("_net").over(earlier), F.lit(0))).cast(MONEY)).withColumn(
        "_sure", (F.col("_repeats") == 0) & F.coalesce(F.col("_before") >= F.col("_need"), F.lit(True)))
    known = F.coalesce(F.min("_sure").over(earlier.rowsBetween(Window.unboundedPreceding, 0)), F.lit(True))
    summary = written(summary.withColumn("_known", known), "credit-chunks")

    # Fold the other chunks; a chunk after them that is sure to pass takes part as one row.
    unsure = join_back(c, summary.filter("not _sure").select(*keys, "_chunk", "_before"), keys)
    whole = summary.filter("_sure and not _known").select(*keys, "_chunk", "_before", F.col("_net").cast(MONEY).alias("amount"), F.lit(WHOLE_CHUNK).alias("kind"))
    to_fold = unsure.select(*PASSED_ON, "target", "bill_id", "bill_status", "_static", "_before").unionByName(whole, allowMissingColumns=True)
    folded = written(to_fold.repartition(fold_partitions(cmds.sparkSession), *keys).sortWithinPartitions(*keys, "_chunk", "_pos")
                     .mapInPandas(_fold_partition, FOLD_SCHEMA), "folded-credit-commands")

    openings_of = summary.filter("_known").select(*keys, "_chunk", "_before").unionByName(
        folded.filter(F.col("kind") == WHOLE_CHUNK).select(*keys, "_chunk", F.col("previous_balance").alias("_before")))
    passed = F.coalesce("_static", F.when(paid, "already_paid"))
    after = (F.col("_before") + F.col("_running")).cast(MONEY)
    sure = join_back(c, openings_of, keys).select(
        *PASSED_ON, passed.alias("reason"), F.when(passed.isNull(), after - F.col("_change")).cast(MONEY).alias("previous_balance"),
        F.when(passed.isNull(), after).alias("new_balance"), after.alias("_after"))
    out = sure.unionByName(folded.filter(F.col("kind").isNull() | (F.col("kind") != WHOLE_CHUNK)))

    # The balance that an opening adjustment replaces: the previous segment's closing balance.
    closing = out.groupBy(*keys).agg(F.max_by("_after", F.struct("_chunk", "_pos")).alias("_close"))
    first_balance = F.coalesce(*([F.col("_first")] if openings is not None else []), F.lit(0))
    carried = keyed_lag(closing, ["customer_id"], ["_segment"], "_close", "_previous", F.floor(F.col("_segment") / F.lit(1 << 16)).cast("bigint"))
    if openings is not None:
        carried = carried.join(op.select(F.col("_oc"), F.col("opening").alias("_first")), F.col("customer_id") == F.col("_oc"), "left")
    carried = carried.select(F.col("customer_id").alias("_cc"), F.col("_segment").alias("_cs"), F.coalesce("_previous", first_balance).cast(MONEY).alias("_replaced"))
    out = out.join(carried, F.col("customer_id").eqNullSafe(F.col("_cc")) & (F.col("_segment") == F.col("_cs")), "left")
    previous = F.when(F.col("_starts"), F.col("_replaced")).otherwise(F.col("previous_balance"))
    moved = F.when(F.col("kind") == "adjustment", F.col("new_balance") - previous).otherwise(F.col("amount"))
    return out.select("seq", "customer_id", "kind", "reason", previous.cast(MONEY).alias("previous_balance"), "new_balance",
                      F.when(F.col("reason").isNull(), moved).cast(MONEY).alias("moved"))


def apply_credit_to_bills(requests: DataFrame, customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Pay customers' own bills from their prepaid credit, in ``seq`` order; copies of a request count once.

    ``reason`` is the first rule that fails: missing field, amount not positive,
    unknown customer, unknown bill, another customer's bill, not enough credit,
    bill already paid. Rejected requests change nothing and have NULL balances.
    """
    accounts = customers.select(F.col("id").alias("_account"))
    missing = F.col("customer_id").isNull() | F.col("bill_id").isNull() | F.col("amount").isNull()
    checked = (requests.select("seq", "customer_id", "bill_id", "amount").distinct()
               .join(accounts, F.col("customer_id") == F.col("_account"), "left")
               .withColumn("_failed", F.when(missing, "missing_field").when(F.col("amount") <= 0, "invalid_amount")
                           .when(F.col("_account").isNull(), "unknown_customer")))
    valid = checked.filter(F.col("_failed").isNull()).select(
        "seq", "customer_id", "bill_id", "amount", F.lit("apply").alias("kind"), F.lit(None).cast(MONEY).alias("target"))
    folded = post_credit_commands(valid, customers.select(F.col("id").alias("customer_id"), "credit_balance"), bills=bills).select(
        F.col("seq").alias("_seq"), "reason", "previous_balance", "new_balance")
    return checked.join(folded, F.col("seq") == F.col("_seq"), "left").select(
        "seq", "customer_id", "bill_id", "amount", F.coalesce("_failed", "reason").alias("reason"), "previous_balance", "new_balance")


def closing_balances(outcomes: DataFrame, cmds: DataFrame | None = None, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each customer's balance after its last accepted command in ``order``.

    Columns of ``order`` other than ``seq`` are taken from ``cmds``.
    """
    accepted = outcomes.filter(F.col("reason").isNull())
    if further := [name for name in order if name != "seq"]:
        accepted = accepted.drop(*further).join(cmds.select("seq", *further), "seq")
    return accepted.groupBy("customer_id").agg(F.max_by("new_balance", F.struct(*order)).alias("credit_balance"))


def movements_from(outcomes: DataFrame, cmds: DataFrame | None = None, employees: DataFrame | None = None) -> DataFrame:
    """Ledger rows for accepted commands: type, signed amount, balances, reference and actor.

    With ``cmds`` (seq, created_by, description, reference_type) the command's
    description is kept and its reference type defaults to 'manual_credit',
    'manual_adjustment' or 'bill_payment' by kind; with ``employees`` an actor
    who is not on the staff is stored as NULL.
    """
    acc = outcomes.filter(F.col("reason").isNull())
    default_ref = (F.when(F.col("kind") == "credit", "manual_credit").when(F.col("kind") == "adjustment", "manual_adjustment")
                   .when(F.col("kind") == "apply", "bill_payment"))
    extra = {"created_by": F.lit(None).cast("bigint"), "description": F.lit(None).cast("string"),
             "reference_type": default_ref}
    if cmds is not None:
        c = cmds.select(F.col("seq").alias("_cs"), *[F.col(x).alias(f"_c_{x}") for x in ("created_by", "description", "reference_type")
                                                     if x in cmds.columns])
        acc = acc.join(c, acc["seq"] == c["_cs"], "left")
        if "_c_created_by" in acc.columns:
            extra["created_by"] = F.col("_c_created_by")
        if "_c_description" in acc.columns:
            extra["description"] = F.col("_c_description")
        if "_c_reference_type" in acc.columns:
            extra["reference_type"] = F.coalesce(F.col("_c_reference_type"), default_ref)
    if employees is not None:
        staff = employees.select(F.col("id").alias("_staff")).distinct()
        acc = acc.withColumn("_actor", extra["created_by"]).join(staff, F.col("_actor") == F.col("_staff"), "left")
        extra["created_by"] = F.when(F.col("_staff").isNotNull(), F.col("_actor"))
    return acc.select("seq", "customer_id",
                      F.when(F.col("kind") == "apply", "debit").otherwise(F.col("kind")).alias("transaction_type"),
                      F.col("moved").alias("amount"), "previous_balance", "new_balance",
                      extra["description"].alias("description"), extra["reference_type"].alias("reference_type"),
                      extra["created_by"].cast("bigint").alias("created_by"))


def credit_history(movements: DataFrame, customers: DataFrame, employees: DataFrame, n: int = 20) -> DataFrame:
    """Per customer: balance, limit and the ``n`` newest movements with the acting employee's name.

    The newest-n cut is a per-customer window rank limited to ``n``, which
    Spark evaluates as a group limit before the full sort.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = movements.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    acc = customers.select(F.col("id").alias("_cid"), "credit_balance", "credit_limit")
    emp = employees.select(F.col("id").alias("_eid"),
                           F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("actor_name"))
    return (ranked.join(acc, F.col("customer_id") == F.col("_cid"), "left")
            .join(emp, F.col("created_by") == F.col("_eid"), "left")
            .select("customer_id", F.col("id").alias("movement_id"), F.col("rank").cast("int"), "credit_balance",
                    "credit_limit", "transaction_type", "amount", "previous_balance", "new_balance", "created_at",
                    "actor_name"))


def credit_balances(customers: DataFrame, low: float | None = 0, high: float | None = None) -> DataFrame:
    """Accounts whose credit balance lies within inclusive bounds."""
    cond = F.col("credit_balance").isNotNull()
    if low is not None:
        cond = cond & (F.col("credit_balance") >= F.lit(low))
    if high is not None:
        cond = cond & (F.col("credit_balance") <= F.lit(high))
    return customers.filter(cond).select(
        "id", spaced_name(F.col("first_name"), F.col("last_name")).alias("customer_name"), "meter_number",
        "phone_number", "credit_balance", "credit_limit")
