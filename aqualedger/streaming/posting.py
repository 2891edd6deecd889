"""Continuous posting of counter payments and credit commands.

Both command streams feed one stateful operator. Its state per account is the
credit balance and how each bill was paid, so a micro-batch touches only the
accounts that its commands name and never reads earlier output. A payment belongs to
the account that owns its bill, whoever pays, and credit can pay only the account's own
bills. All that decides about a bill therefore lies in one account's state.

A bill is paid once: at the counter, or from credit. Paying from credit leaves two
rows, the deduction and a counter receipt with the method 'Credit'. They may arrive in
any order, and each is accepted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from aqualedger.operators.payments import payment_fault
from aqualedger.sources.snapshots import committed_attempt, publish

MONEY = "decimal(18,2)"
OUTCOMES = f"kind string, seq bigint, customer_id bigint, bill_id bigint, reason string, amount {MONEY}, balance {MONEY}"

COUNTER, RECEIPT, DEDUCTION = "counter", "receipt", "deduction"
"""Ways in which a command pays a bill; the last two together are one payment from credit."""

COMMAND = ["created_at", "seq", "kind", "customer_id", "bill_id", "amount", "target", "reason", "pays", "account"]
"""Columns of a command; the first three give the order in which an account's commands are posted."""


def payment_commands(payments: DataFrame) -> DataFrame:
    """Counter payments as commands, with the first rule that each breaks on its own."""
    return payments.select(
        F.lit("payment").alias("kind"), F.col("id").alias("seq"), "customer_id", "bill_id",
        (F.col("amount_paid") + F.coalesce("penalty_paid", F.lit(0))).cast(MONEY).alias("amount"),
        F.lit(None).cast(MONEY).alias("target"), "created_at", payment_fault().alias("reason"),
        F.when(F.col("payment_method") == "Credit", RECEIPT).otherwise(COUNTER).alias("pays"))


def credit_commands(movements: DataFrame) -> DataFrame:
    """Credit ledger rows as commands: credit adds, debit deducts or pays the bill it names, adjustment sets the balance."""
    kind, amount = F.col("transaction_type"), F.col("amount")
    bill = F.when((kind == "debit") & (F.coalesce("reference_type", F.lit("bill_payment")) == "bill_payment"), F.col("reference_id"))
    fault = (F.when(~F.coalesce(kind.isin("credit", "debit", "adjustment"), F.lit(False)), "invalid_kind")
             .when(F.coalesce(F.when(kind == "adjustment", F.col("new_balance") < 0).otherwise(amount <= 0), F.lit(True)), "invalid_amount"))
    return movements.select(
        kind.alias("kind"), F.col("id").alias("seq"), "customer_id", bill.alias("bill_id"), amount.cast(MONEY).alias("amount"),
        F.col("new_balance").cast(MONEY).alias("target"), "created_at", fault.alias("reason"), F.when(bill.isNotNull(), DEDUCTION).alias("pays"))


def by_account(commands: DataFrame, bills: DataFrame) -> DataFrame:
    """``commands`` with the account that decides about each in ``account``.

    That is the owner of the bill for a payment, and the customer for a credit command.
    Payments of unknown bills are decided per bill, and commands without either on their own.
    Credit commands for unknown or other customers' bills are rejected here.
    """
    owners = bills.groupBy(F.col("bill_id").alias("_bill")).agg(F.min("customer_id").alias("_owner"))
    joined = commands.join(owners, F.col("bill_id") == F.col("_bill"), "left")
    payment = F.col("kind").eqNullSafe("payment")
    named = F.when(payment, F.col("_owner")).otherwise(F.col("customer_id"))
    account = F.coalesce(F.concat(F.lit("customer "), named), F.when(payment, F.concat(F.lit("bill "), "bill_id")),
                         F.concat_ws(" ", F.lit("command"), "kind", "seq"))
    foreign = (F.when(payment | F.col("bill_id").isNull(), None).when(F.col("_bill").isNull(), "unknown_bill")
               .when(~F.col("_owner").eqNullSafe(F.col("customer_id")), "foreign_bill"))
    return joined.withColumns({"account": account, "reason": F.coalesce("reason", foreign)}).drop("_bill", "_owner")


class AccountPosting(StatefulProcessor):
    """Posts the commands of one account in (created_at, seq) order on top of its balance and paid bills.

    Commands that arrive in a later micro-batch are posted after those before it,
    whatever their time. One account's commands of one micro-batch are held in memory.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.balance = handle.getValueState("balance", f"balance {MONEY}")
        self.paid = handle.getMapState("paid", "bill_id bigint", "ways string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        commands = sorted(rows, key=lambda row: [(value is None, value) for value in row[:3]])
        _, _, kinds, _, bills, _, _, reasons, ways, _ = zip(*commands)
        stored = self.balance.get() if any(kind != "payment" for kind in kinds) else None
        opening = balance = stored[0] if stored else Decimal(0)
        earlier = self._ways({bill for bill, reason, way in zip(bills, reasons, ways) if reason is None and way})
        paid = dict(earlier)
        for _, seq, kind, customer, bill, amount, target, reason, way, _ in commands:
            if reason is None and kind == "debit" and amount > balance:
                reason = "insufficient_credit"
            if reason is None and way:
                before = paid.get(bill, ())
                if before and (way in before or COUNTER in (way, *before)):
                    reason = "duplicate_payment" if kind == "payment" else "already_paid"
                else:
                    paid[bill] = (*before, way)
            moves = reason is None and kind != "payment"
            if moves:
                balance = target if kind == "adjustment" else balance + amount if kind == "credit" else balance - amount
            yield Row(kind=kind, seq=seq, customer_id=customer, bill_id=bill, reason=reason,
                      amount=amount if reason is None else None, balance=balance if moves else None)
        if balance != opening:
            self.balance.update((balance,))
        for bill, ways in paid.items():
            if ways != earlier.get(bill):
                self.paid.updateValue((bill,), (" ".join(ways),))

    def _ways(self, bills: set[int]) -> dict[int, tuple[str, ...]]:
        """How those of ``bills`` were paid that are paid already; an account that has paid nothing is asked once."""
        if not bills or not self.paid.exists():
            return {}
        found = {bill: self.paid.getValue((bill,)) for bill in bills}
        return {bill: tuple(ways[0].split()) for bill, ways in found.items() if ways}

    def close(self) -> None:
        pass


def posted(commands: DataFrame) -> DataFrame:
    """The outcome of every command of a stream that :func:`by_account` prepared."""
    return commands.select(*COMMAND).groupBy("account").transformWithState(AccountPosting(), OUTCOMES, "Append", "None")


def publish_batch(outcomes: DataFrame, number: int, base: str) -> None:
    """Publish one micro-batch's outcomes as the snapshot ``batch=<number>`` under ``base``.

    A batch repeated after a restart finds its snapshot and changes nothing there,
    but is still worked out, because that writes the state for the next batch.
    """
    session = outcomes.sparkSession
    if committed_attempt(session, base, f"batch={number}") is None:
        publish(session, {"outcomes": outcomes.withColumn("batch_id", F.lit(number).cast("bigint"))}, base, f"batch={number}")
    else:
        outcomes.write.format("noop").mode("overwrite").save()
