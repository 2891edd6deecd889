"""Streaming jobs over the authentication log and the posting commands.

The jobs run as Structured Streaming queries (``trigger(availableNow=True)``).
Their checkpoints and output lie in the folder that the session setting
``spark.aqualedger.stream_dir`` names, so the next run takes in new rows only;
without the setting every run starts afresh under the shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aqualedger.functions.phones import phone_key
from aqualedger.operators.ordered import fold_partitions
from aqualedger.operators.tariffs import settings_snapshot
from aqualedger.sources.schemas import SCHEMAS
from aqualedger.sources.shared import shared_path
from aqualedger.sources.snapshots import committed_attempt, committed_rows, publish
from aqualedger.sources.tables import Tables, table_path
from aqualedger.streaming import auth, posting

LOCKOUT_COLUMNS = ["seq", "username", "event_time", "outcome", "failures", "locked_until"]
CODE_COLUMNS = ["seq", "phone_key", "event_type", "outcome"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _max_attempts(spark: SparkSession, root: str) -> int:
    """The configured number of failed logins that locks an account."""
    return int(settings_snapshot(Tables(spark, root).system_settings).first()["max_login_attempts"])


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session for starting stateful streams, sharing the cluster but with its own SQL settings.

    A stream keeps the number of state partitions it starts with for as long
    as its checkpoint lives; it is set here (default: the shuffle partition
    count, at most four per core) without changing the caller's session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions or fold_partitions(spark)))
    return session


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table under ``root`` read as a stream under the declared schema.

    A table stored as a folder of Parquet files is watched as it is, so files
    added to it later arrive as new micro-batches. A table stored as a single
    ``<name>.parquet`` file is picked from ``root`` by its name. Spark's own file
    system tells which it is, so both work on any kind of path.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def stream_base(spark: SparkSession, name: str) -> str:
    """Folder of a job's checkpoint and output; see the module's description."""
    kept = spark.conf.get("spark.aqualedger.stream_dir", None)
    return os.path.join(kept, name) if kept else shared_path(spark, f"stream-{name}")


def keyed_outcomes(spark: SparkSession, root: str, base: str, wanted: Column, event_key: Column, outcome_key: str,
                   fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Outcomes of all ``wanted`` authentication events taken in so far; only keys that new events name are folded again.

    Every micro-batch is published as one snapshot under ``base``: its events, and
    the outcomes that ``fold`` gives for all events of their keys. Events that arrive
    late change those of later ones, so a key's whole log is folded, and the
    outcomes of its newest batch are the ones that count. A run without new
    events folds nothing.
    """
    runs = os.path.join(base, "batches")
    logged = StructType([*SCHEMAS["auth_events"].fields, StructField("_key", StringType())])

    def keyed(rows: DataFrame, key: Column) -> DataFrame:
        return rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), key), F.lit("")))

    def folded(log: DataFrame, number: int) -> DataFrame:
        return keyed(fold(log), F.col(outcome_key)).withColumn("_batch", F.lit(number).cast("bigint"))

    def take_in(events: DataFrame, number: int) -> None:
        session = events.sparkSession
        if committed_attempt(session, runs, f"batch={number}") is not None:
            return

        def outcomes(saved: dict[str, DataFrame]) -> DataFrame:
            log = committed_rows(session, runs, "events", logged).unionByName(saved["events"])
            named = saved["events"].select("_key").distinct()
            return folded(log.join(named, "_key", "left_semi"), number)

        publish(session, {"events": keyed(events.filter(wanted), event_key), "outcomes": outcomes}, runs, f"batch={number}")

    (table_stream(stream_session(spark), root, "auth_events").writeStream.option("checkpointLocation", os.path.join(base, "checkpoint"))
     .foreachBatch(take_in).trigger(availableNow=True).start().awaitTermination())
    found = committed_rows(spark, runs, "outcomes", folded(spark.createDataFrame([], logged), 0).schema)
    newest = found.groupBy("_key").agg(F.max("_batch").alias("_batch"))
    return found.join(newest, ["_key", "_batch"], "left_semi")


def login_lockouts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Label each login attempt and the 30-minute lockouts per username.

    The number of late events so far is added to the table ``late_events`` under
    ``base``. Another ``max_login_attempts`` starts afresh, in a folder of its own.
    """
    most = _max_attempts(spark, root)
    base = os.path.join(base or stream_base(spark, "login_lockouts"), f"max-attempts-{most}")
    found = keyed_outcomes(spark, root, base, F.col("event_type").startswith("login_"), F.col("username"), "username",
                           lambda events: auth.marked_late(auth.login_lockouts(events, most), events))
    found.agg(F.count_if("late").alias("late_events"), F.count("*").alias("events")).write.mode("append").parquet(os.path.join(base, "late_events"))
    return found.select(*LOCKOUT_COLUMNS)


def verification_outcomes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Outcome of every one-time-code issue and check."""
    base = base or stream_base(spark, "verification_outcomes")
    return keyed_outcomes(spark, root, base, F.col("event_type").startswith("code_"), phone_key(F.col("phone_number")), "phone_key",
                          auth.verification_outcomes).select(*CODE_COLUMNS)


def continuous_posting(spark: SparkSession, root: str, base: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Post counter payments and credit commands as they arrive: every bill is paid once, and balances carry over.

    ``base`` holds the outcomes, the checkpoint and the state; running again with the
    same ``base`` resumes after the last committed micro-batch.
    """
    base = base or stream_base(spark, "continuous_posting")
    outcomes = os.path.join(base, "posted")
    session = stream_session(spark)
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    commands = posting.payment_commands(table_stream(session, root, "cashier_billing", files_per_batch)).unionByName(
        posting.credit_commands(table_stream(session, root, "customer_credit_transactions", files_per_batch)))
    (posting.posted(posting.by_account(commands, Tables(session, root).billing)).writeStream
     .option("checkpointLocation", os.path.join(base, "checkpoint"))
     .foreachBatch(lambda rows, number: posting.publish_batch(rows, number, outcomes))
     .trigger(availableNow=True).start().awaitTermination())
    return committed_rows(spark, outcomes, "outcomes", f"{posting.OUTCOMES}, batch_id bigint")
