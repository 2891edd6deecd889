"""Publishing a run's output tables as one snapshot.

Parquet has no in-place update, so a run writes a new version of every table
it changes. Each attempt writes into its own fresh folders
``<base>/<run_id>/<table>/attempt=<uuid>``; only when every table is written is
a commit record added under ``<base>/<run_id>/_commits``. Readers take the
first committed attempt, so a run stopped half-way is never read, and running
the same run again after a stop returns the committed tables unchanged. Nothing
is deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


Outputs = dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]
"""Tables to write, in order; a function gets the ones written before it, read back."""

COMMIT_SCHEMA = "attempt string, committed_at string"


def commit_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit records under ``path`` (a glob may name several runs), or None when there are none."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_attempt(spark: SparkSession, base: str, run_id: str) -> str | None:
    """The first committed attempt id of a run, or None."""
    commits = commit_records(spark, os.path.join(base, run_id, "_commits"))
    row = None if commits is None else commits.orderBy("committed_at", "attempt").first()
    return None if row is None else row["attempt"]


def attempt_folder(base: str, run_id: str, name: str, attempt: str) -> str:
    """Folder of one table written by one attempt of a run."""
    return os.path.join(base, run_id, name, f"attempt={attempt}")


def publish(spark: SparkSession, outputs: Outputs, base: str, run_id: str) -> dict[str, DataFrame]:
    """Write ``outputs`` as one snapshot of ``run_id`` and return them read back from it.

    If the run was already committed the stored snapshot is returned and
    nothing is recomputed.
    """
    done = committed_attempt(spark, base, run_id)
    if done is None:
        attempt = uuid.uuid4().hex
        saved: dict[str, DataFrame] = {}
        for name, output in outputs.items():
            df = output if isinstance(output, DataFrame) else output(saved)
            folder = attempt_folder(base, run_id, name, attempt)
            df.write.mode("errorifexists").parquet(folder)
            saved[name] = spark.read.schema(df.schema).parquet(folder)
        stamp = datetime.now(timezone.utc).isoformat()
        (spark.range(1).select(F.lit(attempt).alias("attempt"), F.lit(stamp).alias("committed_at"))
         .coalesce(1).write.mode("append").json(os.path.join(base, run_id, "_commits")))
        done = committed_attempt(spark, base, run_id)
    return {name: spark.read.parquet(attempt_folder(base, run_id, name, done)) for name in outputs}


def read_snapshot(spark: SparkSession, base: str, run_id: str, name: str) -> DataFrame:
    """One table of a run's committed snapshot."""
    done = committed_attempt(spark, base, run_id)
    if done is None:
        raise FileNotFoundError(f"run {run_id} has no committed snapshot under {base}")
    return spark.read.parquet(attempt_folder(base, run_id, name, done))


def committed_rows(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """Union of the table ``name`` over the committed snapshots of every run under ``base``.

    One read takes every attempt of every run; the attempt id comes from
    each row's file path, and a semi-join with the commit records keeps the
    committed attempts only.
    """
    empty = spark.createDataFrame([], schema)
    commits = commit_records(spark, os.path.join(base, "*", "_commits"))
    if commits is None:
        return empty
    try:
        rows = spark.read.schema(empty.schema).parquet(os.path.join(base, "*", name, "attempt=*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    rows = rows.withColumn("attempt", F.regexp_extract(F.col("_metadata.file_path"), r"/attempt=([^/]+)/", 1))
    kept = rows.join(commits.select("attempt").distinct(), "attempt", "left_semi")
    return kept.select(*empty.columns)
