"""Intermediate results and binary files in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aqualedger.session import checkpoint_dir


_temporary: ContextVar[str | None] = ContextVar("temporary", default=None)
"""Folder of the intermediate results that :func:`temporary_results` removes."""


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one run's output under the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    The result no longer depends on the steps before it: a lost executor
    rereads files instead of repeating them.
    """
    folder = _temporary.get()
    return _saved(df, f"{folder}/{name}-{uuid.uuid4().hex}" if folder else shared_path(df.sparkSession, name))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`written` writes inside the block when it ends, so nothing may read it afterwards."""
    folder = shared_path(spark, "temporary")
    before = _temporary.set(folder)
    try:
        yield
    finally:
        _temporary.reset(before)
        _remove(spark, folder)


def chained(spark: SparkSession, df: DataFrame, steps: list[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """``df`` after all named ``steps`` in turn, each written out before the next one reads it.

    A step's result is removed once the next one is written, and so are all
    intermediate results; only the last step's result stays.
    """
    last = None
    for name, step in steps:
        path = shared_path(spark, name)
        with temporary_results(spark):
            df = _saved(step(df), path)
        if last:
            _remove(spark, last)
        last = path
    return df


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
