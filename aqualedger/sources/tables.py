"""Reading the billing tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqualedger.sources.schemas import SCHEMAS, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    """Where a table lives under a folder: ``<root>/<name>.parquet``, or a local ``<root>/<name>`` folder."""
    path = os.path.join(root, f"{name}.parquet")
    plain = os.path.join(root, name)
    if "://" not in root and not os.path.exists(path) and os.path.isdir(plain):
        return plain
    return path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as typed NULLs."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema.

    The schema is handed to the Parquet reader, so no type is inferred and a
    column missing from the files reads as NULL of the declared type; the scan
    keeps column pruning and filter pushdown.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazily loaded bundle of the billing tables found under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, root: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Read every table and report what was loaded: name, row count, declared column count.

    The counts of all tables are computed in one job (a union of per-table
    global aggregates), each of which needs only Parquet metadata and no column data.
    """
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partitions: int = 64) -> DataFrame:
    """Read one table from a relational store under its declared schema.

    The read is split into ``partitions`` ranges of the table's key (bounds
    from one MIN/MAX query), so executors fetch disjoint slices in parallel;
    the result is conformed to the declared schema, absent columns as typed
    NULLs.
    """
    key = SCHEMAS[name].fields[0].name
    if SCHEMAS[name].fields[0].dataType.typeName() not in ("long", "integer"):
        return conform(spark.read.jdbc(url, name, properties=properties), SCHEMAS[name])
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) bounds",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return conform(spark.read.jdbc(url, name, properties=properties), SCHEMAS[name])
    df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                         numPartitions=partitions, properties=properties)
    return conform(df, SCHEMAS[name])
