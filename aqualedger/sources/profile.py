"""Profiles of the stored tables: row counts, column names and types, sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.sources.schemas import SCHEMAS, TABLE_NAMES
from aqualedger.sources.tables import read_table


def table_profile(spark: SparkSession, root: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One row per (table, column): 1-based position, Spark type name and the table's row count."""
    parts = []
    for name in names:
        columns = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"))
                            for i, f in enumerate(SCHEMAS[name].fields)])
        count = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(count.select("row_count", F.inline(columns))
                     .select(F.lit(name).alias("table_name"), "column_name", "ordinal", "data_type", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_samples(spark: SparkSession, root: str, n: int = 3, names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Up to ``n`` sample rows per table: those with the lowest first-column values (a top-k)."""
    out = {}
    for name in names:
        df = read_table(spark, root, name)
        out[name] = df.orderBy(F.col(df.columns[0]).asc_nulls_last()).limit(n)
    return out
