"""Writing reports as header-bearing file sets named for the report and run date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def export_folder(base: str, name: str, as_of: str) -> str:
    """``<base>/<name>-<yyyy-MM-dd of as_of>``."""
    return os.path.join(base, f"{name}-{as_of[:10]}")


def export_report(df: DataFrame, base: str, name: str, as_of: str, fmt: str = "csv") -> str:
    """Write ``df`` under ``<base>/<name>-<date>`` as CSV with a header (or parquet/json) and return the folder.

    Each task writes its own part file; nothing is gathered on one machine.
    """
    folder = export_folder(base, name, as_of)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(folder)
    elif fmt == "parquet":
        writer.parquet(folder)
    elif fmt == "json":
        writer.json(folder)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return folder


def read_export(spark, folder: str, schema: str, fmt: str = "csv") -> DataFrame:
    """Read an exported report back under a declared schema."""
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(folder)
    return spark.read.schema(schema).format(fmt).load(folder)
