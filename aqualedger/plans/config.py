"""Run parameters of the scheduled jobs.

A run is described by its business time (``as_of``), the reporting range and
the collector-sheet month. The defaults describe the nightly run of
15 January 2025 at 02:00 that closes the 2024 reporting year; any of them can
be overridden per session with ``spark.aqualedger.<name>`` settings or by
calling the operators directly.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunConfig:
    as_of: str = "2025-01-15 02:00:00"
    range_start: str = "2024-01-01 00:00:00"
    range_end: str = "2024-12-31 00:00:00"
    sheet_month: int = 12
    sheet_year: int = 2024
    zone: str = "ALL"
    find_status: str = "Overdue"
    audit_action: str = "payment"

    @property
    def span(self) -> tuple[str, str]:
        return (self.range_start, self.range_end)

    @property
    def as_of_date(self) -> str:
        return self.as_of[:10]


DEFAULT_RUN = RunConfig()


def run_config(spark: SparkSession) -> RunConfig:
    """The default run, with any ``spark.aqualedger.<field>`` session settings applied."""
    overrides = {}
    for f in fields(RunConfig):
        value = spark.conf.get(f"spark.aqualedger.{f.name}", None)
        if value is not None:
            overrides[f.name] = type(getattr(DEFAULT_RUN, f.name))(value)
    return replace(DEFAULT_RUN, **overrides) if overrides else DEFAULT_RUN
