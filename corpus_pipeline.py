"""From raw documents to token files: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.llm import decontamination, mixing, queries, simhash, toxicity
from aqualedger.sources.shared import chained, written

ROW = "__row"
"""Numbers the rows of a stage's input, so that repeated ids and rows without one are told apart."""

CONTENT = "__content"
"""Hash of a whole row. Choices between rows follow from it and not from their numbers, so every run makes the same ones."""

COPIES = "__copies"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row, written down: counted again after an executor is lost, rows could get other numbers."""
    return written(docs.withColumns({ROW: F.monotonically_increasing_id(), CONTENT: F.xxhash64(*docs.columns)}), "numbered-rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, queries.table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of SimHash near duplicates: that with the smallest id."""
    rows = numbered(docs)
    groups = simhash.near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    ranked = rows.select(ROW, F.struct("doc_id", CONTENT).alias("rank")).join(groups, F.col(ROW) == F.col("doc_id"))
    kept = ranked.groupBy("component_id").agg(F.min_by(ROW, "rank").alias(ROW)).select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, queries.table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    rows = numbered(docs)
    plan = mixing.mix(rows.select(F.col(ROW).alias("doc_id"), "text", "source", CONTENT), order=CONTENT).filter("copies > 0")
    taken = rows.join(plan.select(F.col("doc_id").alias(ROW), F.col("copies").cast("int").alias(COPIES)), ROW)
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col(COPIES)))).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the documents; returns where each document's ids lie."""
    return queries.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the ``documents`` table in folder ``root``."""
    steps = [(f"stage-{name}", lambda docs, stage=stage: stage(spark, docs, root)) for name, stage in STAGES]
    return chained(spark, queries.table(spark, root, "documents"), steps)
