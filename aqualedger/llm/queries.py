"""Corpus jobs ``(spark, root) -> DataFrame`` over the tables in a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualedger.llm import (
    decontamination, mixing, packing, page_text, periodic_runs, quality, secret_scan, simhash, subwords, token_files, toxicity, vector_search, warc)

TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to seekable files and digested from what they hold."""
    return encoded(table(spark, root, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` with the tokenizer in ``$TOKENIZER_DIR`` and read them back."""
    files = token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT)
    return token_files.read_token_files(docs.sparkSession, files)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page as an archived record: written monolithically, normalised to single records and read back."""
    archives = warc.normalise_archives(warc.write_archives(table(spark, root, "pages")))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth vector."""
    vectors = vector_search.whole_vectors(table(spark, root, "embeddings"))
    return vector_search.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other boilerplate."""
    return page_text.main_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, root, "documents")
    return _predictions(docs, toxicity.fit(docs, table(spark, root, "labels")), 0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Text quality of every document, learned from the labelled ones that aren't held out."""
    docs = table(spark, root, "documents")
    return _predictions(docs, quality.fit(docs, table(spark, root, "labels")), 0.3)


def _predictions(docs: DataFrame, model, threshold: float) -> DataFrame:
    found = subwords.scored(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return found.select("doc_id", subwords.held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    return decontamination.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the longest one, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("most"), (-r["start"]).alias("first"), (-r["period"]).alias("least"), r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs.periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2048 that end each document with id 0."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.pack(table(spark, root, "documents"), tokenizer, end_id=0, length=2048).drop("ids")
