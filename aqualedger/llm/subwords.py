"""What the text classifiers share: labelled samples, hashed features and sums over ragged rows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TEST_FOLDS = 5
"""One document in so many is held out of training, chosen by the CRC-32 of its id."""


def held_out(doc_id: str = "doc_id"):
    """Column expression: whether a document is kept for measuring the classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("long").cast("string").cast("binary")) % TEST_FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """Whole ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents that aren't held out.

    They are the first ones in the order of a hash of their id, so reruns agree.
    Documents without a label, and ids labelled both ways, are left out.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).alias("label"), F.max(label).alias("most")).filter("label = most")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id")  # at most ``rows`` small rows
    return found.select("doc_id", "text", F.col("label").cast("int")).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])


@lru_cache(1 << 17)
def bucket(feature: str, buckets: int) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % buckets


class Ragged:
    """Lists of integers of different lengths, stored end to end."""

    def __init__(self, lists: list[list[int]]):
        self.sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.values = np.fromiter((x for row in lists for x in row), np.int32, int(self.starts[-1]))

    def rows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the given rows end to end, and for each the place of its row in ``numbers``."""
        sizes = self.sizes[numbers]
        place = np.repeat(np.arange(len(numbers)), sizes)
        offset = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.values[np.repeat(self.starts[numbers], sizes) + offset], place


def sums(place: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of ``values`` that share a ``place`` from 0 to ``count`` - 1."""
    if values.ndim == 1:
        return np.bincount(place, values, count)
    return np.column_stack([np.bincount(place, column, count) for column in values.T])


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrated(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds, by Newton steps with a weak pull towards slope 1."""
    rows, weights = np.column_stack([scores, np.ones(len(scores))]), np.array([1.0, 0.0])
    for _ in range(steps):
        odds = logistic(rows @ weights)
        gradient = rows.T @ (odds - labels) + 0.1 * (weights - [1, 0])
        weights = weights - np.linalg.solve((rows * (odds * (1 - odds))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def scored(docs: DataFrame, model, column: str = "score") -> DataFrame:
    """``docs`` with the model's probability of label 1 for every whole ``text`` in a further column, replacing one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    docs = docs.drop(column)
    schema = StructType([*docs.schema, StructField(column, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    return docs.mapInArrow(run, schema)
