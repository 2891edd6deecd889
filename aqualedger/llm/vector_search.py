"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are compared by descending length. A rotation gathers most of their
length in a few leading dimensions, so a partial inner product over these, plus
the Cauchy-Schwarz bound on the rest, rules out most vectors. Once a query's
k-th best score exceeds its length times the longest vector left, none of the
remaining ones can enter and the query is done. Only survivors get a full
product, which is a sum of whole numbers and therefore exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualedger.sources.shared import written

QUERIES_AT_ONCE = 4096
VECTORS_AT_ONCE = 8192
MOST_BANDS = 1000
STEP = 512
ROTATION_SAMPLE = 4096
LEADING_SHARE = 4
SLACK = 1e-9
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``embedding`` with every component x turned into floor(scale * x).

    Leaves out vectors that are null or hold a null, NaN or infinite component,
    and rows without a ``vec_id``.
    """
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & parts.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform(parts, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("embedding"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``embedding`` in whole numbers; a shorter
    vector counts as padded with zeros. Rows with the query's own ``vec_id`` are
    left out. A repeated query is answered once, with its smallest vector if they differ.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows if there
    are fewer vectors. Scores are exact while the product of two vectors' lengths stays
    below 2**53.

    Vectors are dealt into parts of bounded size by descending length, and each block
    of the queries meets a part in a task of its own. The longest vectors come first.
    Their scores limit what can enter later, so the rest of the search leaves out all parts
    that are too short for a query.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    queries = queries.groupBy(F.col("vec_id").alias("vec_id")).agg(F.min("embedding").alias("embedding")).withColumn("length", length)
    vectors = vectors.select("vec_id", "embedding", length.alias("length"))
    rotation = fit_rotation(vectors)
    parted, longest = by_length(vectors)
    blocks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    asked = queries.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    held = parted.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()
        width = len(rotation)
        limit = asked.column("least").to_numpy()
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_products(
            _column(asked), _matrix(asked, width), _column(held), _matrix(held, width), rotation, k, limit))))

    def met(asked: DataFrame, held: DataFrame) -> DataFrame:
        return asked.groupBy("q", "part").cogroup(held.groupBy("q", "part")).applyInArrow(search, _FOUND)

    nothing = F.lit(float("-inf"))
    first = written(best(met(asked.withColumns({"least": nothing, "part": F.lit(0)}), held.filter("part = 0")), k), "longest-vectors")
    limits = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    limited = asked.join(limits, "vec_id", "left").withColumn("least", F.coalesce("least", nothing))
    return best(first.drop("rank").union(met(open_parts(limited, longest), held.filter("part > 0"))), k)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def by_length(vectors: DataFrame) -> tuple[DataFrame, list[float]]:
    """``vectors`` with the ``part`` they belong to, numbered from the longest ones down, and the length of the longest in each part.

    Vectors between two lengths make a band; a band with many vectors of one length has several parts.
    """
    bands = min(MOST_BANDS, math.ceil(vectors.count() / VECTORS_AT_ONCE))
    cuts = vectors.agg(F.percentile_approx("length", [1 - i / bands for i in range(1, bands)] or [0.0], 10 * MOST_BANDS)).first()[0] or []
    banded = vectors.withColumn("band", F.size(F.filter(_numbers(sorted(set(cuts[:bands - 1]))), lambda cut: F.col("length") < cut)))
    parts, longest = [], []  # of each band: its first part and how many it has
    sizes = {band: (n, most) for band, n, most in banded.groupBy("band").agg(F.count("*"), F.max("length")).collect()}
    for band in range(max(sizes, default=0) + 1):
        n, most = sizes.get(band, (0, 0.0))
        parts.append((len(longest), max(1, math.ceil(n / VECTORS_AT_ONCE))))
        longest += [most] * parts[-1][1]
    start, number = (F.get(_numbers(values), F.col("band")).cast("int") for values in zip(*parts))
    return banded.withColumn("part", start + F.pmod(F.xxhash64("vec_id"), number).cast("int")).drop("band"), longest


def open_parts(queries: DataFrame, longest: list[float]) -> DataFrame:
    """Every query once for each ``part`` after the first with vectors long enough to reach its ``least`` score."""
    reached = F.size(F.filter(_numbers(longest), lambda most: F.col("length") * most * (1 + SLACK) + 1 >= F.col("least")))
    return queries.withColumn("reached", reached).filter("reached > 1").withColumn(
        "part", F.explode(F.sequence(F.lit(1), F.col("reached") - 1))).drop("reached")


def _numbers(values) -> Column:
    """An array of numbers, passed as one text, as a literal for each takes long to build."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>") if values else F.array().cast("array<double>")


def fit_rotation(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of at most ``ROTATION_SAMPLE`` rows, chosen by a hash of ``vec_id``.

    Any rotation gives exact results; one that suits the data only prunes more.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).select("embedding").toArrow()
    rows = _matrix(sample, width)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def best_products(query_ids, queries, vec_ids, vectors, rotation, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the ``k`` best vectors of each query that reach its ``limit``."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((vec_ids, -lengths))
    vec_ids, vectors, lengths = vec_ids[order], vectors[order], lengths[order]
    lead = max(1, len(rotation) // LEADING_SHARE)
    query_lead, vector_lead = queries @ rotation[:, :lead], vectors @ rotation[:, :lead]
    query_lengths = np.linalg.norm(queries, axis=1)
    rest = lambda length, leading: np.sqrt(np.maximum(length ** 2 - (leading ** 2).sum(axis=1), 0))
    query_rest, vector_rest = rest(query_lengths, query_lead), rest(lengths, vector_lead)
    slack = 1 + SLACK * query_lengths * lengths[0]

    kept = np.empty((0, 3), np.int64)  # query row, vector id, score
    limit = limit.copy()
    for at in range(0, len(vectors), STEP):
        chunk = slice(at, at + STEP)
        open_ = np.flatnonzero(query_lengths * lengths[at] + slack >= limit)
        if not len(open_):
            break
        bound = query_lead[open_] @ vector_lead[chunk].T + np.outer(query_rest[open_], vector_rest[chunk])
        possible = bound + slack[open_, None] >= limit[open_, None]
        columns = np.flatnonzero(possible.any(axis=0))
        scores = queries[open_] @ vectors[chunk][columns].T
        scores[query_ids[open_, None] == vec_ids[chunk][columns]] = -np.inf
        if len(columns) > k:
            floor = np.partition(scores, len(columns) - k, axis=1)[:, len(columns) - k]
        else:
            floor = np.full(len(open_), -np.inf)
        rows, cells = np.nonzero((scores >= np.maximum(floor, limit[open_])[:, None]) & np.isfinite(scores))
        new = np.column_stack([open_[rows], vec_ids[chunk][columns[cells]], scores[rows, cells].astype(np.int64)])
        kept = np.concatenate([kept, new])
        kept = kept[np.lexsort((kept[:, 1], -kept[:, 2], kept[:, 0]))]
        firsts = np.searchsorted(kept[:, 0], kept[:, 0])
        place = np.arange(len(kept)) - firsts
        full = kept[place == k - 1]
        limit[full[:, 0]] = full[:, 2]
        kept = kept[place < k]
    return query_ids[kept[:, 0]], kept[:, 1], kept[:, 2]


def _column(rows: pa.Table) -> np.ndarray:
    return rows.column("vec_id").to_numpy()


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, padded with zeros."""
    lists = rows.column("embedding").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out
