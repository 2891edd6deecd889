"""SimHash near-duplicate groups, found with pigeonring filtering.

Two fingerprints link when they differ in at most ``max_bits`` of 64 bits. Cut
the bits into ``max_bits + 1`` segments in a ring. If two fingerprints link,
there is a segment from which every chain of *l* consecutive segments holds at
most *l - 1* differing bits (Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search"). So the first segment of the chain is equal and
the second differs in at most one bit, which leaves one of its halves equal.
Grouping fingerprints by "one segment and half of the next" therefore keeps
every linked pair together, and a fingerprint that is alone in all its groups
has no partner.

The partners are not compared in pairs, because thousands of near copies would
make millions of pairs. Instead every remaining fingerprint is sent to the
values within half of ``max_bits``: linked fingerprints meet at such a value,
where each is tied to the smallest one after the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.operators.components import connected_components
from aqualedger.sources.shared import written

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of UTF-8 text: ASCII letters lowered, words split at ASCII white space.

    Bit *i* is 1 if it is set in more than half of the XXH64 hashes of all word
    shingles, repeats included. A text shorter than one shingle is hashed whole;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(first[at:at + SHINGLES_AT_ONCE], last[at:at + SHINGLES_AT_ONCE])], np.dtype(">u8"))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed bigint) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id bigint, bits bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id``
    reachable over links of at most ``max_bits`` (0 to 3) differing bits. Null
    and empty texts have fingerprint 0 and link like any other. Repeated rows
    stay repeated. A row without a ``doc_id`` takes part in linking but never
    names a group, so a group of such rows only has a null ``component_id``.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    smallest = written(prints.groupBy("bits").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(smallest.select("bits"), max_bits))
    rooted = smallest.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "low", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = written(rooted.join(groups, "root").select("bits", "component_id"), "fingerprint-groups")
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``bits`` that differ in at most ``max_bits``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    if max_bits == 0:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    near = written(_with_partners(distinct, max_bits), "fingerprint-candidates")
    radius = (max_bits + 1) // 2
    flips = [_signed(sum(1 << i for i in places)) for n in range(radius + 1) for places in combinations(range(BITS), n)]
    met = near.select("bits", F.explode(F.lit(flips).cast("array<bigint>")).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("value"),
        F.when(F.bit_count("flip") <= max_bits - radius, F.col("bits")).alias("centre"))
    # At most as many fingerprints meet at a value as there are flips.
    groups = met.groupBy("value").agg(F.min("centre").alias("a"), F.collect_list("bits").alias("all")).filter(
        "a is not null and size(all) > 1")
    edges = groups.select("a", F.explode("all").alias("b"))
    return edges.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def ring_masks(max_bits: int) -> list[int]:
    """Bit masks of "a segment and half of the next one", for each segment of the ring and each half."""
    bounds = [round(BITS * i / (max_bits + 1)) for i in range(max_bits + 2)]
    span = lambda low, high: (1 << high) - (1 << low)
    masks = []
    for i in range(max_bits + 1):
        low, high = bounds[(i + 1) % (max_bits + 1)], bounds[(i + 1) % (max_bits + 1) + 1]
        middle = (low + high) // 2
        masks += [span(bounds[i], bounds[i + 1]) | span(low, middle), span(bounds[i], bounds[i + 1]) | span(middle, high)]
    return masks


def _with_partners(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that share a ring mask's bits with another one."""
    masks = ring_masks(max_bits)
    keyed = distinct.select("bits", F.posexplode(F.array(*(_masked(m) for m in masks))).alias("mask", "part"))
    shared = keyed.groupBy("mask", "part").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).filter("low < high")
    shared = written(shared.select("mask", "part"), "shared-segments")
    return keyed.join(shared, ["mask", "part"], "left_semi").select("bits").distinct()


def _masked(mask: int) -> Column:
    return F.col("bits").bitwiseAND(F.lit(_signed(mask)).cast("bigint"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
