"""Runs of words that repeat with a fixed period, as left by broken scrapers and looping generators.

A run is a stretch of words in which words ``period`` apart are equal, that
repeats at least twice and can't be extended. It is found by internal pattern
matching. Suffixes are sorted by their first 4, 8, 16, ... words, which yields
the part of the suffix array in which suffixes share words with others. A run of
period *p* holds an aligned block of about *p* / 4 to *p* / 2 words that occurs
again *p* words later, so each dyadic block looks for its occurrences in the
window of such distances: a range successor query in a wavelet tree over the
suffix array. Close occurrences form arithmetic progressions, which are taken as a
whole. Each distance is a candidate period, and common extensions to both sides
tell the run it belongs to, if any.

Documents are searched many at a time, with numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 12
BLOCK = 4
"""Words in the smallest block; a run of ``LEAST_LENGTH`` words holds one that starts at an even word and recurs inside the run."""
WORDS_AT_ONCE = 200_000


class WaveletTree:
    """Range successor queries over an array of non-negative integers, many at a time."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on at places ``low`` to ``high`` (excluded), or -1."""
        rank, left, right = np.zeros_like(low), low, high  # rank: how many values are smaller
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            a, b, ones = zeros[left], zeros[right], (least >> bit & 1).astype(bool)
            rank += np.where(ones, b - a, 0)
            left, right = np.where(ones, zeros[-1] + left - a, a), np.where(ones, zeros[-1] + right - b, b)
        exists = (rank < high - low) & (least >> self.bits == 0)
        value, left, right = np.zeros_like(low), low, high
        for zeros in self.zeros:
            a, b = zeros[left], zeros[right]
            ones = rank >= b - a
            rank = np.where(ones, rank - (b - a), rank)
            value = value * 2 + ones
            left, right = np.where(ones, zeros[-1] + left - a, a), np.where(ones, zeros[-1] + right - b, b)
        return np.where(exists, value, -1)


def _groups(places: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ``keys``, the first of ``places`` with the same keys, and how many there are."""
    new = np.zeros(len(places), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(places)))
    return np.repeat(places[first], sizes), np.repeat(sizes, sizes)


class RepeatedBlocks:
    """The suffixes of ``codes`` that share their first ``BLOCK`` codes with others, sorted by up to ``longest`` / 4 codes."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.codes = codes
        size = len(codes)
        often = np.append(np.bincount(codes)[codes] > 1, np.zeros(BLOCK, bool))
        starts = np.flatnonzero(np.logical_and.reduce([often[i:size + i] for i in range(BLOCK)]))
        first, second = (codes[starts + i] * size + codes[starts + i + 1] for i in (0, 2))
        by_words = np.lexsort((second, first))
        sizes = _groups(by_words, first[by_words], second[by_words])[1]
        by_words = by_words[sizes > 1]
        order = starts[by_words]
        group, sizes = _groups(np.arange(len(order)), first[by_words], second[by_words])
        rank = np.arange(size) + len(order)  # a block that occurs once has a rank of its own
        self.ranks: list[np.ndarray] = []
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        width = BLOCK
        while True:
            rank[order] = group
            self.ranks.append(rank.copy())
            aligned = (sizes > 1) & (order % (BLOCK // 2 if width == BLOCK else width) == 0)
            self.blocks.append((order[aligned], group[aligned], group[aligned] + sizes[aligned]))
            shared = np.flatnonzero(sizes > 1)
            if not len(shared) or 2 * (4 * width - 1) > longest:
                break
            at, within = order[shared], group[shared]
            following = np.where(at + width < size, rank[np.minimum(at + width, size - 1)], 2 * size + at)
            by_next = np.lexsort((following, within))
            order[shared] = at[by_next]
            group[shared], sizes[shared] = _groups(shared, within[by_next], following[by_next])
            width *= 2
        self.tree = WaveletTree(order)

    def common(self, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
        """How many codes from ``left`` and ``right`` on are equal, or before them if not ``forward``; ``left`` is smaller."""
        found, size = np.zeros_like(left), len(self.codes)
        steps = [(BLOCK << level, rank) for level, rank in enumerate(self.ranks)][::-1] + [(1, self.codes)] * (BLOCK - 1)
        for step, (width, rank) in enumerate(steps):
            going = np.arange(len(left))
            while len(going):
                a, b = ((side[going] + found[going] if forward else side[going] - found[going] - width) for side in (left, right))
                inside = (b < size) & (a >= 0)
                going = going[inside][rank[a[inside]] == rank[b[inside]]]
                found[going] += width
                if step:
                    break
        return found

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances at which some block occurs again and a run could have that period."""
        places, periods = [], []

        def add(place, period, width):
            fits = (period >= (1 if width == BLOCK else 2 * width - 1)) & (period <= 4 * width - 2)
            places.append(place[fits])
            periods.append(period[fits])

        for level, (block, low, high) in enumerate(self.blocks):
            width = BLOCK << level
            near, far = (1 if width == BLOCK else 2 * width - 1), 4 * width - 2
            following = self.tree.successor(low, high, block + 1)
            exists = following >= 0
            block, low, high, following = block[exists], low[exists], high[exists], following[exists]
            # An occurrence within half the width means that the block itself is periodic. In the
            # stretch with that period around it, all other distances are multiples of it.
            step = following - block
            periodic = 2 * step <= width
            add(block, step, width)
            least = following + 1
            least[periodic] = following[periodic] + self.common(block[periodic], following[periodic], True) - width + 1
            least = np.maximum(least, block + near)
            while len(block):
                found = self.tree.successor(low, high, least)
                inside = (found >= 0) & (found <= block + far)
                block, low, high, step, periodic, found = (a[inside] for a in (block, low, high, step, periodic, found))
                number, least = np.ones_like(found), found + 1
                ahead = found[periodic] + step[periodic]
                end = ahead + self.common(found[periodic], ahead, True)
                least[periodic] = end - width + 1
                number[periodic] = (np.minimum(end - width, block[periodic] + far) - found[periodic]) // step[periodic] + 1
                nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
                add(np.repeat(block, number), np.repeat(found - block, number) + nth * np.repeat(step, number), width)
        return np.concatenate(places), np.concatenate(periods)


def runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every run in ``codes``, one row each, by start and period.

    No code may occur in two documents; ``longest`` is the length of the longest one.
    """
    if longest < LEAST_LENGTH:
        return np.zeros((0, 3), np.int64)
    blocks = RepeatedBlocks(codes, longest)
    place, period = blocks.candidates()
    start = place - blocks.common(place, place + period, False)
    length = place + period + blocks.common(place, place + period, True) - start
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(LEAST_LENGTH, 2 * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # The same stretch also has multiples of its smallest period.
    smallest = np.ones(len(found), bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and its words without those that only repeat the first period of a run."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(sizes)
    numbers = count()
    codes = np.empty(int(sizes.sum()), np.int64)
    for words, end in zip(split, ends):
        known = defaultdict(numbers.__next__)  # a word has another code in each text
        codes[end - len(words):end] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    found = runs(codes, int(sizes.max(initial=0)))
    text_of = np.searchsorted(ends, found[:, 0], "right")
    found[:, 0] -= (ends - sizes)[text_of]
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for words, low, high in zip(split, bounds, bounds[1:]):
        own = found[low:high].tolist()
        if own:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                change[start + period] += 1
                change[start + length] -= 1
            words = [word for word, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored), and its text without them.

    Words are separated by ASCII white space. Returns ``doc_id``, ``runs`` (``start``,
    ``length`` and ``period`` in words, by start and period) of at least ``LEAST_LENGTH``
    words, and ``text``: the words joined by one space, without those that a run
    holds after its first period. A null or empty text has no runs and an empty
    text; repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, words = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or b"")
                words += len(texts[-1]) // 6
                if words >= WORDS_AT_ONCE or i == len(batch) - 1:
                    found, left = zip(*collapsed(texts))
                    spans = [[dict(zip(("start", "length", "period"), span)) for span in own] for own in found]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)), pa.array(spans, kind), pa.array(left, pa.binary())], ["doc_id", "runs", "text"])
                    texts, start, words = [], i + 1, 0

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = rows.mapInArrow(run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
