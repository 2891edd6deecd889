"""Search for benchmark items inside training documents, allowing some edits.

An item may differ from its copy in a document by a budget of *k* edits, a share
of its length. Cut into *k + 1* pieces, at least one piece must then occur
unchanged. One pass over a document finds all pieces of all items; around each
hit, Myers' bit-parallel algorithm measures the edit distance of the whole item.
Items of any length are searched inside documents. The spaces around an item count
as part of it, so that a short one isn't found inside a longer word.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDIT_SHARE = 0.06
BLOCK_CHARS = 1_000_000
"""Items are searched in blocks of about so many characters, each in a pass of its own."""
_WORD = re.compile(r"\w+")


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return " ".join(_WORD.findall(text.lower())) if text else ""


def spaced(item: str) -> str:
    """``item`` with a space at each end, except beside Chinese or Japanese characters, which stand next to others."""
    before, after = ("" if unicodedata.east_asian_width(letter) in "WF" else " " for letter in (item[0], item[-1]))
    return before + item + after


class ItemMatcher:
    """Finds every item of a block that a text holds within its edit budget."""

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float):
        self.items = [(item_id, spaced(text), int(len(text) * edit_share)) for item_id, text in items]
        self.masks: dict[int, dict[str, int]] = {}
        places = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            bounds = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(bounds, bounds[1:]):
                places[text[start:end]].append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Smallest edit distance of each item found, by its number in the block."""
        text, found = f" {text} ", {}
        tried: dict[int, int] = {}  # where an item would start in the middle of the last window searched for it
        for end, (length, where) in self.pieces.iter(text) if len(self.pieces) else ():
            for number, offset in where:
                _, item, budget = self.items[number]
                start = end + 1 - length - offset
                if found.get(number) == 0 or number in tried and abs(start - tried[number]) <= budget:
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[number] = 0
                    continue
                tried[number] = start
                distance = self.distance(number, text[max(0, start - 2 * budget):max(0, start + len(item) + 2 * budget)])
                if distance <= budget:
                    found[number] = min(distance, found.get(number, distance))
        return found

    def distance(self, number: int, window: str) -> int:
        """Smallest edit distance between an item and any part of ``window`` (Myers 1999)."""
        item = self.items[number][1]
        if (masks := self.masks.get(number)) is None:
            masks = self.masks[number] = defaultdict(int)
            for i, letter in enumerate(item):
                masks[letter] |= 1 << i
        every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
        up, down, score = every, 0, len(item)
        best = score
        for letter in window:
            equal = masks.get(letter, 0)
            diagonal = (((equal & up) + up) ^ up) | equal
            right, left = down | (every & ~(diagonal | up)), up & diagonal
            if right & last:
                score += 1
            elif left & last:
                score -= 1
                best = min(best, score)
            right, left = (right << 1) & every, (left << 1) & every
            up, down = left | (every & ~(equal | down | right)), right & (equal | down)
        return best


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct items of ``benchmark`` (``item_id``, ``text``) that hold a word, in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        item = plain(text)
        if not item:
            continue
        block.append((item_id, item))
        size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every pair of a document and a benchmark item that occurs in it within its edit budget.

    Letter case, punctuation and white space don't count. Returns ``doc_id``,
    ``item_id`` and ``distance``, the fewest edits of any occurrence found.
    Documents and items without words match nothing; rows that share a ``doc_id`` are
    reported together. An empty benchmark gives an empty result.
    """
    spark, schema = docs.sparkSession, "doc_id bigint, item_id bigint, distance int"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, edit_share)
            for batch in batches:
                out = [(doc_id.as_py(), matcher.items[number][0], distance) for doc_id, text in zip(*batch.columns)
                       for number, distance in matcher.find(plain(text.as_py())).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out) if out else ([], [], []), (pa.int64(), pa.int64(), pa.int32()))],
                    ["doc_id", "item_id", "distance"])

        found = found.union(rows.mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item, as :func:`benchmark_matches` finds them."""
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, edit_share)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(plain(text.as_py())) for text in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
