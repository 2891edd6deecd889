"""Best-fit packing of tokenised documents into training sequences of fixed length.

Only documents longer than a sequence are cut. All pieces are placed in rounds,
each a few distributed steps. Pieces and the gaps left in sequences are sorted by
size, and every piece goes to the smallest free gap that holds it, the largest piece
first. Seen along the sizes, pieces open brackets and gaps close them, so a gap's
partner is the last piece before it on the same level, and ranks tell the levels.
Then the gaps shrink and the next round starts, until all pieces have a place.

A round leaves pieces of at most half the largest size for later, as small ones
fill what the large ones leave, and a gap that holds several of the largest takes
as many at once, so that texts of any length take few rounds. Sizes are whole
numbers up to a sequence's length, so counts by size are small and kept in lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualedger.llm.places import number_at, placed
from aqualedger.llm.text_encoder import text_encoder
from aqualedger.sources.shared import written

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """The ids of every row of ``docs`` (``doc_id``, ``text``), then ``end_id``, cut into pieces of at most ``length`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` and ``ids``, as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows = [[] for _ in range(6)]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                content = np.append(ids, end_id).astype("<u4").tobytes()
                for piece, at in enumerate(range(0, len(content), 4 * length)):
                    part = content[at:at + 4 * length]
                    for column, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, rows, kinds)), ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of all rows of ``docs`` (``doc_id``, ``text``; other columns are ignored), packed into sequences of at most ``length`` ids.

    Returns the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``, the
    piece's place in its sequence. A null or empty text is its end id alone; repeated
    rows are packed as rows of their own; no rows make no sequences.
    """
    pieces = written(token_pieces(docs, tokenizer_file, end_id, length).withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    filled = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "row")
    offset = F.sum("size").over(filled) - F.col("size")
    places = sequences(pieces.select("row", F.col("length").alias("size")), length).select("row", "sequence_id", offset.alias("offset"))
    return pieces.join(places, "row").drop("row")


def packed_ids(packed: DataFrame) -> DataFrame:
    """The ``ids`` of every sequence in the result of :func:`pack`, with ``doc_ids``, one per piece."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.col("pieces.doc_id").alias("doc_ids"),
        F.aggregate("pieces.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"))


def sequences(pieces: DataFrame, length: int) -> DataFrame:
    """``sequence_id`` of every one of ``pieces`` (``row``, ``size``), with at most ``length`` ids in a sequence."""
    items = placed(pieces, "size", "row")
    left = counts(items, "size", length)  # pieces without a place, by size
    full = left[length]
    smaller = list(accumulate(left, initial=0))
    # Full pieces need no gap. In each size, those of the lowest ranks are left.
    items = items.withColumn("rank", F.col("place") - at(smaller, "size")).drop("place")
    done = [items.filter(F.col("size") == length).select("row", "size", F.col("rank").alias("sequence_id"))]
    left[length], opened = 0, full
    gaps = pieces.sparkSession.createDataFrame([], "sequence_id bigint, room bigint")
    rooms = [0] * (length + 1)
    while any(left):
        most, widest = largest(left), largest(rooms)
        unfit = [(size, left[size]) for size in range(widest + 1, most + 1)]
        if new := max(-(-sum(size * n for size, n in unfit) // length), sum(n for size, n in unfit if 2 * size > length)):
            fresh = pieces.sparkSession.range(opened, opened + new).select(F.col("id").alias("sequence_id"), F.lit(length).cast("long").alias("room"))
            gaps, opened, rooms[length] = gaps.union(fresh), opened + new, rooms[length] + new
        matched = written(best_fits(items, left, placed(gaps, "room", "sequence_id"), rooms, most), "packed-pieces")
        done.append(matched.select("row", "size", "sequence_id"))
        left = [n - taken for n, taken in zip(left, counts(matched, "size", length))]
        change = gaps.union(matched.select("sequence_id", -F.col("size")))
        gaps = written(change.groupBy("sequence_id").agg(F.sum("room").alias("room")).filter("room > 0"), "gaps")
        rooms = counts(gaps, "room", length)
    return reduce(DataFrame.union, done)


def best_fits(items: DataFrame, left: list[int], gaps: DataFrame, rooms: list[int], most: int) -> DataFrame:
    """The pieces that find a gap in one round, each with its ``sequence_id``; ``most`` is the size of the largest piece left.

    ``gaps`` has ``sequence_id``, ``room`` and ``place`` in the order of rooms.
    """
    sizes = range(len(left))
    least = most // 2 + 1
    taking = [n if size >= least else 0 for size, n in enumerate(left)]
    fitting = list(accumulate(taking))  # pieces of a size or a smaller one
    # A gap has one slot, or as many equal ones as the largest piece fits into it.
    slots = [max(1, room // most) for room in sizes]
    widths = [room // n for room, n in zip(sizes, slots)]
    by_width = [0] * len(left)
    within = []  # slots of the same width in smaller gaps
    for room in sizes:
        within.append(by_width[widths[room]])
        by_width[widths[room]] += rooms[room] * slots[room]
    narrower = list(accumulate(by_width, initial=0))
    gaps_before = list(accumulate(rooms, initial=0))

    pieces = items.filter((F.col("size") >= least) & (F.col("rank") < at(left, "size"))).select(
        (at([fitting[size] - taking[size] - narrower[size] + 1 for size in sizes], "size") + F.col("rank")).alias("level"),
        F.col("size").alias("at"), F.lit(0).alias("gap"), "row", F.lit(None).cast("long").alias("sequence_id"))
    number = F.explode(F.sequence(F.lit(0), at(slots, "room") - 1)).alias("slot")
    first = at([fitting[widths[room]] - narrower[widths[room]] - within[room] for room in sizes], "room")
    before = (F.col("place") - at(gaps_before, "room")) * at(slots, "room")
    openings = gaps.select("*", number).filter(at(widths, "room") >= least).select(
        (first - before - F.col("slot")).alias("level"), at(widths, "room").alias("at"), F.lit(1).alias("gap"),
        F.lit(None).cast("long").alias("row"), "sequence_id")
    # On one level pieces and gaps alternate, so there are at most two for each size.
    previous = Window.partitionBy("level").orderBy("at", "gap")
    matched = pieces.union(openings).select("sequence_id", F.lag("row").over(previous).alias("row"), F.lag("at").over(previous).alias("size"))
    return matched.filter("sequence_id is not null and row is not null")


def at(values: list[int], place: str) -> Column:
    """The number in ``values`` at the place that a column gives."""
    return number_at(values, F.col(place))


def counts(rows: DataFrame, column: str, most: int) -> list[int]:
    """How many ``rows`` hold each number from 0 to ``most`` in ``column``."""
    found = dict(rows.groupBy(column).count().collect())
    return [found.get(number, 0) for number in range(most + 1)]


def largest(numbers: list[int]) -> int:
    """The highest place that isn't 0."""
    return max((place for place, n in enumerate(numbers) if n), default=0)
