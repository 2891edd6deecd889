"""Row numbers in sorted order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.sources.shared import written

PART_BITS = 33
"""``monotonically_increasing_id`` counts a partition's rows in so many bits, below the partition's number."""


def placed(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``place``, each row's number from 0 when all rows are sorted by the columns ``order``, nulls first.

    Rows are dealt to tasks by ranges of ``order``, so name enough columns to tell apart
    the rows of a large group. The rows are written down, so their numbers stay.
    """
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "placed-rows")
    part = F.shiftright("place", PART_BITS).cast("int")
    sizes = dict(rows.groupBy(part).count().collect())  # one number per partition
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0))
    return rows.withColumn("place", F.col("place").bitwiseAND(F.lit((1 << PART_BITS) - 1)) + number_at(before, part))


def number_at(numbers: list[int], place: Column) -> Column:
    """The one of ``numbers`` at a place; they are passed as one text, as a literal for each takes long to build."""
    return F.get(F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>"), place.cast("int"))
