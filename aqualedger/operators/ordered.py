"""Ordered per-key computations that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The
helpers here split each key's rows into chunks by a numeric ordering column
(ids or sequence numbers), compute per-chunk results in parallel, and combine
them with a small window over one summary row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK = 1 << 16


def join_back(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-(key, chunk) summary rows back onto the rows; NULL keys match NULL keys."""
    renamed = summary.select(*[F.col(c).alias(f"_s_{c}") for c in summary.columns])
    cond = None
    for k in [*keys, "_chunk"]:
        c = rows[k].eqNullSafe(renamed[f"_s_{k}"])
        cond = c if cond is None else cond & c
    out = rows.join(renamed, cond, "inner")
    extra = [c for c in summary.columns if c not in (*keys, "_chunk")]
    return out.select(*rows.columns, *[F.col(f"_s_{c}").alias(c) for c in extra])


def keyed_row_number(df: DataFrame, keys: list[str], order_col: str, out: str = "rn",
                     chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: 1-based rank of each row among rows with equal ``keys``, by ``order_col``.

    ``order_col`` must be a unique non-NULL integer (an id or seq); NULL keys form one group. Rows are
    chunked by ``order_col div chunk``; the rank is the number of the key's rows
    in earlier chunks plus the row number inside the chunk.
    """
    c = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    sizes = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    return (join_back(c, offsets, keys)
            .withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
            .drop("_chunk", "_offset"))


def keyed_running_sum(df: DataFrame, keys: list[str], order_cols: list[str], value: str, out: str,
                      chunk_col: str, chunk: int = DEFAULT_CHUNK, inclusive: bool = False) -> DataFrame:
    """Add ``out``: sum of ``value`` over earlier rows of the same key (also the row itself if ``inclusive``).

    ``chunk_col`` is a non-NULL integer that grows with ``order_cols`` (such as
    a sequence number); rows are chunked by ``chunk_col div chunk``.
    """
    end = 0 if inclusive else -1
    zero = F.lit(0).cast(df.schema[value].dataType)
    c = df.withColumn("_chunk", F.floor(F.col(chunk_col) / F.lit(chunk)))
    sums = c.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_chunk", F.sum("_s").over(before).alias("_offset"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    return (join_back(c, offsets, keys)
            .withColumn(out, F.coalesce(F.col("_offset"), zero) + F.coalesce(F.sum(value).over(inner), zero))
            .drop("_chunk", "_offset"))


def keyed_earlier_max(df: DataFrame, keys: list[str], order_col: str, value: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: largest ``value`` among earlier rows of the same key by the integer ``order_col`` (NULL for the first)."""
    c = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    tops = c.groupBy(*keys, "_chunk").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (join_back(c, tops.select(*keys, "_chunk", F.max("_m").over(before).alias("_top")), keys)
            .withColumn(out, F.greatest("_top", F.max(value).over(inner))).drop("_chunk", "_top"))


def keyed_lag(df: DataFrame, keys: list[str], order_cols: list[str], value: str, out: str, chunk: Column) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order_cols`` order (NULL for the first).

    ``chunk`` is an integer expression that never decreases along
    ``order_cols`` (such as the day of a timestamp). Inside a chunk the lag is a
    window over (key, chunk); the first row of a chunk takes the last value of
    the key's previous non-empty chunk, found with a window over one summary
    row per (key, chunk).
    """
    c = df.withColumn("_chunk", chunk)
    order = F.struct(*[F.col(x) for x in order_cols])
    lasts = c.groupBy(*keys, "_chunk").agg(F.max_by(F.col(value), order).alias("_lag_last"))
    prev_w = Window.partitionBy(*keys).orderBy("_chunk")
    carry = lasts.select(*keys, "_chunk", F.lag("_lag_last").over(prev_w).alias("_lag_carry"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    first_in_chunk = F.row_number().over(inner) == 1
    return (join_back(c, carry, keys)
            .withColumn(out, F.when(first_in_chunk, F.col("_lag_carry")).otherwise(F.lag(value).over(inner)))
            .drop("_chunk", "_lag_carry"))


def keyed_running_count(df: DataFrame, keys: list[str], order_cols: list[str], flag: Column, out: str,
                        chunk: Column) -> DataFrame:
    """Add ``out``: how many rows of the same key, up to and including this one, have ``flag`` true.

    Used to number the segments of a per-key fold: a row that resets the
    state starts a new segment, and segments can then be folded in parallel.
    ``chunk`` is an integer expression that never decreases along ``order_cols``.
    """
    c = df.withColumn("_flag", F.when(flag, F.lit(1)).otherwise(F.lit(0))).withColumn("_chunk", chunk)
    sums = c.groupBy(*keys, "_chunk").agg(F.sum("_flag").alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_chunk", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (join_back(c, offsets, keys)
            .withColumn(out, (F.col("_offset") + F.sum("_flag").over(inner)).cast("bigint"))
            .drop("_flag", "_chunk", "_offset"))


def keyed_first_reaching(marks: DataFrame, points: DataFrame, keys: list[str], level: str, time: str, out: str,
                         width: int = 10_000_000) -> DataFrame:
    """Add ``out`` to ``marks``: the earliest ``time`` of a row of ``points`` with equal keys and at least the mark's ``level``.

    Both are ordered together from the highest level down, in chunks of
    ``width``; a chunk takes over the earliest time of the chunks above it.
    """
    both = marks.withColumn("_mark", F.lit(True)).unionByName(
        points.select(*keys, level, F.col(time).alias("_time"), F.lit(False).alias("_mark")), allowMissingColumns=True).withColumn(
        "_chunk", F.floor(F.col(level) / F.lit(width)).cast("bigint"))
    firsts = both.groupBy(*keys, "_chunk").agg(F.min("_time").alias("_t"))
    above = Window.partitionBy(*keys).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*keys, "_chunk", F.min("_t").over(above).alias("_above"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(F.desc(level), "_mark").rowsBetween(Window.unboundedPreceding, 0)
    return (join_back(both, carried, keys).withColumn(out, F.least(F.min("_time").over(inner), "_above"))
            .filter("_mark").select(*marks.columns, out))


def day_number(ts: Column) -> Column:
    """Whole days since the epoch of a wall-clock timestamp: a chunk that grows with time."""
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / 86400).cast("bigint")


def fold_partitions(spark) -> int:
    """Partitions for a Python fold: the shuffle partition count, fixed so that no small input is merged into one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
