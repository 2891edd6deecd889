"""Mixing document sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates *r* between
0 and ``MOST`` whose expected words meet the target, the chosen ones are closest
in relative entropy to taking every document once. They have the closed form

    r = MOST * t / (MOST - 1 + t),    t = exp(dual * size / mean size),

an exponential tilt by document size. The dual value of each source is the root
of a convex problem's gradient; Newton steps over the histogram of sizes find it.
The rates are then rounded to whole copies so that the words of each source stay
near its target. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualedger.sources.shared import written

WEIGHTS = (5, 2, 1)
MOST = 3
WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-4
NEWTON_STEPS = 100
LARGE_SHARE = 1e-3
"""A document with more than this share of its source's words is rounded one by one; at most 1 / LARGE_SHARE are."""
SHARDS = 1024
"""Documents of one source and size are ranked in so many parts, so that many equal documents spread over tasks."""


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, order: str = "doc_id") -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``; other columns are ignored).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the words of all documents; no target exceeds ``MOST`` times its source's
    words. Returns ``doc_id``, ``size`` (words; null text: 0), ``source_size``,
    ``target``, ``copies`` (0 to ``MOST``) and ``taken`` (copies times size).
    Documents without words are taken once. Repeated rows are counted and
    rounded as rows of their own. Which of several documents of one size get another
    copy follows from the column ``order``, so reruns give the same result.
    """
    rows = written(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col(order).alias("order"), F.pmod(F.xxhash64(order), F.lit(SHARDS)).alias("shard")), "document-sizes")
    parts = written(rows.groupBy("source", "size", "shard").agg(F.count("*").alias("n")), "size-parts")
    histogram = written(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "size-histogram")
    sources = written(source_targets(histogram, weights), "source-targets")
    cells = whole_copies(histogram, balance(histogram, sources))
    before = Window.partitionBy("source", "size").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shares = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n").join(cells, ["source", "size"])
    rank = F.row_number().over(Window.partitionBy("source", "size", "shard").orderBy("order", "doc_id")) + F.col("before")
    return rows.join(written(shares, "copies"), ["source", "size", "shard"]).withColumn(
        "copies", F.floor(F.col("all_copies") / F.col("n")) + (rank <= F.col("all_copies") % F.col("n")).cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def source_targets(histogram: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``source_size`` and ``target`` words of every source, from the numbers ``n`` of documents by ``source`` and ``size``."""
    sizes = histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy((F.col("source") == "").asc(), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.lit(list(weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # A source is capped while the words per unit of weight left for it and all later ones exceed its own limit.
    limit = MOST * F.col("source_size") / F.col("weight")
    earlier = every.orderBy(limit, "source").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda value: F.coalesce(F.sum(value).over(earlier), F.lit(0))
    level = (F.sum("source_size").over(every) - MOST * so_far(F.col("source_size"))) / (
        F.sum("weight").over(every) - so_far(F.col("weight")))
    levelled = weighed.withColumns({"level": level, "limit": limit})
    return levelled.withColumn("level", F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "source", "level"))).over(every)["level"]).select(
        "source", "docs", "source_size", F.least(F.lit(MOST) * F.col("source_size"), F.col("level") * F.col("weight")).cast("double").alias("target"))


def rate(dual: Column, size: Column, mean: Column) -> Column:
    """Copies a document of ``size`` words gets on average; ``dual`` null: as many as allowed."""
    falling = F.exp(-dual * size / mean)
    return F.when(dual.isNull(), F.lit(float(MOST))).otherwise(MOST / (1 + (MOST - 1) * falling))


def balance(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with the ``dual`` value at which the expected words of each one meet its target.

    A Newton step that would leave the interval known to hold the root is
    replaced by its middle, or doubled while one end is open. Sources that need
    every document ``MOST`` times, or have no words, need no search and get null.
    """
    size, mean, dual = F.col("size"), F.col("source_size") / F.col("docs"), F.col("dual")
    share = rate(dual, size, mean)
    words = F.col("n") * size
    searched = (F.col("source_size") > 0) & (F.col("target") < MOST * F.col("source_size") * (1 - TOLERANCE))
    state = written(sources.select("*", F.when(searched, F.lit(0.0)).alias("dual"), F.lit(None).cast("double").alias("low"),
                                   F.lit(None).cast("double").alias("high"), F.lit(False).alias("met")), "duals")
    for _ in range(NEWTON_STEPS):
        if state.filter("dual is not null and not met").isEmpty():
            return state.select(*sources.columns, "dual")
        sums = histogram.join(state.filter("dual is not null and not met"), "source").groupBy("source").agg(
            F.sum(words * share).alias("expected"), F.sum(words * size / mean * share * (1 - share / MOST)).alias("slope"))
        gap = F.col("expected") - F.col("target")
        low = F.when(gap < 0, dual).otherwise(F.col("low"))
        high = F.when(gap > 0, dual).otherwise(F.col("high"))
        newton = dual - gap / F.col("slope")
        inside = (F.col("low").isNull() | (newton > F.col("low"))) & (F.col("high").isNull() | (newton < F.col("high")))
        reach = 1 + 2 * F.abs(dual)
        step = F.when(inside & (F.abs(newton - dual) <= reach), newton).when(
            F.col("low").isNull(), dual - reach).when(F.col("high").isNull(), dual + reach).otherwise((F.col("low") + F.col("high")) / 2)
        # Rounded, so that the order in which rows are summed can't show in the result.
        state = written(state.join(sums, "source", "left").withColumns(
            {"met": F.col("met") | F.coalesce(F.abs(gap) <= TOLERANCE * F.col("target"), F.lit(False)), "low": low, "high": high}).withColumn(
            "dual", F.when(F.col("met"), dual).otherwise(F.round(step, 9))).drop("expected", "slope"), "duals")
    raise RuntimeError("the rates of some source did not settle")


def whole_copies(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Whole number ``all_copies`` for the ``n`` documents of each ``source`` and ``size``.

    Large documents go first, from the largest down: each gets the copies that
    bring the words taken so far closest to those expected so far. What remains
    is spread over the others' rates, and these are rounded along their running sum.
    """
    cells = histogram.join(sources, "source").withColumn(
        "rate", F.when(F.col("size") == 0, F.lit(1.0)).otherwise(rate(F.col("dual"), F.col("size"), F.col("source_size") / F.col("docs"))))
    large = F.col("size") > LARGE_SHARE * F.col("source_size")
    cell = F.struct(F.col("size").cast("double").alias("size"), F.col("n").cast("double").alias("n"), "rate")
    one_by_one = F.aggregate(
        F.reverse(F.array_sort(F.collect_list(F.when(large, cell)))),
        F.struct(F.lit(0.0).alias("due"), F.lit([]).cast("array<struct<size:double,copies:double>>").alias("done")),
        lambda state, x: _take(state, x))
    by_source = cells.groupBy("source").agg(
        one_by_one.alias("large"), F.sum(F.when(~large, F.col("n") * F.col("size") * F.col("rate"))).alias("small_words"))
    planned = cells.join(by_source, "source")
    eased = F.least(F.lit(float(MOST)), F.greatest(F.lit(0.0), F.col("rate") * (1 + F.col("large.due") / F.col("small_words"))))
    counted = F.when(large, F.lit(0.0)).when(F.col("size") == 0, F.col("n").cast("double")).otherwise(F.coalesce(eased, "rate") * F.col("n"))
    running = Window.partitionBy("source").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = planned.withColumn("counted", counted).withColumn("sum", F.round(F.sum("counted").over(running), 6))
    previous = F.coalesce(F.lag("sum").over(Window.partitionBy("source").orderBy(F.col("size").desc())), F.lit(0.0))
    chosen = F.filter("large.done", lambda x: x["size"] == F.col("size"))[0]["copies"]
    copies = F.when(large, chosen).otherwise(F.least(MOST * F.col("n"), F.round("sum") - F.round(previous)))
    return sums.select("source", "size", "n", "source_size", "target", copies.cast("long").alias("all_copies"))


def _take(state: Column, cell: Column) -> Column:
    """Add the nearest whole number of copies of one size to ``state``; what they miss stays due."""
    due = state["due"] + cell["n"] * cell["size"] * cell["rate"]
    copies = F.greatest(F.lit(0.0), F.least(MOST * cell["n"], F.round(due / cell["size"])))
    return F.struct((due - copies * cell["size"]).alias("due"),
                    F.concat(state["done"], F.array(F.struct(cell["size"].alias("size"), copies.alias("copies")))).alias("done"))
