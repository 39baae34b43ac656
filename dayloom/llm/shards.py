"""Spread documents over shards of nearly equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so copies stand together. A
sample that favours large documents gives splitters, which cut the order into
ranges of similar bytes; ranges that turn out overfull are cut again. Running
sums within ranges, carried over from range to range, place every document in
its shard and slot without sorting the corpus in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm.corpus import documents, written

SHARDS = 16
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 50      # expected; bounds what the driver receives
OVERFULL = 2                # times the mean bytes of a range
GROUP_SHARE = 0.01          # of a shard: larger groups of copies may be spread over shards


def range_number(bounds: list[tuple[int, int]], width: int = 32) -> Column:
    """Number of the range of (``text_key``, ``tie``), by comparing with ``width`` bounds at a time."""
    place = F.struct("text_key", "tie")
    as_array = lambda part: F.array(*[F.struct(F.lit(a).cast("long").alias("text_key"),
                                               F.lit(b).cast("long").alias("tie")) for a, b in part])
    below = lambda array: F.size(F.filter(array, lambda b: b <= place))
    if not bounds:
        return F.lit(0)
    blocks = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    block = below(as_array([b[0] for b in blocks]))
    return F.when(block == 0, 0).otherwise(
        (block - 1) * width + below(F.element_at(F.array(*[as_array(b) for b in blocks]),
                                                 F.greatest(block, F.lit(1)))))


def quantile_bounds(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Bounds between ``ranges`` ranges of similar bytes, from a sample drawn by size.

    A bound inside a group of copies moves to the group's start, unless the
    group spans several ranges.
    """
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    drawn = sorted((r.text_key, r.tie) for r in
                   rows.where(F.rand(7) < F.col("size") * rate).select("text_key", "tie").collect())
    cuts = [drawn[i * len(drawn) // ranges] for i in range(1, ranges)] if drawn else []
    keys = [key for key, _ in cuts]
    lowest = -(1 << 63)
    return [(key, tie if keys.count(key) > 1 else lowest) for key, tie in cuts]


def range_totals(rows: DataFrame, bounds: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Bytes and documents of each range."""
    found = rows.groupBy(range_number(bounds).alias("range")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"))
    return {r.range: (r.size, r.rows) for r in found.collect()}


def splitters(rows: DataFrame, shards: int) -> tuple[list[tuple[int, int]], dict[int, tuple[int, int]]]:
    """Bounds of ranges with at most ``OVERFULL`` times the mean bytes where that is possible."""
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first().size
    wanted = shards * RANGES_PER_SHARD
    bounds = sorted(set(quantile_bounds(rows, total, wanted)))
    totals = range_totals(rows, bounds)
    full = [r for r, (size, _) in totals.items() if size > OVERFULL * total / wanted]
    if full:
        inside = rows.where(range_number(bounds).isin(full))
        size = sum(totals[r][0] for r in full)
        more = quantile_bounds(inside, size, 2 * max(round(size * wanted / total), 1))
        bounds = sorted(set(bounds).union(more))
        totals = range_totals(rows, bounds)
    return bounds, totals


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``.

    The size is the text's UTF-8 bytes plus one, so null and empty texts count
    too. Shards differ by about one document or small group of copies. Slots run
    from 0 without gaps. Repeated rows are placed each for itself; an empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("text_key"),
        F.xxhash64("doc_id").alias("tie")), "document-sizes")
    bounds, totals = splitters(rows, shards)
    number = len(bounds) + 1
    sizes, counts = ([totals.get(r, (0, 0))[i] for r in range(number)] for i in (0, 1))
    total = max(sum(sizes), 1)
    before = lambda values: F.element_at(F.array(*[F.lit(sum(values[:r])).cast("long") for r in range(number)]),
                                         F.col("range") + 1)
    in_range = Window.partitionBy("range")
    in_order = in_range.orderBy("text_key", "tie", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy("range", "text_key")
    placed = rows.withColumn("range", range_number(bounds)).select(
        "doc_id", "size", "text_crc32",
        (before(counts) + F.row_number().over(in_range.orderBy("text_key", "tie", "doc_id"))).alias("rank"),
        (before(sizes) + F.sum("size").over(in_order)).alias("end"),
        (before(sizes) + F.sum("size").over(in_range.orderBy("text_key"))).alias("group_end"),
        F.sum("size").over(copies).alias("group_size"))
    together = F.col("group_size") <= F.lit(GROUP_SHARE * total / shards)
    middle = F.when(together, F.col("group_end") - F.col("group_size") / 2).otherwise(
        F.col("end") - F.col("size") / 2)
    shard = F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")
    placed = written(placed.select("doc_id", "size", "text_crc32", "rank", shard.alias("shard")), "shard-places")
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document under the law of equal bytes."""
    found = sharded(documents(spark, tables_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
