"""Shards of nearly equal size, cut from key ranges at sampled splitters.

Rows are ordered by a hash of their group, so that equal texts are neighbours. A sample
in which a row's chance grows with its size gives the quantiles of that order, and these
split the rows into ranges that one task each can sort. A group that spans several
quantiles is subdivided by a hash of the row. Exact sums over the ranges then turn each
row's place in its range into its place among all bytes, and shards are equal stretches
of these. All steps are built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.tables import saved

#: Sampled rows for each range, and rows that a range is meant to hold at most.
SAMPLES = 64
RANGE_ROWS = 4_000_000


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """At most ``ranges`` - 1 values of ``place`` between ranges of about equal size."""
    chance = F.col("size") * (SAMPLES * ranges / total)
    drawn = F.shiftrightunsigned(F.xxhash64("place", F.lit(1)), 11) / F.lit(float(1 << 53)) < chance
    wanted = [i / ranges for i in range(1, ranges)]
    found = (rows.where(drawn).agg(F.percentile("place", F.lit(wanted), F.greatest(F.round(chance), F.lit(1)).cast("int")))
             .first()[0]) or []
    cuts, group = [], None
    for cut in map(int, found):
        # The first cut within a group moves to its start: only groups that hold several are divided.
        cuts.append(cut if cut >> 32 == group else cut >> 32 << 32)
        group = cut >> 32
    return sorted(set(cuts))


def _range_of(cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are not above ``place``, by binary search."""
    depth = len(cuts).bit_length()
    padded = F.lit(cuts + [(1 << 63) - 1] * ((1 << depth) - len(cuts))).cast("array<long>")

    def step(at: Column, width: Column) -> Column:
        return F.when(F.element_at(padded, at + width) <= F.col("place"), at + width).otherwise(at)

    return F.aggregate(F.lit([1 << k for k in reversed(range(depth))]).cast("array<int>"), F.lit(0), step)


def shard_by_size(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps,
    within the shard).

    ``rows`` has ``size`` (long, at least 1) and ``group`` (long). Rows of one group share
    a shard unless the group is larger than the largest row and than a hundredth of a
    shard; such groups are cut into pieces of that size. The sums of ``size`` in two
    shards differ by about one piece. An empty table gives an empty result. Columns other
    than ``size`` and ``group`` only break ties; ``place``, ``shard`` and ``slot`` must be
    free."""
    names = rows.columns
    tie = F.xxhash64(*(c for c in names if c not in ("size", "group")))
    placed = saved(rows.withColumn("place", F.shiftleft(F.shiftright(F.xxhash64("group"), 32), 32)
                                   .bitwiseOR(tie.bitwiseAND(F.lit(0xFFFFFFFF)))))
    total, most, count = placed.agg(F.sum("size"), F.max("size"), F.count("*")).first()
    if not count:
        return rows.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long"))
    piece = max(most, total // (100 * shards))
    cuts = _splitters(placed, total, max(8 * shards, -(-count // RANGE_ROWS)))
    ranged = placed.withColumn("_range", _range_of(cuts)) if cuts else placed.withColumn("_range", F.lit(0))

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
              .select("_range", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("_bytes"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows")))
    order = Window.partitionBy("_range").orderBy("place", *(c for c in names if c not in ("size", "group")))
    group = Window.partitionBy("_range", F.shiftright("place", 32))
    part = Window.partitionBy("_range", F.shiftright("place", 32), "_piece")
    middle = F.min("_at").over(part) + F.max(F.col("_at") + F.col("size")).over(part)
    cut = saved(ranged.join(starts, "_range")
                .withColumn("_at", F.col("_bytes") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
                .withColumn("_row", F.col("_rows") + F.row_number().over(order) - 1)
                .withColumn("_piece", F.floor((F.col("_at") - F.min("_at").over(group)) / piece))
                .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * (shards / 2 / total))).cast("int"))
                .select(*names, "shard", "_row"))
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (cut.join(F.broadcast(first), "shard")  # one row per shard
            .select(*names, "shard", (F.col("_row") - F.col("_first")).alias("slot")))
