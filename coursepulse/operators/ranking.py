"""Exact positions and equal-sized tiles without a single-partition window.

``ntile`` or ``row_number`` over a window with no (or a hot) partition key sorts
every row of the group in one task. Here the rows are instead range-partitioned
on (group, order) so that a large group spreads over many partitions, sorted
within each partition, and written to the reliable checkpoint folder so that
the partitioning is fixed. A row's position is then

    rows of its group in earlier partitions + its index within its partition
    - the index of its group's first row in that partition,

which needs only a per-(partition, group) count table: at most one row per
partition for an ungrouped order, and one per group otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root, default_parallelism

POSITION = "_pos"
GROUP_SIZE = "_n"
_PID = "_pid"
_IDX = "_idx"
_FIRST = "_first"
_CNT = "_cnt"
_SHIFT = "_shift"


def positions_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position of the row within its group in ``order``)
    and ``_n`` (its group's size). NULL group keys form their own group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or default_parallelism(spark)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    fixed = (df.repartitionByRange(parts, *keys)
               .sortWithinPartitions(*keys)
               .checkpoint(eager=True))
    pid = F.spark_partition_id()
    # monotonically_increasing_id holds the partition id in its upper 31 bits and
    # the row's index within the partition in the lower 33 bits.
    indexed = fixed.select(
        "*", pid.alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(_IDX))
    counts = indexed.groupBy(_PID, *group_cols).agg(
        F.min(_IDX).alias(_FIRST), F.count(F.lit(1)).alias(_CNT))
    by_group = Window.partitionBy(*group_cols)
    earlier = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    offsets = counts.select(
        F.col(_PID).alias("_opid"),
        *[F.col(c).alias(n) for c, n in zip(group_cols, renamed)],
        (F.coalesce(F.sum(_CNT).over(earlier), F.lit(0)) - F.col(_FIRST)).alias(_SHIFT),
        F.sum(_CNT).over(by_group).alias(GROUP_SIZE))
    if not group_cols:
        # One row per partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = [F.col(_PID) == F.col("_opid")] + [
        F.col(c).eqNullSafe(F.col(n)) for c, n in zip(group_cols, renamed)]
    joined = indexed.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(_IDX) + F.col(_SHIFT)).alias(POSITION),
        F.col(GROUP_SIZE))


def tile_of(position: Column, size: Column, tiles: int) -> Column:
    """Tile number 1..tiles of a 0-based position, as SQL ``NTILE``: consecutive
    tiles whose sizes differ by at most one, the larger ones first."""
    q = F.floor(size / tiles).cast("long")
    r = (size % tiles).cast("long")
    big = r * (q + 1)
    first = F.floor(position / (q + 1)) + 1
    rest = r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def ntile(df: DataFrame, tiles: int, order: Sequence[Column], out_col: str,
          group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the NTILE(tiles) of each row over ``order`` within its group."""
    ranked = positions_within(df, group_cols, order, num_partitions)
    return ranked.select(
        *df.columns, tile_of(F.col(POSITION), F.col(GROUP_SIZE), tiles).alias(out_col))
