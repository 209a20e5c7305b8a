"""Global order positions without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY sends every row to a single
task. Instead the rows are range-partitioned and sorted on the order column,
each row learns its (partition, index-in-partition) pair, the per-partition
row counts (one small row per partition) are summed into starting offsets,
and the position is the partition's offset plus the row's index.

The sorted, numbered rows are checkpointed into the shared checkpoint folder
first, so the counts and the final join see exactly the same numbering even
if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART_SHIFT = 33
_INDEX_MASK = (1 << _PART_SHIFT) - 1


def with_global_position(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order_col`` ascending.

    ``order_col`` must be unique (ties would get an arbitrary but distinct
    order). The broadcast offsets table has one row per partition, so its size
    is bounded by the partition count, not by the data.
    """
    numbered = (df.repartitionByRange(order_col)
                .sortWithinPartitions(order_col)
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _PART_SHIFT)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    joined = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_start") + F.col("_pos").bitwiseAND(F.lit(_INDEX_MASK)) + 1
    return joined.withColumn(name, position.cast("int")).drop("_pos", "_part", "_start")


def with_small_position(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Position within a result already bounded by a limit (at most a few thousand rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(order_col)).cast("int"))
