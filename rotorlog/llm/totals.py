"""Running totals over a whole ordered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved


def with_running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row in ``order``.

    Rows are range-partitioned and sorted; each partition adds up its own, and
    the sums of the partitions before it, one small row each, make its start.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", _part int, _before long"

    def add_up(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = np.cumsum(batch[value].to_numpy(zero_copy_only=False), dtype=np.int64) + total
            before = np.concatenate([[total], sums[:-1]])[:len(sums)]
            total = int(sums[-1]) if len(sums) else total
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(sums), part, np.int32)), pa.array(before)],
                                  names=[*batch.schema.names, "_part", "_before"])

    parts = saved(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, schema), "running-totals")
    starts = (parts.groupBy("_part").agg(F.sum(value).alias("_sum"))
              .select("_part", F.coalesce(F.sum("_sum").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start")))
    return (parts.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_before")).drop("_part", "_start", "_before"))
