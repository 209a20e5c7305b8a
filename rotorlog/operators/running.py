"""Summaries over all earlier rows of a group, however large the group.

A window over a group sends all of its rows to one task. Here rows are dealt out by
ranges of group and order, so a large group lies in several parts that follow each
other. Each part is summed up by itself, and the few sums of the parts before it are
added to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(df: DataFrame, group: list[str], order: str, value: str) -> DataFrame:
    """Add ``earlier``: n, total, least and greatest of ``value`` over rows of the group with a smaller ``order``.

    ``order`` is unique within a group. With no earlier row, n is 0 and the others are null.
    """
    # Written out, so that a retried task can't draw the ranges anew.
    parts = (df.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id())
             .withColumn("_value", F.col(value)).checkpoint())
    summaries = {"n": F.count("_value"), "total": F.sum("_value"), "least": F.min("_value"), "greatest": F.max("_value")}
    within = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = parts.withColumn("_within", F.struct(*[f.over(within).alias(name) for name, f in summaries.items()]))

    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    of_part = parts.groupBy("_part", *group).agg(*[f.alias(f"_{name}") for name, f in summaries.items()])
    earlier_parts = of_part.select("_part", *group, F.struct(
        F.sum("_n").over(before).alias("n"), F.sum("_total").over(before).alias("total"),
        F.min("_least").over(before).alias("least"), F.max("_greatest").over(before).alias("greatest")).alias("_before"))

    both = lambda name: (F.col(f"_within.{name}"), F.col(f"_before.{name}"))
    added = lambda name: F.coalesce(both(name)[0] + both(name)[1], *both(name))
    # Group columns may hold nulls, which a plain join would lose.
    same = F.lit(True)
    for column in ["_part", *group]:
        same = same & rows[column].eqNullSafe(earlier_parts[column])
    return (rows.join(earlier_parts, same).select(
        *[rows[column] for column in df.columns],
        F.struct(F.coalesce(added("n"), F.lit(0)).alias("n"), added("total").alias("total"),
                 F.least(*both("least")).alias("least"), F.greatest(*both("greatest")).alias("greatest")).alias("earlier")))
