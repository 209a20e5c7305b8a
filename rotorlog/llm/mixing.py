"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as they may be
repeated, and is served at a rate in proportion to its target. A document's
virtual finish time is the number of words its source has queued up to its end,
divided by the source's target. All queues together, sorted by finish time, are
the mix: at any point, each source has had its share up to a document. The mix
is cut where the total budget is served; that falls at virtual time 1 for every
source, and the document in service then counts with the words served by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved
from rotorlog.llm.totals import with_running_total

#: Weights that sources take in turn, in the order of their names.
WEIGHTS = (5, 2, 1)
#: Words in the mix per word of input, and how often a document may be used.
BUDGET, REPEATS = 1.5, 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   repeats: int = REPEATS) -> DataFrame:
    """source, source_size, target and start (words of all sources before it) from (source, size).

    Sources go by code point, null last. No target exceeds ``repeats`` times its
    source's size; what it would get beyond that is shared by the others. Sources
    reach that limit in the order of size by weight, so the level at which the
    others stop follows from running sums over that order.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.row_number().over(place) - 1) % len(weights) + 1).cast("double"))
               .withColumn("start", F.sum("source_size").over(place) - F.col("source_size"))
               .withColumn("limit", F.col("source_size") * float(repeats)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    # The level if this source and all later ones stay below their limits.
    level = ((F.sum("source_size").over(whole) * budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (sources.withColumn("level", level)
            # Once one source stays below its limit all later ones do; their own levels are no higher.
            .withColumn("reached", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                                F.col("level"))).over(whole))
            .select("source", "source_size", "start",
                    F.least("limit", F.coalesce(F.col("reached") * F.col("weight"), F.col("limit"))).alias("target")))


def mix(docs: DataFrame, repeats: int = REPEATS, **shares) -> DataFrame:
    """The mix of ``docs`` (doc_id, source, text): a row per use of a document, with its place in the mix.

    Columns: doc_id, row_hash, size (words; 0 for a null text), source,
    source_size, target, copy (0 for the first use), taken (words used), finish
    and position (words of the mix before it). Documents without words and those
    past the cut have taken 0. The order within a source is a hash of doc_id and
    text, so that reruns agree; rows that are equal in both are interchangeable.
    """
    sizes = saved(docs.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes, repeats=repeats, **shares), "targets")
    ordered = sizes.withColumn("last", F.col("source").isNull())
    queued = with_running_total(ordered, ["last", "source", "row_hash", "doc_id"], "size", "before").drop("last")
    served = (queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("begin", F.col("before") - F.col("start") + F.col("copy") * F.col("source_size"))
              .withColumn("taken", F.greatest(F.least(F.col("begin") + F.col("size"), F.floor("target")) - F.col("begin"),
                                              F.lit(0)))
              .withColumn("finish", F.coalesce(F.try_divide(F.col("begin") + F.col("size"), "target"), F.lit(0.0)))
              .drop("_source", "before", "start", "begin"))
    return with_running_total(served, ["finish", "row_hash", "copy"], "taken", "position")
