"""Parameter series: unpack stored chunks, explode samples, merge and summarise.

A stored chunk holds three packed payloads (validity flags, int32 offsets and
values) for consecutive samples of one parameter in one operation. A series
is every chunk of one (fleet_id, sn, op_ms, series_id, param_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlog.functions.codecs import unpack_chunks

SERIES_KEY = ["fleet_id", "sn", "op_ms", "series_id", "param_id"]

# Parameter whose values are stored as float32; every other parameter holds int32.
FLOAT_PARAM_ID = "1"


def unpack(chunks: DataFrame, float_param_id: str = FLOAT_PARAM_ID) -> DataFrame:
    """Add ``offsets``, ``valid`` and ``values`` arrays decoded from the chunk bytes."""
    is_float = F.coalesce(F.col("param_id") == F.lit(float_param_id), F.lit(False))
    # Otherwise Spark unpacks chunks anew for each filter on their arrays.
    once = unpack_chunks.asNondeterministic()
    arrays = once(F.col("offset_bytes"), F.col("valid_bytes"), F.col("value_bytes"), is_float)
    return (chunks.withColumn("_a", arrays)
            .withColumn("offsets", F.col("_a.offsets"))
            .withColumn("valid", F.col("_a.valid"))
            .withColumn("values", F.col("_a.values"))
            .drop("_a"))


def equal_lengths() -> Column:
    return (F.size("offsets") == F.size("valid")) & (F.size("valid") == F.size("values"))


def samples(unpacked: DataFrame) -> DataFrame:
    """One row per sample of each chunk whose three arrays have equal length."""
    ok = unpacked.filter(equal_lengths())
    exploded = ok.select(*[c for c in ok.columns if c not in ("offsets", "valid", "values")],
                         F.posexplode(F.arrays_zip("offsets", "valid", "values")).alias("position", "s"))
    return (exploded.withColumn("position", F.col("position").cast("int"))
            .withColumn("offset", F.col("s.offsets"))
            .withColumn("valid", F.col("s.valid"))
            .withColumn("value", F.col("s.values"))
            .drop("s"))


def merge(unpacked: DataFrame) -> DataFrame:
    """Merge the equal-length chunks of each series into one offset-ordered set of arrays.

    Samples order by offset, then by the chunk's key offset, then by position
    in the chunk; duplicate offsets are kept. Chunks travel whole through the
    shuffle (not one row per sample), and each series is sorted once.
    """
    ok = unpacked.filter(equal_lengths())
    tagged = ok.select(*SERIES_KEY, F.transform(
        F.arrays_zip("offsets", "valid", "values"),
        lambda s, i: F.struct(s["offsets"].alias("o"), F.col("offset").alias("k"), i.alias("p"),
                              s["valid"].alias("v"), s["values"].alias("x")),
    ).alias("items"))
    grouped = tagged.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_chunks"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return grouped.select(
        *SERIES_KEY, "n_chunks", F.size("items").cast("int").alias("n_samples"),
        F.transform("items", lambda s: s["o"]).alias("offsets"),
        F.transform("items", lambda s: s["v"]).alias("valid"),
        F.transform("items", lambda s: s["x"]).alias("values"),
    )


def align(merged: DataFrame, step_ms: int = 1000, longest_pause_ms: int = 5000) -> DataFrame:
    """The values of all series of an operation at every multiple of ``step_ms``.

    A series keeps the value of its latest valid sample until the next one, for
    ``longest_pause_ms`` at most. Each sample therefore stands for a run of grid
    times that follows from its successor, and no join over times is needed.
    """
    operation = ["fleet_id", "sn", "op_ms"]
    good = merged.select(*SERIES_KEY, F.filter(F.arrays_zip("offsets", "valid", "values"), lambda s: s["valid"]).alias("good"))
    samples = good.select(*SERIES_KEY, F.explode(F.transform("good", lambda s, i: F.struct(
        s["offsets"].cast("long").alias("at"), s["values"].alias("value"),
        F.get("good", i + 1)["offsets"].cast("long").alias("next")))).alias("s"))
    until = F.least(F.col("s.at") + longest_pause_ms, F.col("s.next") - 1)
    first, last = F.ceil(F.col("s.at") / step_ms), F.floor(until / step_ms)
    held = (samples.filter(first <= last)
            .select(*operation, F.explode(F.sequence(first, last)).alias("step"),
                    F.struct("series_id", "param_id", F.col("s.value").alias("value")).alias("of")))
    rows = held.groupBy(*operation, (F.col("step") * step_ms).alias("grid_ms")).agg(F.sort_array(F.collect_list("of")).alias("of"))
    return rows.select(*operation, "grid_ms", F.col("of.series_id").alias("series_ids"),
                       F.col("of.param_id").alias("param_ids"), F.col("of.value").alias("values"))


def value_stats(unpacked: DataFrame) -> DataFrame:
    """Per series: sample counts, range and mean of valid values, and time extent.

    Each equal-length chunk is summarised on its own (counts, min, max, sum),
    then the small per-chunk summaries are combined per series with map-side
    partial aggregation, so no series is ever held whole. A series whose chunks
    are all empty still gets a row, with null value statistics.
    """
    ok = unpacked.filter(equal_lengths())
    valid_vals = F.transform(F.filter(F.arrays_zip("valid", "values"), lambda z: z["valid"]), lambda z: z["values"])
    per_chunk = ok.select(
        *SERIES_KEY,
        F.size("offsets").alias("n"),
        F.size(valid_vals).alias("nv"),
        F.array_min(valid_vals).alias("mn"),
        F.array_max(valid_vals).alias("mx"),
        F.aggregate(valid_vals, F.lit(0.0).cast("double"), lambda acc, x: acc + x).alias("sm"),
        F.array_min("offsets").alias("omin"),
        F.array_max("offsets").alias("omax"),
    )
    agg = per_chunk.groupBy(*SERIES_KEY).agg(
        F.sum("n").cast("int").alias("n_samples"),
        F.sum("nv").cast("int").alias("n_valid"),
        F.min("mn").alias("min_value"),
        F.max("mx").alias("max_value"),
        F.sum("sm").alias("_sum"),
        F.min("omin").alias("first_offset"),
        F.max("omax").alias("last_offset"),
    )
    mean = F.when(F.col("n_valid") > 0, F.col("_sum") / F.col("n_valid"))
    return agg.withColumn("mean_value", mean).select(
        *SERIES_KEY, "n_samples", "n_valid", "min_value", "max_value", "mean_value", "first_offset", "last_offset")


def chunk_quality(unpacked: DataFrame) -> DataFrame:
    """Per chunk: array lengths, invalid flags, truncation and whether offsets ascend."""
    n_off = F.size("offsets")
    ascending = F.when(n_off <= 1, F.lit(True)).otherwise(F.forall(
        F.sequence(F.lit(1), n_off - 1), lambda i: F.get("offsets", i) >= F.get("offsets", i - 1)))
    return unpacked.select(
        "row_key",
        F.size("valid").cast("int").alias("n_flags"),
        n_off.cast("int").alias("n_offsets"),
        F.size("values").cast("int").alias("n_values"),
        F.size(F.filter("valid", lambda v: ~v)).cast("int").alias("n_invalid"),
        "truncated",
        equal_lengths().alias("lengths_equal"),
        ascending.alias("offsets_ascending"),
    )


def gaps(merged: DataFrame, min_gap_ms: int = 5000) -> DataFrame:
    """Consecutive samples of a merged series more than ``min_gap_ms`` apart."""
    n = F.size("offsets")
    pairs = F.when(n < 2, F.array()).otherwise(F.filter(
        F.transform(F.sequence(F.lit(1), n - 1),
                    lambda i: F.struct(F.get("offsets", i - 1).alias("a"), F.get("offsets", i).alias("b"))),
        lambda p: (p["b"].cast("long") - p["a"].cast("long")) > min_gap_ms))
    exploded = merged.select(*SERIES_KEY, F.explode(pairs).alias("g"))
    return exploded.select(
        *SERIES_KEY, F.col("g.a").alias("gap_start"), F.col("g.b").alias("gap_end"),
        (F.col("g.b").cast("long") - F.col("g.a").cast("long")).alias("gap_ms"))


def param_quantiles(sample_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of valid values per parameter.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial sketches
    are built on the map side and only sketches travel, however large a
    parameter's sample count. The rank error is at most ``n / accuracy``.
    """
    valid = sample_rows.filter(F.col("valid"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    agg = valid.groupBy("param_id").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q"))
    return agg.select("param_id", "n_valid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))
