"""What changes over loads and operations: table changes, recurring exceedances, drifting parameters, idle times.

Operations of an aircraft are ordered by their start. Nothing here sends all rows of an
aircraft to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.operators.running import with_earlier
from rotorlog.operators.series import equal_lengths
from rotorlog.sources.store import latest_first

AIRCRAFT = ["fleet_id", "sn"]


def changes(versions: DataFrame, fields: list[str]) -> DataFrame:
    """Inserts and updates that each load brought, from all stored versions of a keyed table.

    A load's row of a key is its greatest tuple of ``fields``. It is an 'insert' if no
    earlier load had the key, an 'update' if any field differs from the row of the load before.
    """
    of_load = Window.partitionBy("row_key", "load_id").orderBy(*latest_first(fields))
    by_load = Window.partitionBy("row_key").orderBy("load_id")
    # One exchange by key serves both windows.
    offered = (versions.select("row_key", "load_id", *fields).repartition("row_key")
               .withColumn("_place", F.row_number().over(of_load)).filter("_place = 1"))
    compared = offered.withColumn("_before", F.lag(F.struct(*fields)).over(by_load))
    differ = F.array_compact(F.array(*[
        F.when(F.col("_before").isNull() | ~F.col(name).eqNullSafe(F.col(f"_before.{name}")), F.lit(name)) for name in fields]))
    return (compared.withColumn("changed_fields", differ).filter(F.size("changed_fields") > 0)
            .select("load_id", "row_key", F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"),
                    "changed_fields", *fields))


def recurring_exceedances(events: DataFrame) -> DataFrame:
    """Unbroken runs of two or more operations of an aircraft that all show an exceedance of the same event.

    Operations are counted per aircraft, and those with the exceedance per event. The
    difference of the two counts stays the same within a run and grows where one ends.
    """
    operations = with_earlier(events.select(*AIRCRAFT, "op_ms").distinct(), AIRCRAFT, "op_ms", "op_ms")
    shown = events.filter(F.col("exceedance") == "1").groupBy(*AIRCRAFT, "event_id", "op_ms").agg(F.count("*").alias("events"))
    counted = with_earlier(shown, [*AIRCRAFT, "event_id"], "op_ms", "op_ms").withColumn("_place", F.col("earlier.n")).drop("earlier")
    runs = counted.join(operations, [*AIRCRAFT, "op_ms"]).withColumn("_run", F.col("earlier.n") - F.col("_place"))
    return (runs.groupBy(*AIRCRAFT, "event_id", "_run")
            .agg(F.min("op_ms").alias("first_op_ms"), F.max("op_ms").alias("last_op_ms"),
                 F.count("*").alias("operations"), F.sum("events").alias("events"))
            .filter("operations > 1").drop("_run"))


def param_trends(unpacked: DataFrame) -> DataFrame:
    """Mean of each parameter in each operation beside those of the aircraft's earlier operations.

    Chunks are summed up before anything is shuffled. Only valid and finite samples count.
    """
    good = F.transform(F.filter(F.arrays_zip("valid", "values"), lambda s: s["valid"] & (F.abs(s["values"]) < float("inf"))),
                       lambda s: s["values"].cast("double"))
    chunks = unpacked.filter(equal_lengths()).select(*AIRCRAFT, "param_id", "op_ms", good.alias("good")).filter(F.size("good") > 0)
    levels = (chunks.select(*AIRCRAFT, "param_id", "op_ms", F.size("good").alias("n"),
                            F.aggregate("good", F.lit(0.0), lambda total, x: total + x).alias("total"))
              .groupBy(*AIRCRAFT, "param_id", "op_ms").agg(F.sum("n").alias("n_valid"), (F.sum("total") / F.sum("n")).alias("mean_value")))
    return with_earlier(levels, [*AIRCRAFT, "param_id"], "op_ms", "mean_value").select(
        *AIRCRAFT, "param_id", "op_ms", "n_valid", "mean_value", F.col("earlier.n").alias("prior_operations"),
        F.when(F.col("earlier.n") > 0, F.col("earlier.total") / F.col("earlier.n")).alias("prior_mean"),
        F.col("earlier.least").alias("prior_min"), F.col("earlier.greatest").alias("prior_max"))


def timeline(events: DataFrame, unpacked: DataFrame) -> DataFrame:
    """End of each operation of an aircraft, and the time since all earlier ones had ended (negative: they overlap)."""
    last_events = events.select(*AIRCRAFT, "op_ms", F.col("offset").cast("long").alias("last"))
    last_samples = (unpacked.filter(equal_lengths() & (F.size("offsets") > 0))
                    .select(*AIRCRAFT, "op_ms", F.array_max("offsets").cast("long").alias("last")))
    ends = (last_events.unionByName(last_samples).groupBy(*AIRCRAFT, "op_ms")
            .agg((F.col("op_ms") + F.greatest(F.max("last"), F.lit(0))).alias("end_ms")))
    return with_earlier(ends, AIRCRAFT, "op_ms", "end_ms").select(
        *AIRCRAFT, "op_ms", "end_ms", (F.col("op_ms") - F.col("earlier.greatest")).alias("idle_ms"))


def condition_readings(events: DataFrame) -> DataFrame:
    """row_key, event_id, exceedance, name and value of every reading in the condition text of events.

    The text lists items separated by ';'. A reading is a name, '=' and a plain decimal
    number, with spaces around either; other items are no readings.
    """
    item = F.explode(F.split("lds_data", ";"))
    split = events.select("row_key", "event_id", "exceedance", item.alias("item"))
    number = F.trim(F.regexp_extract("item", r"(?s)\A[^=]*=(.*)\z", 1))
    value = F.when(number.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), number.cast("double"))
    return (split.select("row_key", "event_id", "exceedance", F.trim(F.substring_index("item", "=", 1)).alias("name"), value.alias("value"))
            .filter((F.col("name") != "") & (F.abs("value") < float("inf"))))


def compare_conditions(readings: DataFrame) -> DataFrame:
    """Mean readings of each event's exceedances beside those of its other occurrences; every event counts once."""
    of_event = readings.groupBy("row_key", "event_id", "name").agg(
        F.avg("value").alias("value"), F.max(F.coalesce(F.col("exceedance") == "1", F.lit(False))).alias("exceeds"))
    return of_event.groupBy("event_id", "name").agg(
        F.count_if("exceeds").alias("exceedances"), F.avg(F.when(F.col("exceeds"), F.col("value"))).alias("exceedance_mean"),
        F.count_if(~F.col("exceeds")).alias("others"), F.avg(F.when(~F.col("exceeds"), F.col("value"))).alias("other_mean"))
