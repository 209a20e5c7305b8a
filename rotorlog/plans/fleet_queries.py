"""Jobs across both keyed tables: census, skew, cells, ingest audit and context.

Each function takes a Spark session and the input folder and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlog import schemas
from rotorlog.functions import codecs, keys
from rotorlog.operators import cells, census, keying, search, series
from rotorlog.plans import event_queries
from rotorlog.plans.event_queries import event_rows
from rotorlog.plans.series_queries import series_rows
from rotorlog.plans.warehouse import Warehouse
from rotorlog.sources import feeds

EVENT_CELLS = len(schemas.EVENT_FIELDS)
SERIES_CELLS = len(schemas.SERIES_CELLS)

# Lines landing later than this after their operation count as late.
LATE_AFTER_MS = 72 * 3600 * 1000

# Samples within this many milliseconds of an exceedance event are its context.
CONTEXT_MS = 5000


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Visible rows and cells of the event and series tables, over all keys."""
    # Every key has one visible row, so distinct keys count them without reading any payload.
    wh = Warehouse.of(spark, folder)
    return census.census(wh.events.stored().select("row_key").distinct(), "event", EVENT_CELLS).unionByName(
        census.census(wh.series.stored().select("row_key").distinct(), "series", SERIES_CELLS))


def census_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and cells of each table per salt prefix."""
    return census.census_by_salt(event_rows(spark, folder), "event", EVENT_CELLS).unionByName(
        census.census_by_salt(series_rows(spark, folder), "series", SERIES_CELLS))


def approx_table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rows, aircraft and operations of each table, without resolving versions."""
    wh = Warehouse.of(spark, folder)
    return census.approx_census(wh.events.stored(), "event").unionByName(
        census.approx_census(wh.series.stored(), "series"))


def salt_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How rows and aircraft spread over buckets, and the dominant aircraft of each."""
    return census.skew_report(event_rows(spark, folder), "event").unionByName(
        census.skew_report(series_rows(spark, folder), "series"))


def text_salt_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Older readable keys: zero-padded decimal salt, a bar, the logical key.

    The event variant salts by the serial number alone; the series variant by
    fleet and serial number, which is the stored salt.
    """
    ev = keys.with_java_hash(event_rows(spark, folder), F.col("sn"), "sn_hash")
    events = ev.select(F.lit("event").alias("table_name"), "row_key",
                       keys.text_salt_key(keys.salt_of(F.col("sn_hash")), F.col("logical_key")).alias("text_key"))
    se = series_rows(spark, folder)
    chunks = se.select(F.lit("series").alias("table_name"), "row_key",
                       keys.text_salt_key(F.col("salt"), F.col("logical_key")).alias("text_key"))
    return events.unionByName(chunks)


EVENT_CELL_MAP = list(zip(schemas.EVENT_QUALIFIERS, schemas.EVENT_FIELDS))


def event_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 stored cells of every visible event row."""
    return cells.to_cells(event_rows(spark, folder), EVENT_CELL_MAP)


def cells_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Event cells gathered back into one record per key."""
    return cells.from_cells(event_cells(spark, folder), EVENT_CELL_MAP, set(schemas.EVENT_FIELDS))


def _header_counts(lines: DataFrame, feed: str) -> DataFrame:
    header = feeds.is_header(feeds.split_fields("line"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(header.cast("long")).alias("headers")
    ).withColumn("feed", F.lit(feed))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch and feed: files, lines, headers, loaded and rejected lines."""
    wh = Warehouse.of(spark, folder)
    per_file = _header_counts(wh.input("event_lines"), "event").unionByName(
        _header_counts(wh.input("series_lines"), "series"))
    rejected = (wh.event_rejects().withColumn("feed", F.lit("event"))
                .unionByName(wh.series_rejects().withColumn("feed", F.lit("series")))
                .groupBy("source_file", "feed").agg(F.count(F.lit(1)).alias("rejected")))
    files = wh.input("feed_files").select("source_file", "feed", "load_id")
    joined = files.join(per_file, ["source_file", "feed"], "left").join(rejected, ["source_file", "feed"], "left")
    agg = joined.groupBy("load_id", "feed").agg(
        F.countDistinct("source_file").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("headers"), F.lit(0)).alias("headers"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"),
    )
    return agg.select("load_id", "feed", "files", "lines", "headers",
                      (F.col("lines") - F.col("headers") - F.col("rejected")).alias("loaded"), "rejected")


def _repeats(lines: DataFrame, feed: str) -> DataFrame:
    body = lines.filter((F.col("line") != "") & ~feeds.is_header(feeds.split_fields("line")))
    # Lines are long and seldom repeat: their hashes say which ones to compare in full.
    body = body.withColumn("hash", F.xxhash64("line"))
    repeated = body.groupBy("hash").count().filter("count > 1").select("hash")
    agg = body.join(repeated, "hash", "left_semi").groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"),
                                   F.countDistinct("source_file").alias("files"))
    return agg.filter(F.col("occurrences") > 1).select(F.lit(feed).alias("feed"), "line", "occurrences", "files")


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts delivered more than once, within a file or across re-sent files."""
    wh = Warehouse.of(spark, folder)
    return _repeats(wh.input("event_lines"), "event").unionByName(_repeats(wh.input("series_lines"), "series"))


def _good_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Series lines that were loaded, with ``op_ms``; the quarantine tells the others, so no payload is decoded again."""
    wh = Warehouse.of(spark, folder)
    lines = feeds.with_manifest(wh.input("series_lines"), feeds.manifest_for(wh.input("feed_files"), "series"))
    parsed = feeds.parse_lines(lines, schemas.SERIES_FIELDS).filter(~F.col("is_header"))
    rejected = wh.series_rejects().select("source_file", "line_no")
    return parsed.join(rejected, ["source_file", "line_no"], "left_anti").withColumn("op_ms", keys.iso_millis("op_time"))


def ingest_lag_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """How late good lines land after their operation, per fleet and feed."""
    good_events = keying.good_of(event_queries.keyed_lines(spark, folder))
    ev = good_events.select("fleet_id", "op_ms", "arrived_at", F.lit("event").alias("feed"))
    se = _good_series_lines(spark, folder).select("fleet_id", "op_ms", "arrived_at", F.lit("series").alias("feed"))
    lag = ev.unionByName(se).withColumn("lag_ms", F.unix_millis("arrived_at") - F.col("op_ms"))
    return lag.groupBy("fleet_id", "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.sum((F.col("lag_ms") > LATE_AFTER_MS).cast("long")).alias("late_lines"),
    )


def operation_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per operation: events, exceedances, pilot-initiated events, total duration and offset span."""
    rows = event_rows(spark, folder)
    exceed = search.strict_int(F.col("exceedance"))
    pilot = search.strict_bool(F.col("pilot_initiated"))
    duration = search.strict_int(F.col("duration"))
    return rows.groupBy("fleet_id", "sn", "op_ms").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(exceed == 1, 1).otherwise(0)).cast("long").alias("n_exceedance"),
        F.sum(F.when(pilot, 1).otherwise(0)).cast("long").alias("n_pilot"),
        F.sum(duration.cast("long")).alias("total_duration"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def entity_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's operations with event and chunk counts, newest first.

    Rows are counted per operation first, so the ranking window runs over one
    row per operation, never over an aircraft's raw rows.
    """
    op = ["fleet_id", "sn", "op_ms"]
    ev = event_rows(spark, folder).groupBy(*op).agg(F.count(F.lit(1)).alias("events"))
    se = series_rows(spark, folder).groupBy(*op).agg(
        F.count(F.lit(1)).alias("chunks"),
        F.countDistinct("series_id", "param_id").alias("series"))
    both = ev.join(se, op, "full_outer").select(
        *op, F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("chunks", F.lit(0)).alias("chunks"),
        F.coalesce("series", F.lit(0)).alias("series"))
    rank = F.row_number().over(Window.partitionBy("fleet_id", "sn").orderBy(F.col("op_ms").desc()))
    return both.select(*op, rank.cast("int").alias("op_rank"), "events", "chunks", "series")


def event_series_context(spark: SparkSession, folder: str) -> DataFrame:
    """Valid samples within five seconds of each exceedance event of the same operation.

    A range join done as an equi-join on time bins: samples fall in one
    5-second bin, each event looks at the bins its window overlaps (at most
    three), and the exact window test follows. Each operation's events pair
    only with nearby samples, never with all of them. Only chunks of operations with an
    exceedance are unpacked.
    """
    width = CONTEXT_MS
    events = event_rows(spark, folder).filter(search.strict_int(F.col("exceedance")) == 1)
    events = events.select(F.col("row_key").alias("event_key"), "fleet_id", "sn", "op_ms",
                           F.col("offset").alias("event_offset"))
    events = events.withColumn("bin", F.explode(F.sequence(
        F.floor((F.col("event_offset") - width) / width), F.floor((F.col("event_offset") + width) / width))))
    operation = ["fleet_id", "sn", "op_ms"]
    chunks = series_rows(spark, folder).join(events.select(operation).distinct(), operation, "left_semi")
    samples = series.samples(series.unpack(chunks)).filter(F.col("valid"))
    samples = samples.select(F.col("row_key").alias("sample_key"), "fleet_id", "sn", "op_ms", "series_id",
                             "param_id", "position", "offset", "value",
                             F.floor(F.col("offset") / width).alias("bin"))
    pairs = events.join(samples, [*operation, "bin"])
    delta = F.col("offset").cast("long") - F.col("event_offset")
    return pairs.filter(F.abs(delta) <= width).select(
        "event_key", "sample_key", "position", "series_id", "param_id", delta.alias("delta_ms"), "value")


def _faulty_fields(rejects: DataFrame, files: DataFrame, feed: str, names: list[str], ident: str) -> DataFrame:
    """Rejected lines of one feed with the first field that their error is about."""
    fields = feeds.split_fields("line")
    payloads = [name for name in names if name.endswith("_z64")]
    split = rejects.drop("load_id").join(feeds.manifest_for(files, feed), "source_file").withColumn("fields", fields)
    for name in payloads:
        text = F.when(F.col("error") == "bad_payload", F.get("fields", names.index(name)))
        split = split.withColumn(f"_{name}", codecs.inflate(codecs.lenient_base64(text)))
    of_error = {
        "too_few_fields": F.get(F.array(*map(F.lit, names)), F.size("fields")),
        "bad_payload": F.coalesce(*[F.when(F.col(f"_{name}.bad"), F.lit(name)) for name in payloads], F.lit(None)),
        "short_offsets": F.lit("offset_z64"), "bad_op_time": F.lit("op_time"), "op_before_1970": F.lit("op_time"),
        "bad_event_time": F.lit("event_time"),
        "separator_in_key": F.when(F.contains("fleet_id", F.lit("|")), F.lit("fleet_id"))
                             .when(F.contains(F.get("fields", names.index("sn")), F.lit("|")), F.lit("sn"))
                             .otherwise(F.lit(ident)),
    }
    field = F.coalesce(*[F.when(F.col("error") == error, found) for error, found in of_error.items()])
    value = F.get("fields", F.array_position(F.array(*map(F.lit, names)), F.col("bad_field")).cast("int") - 1)
    return (split.withColumn("bad_field", field)
            .select("load_id", F.lit(feed).alias("feed"), "fleet_id", "source_file", "line_no", "error", "bad_field",
                    F.when(F.col("bad_field") == "fleet_id", F.col("fleet_id")).otherwise(value).alias("bad_value")))


def quarantine_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of each load with the first field at fault and its text, to route corrections to the sender."""
    wh = Warehouse.of(spark, folder)
    files = wh.input("feed_files")
    return (_faulty_fields(wh.event_rejects(), files, "event", schemas.EVENT_FIELDS, "event_id")
            .unionByName(_faulty_fields(wh.series_rejects(), files, "series", schemas.SERIES_FIELDS, "series_id")))
