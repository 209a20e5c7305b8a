"""Series feed jobs over an input folder: parse, decode, load, unpack and summarise.

Each function takes a Spark session and the folder holding ``series_lines``
and ``feed_files`` and returns a DataFrame. Jobs over "the series table" read
the table the application's series load wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlog import schemas
from rotorlog.functions import keys
from rotorlog.operators import cells, keying, scans, series
from rotorlog.operators.ordering import with_global_position
from rotorlog.plans.warehouse import Warehouse, replay_loads
from rotorlog.sources import feeds

# The aircraft and window of the series history scan (June 2015).
ENTITY_FLEET = "F1"
ENTITY_SN = "tail_num_000073"
HISTORY_SINCE_MS = 1433116800000
HISTORY_UNTIL_MS = 1435708800000

# Recording gaps are consecutive samples further apart than this.
GAP_MS = 5000


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.of(spark, folder)
    return feeds.with_manifest(wh.input("series_lines"), feeds.manifest_for(wh.input("feed_files"), "series"))


def series_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Visible rows of the application's series table (loading it on first use)."""
    return Warehouse.of(spark, folder).series.visible().select(*schemas.SERIES_TABLE_COLUMNS)


def read_series_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Series lines split into their 9 text fields, headers and short lines left out."""
    wh = Warehouse.of(spark, folder)
    return feeds.read_series_feed(wh.input("series_lines"), wh.input("feed_files"))


def decode_series_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The three payloads of each parsed series line, Base64-decoded and inflated."""
    parsed = feeds.parse_lines(_lines(spark, folder), schemas.SERIES_FIELDS)
    parsed = parsed.filter(~F.col("is_header") & (F.col("n_fields") >= len(schemas.SERIES_FIELDS)))
    decoded = keying.decode_payloads(parsed)
    return decoded.select("source_file", "line_no", "valid_bytes", "offset_bytes", "value_bytes",
                          "truncated", "first_offset", F.col("payload_error").alias("error"))


def series_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The series load's quarantine: every non-header line that could not be loaded."""
    return Warehouse.of(spark, folder).series_rejects().select("source_file", "line_no", "error", "line")


def series_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected series lines per landing file and reason."""
    rejects = Warehouse.of(spark, folder).series_rejects()
    return rejects.groupBy("source_file", "error").agg(F.count(F.lit(1)).alias("rejected"))


def load_series_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole series load into a new table and return its visible rows."""
    table = Warehouse.of(spark, folder).load_series()
    return table.visible().select(*schemas.SERIES_TABLE_COLUMNS)


def upsert_series_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every series load batch in turn onto one table and return the final visible rows."""
    table = replay_loads(Warehouse.of(spark, folder), "series")
    return table.visible().select(*schemas.SERIES_TABLE_COLUMNS)


def split_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Salt, fleet, serial number, operation time, series id and offset read back from keys alone."""
    only_keys = series_rows(spark, folder).select("row_key")
    parts = keys.split_key("row_key")
    return only_keys.select(
        "row_key",
        keys.key_salt("row_key").alias("salt"),
        parts[0].alias("fleet_id"),
        parts[1].alias("sn"),
        (F.lit(keys.LONG_MAX) - parts[2].cast("long")).alias("op_ms"),
        parts[3].alias("series_id"),
        parts[4].cast("int").alias("offset"),
    )


def entity_series_history(spark: SparkSession, folder: str) -> DataFrame:
    """One aircraft's stored chunks in June 2015, newest operation first."""
    table = Warehouse.of(spark, folder).series
    found = scans.scan_entity(table, ENTITY_FLEET, ENTITY_SN, HISTORY_SINCE_MS, HISTORY_UNTIL_MS)
    ranked = with_global_position(found.select("row_key", "op_ms", "series_id", "param_id", "offset"),
                                  "row_key", "rank")
    return ranked.select("rank", "row_key", "op_ms", "series_id", "param_id", "offset")


def _unpacked(spark: SparkSession, folder: str) -> DataFrame:
    return series.unpack(series_rows(spark, folder))


def unpack_series_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored chunk's bytes as offset, validity and value arrays."""
    return _unpacked(spark, folder).select(
        "row_key", "fleet_id", "sn", "op_ms", "series_id", "param_id", "offset", "offsets", "valid", "values")


def series_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample of every chunk whose arrays have equal length."""
    return series.samples(_unpacked(spark, folder)).select(
        "row_key", "fleet_id", "sn", "op_ms", "series_id", "param_id", "position", "offset", "valid", "value")


def merge_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every series of an operation merged into one offset-ordered set of arrays."""
    return series.merge(_unpacked(spark, folder))


def series_operation_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All parameters of each operation side by side at every whole second, to check conditions across them."""
    return series.align(merge_series(spark, folder))


def series_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sample counts, valid value range and mean, and time extent of each merged series."""
    return series.value_stats(_unpacked(spark, folder))


def series_chunk_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Array lengths, invalid flags, truncation and offset order of each stored chunk."""
    return series.chunk_quality(_unpacked(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Recording gaps longer than five seconds in merged series."""
    return series.gaps(series.merge(_unpacked(spark, folder)), GAP_MS)


def approx_param_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each parameter's valid values."""
    return series.param_quantiles(series.samples(_unpacked(spark, folder)))


def series_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The six stored cells of every series chunk."""
    return cells.to_cells(series_rows(spark, folder), schemas.SERIES_CELLS)


def series_cells_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Series cells gathered back into one chunk record per key."""
    return cells.from_cells(series_cells(spark, folder), schemas.SERIES_CELLS,
                            {"rdf_name", "param_id", "param_type"})
