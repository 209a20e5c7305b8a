"""Event feed jobs over an input folder: parse, key, load, resolve and scan.

Each function takes a Spark session and the folder that holds the input
tables (``event_lines``, ``feed_files`` and, for search, ``index_fields``)
and returns a DataFrame. Jobs over "the event table" read the table the
application's event load wrote (see :mod:`rotorlog.plans.warehouse`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlog import schemas
from rotorlog.functions import keys
from rotorlog.operators import keying, scans
from rotorlog.operators.ordering import with_small_position
from rotorlog.plans.warehouse import Warehouse, replay_loads
from rotorlog.sources import feeds

# The salt-range scan: salts 6 and 7, keys containing "312".
SALT_SCAN_START = b"\x00\x06"
SALT_SCAN_STOP = b"\x00\x08"
SALT_SCAN_PATTERN = "312"

# Key range covering salts 0 to 49.
RANGE_SCAN_START = b"\x00\x00"
RANGE_SCAN_STOP = b"\x00\x32"

# The aircraft looked up by the prefix and history scans, and the history window.
ENTITY_FLEET = "F1"
ENTITY_SN = "tail_num_000073"
HISTORY_SINCE_MS = 1433116800000  # 2015-06-01T00:00:00Z
HISTORY_UNTIL_MS = 1435708800000  # 2015-07-01T00:00:00Z
HISTORY_LIMIT = 500

# Event id 312 as a whole key part.
KEY_REGEX = r"\|312\|"

# Event id and offset looked up across all aircraft.
FIND_EVENT_ID = "175"
FIND_OFFSET = 0

KEY_ROW_COLUMNS = ["source_file", "line_no", "fleet_id", "sn", "op_ms", "event_id", "offset", "salt",
                   "logical_key", "row_key", "bucket", "load_id"]


def keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-header event line with its manifest columns, keyed or marked with an error."""
    wh = Warehouse.of(spark, folder)
    lines = feeds.with_manifest(wh.input("event_lines"), feeds.manifest_for(wh.input("feed_files"), "event"))
    return keying.key_event_lines(lines)


def read_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines split into their 14 text fields, headers and short lines left out."""
    wh = Warehouse.of(spark, folder)
    return feeds.read_event_feed(wh.input("event_lines"), wh.input("feed_files"))


def key_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of every event line that keys cleanly, before versions are resolved."""
    return keying.good_of(keyed_lines(spark, folder)).select(*KEY_ROW_COLUMNS)


def event_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The event load's quarantine: every non-header line that could not be loaded."""
    return Warehouse.of(spark, folder).event_rejects().select("source_file", "line_no", "error", "line")


def event_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected event lines per landing file and reason."""
    rejects = Warehouse.of(spark, folder).event_rejects()
    return rejects.groupBy("source_file", "error").agg(F.count(F.lit(1)).alias("rejected"))


def event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Visible rows of the application's event table (loading it on first use)."""
    return Warehouse.of(spark, folder).events.visible().select(*schemas.EVENT_TABLE_COLUMNS)


def load_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole event load into a new table and return its visible rows."""
    table = Warehouse.of(spark, folder).load_events()
    return table.visible().select(*schemas.EVENT_TABLE_COLUMNS)


def upsert_event_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every event load batch in turn onto one table and return the final visible rows."""
    table = replay_loads(Warehouse.of(spark, folder), "event")
    return table.visible().select(*schemas.EVENT_TABLE_COLUMNS)


def latest_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key: the winning load, how many versions arrived, and the winner's LDS data.

    A grouped aggregate rather than a window, so that copies of one key are
    combined on the map side before the shuffle.
    """
    rows = keying.good_of(keyed_lines(spark, folder))
    winner = F.max(F.struct("load_id", *schemas.EVENT_VERSION_ORDER)).alias("w")
    agg = rows.groupBy("row_key").agg(F.count(F.lit(1)).alias("versions"), winner)
    return agg.select("row_key", F.col("w.load_id").alias("load_id"), "versions",
                      F.col("w.lds_data").alias("lds_data"))


def filter_key_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows over every salt whose logical key contains ``|312|``."""
    matched = Warehouse.of(spark, folder).events.visible(scans.key_matches(KEY_REGEX))
    return scans.with_key_rank(matched.select("row_key", "logical_key"))


def _salt_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    table = Warehouse.of(spark, folder).events
    return scans.filter_key_regex(scans.scan_range(table, SALT_SCAN_START, SALT_SCAN_STOP), SALT_SCAN_PATTERN)


def scan_salt_range_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in salts 6 and 7 whose key matches ``312``, with their LDS data, in key order."""
    found = _salt_range_scan(spark, folder).select("row_key", "logical_key", "lds_data")
    return scans.with_key_rank(found)


def scan_count_rows_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and cells (14 per event) returned by the salt range scan."""
    return scans.count_rows_cells(_salt_range_scan(spark, folder), len(schemas.EVENT_FIELDS))


def scan_key_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose key lies in salts 0 to 49, in key order."""
    table = Warehouse.of(spark, folder).events
    found = scans.scan_range(table, RANGE_SCAN_START, RANGE_SCAN_STOP)
    return scans.with_key_rank(found.select("row_key", "salt", "bucket", "logical_key", "load_id"))


def scan_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of one aircraft, found by their shared key prefix."""
    table = Warehouse.of(spark, folder).events
    found = scans.scan_prefix(table, keys.entity_prefix(ENTITY_FLEET, ENTITY_SN, table.layout.num_salts))
    return scans.with_key_rank(found.select("row_key", "op_ms", "event_id", "offset"))


def get_event_row(spark: SparkSession, folder: str) -> DataFrame:
    """Point reads: the smallest key in the table, and the absent key 0xFFFF."""
    table = Warehouse.of(spark, folder).events
    smallest = table.visible().agg(F.min("row_key").alias("k")).first().k
    wanted = [bytes(smallest)] if smallest is not None else []
    wanted.append(b"\xff\xff")
    cols = ["row_key", "load_id", "sn", "op_time", "event_id", "event_time", "lds_data"]
    out = None
    for key in wanted:
        found = scans.get_row(table, key).select(*cols)
        out = found if out is None else out.unionByName(found)
    return out


def find_event_id_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of event id 175 at offset 0 across all aircraft and operations."""
    table = Warehouse.of(spark, folder).events
    found = scans.find_id_offset(table, "event_id", FIND_EVENT_ID, FIND_OFFSET)
    return found.select("row_key", "fleet_id", "sn", "op_ms")


def entity_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """One aircraft's events in June 2015, newest operation first, first 500."""
    table = Warehouse.of(spark, folder).events
    found = scans.scan_entity(table, ENTITY_FLEET, ENTITY_SN, HISTORY_SINCE_MS, HISTORY_UNTIL_MS)
    top = found.orderBy("row_key").limit(HISTORY_LIMIT)
    ranked = with_small_position(top, "row_key", "rank")
    return ranked.select("rank", "row_key", "op_ms", "event_id", "offset", "event_name")


def daily_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, aircraft and exceedances per fleet, UTC operation day and event type."""
    rows = event_rows(spark, folder).withColumn("day", keys.utc_day("op_ms"))
    return rows.groupBy("fleet_id", "day", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("sn").alias("aircraft"),
        F.sum((F.col("exceedance") == "1").cast("long")).alias("exceedances"),
    )


def overwritten_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that arrived more than once: occurrences, distinct versions, loads and the winning load."""
    # Fields hold no tab, so the digest tells versions apart; the texts, which can be long, aren't shuffled.
    version = F.sha2(F.concat_ws("\t", *schemas.EVENT_FIELDS), 256).alias("version")
    rows = keying.good_of(keyed_lines(spark, folder)).select("row_key", "load_id", version)
    per_version = rows.groupBy("row_key", "version", "load_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_version.groupBy("row_key").agg(
        F.sum("n").alias("rows"),
        F.countDistinct("version").alias("versions"),
        F.countDistinct("load_id").alias("loads"),
        F.max("load_id").alias("winning_load_id"),
    )
    return agg.filter(F.col("rows") > 1)
