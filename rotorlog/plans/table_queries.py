"""Jobs that run keyed tables over time: batch after batch, compacted, withdrawn from, named, and indexed.

Each function takes a Spark session and the input folder, works on a new table, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlog import schemas
from rotorlog.plans import catalog, loads, maintenance
from rotorlog.plans.search_queries import schema_fields
from rotorlog.plans.warehouse import Warehouse
from rotorlog.schemas import KeyLayout
from rotorlog.sources.store import KeyedTable
from rotorlog.streaming.index import LiveIndex

#: Files delivered again under a new name.
RESENT_MARK = "evt_resend_"

#: Layout of tables for fleets that are read by few applications at a time.
SMALL_LAYOUT = KeyLayout(regions=10, salts_per_region=5)


def live_index(table: KeyedTable, folder: str) -> LiveIndex:
    """The search index of an event table, with the fields of the search schema in ``folder``."""
    known, indexed = schema_fields(table.spark, folder)
    return LiveIndex(table, frozenset(known), tuple(indexed))


def _compacted(spark: SparkSession, folder: str, feed: str) -> KeyedTable:
    """A table filled load by load and compacted half way and at the end."""
    wh = Warehouse.of(spark, folder)
    make = loads.event_table if feed == "event" else loads.series_table
    table = make(spark, wh.fresh_dir(f"{feed}-compacted"))
    lines, manifest = wh.input(f"{feed}_lines"), wh.input("feed_files")
    ids = loads.load_ids(manifest, feed)
    for part in (ids[:len(ids) // 2], ids[len(ids) // 2:]):
        for _ in loads.apply_loads(lines, manifest, table, part):
            pass
        maintenance.compact(table)
    return table


def compact_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Event table whose load batches were merged into one, which reads need not resolve any more."""
    return _compacted(spark, folder, "event").visible().select(*schemas.EVENT_TABLE_COLUMNS)


def compact_series_table(spark: SparkSession, folder: str) -> DataFrame:
    """Series table whose load batches were merged into one."""
    return _compacted(spark, folder, "series").visible().select(*schemas.SERIES_TABLE_COLUMNS)


def withdraw_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Event table after all loads, without the files that were sent again: what they had replaced is back."""
    wh = Warehouse.of(spark, folder)
    table = loads.event_table(spark, wh.fresh_dir("event-withdrawn"))
    manifest = wh.input("feed_files")
    loads.load_lines(wh.input("event_lines"), manifest, table, "full")
    live_index(table, folder).sync()
    resent = manifest.filter((F.col("feed") == "event") & F.contains("source_file", F.lit(RESENT_MARK)))
    maintenance.withdraw_files(table, [row.source_file for row in resent.select("source_file").collect()])
    return table.visible().select(*schemas.EVENT_TABLE_COLUMNS)


def named_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """A named table of 50 salts, loaded here and read by a session that only knows its name."""
    wh = Warehouse.of(spark, folder)
    store = wh.fresh_dir("store")
    created = catalog.create_table(spark, store, "fleet", "events", "event", SMALL_LAYOUT)
    loads.load_lines(wh.input("event_lines"), wh.input("feed_files"), created, "full")
    table = catalog.open_table(spark.newSession(), store, "fleet", "events")
    return table.visible().select("row_key", "salt", "bucket", "logical_key", "load_id", "event_name", "duration", "lds_data")


def census_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and cells of every table in a store that gives each fleet a namespace with its two tables."""
    wh = Warehouse.of(spark, folder)
    store, manifest = wh.fresh_dir("fleets"), wh.input("feed_files")
    for fleet in [row.fleet_id for row in manifest.select("fleet_id").distinct().collect()]:
        files = manifest.filter(F.col("fleet_id") == fleet)
        for feed in ("event", "series"):
            lines = wh.input(f"{feed}_lines").join(files.select("source_file"), "source_file", "left_semi")
            loads.load_lines(lines, files, catalog.create_table(spark, store, fleet, feed, feed), "full")
    return catalog.census_of(spark, store)


def _changes_by_load(table: KeyedTable, manifest: DataFrame) -> DataFrame:
    """For each load_id: keys that it brought, keys that it replaced, rejected lines, and the table's rows after it.

    Counts all loads at once from the stored versions, which hold every load's row of a key.
    """
    name = table.name
    state = table.log.latest()
    offered = table.versions(state.of(name)).select("row_key", "load_id").distinct()
    first = Window.partitionBy("row_key").orderBy("load_id")
    counts = (offered.withColumn("new", F.row_number().over(first) == 1).groupBy("load_id")
              .agg(F.count_if("new").alias(f"{name}_new"), F.count_if(~F.col("new")).alias(f"{name}_replaced")))
    rejected = table.rejects(state).groupBy("load_id").agg(F.count("*").alias(f"{name}_rejected"))
    rows = manifest.select("load_id").distinct().join(counts, "load_id", "left").join(rejected, "load_id", "left").na.fill(0)
    # One small row per load.
    return rows.withColumn(f"{name}_rows", F.sum(f"{name}_new").over(Window.orderBy("load_id")))


def ingest_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All load batches of both feeds taken in one after the other, and what each of them changed.

    One commit per batch switches both tables, their quarantines and the search index.
    """
    wh = Warehouse.of(spark, folder)
    root, manifest = wh.fresh_dir("ingest"), wh.input("feed_files")
    tables = [loads.event_table(spark, root), loads.series_table(spark, root)]
    lines = {table.name: wh.input(f"{table.name}_lines") for table in tables}
    maintenance.ingest_batches(lines, manifest, tables, live_index(tables[0], folder), loads.load_ids(manifest))
    events, series = (_changes_by_load(table, manifest) for table in tables)
    return events.join(series, "load_id")
