"""Named keyed tables that outlive the application that made them.

A store is a folder with namespaces, each with tables. A table is a folder of its own:
``definition.json`` says which feed it holds and how its keys are spread, and stands
beside its data. Any application that can reach the store finds the tables in it and
opens them by name, and scans and loads them by the layout they were created with.
"""

from __future__ import annotations

import json
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlog.operators import census
from rotorlog.plans import loads
from rotorlog.schemas import CELLS_PER_ROW, DEFAULT_LAYOUT, KeyLayout
from rotorlog.sources.commits import SharedFiles
from rotorlog.sources.store import KeyedTable

_MAKERS = {"event": loads.event_table, "series": loads.series_table}
# Folders start with these, so that no name is empty or hidden.
_NAMESPACE, _TABLE = "namespace-", "table-"


def _folder(store: str, namespace: str, name: str) -> str:
    return f"{store.rstrip('/')}/{_NAMESPACE}{quote(namespace, safe='')}/{_TABLE}{quote(name, safe='')}"


def create_table(spark: SparkSession, store: str, namespace: str, name: str, feed: str,
                 layout: KeyLayout = DEFAULT_LAYOUT) -> KeyedTable:
    """Create an empty table of ``feed`` ('event' or 'series'); fails if the name is taken.

    Names are exact: those that differ in letter case or spaces are different tables.
    """
    folder = _folder(store, namespace, name)
    table = _MAKERS[feed](spark, folder, layout)
    files = SharedFiles(spark)
    files.make_folder(folder)
    definition = {"feed": feed, "regions": layout.regions, "salts_per_region": layout.salts_per_region}
    if not files.create(f"{folder}/definition.json", json.dumps(definition)):
        raise ValueError(f"table {name!r} exists in namespace {namespace!r}")
    return table


def open_table(spark: SparkSession, store: str, namespace: str, name: str) -> KeyedTable:
    """A table that this or another application created."""
    folder = _folder(store, namespace, name)
    found = json.loads(SharedFiles(spark).read(f"{folder}/definition.json"))
    return _MAKERS[found["feed"]](spark, folder, KeyLayout(found["regions"], found["salts_per_region"]))


def tables_in(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """(namespace, name) of every table in a store."""
    files, found = SharedFiles(spark), []
    for namespace in files.names(store):
        if namespace.startswith(_NAMESPACE):
            found += [(unquote(namespace.removeprefix(_NAMESPACE)), unquote(name.removeprefix(_TABLE)))
                      for name in files.names(f"{store}/{namespace}")
                      if name.startswith(_TABLE) and "definition.json" in files.names(f"{store}/{namespace}/{name}")]
    return found


def census_of(spark: SparkSession, store: str) -> DataFrame:
    """Visible rows and cells of every table in a store, counted in one plan; one unreadable table fails it."""
    counts = spark.createDataFrame([], "namespace string, table_name string, row_count long, cell_count long")
    for namespace, name in tables_in(spark, store):
        table = open_table(spark, store, namespace, name)
        # Every key has one visible row, so distinct keys count them without reading any payload.
        rows = census.census(table.stored().select("row_key").distinct(), name, CELLS_PER_ROW[table.name])
        counts = counts.unionByName(rows.withColumn("namespace", F.lit(namespace)))
    return counts
