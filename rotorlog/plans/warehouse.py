"""Where loaded tables live, and loading them once per application.

All tables this library writes go under the shared folder the cluster names
in ``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint`` writes),
so every executor can read them and they outlive any one executor. Spark
gives each application its own sub-folder there, so two applications never
share or overwrite each other's tables.

A :class:`Warehouse` is the set of keyed tables built from one input folder
(the landing lines tables and the file manifest). Queries over the event or
series table load it on first use and reuse it for the rest of the
application, the way a scan job reads a table the load job wrote.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from rotorlog.plans import loads
from rotorlog.sources.feeds import read_input
from rotorlog.sources.store import KeyedTable


def work_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that isn't set, a session on one machine gets a new temporary folder;
    on a cluster executors couldn't share one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            configured = tempfile.mkdtemp(prefix="rotorlog-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


_lock = threading.Lock()
_counter = itertools.count()
_registry: dict[tuple[str, str], "Warehouse"] = {}


class Warehouse:
    """Keyed tables built from the inputs in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
        self.root = f"{work_dir(spark)}/rotorlog/inputs-{digest}"
        self._events: KeyedTable | None = None
        self._series: KeyedTable | None = None
        self.reports: dict[str, loads.LoadReport] = {}
        self.search_index = None

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Warehouse":
        key = (work_dir(spark), folder)
        with _lock:
            if key not in _registry:
                _registry[key] = cls(spark, folder)
            return _registry[key]

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def fresh_dir(self, kind: str) -> str:
        return f"{self.root}/{kind}-{next(_counter)}"

    def load_events(self) -> KeyedTable:
        """Load every event landing file into a new event table, in one job."""
        table = loads.event_table(self.spark, self.fresh_dir("event"))
        self.reports["event"] = loads.load_lines(self.input("event_lines"), self.input("feed_files"), table, "full")
        self._events, self.search_index = table, None
        return table

    def load_series(self) -> KeyedTable:
        """Load every series landing file into a new series table, in one job."""
        table = loads.series_table(self.spark, self.fresh_dir("series"))
        self.reports["series"] = loads.load_lines(self.input("series_lines"), self.input("feed_files"), table, "full")
        self._series = table
        return table

    @property
    def events(self) -> KeyedTable:
        with _lock:
            if self._events is None:
                self.load_events()
            return self._events

    @property
    def series(self) -> KeyedTable:
        with _lock:
            if self._series is None:
                self.load_series()
            return self._series

    def event_rejects(self) -> DataFrame:
        return self.events.rejects()

    def series_rejects(self) -> DataFrame:
        return self.series.rejects()


def replay_loads(wh: Warehouse, feed: str) -> KeyedTable:
    """Build a new table by applying every load batch of ``feed`` in increasing load_id order.

    Each batch is one run onto the table the earlier runs left, as a scheduled
    incremental load would apply it.
    """
    make = loads.event_table if feed == "event" else loads.series_table
    table = make(wh.spark, wh.fresh_dir(f"{feed}-incremental"))
    lines, manifest = wh.input(f"{feed}_lines"), wh.input("feed_files")
    for _ in loads.apply_loads(lines, manifest, table, loads.load_ids(manifest, feed)):
        pass
    return table
