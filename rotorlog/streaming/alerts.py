"""One alert per exceedance, raised as the event table changes.

The first load whose row of a key shows an exceedance raises the key's alert. What
arrives later, even months later, neither repeats, changes nor withdraws it.

Alerts are kept in the table's folder. The commit that makes new ones count also
names the writes of the table they were found in, so a write is looked at once,
and a replay or a second stream adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rotorlog.sources.commits import State, Write, new_write_id, read_writes
from rotorlog.sources.store import KeyedTable, latest_rows
from rotorlog.streaming.ingest import follow_commits

_DETAILS = ["load_id", "fleet_id", "sn", "op_ms", "event_id", "offset", "event_name", "event_time"]


@dataclass(frozen=True)
class ExceedanceAlerts:
    """The alerts of an event table."""

    table: KeyedTable

    name = "alerts"

    @property
    def _schema(self) -> T.StructType:
        return T.StructType([self.table.schema[column] for column in ["row_key", *_DETAILS]])

    def _found_in(self, writes: list[Write]) -> DataFrame:
        """For each key with an exceedance in these writes, the row of the first load that shows it."""
        # A table keeps each load's row of a key, also where a later load replaced it.
        offered = latest_rows(self.table.versions(writes), list(self.table.version_order), ["row_key", "load_id"])
        return (offered.filter(F.col("exceedance") == "1").groupBy("row_key")
                .agg(F.min_by(F.struct(*_DETAILS), "load_id").alias("first")).select("row_key", "first.*"))

    def raised(self, state: State | None = None) -> DataFrame:
        """All alerts so far, one per key."""
        writes = (state or self.table.log.latest()).of(self.name)
        return read_writes(self.table.spark, f"{self.table.path}/{self.name}", self._schema, writes).select("row_key", *_DETAILS)

    def sync(self) -> None:
        """Raise the alerts of all writes of the table that weren't looked at yet."""
        while True:
            state = self.table.log.latest()
            before = state.of(self.name)
            seen = {source for write in before for source in write.holds}
            new = [write for write in state.of(self.table.name) if write.id not in seen]
            if not new:
                return
            write_id = new_write_id()
            (self._found_in(new).join(self.raised(state).select("row_key"), "row_key", "left_anti")
                .write.parquet(f"{self.table.path}/{self.name}/write={write_id}"))
            found = Write(write_id, tuple(write.id for write in new))
            # If another stream raised alerts meanwhile, these may repeat them, so they are looked for again.
            self.table.log.commit(
                lambda now: now.with_writes(self.name, [*before, found]) if now.of(self.name) == before else now)


def start_alert_stream(alerts: ExceedanceAlerts, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that raises the alerts of each new commit of the table.

    Loads should be committed by increasing load_id: of those already looked at, none is looked at again.
    """
    return follow_commits(alerts.table, alerts.sync, checkpoint_path, available_now)
