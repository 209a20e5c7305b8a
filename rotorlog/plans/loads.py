"""Bulk loads: landing lines to keyed tables, bad lines to quarantine.

A load reads landing lines with their manifest rows, keys them, and writes the
rejected lines to the quarantine and the good rows to the keyed table. One commit
makes both visible in place of all that an earlier run of the same batch wrote, so a
load that is retried, corrected or restarted part way leaves what one clean run
would. A load with lines of a file that the manifest doesn't list fails and changes
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotorlog import schemas
from rotorlog.operators import keying
from rotorlog.sources.commits import State
from rotorlog.sources.feeds import lines_of_feed
from rotorlog.sources.store import KeyedTable

EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("fleet_id", "sn")]
    + [T.StructField("op_ms", T.LongType()), T.StructField("event_id", T.StringType()),
       T.StructField("offset", T.LongType()), T.StructField("salt", T.IntegerType()),
       T.StructField("logical_key", T.StringType()), T.StructField("row_key", T.BinaryType()),
       T.StructField("bucket", T.IntegerType()), T.StructField("load_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in schemas.EVENT_TABLE_COLUMNS[10:]]
)

SERIES_TABLE_SCHEMA = T.StructType([
    T.StructField("fleet_id", T.StringType()), T.StructField("sn", T.StringType()),
    T.StructField("op_ms", T.LongType()), T.StructField("series_id", T.StringType()),
    T.StructField("offset", T.IntegerType()), T.StructField("salt", T.IntegerType()),
    T.StructField("logical_key", T.StringType()), T.StructField("row_key", T.BinaryType()),
    T.StructField("bucket", T.IntegerType()), T.StructField("load_id", T.LongType()),
    T.StructField("rdf_name", T.StringType()), T.StructField("param_id", T.StringType()),
    T.StructField("param_type", T.StringType()), T.StructField("valid_bytes", T.BinaryType()),
    T.StructField("offset_bytes", T.BinaryType()), T.StructField("value_bytes", T.BinaryType()),
    T.StructField("truncated", T.BooleanType()),
])

@dataclass(frozen=True)
class LineCounts:
    """Lines of one load batch."""

    lines: int
    headers: int
    rejected: int

    @property
    def loaded(self) -> int:
        return self.lines - self.headers - self.rejected


@dataclass(frozen=True)
class LoadReport:
    """What one load run read, by load_id."""

    batch: str
    loads: dict[int, LineCounts]

    @property
    def total(self) -> LineCounts:
        return LineCounts(*(sum(getattr(c, name) for c in self.loads.values()) for name in ("lines", "headers", "rejected")))


def event_table(spark: SparkSession, path: str, layout: schemas.KeyLayout = schemas.DEFAULT_LAYOUT) -> KeyedTable:
    return KeyedTable(spark, path, "event", EVENT_TABLE_SCHEMA, tuple(schemas.EVENT_VERSION_ORDER), layout)


def series_table(spark: SparkSession, path: str, layout: schemas.KeyLayout = schemas.DEFAULT_LAYOUT) -> KeyedTable:
    return KeyedTable(spark, path, "series", SERIES_TABLE_SCHEMA, tuple(schemas.SERIES_VERSION_ORDER), layout)


#: Writes that a table catches up with, side by side. Each holds its share of the load batches.
WRITES_AT_ONCE = 4

_CLASSIFY = {"event": keying.classify_event_lines, "series": keying.classify_series_lines}


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written but doesn't count yet."""

    table: KeyedTable
    report: LoadReport
    rows: str
    rejects: str | None
    #: All batches in the write of its rows, and in that of its rejects.
    beside: tuple[str, ...]
    rejected_beside: tuple[str, ...]

    def put_into(self, state: State) -> State:
        """``state`` with this load in place of what its batch held before."""
        state = state.with_batch(self.table.name, self.report.batch, self.rows, self.beside)
        return state.with_batch(self.table.rejects_name, self.report.batch, self.rejects, self.rejected_beside)


def _counts(classified: DataFrame) -> dict[int, LineCounts]:
    """Line counts per load: one small row for each load of the batch. Fails on unlisted files."""
    rows = classified.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_header").alias("headers"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.min("source_file").alias("file")).collect()
    for row in rows:
        if row.load_id is None:
            raise ValueError(f"the manifest doesn't list {row.file}")
    return {row.load_id: LineCounts(row.lines, row.headers, row.rejected) for row in rows}


def _quarantined(classified: DataFrame) -> DataFrame:
    """Rejected lines as stored: equal lines of a file become one row unless line numbers tell them apart."""
    found = classified.filter(F.col("error").isNotNull()).groupBy(
        "source_file", "line_no", "error", "line", "load_id", "batch").agg(F.count(F.lit(1)).alias("copies"))
    return found.withColumn("copies", F.when(F.col("line_no").isNull(), F.col("copies")).otherwise(F.lit(1)))


def _write(lines: DataFrame, manifest: DataFrame, table: KeyedTable, batch: Column) -> tuple[dict[int, LineCounts], str, str | None]:
    """Write the rows and rejects of ``lines`` without making them count: counts per load, and the two writes.

    ``batch`` names each line's batch. ``lines`` holds (source_file, line_no, line); ``manifest`` is the file manifest, and
    lines of its other feeds are left out. The lines are parsed and keyed once and
    persisted (memory, spilling to disk) for the counts, the quarantine and the table
    write, whose one shuffle on row_key picks the winning version of each key. A lost
    executor only costs recomputing its own partitions.
    """
    classified = _CLASSIFY[table.name](lines_of_feed(lines, manifest, table.name), table.layout)
    keep = ["source_file", "line_no", "is_header", "error", *table.schema.fieldNames()]
    # The raw line is only needed for quarantine rows; good rows drop it early.
    slim = classified.select(*dict.fromkeys(keep), F.when(F.col("error").isNotNull(), F.col("line")).alias("line"),
                             batch.alias("batch")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = _counts(slim)
        rejects = table.stage_rejects(_quarantined(slim)) if any(c.rejected for c in counts.values()) else None
        return counts, table.stage(keying.good_of(slim)), rejects
    finally:
        slim.unpersist()


def stage_lines(lines: DataFrame, manifest: DataFrame, table: KeyedTable, batch: str) -> StagedLoad:
    """Write the rows and rejects of ``lines`` as batch ``batch`` without making them count."""
    counts, rows, rejects = _write(lines, manifest, table, F.lit(batch))
    return StagedLoad(table, LoadReport(batch, counts), rows, rejects, (batch,), (batch,))


def load_lines(lines: DataFrame, manifest: DataFrame, table: KeyedTable, batch: str) -> LoadReport:
    """Load landing lines of the table's feed as batch ``batch``; see ``stage_lines``."""
    staged = stage_lines(lines, manifest, table, batch)
    table.log.commit(staged.put_into)
    return staged.report


def load_files_of(manifest: DataFrame, feed: str, ids: list[int]) -> list[str]:
    """Landing files of some load batches (a few names for each, not data)."""
    rows = manifest.filter((F.col("feed") == feed) & F.col("load_id").isin(*ids)).select("source_file").collect()
    return sorted(r.source_file for r in rows)


def load_ids(manifest: DataFrame, feed: str | None = None) -> list[int]:
    """Load batch ids of a feed, or of both, in increasing order."""
    files = manifest if feed is None else manifest.filter(F.col("feed") == feed)
    return sorted(int(r.load_id) for r in files.select("load_id").distinct().collect())


def batch_label(load_id: int | str) -> str:
    return f"load-{load_id}"


def stage_loads(lines: DataFrame, manifest: DataFrame, table: KeyedTable, ids: list[int]) -> list[StagedLoad]:
    """Write load batches of the table's feed in one run without making them count.

    They share their files, but each is a load of its own, which counts once a commit
    names it. Only the batches' own files are read: the file filter reaches the Parquet scan.
    """
    files = load_files_of(manifest, table.name, ids)
    label = F.concat(F.lit(batch_label("")), F.col("load_id").cast("string"))
    counts, rows, rejects = _write(lines.filter(F.col("source_file").isin(files)), manifest.filter(F.col("load_id").isin(*ids)),
                                   table, label)
    found = {load_id: {load_id: counts[load_id]} if load_id in counts else {} for load_id in ids}
    reports = [LoadReport(batch_label(load_id), of_load) for load_id, of_load in found.items()]
    beside = tuple(report.batch for report in reports)
    rejected = tuple(report.batch for report in reports if report.total.rejected)
    return [StagedLoad(table, report, rows, rejects if report.batch in rejected else None, beside, rejected) for report in reports]


def stage_load(lines: DataFrame, manifest: DataFrame, table: KeyedTable, load_id: int) -> StagedLoad:
    """Write one load batch of the table's feed without making it count."""
    return stage_loads(lines, manifest, table, [load_id])[0]


def parts_of(ids: list[int]) -> list[list[int]]:
    """``ids`` in order, cut into one run for each of the writes side by side."""
    size = max(1, -(-len(ids) // WRITES_AT_ONCE))
    return [ids[at:at + size] for at in range(0, len(ids), size)]


def apply_load(lines: DataFrame, manifest: DataFrame, table: KeyedTable, load_id: int) -> LoadReport:
    """Apply one load batch onto an existing table; keys it repeats take its rows at read time."""
    staged = stage_load(lines, manifest, table, load_id)
    table.log.commit(staged.put_into)
    return staged.report


def apply_loads(lines: DataFrame, manifest: DataFrame, table: KeyedTable, ids: list[int]) -> Iterator[LoadReport]:
    """Apply load batches in the order given, one commit each.

    What a batch writes doesn't depend on the table, so a few runs write them all,
    whatever their number. Stopping half way leaves whole batches only.
    """
    log = table.log
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        for part in pool.map(lambda some: stage_loads(lines, manifest, table, some), parts_of(ids)):
            for staged in part:
                log.commit(staged.put_into)
                yield staged.report
