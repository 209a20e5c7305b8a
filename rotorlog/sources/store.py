"""Keyed Parquet tables with versioned batch writes.

Layout: ``<path>/<name>/write=<id>/current=<b>/bucket=<n>/part-*.parquet``. A write
holds one batch: a whole-history load, one load batch, or one streaming micro-batch.
``bucket`` is the pre-split key range (region). Rows are dealt out by ranges of
``row_key``, so the files of a bucket follow each other in key order and a key
scan skips those outside its range. Files are sorted, with a Bloom filter on the
key for point lookups.

Which writes count is on record in the folder's commits. A batch that is written
again replaces all of its earlier output, whatever rows it has now, and an attempt
that stopped part way is never seen. Readers resolve the visible row of each key across
writes: the greatest ``load_id`` wins, then the greatest tuple of the payload
columns. Key predicates can be applied before that resolution (they select whole
keys); value predicates must come after it.

Within a write the winning row of a key is ``current``. The others are kept apart,
one at least per landing file, and are read only when a file or batch that won
is taken back out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotorlog.schemas import DEFAULT_LAYOUT, QUARANTINE_SCHEMA, KeyLayout
from rotorlog.sources.commits import CommitLog, State, Write, new_write_id, read_writes

# Upper bound on rows per written file, so that no file grows without limit.
MAX_RECORDS_PER_FILE = 2_000_000

#: Where a stored row comes from.
ORIGIN = [T.StructField("source_file", T.StringType()), T.StructField("batch", T.StringType())]


def latest_first(version_order: list[str]) -> list[Column]:
    """Window ordering that puts the winning version of a key first."""
    return [F.col("load_id").desc()] + [F.col(c).desc() for c in version_order]


def latest_rows(df: DataFrame, version_order: list[str], key: str | list[str] = "row_key") -> DataFrame:
    """One row per key: the greatest load_id, then the greatest tuple of ``version_order``.

    A whole row is kept, never a mix of versions. Spark limits each key group
    to one row on the map side before the shuffle, so exact copies and hot
    keys collapse before they travel.
    """
    w = Window.partitionBy(key).orderBy(*latest_first(version_order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def may_be_visible(writes: list[Write]) -> Column:
    """Condition for the current rows of untouched writes and all rows of others."""
    touched = [write.id for write in writes if not write.whole]
    return F.col("current") | F.col("write").isin(*touched) if touched else F.col("current")


@dataclass(frozen=True)
class KeyedTable:
    """The salted, bucketed, versioned table ``name`` in the folder ``path``.

    Tables that share a folder share its commits, so one commit can change them together.
    """

    spark: SparkSession
    path: str
    name: str
    schema: T.StructType
    version_order: tuple[str, ...]
    #: Regions and salts of this table's keys; loads write by it and look-ups find rows by it.
    layout: KeyLayout = DEFAULT_LAYOUT

    @property
    def rejects_name(self) -> str:
        return f"{self.name}-rejects"

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    @property
    def stored_schema(self) -> T.StructType:
        partitions = [T.StructField("write", T.StringType()), T.StructField("current", T.BooleanType())]
        return T.StructType([*self.schema.fields, *ORIGIN, *partitions])

    def stage(self, rows: DataFrame) -> str:
        """Write keyed rows with their ``source_file`` and ``batch``; they don't count until a commit names the write."""
        # The ranges keep the rows of a key together, so resolving them needs no other shuffle.
        ranged = rows.select(*self.schema.fieldNames(), "source_file", "batch").repartitionByRange("row_key")
        of_key = Window.partitionBy("row_key").orderBy(*latest_first(list(self.version_order)), "source_file", "batch")
        before = F.lag(F.struct("source_file", "batch")).over(of_key)
        placed = ranged.withColumns({"current": F.row_number().over(of_key) == 1, "_before": before})
        # A row can come back only if the file or batch of the one before it goes.
        kept = placed.filter(F.col("current") | (F.col("_before") != F.struct("source_file", "batch"))).drop("_before")
        write_id = new_write_id()
        (kept.sortWithinPartitions("current", "bucket", "row_key").write
            .option("compression", "snappy")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("parquet.bloom.filter.enabled#row_key", "true")
            .partitionBy("current", "bucket")
            .parquet(f"{self.path}/{self.name}/write={write_id}"))
        return write_id

    def stage_rejects(self, rejects: DataFrame) -> str:
        """Write quarantine rows, which count once a commit names the write."""
        write_id = new_write_id()
        (rejects.select(*QUARANTINE_SCHEMA.fieldNames())
            .write.parquet(f"{self.path}/{self.rejects_name}/write={write_id}"))
        return write_id

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Write one batch of keyed rows, replacing all that an earlier attempt of the same batch wrote."""
        if "source_file" not in rows.columns:
            rows = rows.withColumn("source_file", F.lit(None).cast("string"))
        write_id = self.stage(rows.withColumn("batch", F.lit(batch)))
        self.log.commit(lambda state: state.with_batch(self.name, batch, write_id))

    def versions(self, writes: list[Write]) -> DataFrame:
        """Every row of these writes that counts, also those that another one replaces."""
        return read_writes(self.spark, f"{self.path}/{self.name}", self.stored_schema, writes)

    def stored(self, state: State | None = None) -> DataFrame:
        """Rows that may be visible: of an untouched write the current ones, of others all that count."""
        writes = (state or self.log.latest()).of(self.name)
        return self.versions(writes).filter(may_be_visible(writes)).drop("write", "current")

    def visible(self, key_filter: Column | None = None, state: State | None = None) -> DataFrame:
        """One row per key, the latest version winning.

        ``key_filter`` must only test key columns (row_key, salt, bucket and the
        key parts); it is applied before versions are resolved so that it reaches
        the Parquet scan. A table of one untouched write holds one row per key
        already, and is returned without the resolving shuffle. What is returned stays
        as it is, whatever is committed later.
        """
        state = state or self.log.latest()
        stored = self.stored(state)
        if key_filter is not None:
            stored = stored.filter(key_filter)
        writes = state.of(self.name)
        if len(writes) > 1 or not all(write.whole for write in writes):
            stored = latest_rows(stored, list(self.version_order))
        return stored.drop("source_file", "batch")

    def stored_rejects(self, state: State) -> DataFrame:
        """Quarantine rows as stored, with the write they are from."""
        schema = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField("write", T.StringType())])
        return read_writes(self.spark, f"{self.path}/{self.rejects_name}", schema, state.of(self.rejects_name))

    def rejects(self, state: State | None = None) -> DataFrame:
        """Rejected lines, once each even if several batches reported the same line.

        Lines of text files have no number. Equal ones of a file are stored as one row
        with their count, and come out as so many rows.
        """
        return (self.stored_rejects(state or self.log.latest()).groupBy("source_file", "line_no", "error", "line")
                .agg(F.max("load_id").alias("load_id"), F.max("copies").alias("copies"))
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
                .select("source_file", "line_no", "error", "line", "load_id"))
