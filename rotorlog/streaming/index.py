"""A search index kept current as the event table changes.

Every write of the event table gets documents and postings of its own, made with the
batch mapping. The index stores which of them count in the same commits as the table,
together with what was replaced or withdrawn, and picks the visible document of
each key by the table's own rule. Loads, corrections, compaction and withdrawn files
therefore need no special treatment, and readers see the index before or after a
change, never a mix.

The stream follows the table's commits: each new one makes it index the writes that
have no documents yet. A replay finds them indexed and does nothing.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rotorlog.operators import search
from rotorlog.schemas import DOCUMENT_MAPPING, INDEX_SHARDS
from rotorlog.sources.commits import State, Write, new_write_id, read_writes
from rotorlog.sources.store import KeyedTable, may_be_visible
from rotorlog.streaming.ingest import follow_commits

_POSTINGS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("field", T.StringType()), ("term", T.StringType()), ("doc_id", T.StringType()), ("load_id", T.LongType()),
    ("shard", T.IntegerType()), ("version", T.LongType()), ("source_file", T.StringType()), ("batch", T.StringType()),
    ("write", T.StringType()), ("current", T.BooleanType()))])
#: Columns that tie a posting to the stored document it was made from.
_ORIGIN = ["version", "source_file", "batch", "current"]


@dataclass(frozen=True)
class LiveIndex:
    """Search documents and postings of an event table, in the table's folder."""

    table: KeyedTable
    known_fields: frozenset[str]
    indexed_fields: tuple[str, ...]

    name = "documents"

    @property
    def fields(self) -> list[str]:
        return [field for _, field, _ in DOCUMENT_MAPPING if field in self.known_fields]

    @property
    def _order(self) -> list[str]:
        """Columns that hold the original texts in feed order, which decide ties within a load."""
        return [field if kind == "string" and field in self.known_fields else f"text_{column}"
                for column, field, kind in DOCUMENT_MAPPING]

    def _documents_of(self, rows: DataFrame, *keep: str) -> DataFrame:
        mapped = search.to_documents(rows.withColumn("_row", F.struct("*")), set(self.known_fields), keep=["_row"])
        texts = [F.col(f"_row.{column}").alias(name)
                 for (column, _, _), name in zip(DOCUMENT_MAPPING, self._order) if name.startswith("text_")]
        docs = mapped.select("doc_id", "load_id", *self.fields, *texts, "_row.source_file", "_row.batch", "_row.current",
                             *[f"_row.{name}" for name in keep])
        return docs.withColumn("version", F.xxhash64("load_id", "source_file", "batch", *self._order))

    @property
    def _schema(self) -> T.StructType:
        empty = self.table.spark.createDataFrame([], self.table.stored_schema)
        return T.StructType([*self._documents_of(empty).schema.fields, T.StructField("write", T.StringType())])

    def stage(self, write: Write) -> Write:
        """Write documents and postings of one write of the table; they count once a commit names them."""
        spark, path, write_id = self.table.spark, self.table.path, new_write_id()
        docs = self._documents_of(self.table.versions([replace(write, replaced=(), withdrawn=())]))
        docs.write.partitionBy("current").parquet(f"{path}/{self.name}/write={write_id}")
        written = read_writes(spark, f"{path}/{self.name}", self._schema, [Write(write_id, write.holds)])
        (search.postings(written, list(self.indexed_fields), INDEX_SHARDS, keep=_ORIGIN)
            .write.partitionBy("current").parquet(f"{path}/postings/write={write_id}"))
        return replace(write, id=write_id, source=write.id)

    def put_into(self, state: State, staged: list[Write], writes: list[Write]) -> State:
        """``state`` with the index in line with these writes of the table, unless one of them isn't indexed any more."""
        known = {write.source: write.id for write in [*state.of(self.name), *staged]}
        if not known.keys() >= {write.id for write in writes}:
            return state
        return state.with_writes(self.name, [replace(write, id=known[write.id], source=write.id) for write in writes])

    def damaged(self, state: State) -> set[str]:
        """Writes of the index that don't hold the documents and postings of the table's write they were made from."""
        spark, path = self.table.spark, self.table.path
        sources = {write.id: replace(write, replaced=(), withdrawn=()) for write in state.of(self.table.name)}
        made = {write.source: Write(write.id, write.holds) for write in state.of(self.name) if write.source in sources}

        def digests(docs: DataFrame, postings: DataFrame) -> dict[str, tuple]:
            """Count and sum of row hashes of each write: one small row per write."""
            found = {}
            for rows in (docs, postings):
                columns = sorted(set(rows.columns) - {"write"})
                for row in rows.groupBy("write").agg(
                        F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).collect():
                    found[row[0]] = (*found.get(row[0], ()), *row[1:])
            return found

        docs = self._documents_of(self.table.versions([sources[source] for source in made]), "write")
        wanted = digests(docs, search.postings(docs, list(self.indexed_fields), INDEX_SHARDS, keep=[*_ORIGIN, "write"]))
        found = digests(read_writes(spark, f"{path}/{self.name}", self._schema, list(made.values())),
                        read_writes(spark, f"{path}/postings", _POSTINGS, list(made.values())))
        return {write.id for source, write in made.items() if wanted.get(source) != found.get(write.id)}

    def sync(self, again: Collection[str] = ()) -> None:
        """Bring the index in line with the latest state of the table; writes of the index in ``again`` are made anew."""
        writes, state = None, self.table.log.latest()
        # The table may have changed meanwhile.
        while writes != state.of(self.table.name):
            writes, indexed = state.of(self.table.name), {write.source for write in state.of(self.name) if write.id not in again}
            staged = [self.stage(write) for write in writes if write.id not in indexed]
            state = self.table.log.commit(lambda now: self.put_into(now, staged, writes))

    def _visible(self, state: State) -> DataFrame:
        writes = state.of(self.name)
        docs = read_writes(self.table.spark, f"{self.table.path}/{self.name}", self._schema, writes).filter(may_be_visible(writes))
        latest = Window.partitionBy("doc_id").orderBy(F.desc("load_id"), *map(F.desc, self._order), "source_file", "batch")
        return docs.withColumn("_place", F.row_number().over(latest)).filter("_place = 1")

    def documents(self, state: State | None = None) -> DataFrame:
        """One document per visible row of the table, as of the last indexed commit."""
        return self._visible(state or self.table.log.latest()).select("doc_id", "load_id", *self.fields)

    def postings(self, state: State | None = None) -> DataFrame:
        """Postings of the visible documents."""
        state = state or self.table.log.latest()
        writes = state.of(self.name)
        found = read_writes(self.table.spark, f"{self.table.path}/postings", _POSTINGS, writes).filter(may_be_visible(writes))
        return (found.join(self._visible(state).select("write", "doc_id", "version"), ["write", "doc_id", "version"], "left_semi")
                .select("field", "term", "doc_id", "load_id", "shard"))


def start_index_stream(index: LiveIndex, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that keeps ``index`` in line with its table, commit after commit."""
    return follow_commits(index.table, index.sync, checkpoint_path, available_now)
