"""Reversible line deduplication: sharded cuckoo filters over exact reference counts.

A line's key is its text without ASCII white space at either end and with A-Z
in lower case. Keys of at least ``MIN_LENGTH`` code points that several
documents hold stay only in the document with the smallest doc_id.

The index keeps one reference per (key, document), which is exact, and a cuckoo
filter of the known keys for each shard of the key space. Documents arrive in
batches. The filters tell at once which keys of a batch are new; only the others
are looked up among the references, and only keys that may be held twice are
counted. Deleting documents removes their references and takes keys that nothing
refers to any more out of the filters, which then answer as if the documents had
never come. No step gathers all rows of a key: keys are counted by partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved
from rotorlog.llm.words import lowered, scrambled

MIN_LENGTH = 10
KEYS_PER_SHARD = 20_000
_SLOTS = 4
_LAST = (1 << 63) - 1


class CuckooFilter:
    """Sixteen-bit marks in buckets of four; a key may lie in either of two buckets."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, count: int) -> "CuckooFilter":
        """An empty filter that takes ``count`` keys and as many again."""
        buckets = 1 << max(4, int(2 * count / _SLOTS / 0.9).bit_length())
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, packed: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(packed, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (keys % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return marks, ((keys >> np.uint64(20)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (scrambled(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was added, and for few others."""
        marks, buckets = self._places(keys)
        found = (self.table[buckets] == marks[:, None]).any(axis=1)
        return found | (self.table[self._other(marks, buckets)] == marks[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct new keys. Each turn settles one key per bucket, moving another out where it is full."""
        marks, buckets = self._places(keys)
        rng = np.random.default_rng(0)
        for _ in range(5000):
            if not len(marks):
                return
            at, first = np.unique(buckets, return_index=True)
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), rng.integers(_SLOTS, size=len(at)))
            moved = self.table[at, slot]
            self.table[at, slot] = marks[first]
            out = moved > 0
            marks = np.concatenate([np.delete(marks, first), moved[out]])
            buckets = np.concatenate([np.delete(buckets, first), self._other(moved[out], at[out])])
        raise OverflowError("the cuckoo filter is full")

    def remove(self, keys: np.ndarray) -> None:
        """Remove distinct keys that were added."""
        marks, buckets = self._places(keys)
        for mark, one in zip(marks.tolist(), buckets.tolist()):
            for bucket in (one, int(self._other(np.array([mark], np.uint16), np.array([one]))[0])):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def line_keys(text: bytes | None) -> list[bytes | None]:
    """The 16-byte key of each line of a UTF-8 text, None for lines too short to count."""
    keys = [lowered(line.strip()) for line in (text or b"").split(b"\n")]
    return [xxhash.xxh3_128_digest(key) if len(key) >= MIN_LENGTH and len(key.decode()) >= MIN_LENGTH else None
            for key in keys]


def references_of(docs: DataFrame) -> DataFrame:
    """Distinct (key, doc) of all lines that count; a null doc_id comes after all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(_LAST).to_pylist()
            pairs = {(key, doc) for doc, text in zip(ids, batch["text"].cast(pa.binary()).to_pylist())
                     for key in line_keys(text) if key}
            yield pa.record_batch({"key": pa.array([p[0] for p in pairs], pa.binary()),
                                   "doc": pa.array([p[1] for p in pairs], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, "key binary, doc long").distinct()


def _numbers(keys: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each key."""
    joined = b"".join(keys.to_pylist())
    return np.frombuffer(joined, np.uint64)[::2]


class LineIndex:
    """References and filters of the documents added so far, as tables in the shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.references = spark.createDataFrame([], "key binary, doc long")
        self.repeated = spark.createDataFrame([], "key binary")
        self.filters = spark.createDataFrame([], "shard long, packed binary")
        self.shards, self.room, self.empty = 1, 0, True

    def _by_shard(self, keys: DataFrame):
        return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(self.shards))).groupBy("shard")

    def _maybe_known(self, keys: DataFrame) -> DataFrame:
        """The keys that the filter of their shard doesn't rule out."""
        def probe(keys: pa.Table, filters: pa.Table) -> pa.Table:
            if keys.num_rows and filters.num_rows:
                known = CuckooFilter.from_bytes(filters["packed"][0].as_py()).contains(_numbers(keys["key"]))
                return keys.select(["key"]).filter(pa.array(known))
            return keys.select(["key"]).slice(0, 0)

        return self._by_shard(keys).cogroup(self.filters.groupBy("shard")).applyInArrow(probe, "key binary")

    def _changed_filters(self, keys: DataFrame, change: str) -> DataFrame:
        """Filters after ``change`` ("add" or "remove") of distinct keys; a missing filter starts empty."""
        def apply(keys: pa.Table, filters: pa.Table) -> pa.Table:
            held = (CuckooFilter.from_bytes(filters["packed"][0].as_py()) if filters.num_rows
                    else CuckooFilter.for_keys(max(KEYS_PER_SHARD, keys.num_rows)))
            if keys.num_rows:
                getattr(held, change)(_numbers(keys["key"]))
            shard = (filters if filters.num_rows else keys)["shard"][0].as_py()
            return pa.table({"shard": pa.array([shard], pa.int64()), "packed": pa.array([held.to_bytes()], pa.binary())})

        return saved(self._by_shard(keys).cogroup(self.filters.groupBy("shard"))
                     .applyInArrow(apply, "shard long, packed binary"), "line-filters")

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents that the index does not hold yet."""
        references = saved(references_of(docs), "line-references")
        keys = saved(references.groupBy("key").count(), "line-keys")
        # An empty index knows no key, and its single shard would take all of them to one task.
        known = (self.repeated.limit(0) if self.empty else
                 saved(self._maybe_known(keys).join(self.references.select("key"), "key", "left_semi"), "known-lines"))
        new = keys.join(known, "key", "left_anti").select("key")
        self.references = self.references.union(references)
        self.repeated = self.repeated.union(keys.filter("count > 1").select("key")).union(known)
        added = keys.count()
        self.empty = self.empty and not added
        if added > self.room:
            # Filters grow by being made anew from the references, with room for as many keys again.
            new = self.references.select("key").distinct()
            total = new.count()
            self.shards, self.room = -(-total // KEYS_PER_SHARD) or 1, total
            self.filters = self.filters.limit(0)
        else:
            self.room -= added
        self.filters = self._changed_filters(new, "add")

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents out again, given their doc_id."""
        gone = doc_ids.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc")).distinct()
        left = saved(self.references.join(gone, "doc", "left_anti").select("key", "doc"), "line-references")
        lost = (self.references.join(gone, "doc", "left_semi").select("key").distinct()
                .join(left.select("key"), "key", "left_anti"))
        self.filters = self._changed_filters(lost, "remove")
        self.references = left

    def dropped(self) -> DataFrame:
        """doc and key of all lines that a document loses, being held by one with a smaller doc_id."""
        counted = self.references.join(self.repeated.distinct(), "key", "left_semi")
        owners = counted.groupBy("key").agg(F.min("doc").alias("owner"), F.count("*").alias("docs")).filter("docs > 1")
        return self.references.join(owners, "key").filter("doc > owner").select("doc", "key")

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """``docs`` with their lost lines left out of ``text``, plus n_lines and n_dropped.

        A null text counts as one empty line and comes back empty. Rows with the
        same doc_id are one document to the index and are all kept as rows.
        """
        # Names that no column of ``docs`` has.
        drops = self.dropped().groupBy(F.col("doc").alias("_doc_")).agg(F.collect_list("key").alias("_lost_keys_"))
        joined = docs.withColumn("_doc_", F.coalesce("doc_id", F.lit(_LAST))).join(drops, "_doc_", "left").drop("_doc_")
        fields = [f for f in joined.schema if f.name not in ("n_lines", "n_dropped", "_lost_keys_")]
        schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                           + ["n_lines long", "n_dropped long"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, counts, losses = [], [], []
                for text, lost in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["_lost_keys_"].to_pylist()):
                    lines = kept = (text or b"").split(b"\n")
                    if lost:
                        lost = set(lost)
                        kept = [line for line, key in zip(lines, line_keys(text)) if key not in lost]
                    texts.append(b"\n".join(kept).decode())
                    counts.append(len(lines))
                    losses.append(len(lines) - len(kept))
                columns = {f.name: batch[f.name] for f in fields} | {
                    "text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                    "n_dropped": pa.array(losses, pa.int64())}
                yield pa.record_batch(columns)

        return joined.mapInArrow(run, schema)


def deduplicate(docs: DataFrame, arrivals: int = 2) -> DataFrame:
    """Index a corpus in ``arrivals`` batches of documents and return it without its repeated lines.

    The result doesn't depend on how documents fall into batches. Later batches
    need exact look-ups only for lines that earlier ones may hold.
    """
    index = LineIndex(docs.sparkSession)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(arrivals))
    for k in range(arrivals):
        index.add(docs.filter(batch == k))
    return index.deduplicated(docs)
