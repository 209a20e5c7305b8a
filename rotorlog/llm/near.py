"""Near-duplicate documents by one-permutation MinHash and star-shaped candidates.

A document is the set of its word shingles. One hash per shingle falls into one
of ``BANDS * ROWS`` bins, whose smallest value is the signature; an empty bin
copies a bin that a fixed random order of its own finds first, so that equal
sets agree everywhere and similar sets agree in each bin as often as they are
similar. Documents that agree in a whole band share a bucket.

Stars find most links of a bucket. What they leave undecided is settled by an
exact join on rare shingles: with all shingles in one order, two similar sets
share one among the first few of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorlog.llm.components import components
from rotorlog.llm.storage import saved
from rotorlog.llm.words import pieces, scrambled, shingle_set, word_hashes, words_of

BANDS, ROWS = 64, 8
#: Cells in which texts are counted by shingle, to put rare shingles first, and the block in which they are added up.
#: Shingles that share a cell only look more common than they are.
CELLS, BLOCK_CELLS = 1 << 20, 1 << 14
_LAST = (1 << 63) - 1
_BINS = BANDS * ROWS
_BIN_SHIFT = np.uint64(64 - (_BINS - 1).bit_length())
#: For each bin, the order in which it looks at all bins when it is empty.
_ORDER = np.random.default_rng(20).permuted(np.tile(np.arange(_BINS, dtype=np.int16), (_BINS, 1)), axis=1)
_BAND_SALT = scrambled(np.arange(1, BANDS + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle of each bin, for a sorted set that isn't empty."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(bins)) + 1])
    values, filled = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    for width in (16, _BINS):
        hits = filled[_ORDER[empty, :width]]
        found = hits.any(axis=1)
        values[empty[found]] = values[_ORDER[empty[found], hits[found].argmax(axis=1)]]
        empty = empty[~found]
        if not len(empty):
            break
    return values


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket per band, as signed 64-bit numbers."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    keys = _BAND_SALT.copy()
    for i in range(ROWS):
        keys = scrambled(keys + rows[:, i])
    return keys.view(np.int64)


def features(docs: DataFrame, width: int) -> DataFrame:
    """doc, n_shingles, set_id (equal for equal sets) and bands of every row; empty sets have neither id nor bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(words_of(text)), width)
                    for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets share at least ``percent`` of their union."""
    texts = docs.select("doc", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=256)
        def shingles(text: bytes) -> np.ndarray:
            return shingle_set(word_hashes(words_of(text)), width)

        for batch in batches:
            linked = []
            for one, other in zip(*(batch[c].cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))):
                x, y = shingles(one or b""), shingles(other or b"")
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(texts.withColumnsRenamed({"doc": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"doc": "b", "text": "text_b"}), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def count_cells(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell, how many shingles of all texts fall into it; large counts are rounded down."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                np.add.at(totals, _cells(shingle_set(word_hashes(words_of(text)), width)), 1)
        blocks = np.minimum(totals, 65535).astype(np.uint16).reshape(-1, BLOCK_CELLS)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch({"block": pa.array(used, pa.int64()),
                               "packed": pa.array([blocks[i].tobytes() for i in used], pa.binary())})

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for block, packed in zip(batch["block"].to_pylist(), batch["packed"].to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(packed, np.uint16).astype(np.int64)
        yield pa.record_batch({"block": pa.array(list(sums), pa.int64()),
                               "packed": pa.array([total.tobytes() for total in sums.values()], pa.binary())})

    counts = np.zeros((CELLS // BLOCK_CELLS, BLOCK_CELLS), np.int64)
    schema = "block long, packed binary"
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        counts[row.block] = np.frombuffer(row.packed, np.int64)
    return counts.reshape(-1)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def rare_shingles(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """doc, component, size, shingle and rest of the first shingles of each set, from rare to common.

    ``rest`` is how many shingles of the set come at or after this one. A set that
    shares ``percent`` of a union holds at least that share of its own shingles in
    common, so the first common one can't come later than those listed here.
    Shingles that no other text holds are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, rests, sizes = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                own = shingle_set(word_hashes(words_of(text)), width)
                held = shared.value[_cells(own)]
                first = np.lexsort((own, held))[:len(own) - -(-percent * len(own) // 100) + 1]
                common = held[first] > 1
                found.append(own[first[common]])
                rests.append(len(own) - np.flatnonzero(common))
                sizes.append(len(own))
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.record_batch({
                "doc": batch["doc"].take(pa.array(row)), "component": batch["component"].take(pa.array(row)),
                "size": pa.array(np.array(sizes, np.int64)[row]), "shingle": pa.array(np.concatenate(found).view(np.int64)),
                "rest": pa.array(np.concatenate(rests), pa.int64())})

    return docs.select("doc", "component", "text").mapInArrow(
        run, "doc long, component long, size long, shingle long, rest long")


def undecided_pairs(placed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different components of ``placed`` (node, component), with all that are similar enough among them."""
    weights = placed.groupBy("component").agg(F.count("*").alias("weight"))
    texts = docs.join(placed.select(F.col("node").alias("doc"), "component"), "doc")
    rare = saved(rare_shingles(texts, count_cells(docs, width), width, percent), "rare-shingles")
    # Of two components one isn't the shingle's largest, so only members outside that one look for partners.
    largest = (rare.groupBy("shingle", "component").agg(F.lit(1)).join(weights, "component")
               .groupBy("shingle").agg(F.max(F.struct("weight", "component")).alias("most"), F.count("*").alias("n"))
               .filter("n > 1").select("shingle", F.col("most.component").alias("largest")))
    rare = saved(rare.join(largest, "shingle"), "rare-shingles")
    others = (rare.filter("component <> largest")
              .select("shingle", F.col("doc").alias("other"), F.col("component").alias("other_component"),
                      F.col("size").alias("other_size"), F.col("rest").alias("other_rest")))
    # From their first common shingle on, two sets share no more than the smaller rest.
    enough = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("size") + F.col("other_size"))
    return (others.join(rare, "shingle").filter("component <> other_component").filter(enough)
            .filter("component = largest or doc > other")
            .select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union, checked on the full sets. component_id is
    the smallest doc_id that links lead to, and ``kept`` marks that document.

    Equal sets are one node from the start. Each bucket then links its members
    to its smallest one: a star, not all pairs. Where members of a bucket stay in
    different components, an exact join on rare shingles finds every link that is
    left between members of such buckets. A document without
    words is linked with nothing. Rows with the same doc_id are one document;
    rows without doc_id come last, as one document without component_id.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
    rows = saved(features(docs.withColumnRenamed("doc", "doc_id"), width), "shingle-features")
    nodes = saved(rows.filter("set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                       F.first("n_shingles").alias("size")), "shingle-sets")
    spread = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    stars = (spread.groupBy("bucket").agg(
        F.min_by(F.struct("node", "size"), "node").alias("hub"), F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
             .filter("members > 1"))
    # Similar documents share many buckets; of those with the same members one will do.
    stars = stars.groupBy("hub", "members", "x", "y").agg(F.min("bucket").alias("bucket"))
    members = saved(spread.join(stars, "bucket")
                    .select("bucket", "node", "size", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size")),
                    "shingle-buckets")
    # Only texts that share a bucket are compared, so only they are carried on.
    shared = members.select(F.col("node").alias("doc")).distinct()
    docs = saved(docs.join(shared.hint("merge"), "doc", "left_semi"), "near-texts")
    # Sets whose sizes differ more can't share enough of their union.
    fitting = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
    pairs = members.filter("node > hub").filter(fitting).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    found = saved(components(compared(pairs, docs, width, percent)), "near-components")

    placed = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    undecided = saved(placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "undecided-sets")
    if not undecided.isEmpty():
        links = saved(compared(undecided_pairs(undecided, docs, width, percent), docs, width, percent), "near-links")
        if not links.isEmpty():
            found = saved(components(links.union(found.select("node", "component"))), "near-components")

    labelled = (nodes.join(found, "node", "left")
                .select("set_id", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (rows.select("doc_id", "n_shingles", "set_id").join(labelled, "set_id", "left")
            .select(F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "n_shingles",
                    F.nullif(component, F.lit(_LAST)).alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))
