"""Nearest neighbours by largest inner product, from a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first. For each block of vectors an inverted file lists, for every pivot, the
place it has in each vector's order. A query adds up the files of its own
nearest pivots, which gives the footrule distance between its order and every
other one. The best share of each block by that distance is reranked by the
inner product itself.

Equal vectors are one entry. An added coordinate gives all vectors the same
length, so that the largest inner product is also the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved

#: Vectors that serve as pivots, and how many of its nearest ones a vector's order counts.
PIVOTS, PLACES = 256, 64
#: Pivots come from a sample of so many vectors, the first by a hash.
PIVOT_SAMPLE = 4096
#: Share of each block that is reranked.
RERANKED = 1 / 6
BLOCK = 16_384
#: Bytes of queries that are searched at once; further ones take another scan of the vectors.
QUERY_BYTES = 32 << 20
#: Vectors whose orders are worked out together; each takes a few kilobytes meanwhile.
TOGETHER = 1024
_TYPES = (pa.int64(), pa.int64(), pa.float64())


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, packed vector, key (equal for equal vectors) and squared length.

    Leaves out rows without vec_id and vectors that are null, empty or zero or
    hold null or non-finite components.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                if len(values) and np.isfinite(values).all() and values.any():
                    packed = values.tobytes()
                    rows.append((vec_id, packed, xxhash.xxh3_128_digest(packed), float(values @ values)))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["vec_id", "packed", "key", "squared"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, packed binary, key binary, squared double")


def spread_out(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the sample, each the farthest from those before it, so that no dense group takes them all."""
    chosen, nearest_so_far = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(nearest_so_far.argmin()))
        np.maximum(nearest_so_far, sample @ sample[chosen[-1]], out=nearest_so_far)
    return sample[chosen]


def orders(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Place of each pivot in each vector's order (vectors x pivots), places beyond ``PLACES`` as that number."""
    places = np.empty((len(vectors), len(pivots)), np.int16)
    for at in range(0, len(vectors), TOGETHER):
        part = vectors[at:at + TOGETHER]
        padding = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", part, part), 0))
        nearness = np.column_stack([part, padding]) @ pivots.T
        np.put_along_axis(places[at:at + TOGETHER], np.argsort(-nearness, axis=1, kind="stable"),
                          np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return np.minimum(places, PLACES, out=places)


def _search(queries: np.ndarray, block: np.ndarray, pivots: np.ndarray, longest: float) -> Iterator[np.ndarray]:
    """Rows of ``block`` to rerank for each query in turn, by footrule distance.

    They are a large share of the block, so only those of one query exist at a time.
    """
    files = np.ascontiguousarray(orders(block, pivots, longest).T)
    kept = min(len(block), max(BLOCK // 64, int(len(block) * RERANKED) + 1))
    for at in range(0, len(queries), TOGETHER):
        # A query has its full length already, so it gets no added coordinate.
        for places in orders(queries[at:at + TOGETHER], pivots, 0.0):
            near = np.flatnonzero(places < PLACES)
            listed = files[near]
            # Pivots that only the other order counts add a constant less what the common ones save.
            distance = (np.abs(listed - places[near, None]) + listed).sum(axis=0, dtype=np.int32)
            yield np.argpartition(distance, kept - 1)[:kept] if kept < len(block) else np.arange(len(block))


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest found for each row that ``is_query`` picks.

    The candidates are all rows but those with the query's own vec_id; nearness is
    the inner product in double precision, ties go to the smaller vec_id. Shorter vectors
    count as if zeros followed. Queries that share a vec_id are one, the first by its components.

    Queries travel in sets of at most ``QUERY_BYTES``, which every task compares with
    its own vectors. Vectors are neither shuffled nor paired with each other.
    """
    spark = vectors.sparkSession
    rows = saved(usable(vectors), "vectors")
    total, longest, width = rows.agg(F.count("*"), F.max("squared"), F.max(F.length("packed"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.select("key", "packed").orderBy("key").limit(PIVOT_SAMPLE).distinct().orderBy("key").collect()
    sample = _matrix([bytes(r.packed) for r in sample], width)
    pivots = spread_out(np.column_stack([sample, np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", sample, sample), 0))]))

    asked = saved(rows.filter(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("packed").alias("packed")), "queries")
    sets, results = max(1, -(-asked.count() * width // QUERY_BYTES)), None
    # Whole blocks: a task with few vectors would rerank too many of them.
    table = rows.select("vec_id", "packed", "key").coalesce(-(-total // BLOCK))
    for number in range(sets):
        queries = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(sets)) == number).collect()
        found = _search_all(table, queries, pivots, longest, width, k)
        results = found if results is None else results.unionByName(found)
    return results


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in packed), np.float64).reshape(-1, width // 8)


def _search_all(table: DataFrame, queries: list, pivots: np.ndarray, longest: float, width: int, k: int) -> DataFrame:
    """The ``k`` nearest of all vectors for a bounded set of queries."""
    shared = table.sparkSession.sparkContext.broadcast(
        ([q.query_id for q in queries], _matrix([bytes(q.packed) for q in queries], width), pivots))

    def search_block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        query_ids, queries, pivots = shared.value
        # Equal vectors are one entry with its smallest vec_ids, of which one may be the query's own.
        members: dict[bytes, list[int]] = {}
        first: dict[bytes, bytes] = {}
        rows = rows.sort_by("vec_id")
        for vec_id, vector, key in zip(*(rows[c].to_pylist() for c in ("vec_id", "packed", "key"))):
            ids = members.setdefault(key, [])
            if not ids:
                first[key] = vector
            if len(ids) <= k:
                ids.append(vec_id)
        block, ids, out = _matrix(list(first.values()), width), list(members.values()), []
        for query_id, query, near in zip(query_ids, queries, _search(queries, block, pivots, longest)):
            scores = block[near] @ query
            if len(near) > k + 1:
                bound = -np.partition(-scores, k)[k]
                near, scores = near[scores >= bound], scores[scores >= bound]
            best = sorted((-score, vec_id) for at, score in zip(near.tolist(), scores.tolist())
                          for vec_id in ids[at] if vec_id != query_id)[:k]
            out += [(query_id, vec_id, -score) for score, vec_id in best]
            if len(out) >= BLOCK:
                yield as_batch(out)
                out = []
        if out:
            yield as_batch(out)

    def as_batch(out: list[tuple[int, int, float]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK:
                yield from search_block(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from search_block(pa.Table.from_batches(held))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (table.mapInArrow(run, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
