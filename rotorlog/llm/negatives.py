"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Scores are exact whole numbers, although the work is done by fast float32 matrix
products. Each component is replaced by its remainders modulo a few small primes.
A product of remainder matrices is short enough to be exact in float32, and the
Chinese remainder theorem puts the true signed score together again. A second scan
then selects, for each positive, the best rows of other labels within its window.

Anchors travel in sets of bounded size, which every task compares with its own part
of the rows. Rows themselves are never shuffled or paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved

#: Components become whole numbers of this scale.
SCALE = 256
#: Remainders lie between -508 and 508, so that 64 products add up to less than 2^24.
PRIMES = (1013, 1009, 997, 991, 983, 977)
SEGMENT = 64
#: Bytes of anchors that are compared at once; further anchors take another scan of the rows.
ANCHOR_BYTES = 32 << 20
#: Anchors and rows of one matrix of scores.
ANCHORS, ROWS = 512, 4096
#: Groups that candidates are first narrowed down in, so that no task gets those of all rows.
GROUPS = 64
_NONE = np.iinfo(np.int64).min
#: A hundred times a score still fits into 64 bits.
_LARGEST = 1 << 56


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, packed whole-number components, their number and squared length.

    Leaves out rows without vec_id or label and vectors that are null or hold null
    or non-finite components. Fails if scores would not fit into 64 bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), batch["embedding"]):
                if vec_id is None or label is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(values).all():
                    values = np.floor(SCALE * values)
                    if float(values @ values) >= _LARGEST:
                        raise ValueError(f"the components of vector {vec_id} are too large for 64-bit scores")
                    values = values.astype(np.int64)
                    rows.append((vec_id, label, values.tobytes(), len(values), int(values @ values)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["vec_id", "label", "packed", "size", "squared"])

    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .mapInArrow(run, "vec_id long, label long, packed binary, size int, squared long"))


def primes_for(largest: int) -> list[int]:
    """So many primes that their product tells all scores from ``-largest`` to ``largest`` apart."""
    chosen, product = [], 1
    for prime in PRIMES:
        if product > 2 * largest:
            break
        chosen.append(prime)
        product *= prime
    return chosen


def remainders(values: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """One float32 matrix per prime, of remainders around zero."""
    return [(((values + prime // 2) % prime) - prime // 2).astype(np.float32) for prime in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two matrices, given by their remainders."""
    total, base = None, 1
    for a, b, prime in zip(left, right, primes):
        part = np.zeros((len(a), len(b)), np.int64)
        for start in range(0, a.shape[1], SEGMENT):
            part += (a[:, start:start + SEGMENT] @ b[:, start:start + SEGMENT].T).astype(np.int32)
        if total is None:
            total = part % prime
        else:
            # The multiple of the earlier primes that gives the remainder by this one too.
            total += base * ((part - total) % prime * pow(base, -1, prime) % prime)
        base *= prime
    # Scores that were negative lie in the upper half.
    total[total > base // 2] -= base
    return total


class Best:
    """The ``k`` highest scores so far for each of some anchors, equal ones by vec_id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids, self.k = np.full((n, k), _NONE), np.zeros((n, k), np.int64), k

    def add(self, at: slice, scores: np.ndarray, vec_ids: np.ndarray) -> None:
        """Takes scores of rows in the order of vec_id; ``_NONE`` marks those that don't count."""
        hit = np.flatnonzero((scores > self.scores[at, -1:]).any(axis=1) | (
            (scores == self.scores[at, -1:]) & (scores != _NONE) & (vec_ids < self.ids[at, -1:])).any(axis=1))
        if not len(hit):
            return
        scores, k = scores[hit], min(self.k, scores.shape[1])
        # The k-th score, and of those that equal it the first ones.
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        above, equal = scores > least, (scores == least) & (scores != _NONE)
        equal &= np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)
        anchor, row = np.nonzero(above | equal)
        places = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        new_scores, new_ids = np.full((len(hit), k), _NONE), np.zeros((len(hit), k), np.int64)
        new_scores[anchor, places], new_ids[anchor, places] = scores[anchor, row], vec_ids[row]
        own = np.arange(at.start, at.stop)[hit]
        scores = np.concatenate([self.scores[own], new_scores], axis=1)
        ids = np.concatenate([self.ids[own], new_ids], axis=1)
        order = np.lexsort((ids, -scores.clip(_NONE + 1)), axis=1)[:, :self.k]
        self.scores[own], self.ids[own] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as if zeros followed."""
    if all(len(p) == 8 * width for p in packed):
        return np.frombuffer(b"".join(packed), np.int64).reshape(-1, width)
    return np.array([np.pad(np.frombuffer(p, np.int64), (0, width - len(p) // 8)) for p in packed])


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield pa.Table.from_batches([batch.slice(start, ROWS)]).sort_by("vec_id")


def _narrowed(found: DataFrame, per: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores per group, with ``rank``; equal scores by vec_id."""
    order = [F.desc("score"), "vec_id"]
    parts = found.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(GROUPS)))
    first = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*per, "part").orderBy(*order)))
    return (first.filter(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy(*per).orderBy(*order)))
            .filter(F.col("rank") <= k).drop("part"))


def hard_negatives(vectors: DataFrame, is_anchor, n_positives: int = 5, n_negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks anchors by vec_id and
    label. An anchor's positives are the ``n_positives`` rows of its label that score
    highest with it. The negatives of a positive are the ``n_negatives`` highest rows of
    other labels that score from ``percent`` percent of the positive's score up to that
    score. Equal scores go by vec_id. Rows with an anchor's own vec_id are no partners
    of it. Shorter vectors count as if zeros followed.
    """
    spark = vectors.sparkSession
    rows = saved(whole_vectors(vectors), "whole-vectors")
    width, longest = rows.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.max("squared"), F.lit(0))).first()
    anchors = saved(rows.filter(is_anchor), "anchors")
    sets = max(1, -(-anchors.count() * 8 * max(width, 1) // ANCHOR_BYTES))
    results = None
    for number in range(sets):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == number).orderBy("vec_id", "label", "packed")
        found = _negatives_of(rows, chosen.collect(), max(width, 1), primes_for(longest) or [PRIMES[0]],
                              n_positives, n_negatives, percent)
        results = found if results is None else results.unionByName(found)
    return results


def _negatives_of(rows: DataFrame, anchors: list, width: int, primes: list[int], n_positives: int, n_negatives: int,
                  percent: int) -> DataFrame:
    """Negatives of a bounded set of anchors, by two scans of all rows."""
    spark = rows.sparkSession
    ids, labels = (np.array([a[c] for a in anchors], np.int64) for c in ("vec_id", "label"))
    shared = spark.sparkContext.broadcast((ids, labels, [bytes(a.packed) for a in anchors]))

    def scored(batches: Iterator[pa.RecordBatch]):
        """(anchors' span, vec_ids, other label, own row, scores) for all parts of all anchors and rows."""
        ids, labels, packed = shared.value
        own = [remainders(_matrix(packed[i:i + ANCHORS], width), primes) for i in range(0, len(packed), ANCHORS)]
        for block in _row_blocks(batches):
            theirs = remainders(_matrix(block["packed"].to_pylist(), width), primes)
            vec_ids, row_labels = (block[c].to_numpy() for c in ("vec_id", "label"))
            for number, part in enumerate(own):
                at = slice(number * ANCHORS, min((number + 1) * ANCHORS, len(packed)))
                yield (at, vec_ids, labels[at, None] != row_labels, ids[at, None] == vec_ids, products(part, theirs, primes))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(shared.value[0]), n_positives)
        for at, vec_ids, other, same, scores in scored(batches):
            best.add(at, np.where(other | same, _NONE, scores), vec_ids)
        anchor, place = np.nonzero(best.scores != _NONE)
        yield pa.record_batch([pa.array(anchor.astype(np.int32)), pa.array(best.ids[anchor, place]),
                               pa.array(best.scores[anchor, place])], names=["anchor", "vec_id", "score"])

    columns = ["vec_id", "label", "packed"]
    positives = _narrowed(rows.select(columns).mapInArrow(find_positives, "anchor int, vec_id long, score long"),
                          ["anchor"], n_positives).collect()
    bounds = np.full((n_positives, len(anchors)), _NONE)
    positive_ids = np.zeros((n_positives, len(anchors)), np.int64)
    for row in positives:
        bounds[row["rank"] - 1, row.anchor], positive_ids[row["rank"] - 1, row.anchor] = row.score, row.vec_id
    windows = spark.sparkContext.broadcast((bounds, positive_ids))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, positive_ids = windows.value
        ids = shared.value[0]
        best = [Best(len(ids), n_negatives) for _ in range(n_positives)]
        for at, vec_ids, other, same, scores in scored(batches):
            scores = np.where(other & ~same, scores, _NONE)
            for most, found in zip(bounds[:, at, None], best):
                # The lowest score that is still ``percent`` percent of the positive's; a negative one has none.
                least = np.where(most >= 0, -(-most * percent // 100), _NONE)
                found.add(at, np.where((most >= 0) & (scores >= least) & (scores <= most), scores, _NONE), vec_ids)
        for place, found in enumerate(best):
            anchor, negative = np.nonzero(found.scores != _NONE)
            yield pa.record_batch(
                [pa.array(ids[anchor]), pa.array(positive_ids[place, anchor]), pa.array(found.ids[anchor, negative]),
                 pa.array(bounds[place, anchor]), pa.array(found.scores[anchor, negative])],
                names=["anchor_id", "positive_id", "vec_id", "positive_score", "score"])

    found = rows.select(columns).mapInArrow(
        find_negatives, "anchor_id long, positive_id long, vec_id long, positive_score long, score long")
    return (_narrowed(found, ["anchor_id", "positive_id"], n_negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
