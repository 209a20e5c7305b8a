"""Toxic passages by maximum-scoring segments of token log-odds.

Each word's log-odds say how much likelier it is in documents labelled toxic,
under a Dirichlet prior that pulls rare words towards the share of toxic
documents. Less a constant drift, the scores of clean text fall on average, so a
text's running sum rises only through passages of toxic words. One linear scan
finds all maximal segments, also those after a stronger one.

The best segment of a clean text follows an extreme-value law in its length;
a text's score is the probability of the toxic label given how far its best
segment lies beyond that law.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved

#: Words and word beginnings are counted in so many cells, which bounds what every worker holds.
CELLS = 1 << 20
#: Weight of the prior, in documents, and what each token's score is lowered by.
PRIOR, DRIFT = 10.0, 1.0
#: Passages whose score a clean text of the same length reaches less often than this are reported.
SIGNIFICANT = 0.01
_BEGINNING = 6
_UPPER, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!\"#$%&'()*+,./:;<=>?@[\\]^_`{|}~-"
_TABLE = bytes.maketrans(_UPPER + _MARKS, _UPPER.lower() + b" " * len(_MARKS))


def token_cells(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each word and of its first bytes."""
    words = (text or b"").translate(_TABLE).split()
    of = xxhash.xxh3_64_intdigest
    whole = np.fromiter(map(of, words), np.uint64, len(words)) % np.uint64(CELLS)
    start = np.fromiter((of(w[:_BEGINNING], 1) for w in words), np.uint64, len(words)) % np.uint64(CELLS)
    return whole.astype(np.int64), start.astype(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by cell, for whole words and for word beginnings."""

    whole: np.ndarray
    start: np.ndarray

    def scores(self, text: bytes | None) -> np.ndarray:
        whole, start = token_cells(text)
        return self.whole[whole] + self.start[start] - DRIFT


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Log-odds from the documents of ``labelled`` (text, toxic) that hold each word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, CELLS + 1), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["toxic"].to_pylist()):
                for kind, cells in enumerate(token_cells(text)):
                    totals[int(toxic == 1), kind, np.unique(cells)] += 1
                totals[int(toxic == 1), :, CELLS] += 1
        kind, cell = np.nonzero(totals.sum(axis=0))
        yield pa.record_batch({"kind": pa.array(kind, pa.int32()), "cell": pa.array(cell, pa.int32()),
                               "clean": pa.array(totals[0, kind, cell].astype(np.int64)),
                               "toxic": pa.array(totals[1, kind, cell].astype(np.int64))})

    rows = (labelled.select("text", "toxic").mapInArrow(count, "kind int, cell int, clean long, toxic long")
            .groupBy("kind", "cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, 2, CELLS + 1))
    kind, cell = rows["kind"].to_numpy(), rows["cell"].to_numpy()
    counts[0, kind, cell], counts[1, kind, cell] = rows["clean"].to_numpy(), rows["toxic"].to_numpy()
    clean, toxic = counts[:, 0, CELLS]
    if not clean or not toxic:
        return Lexicon(*np.zeros((2, CELLS), np.float32))
    share = toxic / (clean + toxic)
    odds = np.log((counts[1] / share + PRIOR) / (counts[0] / (1 - share) + PRIOR)).astype(np.float32)
    return Lexicon(odds[0, :CELLS], odds[1, :CELLS])


def segments(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and total of all maximal segments: the best one, and in turn those of what lies on either side of it."""
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], scores > 0, [False]])))
    # Start, end, running sum at both, and the place of the nearest segment before it that starts from a lower sum.
    held: list[tuple[int, int, float, float, int]] = []
    for start, end, low, high in zip(*(x.tolist() for x in (edges[::2], edges[1::2], sums[edges[::2]], sums[edges[1::2]]))):
        at = len(held) - 1
        while True:
            while at >= 0 and held[at][2] >= low:
                at = held[at][4]
            if at < 0 or held[at][3] >= high:
                break
            # The sum rises from that segment's start to this one's end, so they are one.
            start, _, low, _, before = held[at]
            del held[at:]
            at = before
        held.append((start, end, low, high, at))
    starts, ends = np.array([h[:2] for h in held], np.int64).reshape(-1, 2).T
    return starts, ends, sums[ends] - sums[starts]


def best_segments(docs: DataFrame, lexicon: Lexicon, law: Calibration | None = None) -> DataFrame:
    """doc_id, n_words, best (score of the best segment, 0 without one) and passages of each text.

    ``passages`` holds all segments that are significant under ``law``, and none without a law.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tops, passages = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                scores = shared.value.scores(text)
                sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
                words.append(len(scores))
                tops.append(float((sums - np.minimum.accumulate(sums)).max()))
                passages.append([])
                # No segment beats the best one, so most clean texts need no list of segments.
                if law and tops[-1] >= (needed := law.needed(len(scores))):
                    passages[-1] = [{"first_word": a, "after_word": b, "total": t}
                                    for a, b, t in zip(*(x.tolist() for x in segments(scores))) if t >= needed]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(words, pa.int64()),
                                   "best": pa.array(tops, pa.float64()),
                                   "passages": pa.array(passages, pa.list_(pa.struct([
                                       ("first_word", pa.int64()), ("after_word", pa.int64()),
                                       ("total", pa.float64())])))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, best double, "
             "passages array<struct<first_word: bigint, after_word: bigint, total: double>>")


@dataclass(frozen=True)
class Calibration:
    """The extreme-value law of clean texts' best segments, and what exceeding it says of the label.

    In a clean text of n words the best segment stays below t with probability
    exp(-exp(-(t - log(n) * scale - place) / scale)). The label's log-odds are
    linear in the distance beyond that law, in units of ``scale``.
    """

    scale: float
    place: float
    slope: float
    offset: float

    def excess(self) -> Column:
        return (F.col("best") - self.place) / self.scale - F.log(F.col("n_words") + 1)

    def chance(self) -> Column:
        """How often a clean text of this length has such a segment."""
        return -F.expm1(-F.exp(-self.excess()))

    def needed(self, n_words: int) -> float:
        """The total that a segment of a clean text of this length reaches with probability ``SIGNIFICANT``."""
        return self.scale * (math.log(n_words + 1) - math.log(-math.log1p(-SIGNIFICANT))) + self.place

    def score(self) -> Column:
        return 1 / (1 + F.exp(-(F.lit(self.slope) * F.least(self.excess(), F.lit(_FAR)) + self.offset)))


#: Distances beyond the law count up to this one.
_FAR, _STEP = 12.0, 0.25


def calibrate(labelled: DataFrame) -> Calibration:
    """Fit the law and the label's log-odds to ``labelled`` (best, n_words, toxic), from quantiles and a histogram.

    Quantiles keep wrongly labelled documents from stretching the law.
    """
    length = F.log(F.col("n_words") + 1)
    clean, scale, middle = labelled.filter("toxic = 0").select("best", length.alias("length")), 0.0, 0.0
    for _ in range(3):
        middle, high = clean.agg(F.percentile_approx(F.col("best") - scale * F.col("length"), [0.5, 0.9], 10_000)
                                 ).first()[0] or (0.0, 0.0)
        scale = max((high - middle) / (math.log(math.log(2)) - math.log(-math.log(0.9))), 0.05)
    law = Calibration(scale, middle + scale * math.log(math.log(2)), 0.0, 0.0)

    excess = F.greatest(F.least(law.excess(), F.lit(_FAR)), F.lit(-_FAR))
    rows = (labelled.groupBy((F.round(excess / _STEP) * _STEP).alias("x"), (F.col("toxic") == 1).alias("y"))
            .count().collect())
    x, y, weight = (np.array(column, float) for column in zip(*rows)) if rows else np.zeros((3, 0))
    if not y.any() or y.all():
        return Calibration(law.scale, law.place, 0.0, 30.0 if y.any() else -30.0)
    slope, offset = 0.1, math.log((weight @ y) / (weight @ (1 - y)))
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -40, 40)))
        error, curve = weight * (y - p), weight * p * (1 - p)
        hessian = np.array([[curve @ (x * x) + 1, curve @ x], [curve @ x, curve.sum() + 1e-3]])
        step = np.linalg.solve(hessian, np.array([error @ x - slope, error.sum()]))
        step *= min(1, 1 / np.abs(step).max()) if np.abs(step).max() > 0 else 1
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return Calibration(law.scale, law.place, float(slope), float(offset))


def score_toxicity(docs: DataFrame, labels: DataFrame, learned: Column) -> DataFrame:
    """doc_id, score, predicted, n_words and significant passages of every document.

    The lexicon and the calibration come from documents that have a toxic label
    and for which ``learned``, a condition on doc_id, holds; a document with
    several labels counts as toxic if one says so. A score depends on the text
    alone. A null or empty text has no segment and gets the low score of that.
    ``passages`` lists word ranges that a clean text of the same length would
    seldom contain.
    """
    known = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learned)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(known.hint("merge"), "doc_id"))
    # What is significant is known only after a first scan, so a second one lists the passages.
    found = saved(best_segments(docs, lexicon).select("doc_id", "best", "n_words"), "toxic-segments")
    law = calibrate(found.join(known, "doc_id"))
    return best_segments(docs, lexicon, law).select(
        "doc_id", law.score().alias("score"), (law.score() >= 0.5).cast("int").alias("predicted"), "n_words", "passages")
