"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads stretches of ``STRETCH`` bytes forwards and backwards, and
labels every position with a probability for each language. A document's
probabilities are the means over all its positions.

It is trained in numpy by backpropagation through time, on a bounded sample of
the labelled documents. Gates and states use x / (1 + |x|) in place of the
logistic and hyperbolic functions, which costs a fraction of their time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.llm.words import pieces

#: Bytes that the network reads in a row.
STRETCH = 128
#: Units per direction.
UNITS = 8
#: At most so many labelled documents of each language are learned from, and so many stretches of each.
SAMPLE_DOCUMENTS, SAMPLE_STRETCHES = 400, 4
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_TRAINED_STRETCH = 48
_ROWS = 2048


def _soft(x: np.ndarray, out: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), with ``out`` as room for the divisor."""
    np.abs(x, out=out)
    out += 1
    return np.divide(x, out, out=x)


class Network:
    """Weights: for each direction a table of inputs by byte (3U x 256) and a recurrent matrix (3U x U)."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        scale = units ** -0.5
        self.weights = [(rng.normal(0, scale, shape)).astype(np.float32) for shape in
                        ((3 * units, 256), (3 * units, units), (3 * units, 256), (3 * units, units),
                         (len(languages), 2 * units))] + [np.zeros((len(languages), 1), np.float32)]

    def states(self, codes: np.ndarray, which: int, tape: list | None = None) -> np.ndarray:
        """States after each byte (steps x units x rows); ``codes`` is steps x rows."""
        table, recurrent = self.weights[2 * which:2 * which + 2]
        units, (steps, rows) = recurrent.shape[1], codes.shape
        state = np.zeros((units, rows), np.float32)
        out = np.empty((steps, units, rows), np.float32)
        room, inputs = np.empty((3 * units, rows), np.float32), np.empty((3 * units, rows), np.float32)
        for t in range(steps) if which == 0 else range(steps - 1, -1, -1):
            np.take(table, codes[t], axis=1, out=inputs, mode="clip")
            fed_back = recurrent @ state
            gates = inputs[:2 * units]
            gates += fed_back[:2 * units]
            _soft(gates, room[:2 * units])
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:units], gates[units:]
            new = inputs[2 * units:]
            if tape is not None:
                tape.append((t, state, keep.copy(), reset.copy(), fed_back[2 * units:].copy()))
            new += np.multiply(reset, fed_back[2 * units:], out=room[:units])
            _soft(new, room[:units])
            if tape is not None:
                tape[-1] += (new.copy(),)
            state = np.subtract(state, new, out=out[t])
            state *= keep
            state += new
        return out

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language at each position (steps x languages x rows)."""
        *_, output, bias = self.weights
        units = output.shape[1] // 2
        scores = output[:, :units] @ self.states(codes, 0)
        scores += output[:, units:] @ self.states(codes, 1)
        scores += bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions; ``labels`` has one language per row."""
        *_, output, bias = self.weights
        units, (steps, rows) = output.shape[1] // 2, codes.shape
        tapes: tuple[list, list] = ([], [])
        states = [self.states(codes, which, tapes[which]) for which in (0, 1)]
        both = np.concatenate(states, axis=1)
        scores = output @ both + bias
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[:, labels, np.arange(rows)] -= 1
        error /= steps * rows
        found = []
        outer = output.T @ error
        for which in (0, 1):
            recurrent = self.weights[2 * which + 1]
            by_table = np.zeros((256, 3 * units), np.float32)
            by_recurrent, later = np.zeros_like(recurrent), np.zeros((units, rows), np.float32)
            for t, before, keep, reset, fed_back, new in reversed(tapes[which]):
                change = later + outer[t, which * units:(which + 1) * units]
                at_new = change * (1 - keep) * (1 - np.abs(new)) ** 2
                at_keep = change * (before - new) * 0.5 * (1 - np.abs(2 * keep - 1)) ** 2
                at_reset = at_new * fed_back * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
                np.add.at(by_table, codes[t], np.concatenate([at_keep, at_reset, at_new]).T)
                back = np.concatenate([at_keep, at_reset, at_new * reset])
                by_recurrent += back @ before.T
                later = change * keep + recurrent.T @ back
            found += [by_table.T, by_recurrent]
        return [*found, np.einsum("tcr,tur->cu", error, both), error.sum(axis=(0, 2))[:, None]]


def train(stretches: list[bytes], labels: list[str], rounds: int = 500, rows: int = 128, seed: int = 0) -> Network:
    """A network fitted by Adam to labelled stretches, with languages drawn equally often."""
    languages = sorted(set(labels))
    network = Network(languages, seed=seed)
    if len(languages) < 2:
        return network
    rng = np.random.default_rng(seed)
    by_language = [[s for s, label in zip(stretches, labels) if label == language] for language in languages]
    first, second = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, rounds + 1):
        drawn = rng.integers(len(languages), size=rows)
        texts = [by_language[k][rng.integers(len(by_language[k]))] for k in drawn]
        starts = [rng.integers(max(1, len(s) - _TRAINED_STRETCH + 1)) for s in texts]
        codes = np.frombuffer(b"".join(s[i:i + _TRAINED_STRETCH].ljust(_TRAINED_STRETCH, b" ")
                                       for s, i in zip(texts, starts)), np.uint8).reshape(rows, -1).T
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, m, v, g in zip(network.weights, first, second, network.gradients(codes, drawn)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def identify(network: Network, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and its pooled probability of each text; ``und`` and 0 where there is no letter to judge by."""
    if not network.languages:
        return [(UNKNOWN, 0.0)] * len(texts)
    spelled = [text.encode() if text and _LETTER.search(text) else b"" for text in texts]
    result: list[tuple[str, float]] = []
    sums = np.zeros((len(texts), len(network.languages)))
    owners = np.repeat(np.arange(len(texts)), [-(-len(s) // STRETCH) for s in spelled])
    joined = b"".join(s.ljust(-(-len(s) // STRETCH) * STRETCH, b"\0") for s in spelled)
    codes = np.frombuffer(joined, np.uint8).reshape(-1, STRETCH)
    for i in range(0, len(codes), _ROWS):
        part = np.ascontiguousarray(codes[i:i + _ROWS].T)
        labels = network.label(part)
        # Zero bytes that pad a last stretch come after its text; they count as blank positions.
        labels *= (part != 0)[:, None, :]
        np.add.at(sums, owners[i:i + _ROWS], labels.sum(axis=0).T)
    for total, s in zip(sums, spelled):
        best = int(total.argmax()) if total.any() else -1
        result.append((network.languages[best], float(total[best] / total.sum())) if s and best >= 0 else (UNKNOWN, 0.0))
    return result


def held_out(modulus: int, remainder: int):
    """Whether crc32 of the doc_id as text leaves ``remainder``; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def sample_stretches(docs: DataFrame) -> tuple[list[bytes], list[str]]:
    """Stretches of up to ``SAMPLE_DOCUMENTS`` documents per language, chosen by a hash of their doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_DOCUMENTS)
              .select("doc_id").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, lang in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "lang"))):
                spelled = (text or "").encode()
                if lang is None or not spelled.strip():
                    continue
                rng = np.random.default_rng(zlib.crc32(str(doc_id).encode()))
                starts = rng.integers(max(1, len(spelled) - STRETCH + 1), size=SAMPLE_STRETCHES)
                found += [(spelled[i:i + STRETCH], lang) for i in starts.tolist()]
            if found:
                yield pa.record_batch([pa.array(column) for column in zip(*found)], names=["stretch", "lang"])

    rows = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", "lang")
            .mapInArrow(cut, "stretch binary, lang string").collect())
    rows.sort()
    return [bytes(r.stretch) for r in rows], [r.lang for r in rows]


def with_language(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with lang_pred and score, judged from ``text`` alone; columns of these names are replaced.

    A null text or one without any letter gives ``und`` with score 0. Repeated
    rows are judged one by one.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = identify(shared.value, batch["text"].to_pylist())
            yield pa.record_batch([*batch.columns, pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)
