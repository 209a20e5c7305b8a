"""Document fingerprints from prefix polynomial hashes.

For a text c[0], c[1], ... the prefix array holds the running sums of c[i] * B^i
modulo a Mersenne prime. The hash of any span is a difference of two entries
scaled back by a power of the inverse of B, so spans of any two texts compare in
constant time, and their longest common extension is found by binary search.

A fingerprint keeps the smallest scrambled hashes among all spans of
``SPAN`` code points. Equal texts have equal fingerprints, and the share of
common entries estimates how many spans two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorlog.llm.words import scrambled

PRIME = (1 << 31) - 1
BASES = (1_000_003, 786_433_129)
SPAN = 8
KEPT = 48
_NULL_ID = -(1 << 63)


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2^62 modulo ``PRIME``, in place."""
    for _ in range(2):
        high = values >> 31
        values &= PRIME
        values += high
    values[values == PRIME] = 0
    return values


class _Powers:
    """Powers of a base and of its inverse, as far as the longest text so far needs them."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, PRIME)
        self.up = self.down = np.ones(1, np.int64)

    def reach(self, size: int) -> "_Powers":
        while len(self.up) < size:
            n = len(self.up)
            self.up = np.concatenate([self.up, _reduced(self.up * pow(self.base, n, PRIME))])
            self.down = np.concatenate([self.down, _reduced(self.down * pow(self.inverse, n, PRIME))])
        return self


_POWERS = [_Powers(base) for base in BASES]


class PrefixHashes:
    """Prefix arrays of one text, under two bases, each made when it is first needed."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        self._prefix: list[np.ndarray | None] = [None] * len(BASES)

    def __len__(self) -> int:
        return len(self.codes)

    def prefix(self, which: int = 0) -> np.ndarray:
        if self._prefix[which] is None:
            up = _POWERS[which].reach(len(self) + 1).up
            sums = np.zeros(len(self) + 1, np.int64)
            np.cumsum(_reduced(self.codes * up[:len(self)]), out=sums[1:])
            self._prefix[which] = _reduced(sums)
        return self._prefix[which]

    def span(self, start: int, size: int, which: int = 0) -> int:
        """Hash of one span; equal for equal spans wherever they stand."""
        prefix = self.prefix(which)
        return int(prefix[start + size] - prefix[start]) % PRIME * int(_POWERS[which].down[start]) % PRIME

    def spans(self, size: int) -> np.ndarray:
        """Hashes of all spans of one size, by start."""
        prefix = self.prefix()
        found = prefix[size:] - prefix[:-size]
        found += (found < 0) * PRIME
        return _reduced(found * _POWERS[0].down[:len(found)])


def same_span(a: PrefixHashes, i: int, b: PrefixHashes, j: int, size: int) -> bool:
    return all(a.span(i, size, k) == b.span(j, size, k) for k in range(len(BASES)))


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest common text that starts at ``i`` in one text and at ``j`` in the other."""
    low, high = 0, min(len(a) - i, len(b) - j)
    while low < high:
        middle = (low + high + 1) // 2
        if same_span(a, i, b, j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(text: PrefixHashes) -> np.ndarray:
    """Up to ``KEPT`` smallest distinct span hashes, ascending. A shorter text is one span, an empty one has none."""
    if not len(text):
        return np.zeros(0, np.uint32)
    hashes = (scrambled(text.spans(min(SPAN, len(text))).astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    # The smallest hashes lie below a bound that a few times as many are expected to pass.
    share = 4 * KEPT / len(hashes)
    while True:
        found = np.unique(hashes[hashes <= np.uint32(share * 0xFFFFFFFF)] if share < 1 else hashes)
        if len(found) >= KEPT or share >= 1:
            return found[:KEPT]
        share *= 8


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the spans of two texts that stand in both, 0 to 1; two empty fingerprints are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    ours, theirs = set(a.tolist()), set(b.tolist())
    together = sorted(ours | theirs)[:KEPT]
    common = sum(mark in ours and mark in theirs for mark in together)
    return 2 * common / (len(together) + common)


def as_text(marks: np.ndarray) -> str:
    return marks.astype(">u4").tobytes().hex()


def with_successors(docs: DataFrame, partitions: int) -> DataFrame:
    """doc_id and text dealt into sorted ranges of doc_id, each followed by the row that comes next.

    The first rows of every range also go to the range before it, marked
    ``borrowed``; the last range borrows from the first. One shuffle carries the
    texts, and no task holds more than its range. A null doc_id sorts first.
    """
    steps = [i / partitions for i in range(partitions)]
    found = docs.agg(F.percentile_approx("doc_id", steps, 10_000).alias("starts"), F.min("doc_id").alias("least"),
                     F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()
    starts = np.array(sorted({*(found.starts or []), *([] if found.least is None else [found.least]),
                              *([_NULL_ID] if found.nulls or found.least is None else [])}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NULL_ID).to_numpy(zero_copy_only=False)
            part = np.searchsorted(starts, ids, side="right") - 1
            first = np.flatnonzero(starts[part] == ids)
            for rows, to, borrowed in ((None, part, False), (first, (part[first] - 1) % len(starts), True)):
                own = batch if rows is None else batch.take(pa.array(rows))
                if own.num_rows:
                    yield pa.record_batch({"range": pa.array(to, pa.int32()),
                                           "borrowed": pa.array(np.full(len(to), borrowed)),
                                           "doc_id": own["doc_id"], "text": own["text"]})

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "range int, borrowed boolean, doc_id long, text string")
    return (dealt.repartitionById(len(starts), F.col("range"))
            .sortWithinPartitions("borrowed", "doc_id", "text"))


def fingerprint_documents(docs: DataFrame, partitions: int) -> DataFrame:
    """Fingerprint of each document and of an edited text that ends like the next document.

    The edited text replaces the last half of the code points, rounded down, by
    as many from the start of the next document in ascending (doc_id, text)
    order; after the last comes the first, and a single document follows itself.
    A null text counts as empty. ``near_edited`` and ``near_next`` compare the
    document's fingerprint with those of the edited text and of the next
    document; ``shared_prefix`` is how far document and edited text agree.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, shared_prefix long")

    def compare(row: tuple, after: tuple) -> tuple:
        (doc_id, text, hashes, marks), (_, next_text, _, next_marks) = row, after
        kept = len(text) - len(text) // 2
        edited_text = text[:kept] + next_text[:len(text) // 2]
        edited = PrefixHashes(edited_text)
        edited_marks = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited_text.encode()).hexdigest(), as_text(marks),
                as_text(edited_marks), likeness(marks, edited_marks), likeness(marks, next_marks),
                common_extension(hashes, 0, edited, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        before = None
        for batch in batches:
            rows = []
            for borrowed, doc_id, text in zip(batch["borrowed"].to_pylist(), batch["doc_id"].to_pylist(),
                                              batch["text"]):
                if borrowed and before is None:
                    break
                hashes = PrefixHashes(text.as_py() or "")
                row = (doc_id, text.as_py() or "", hashes, fingerprint(hashes))
                if before is not None:
                    rows.append(compare(before, row))
                before = None if borrowed else row
            if rows:
                yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)

    return with_successors(docs, partitions).mapInArrow(run, schema)
