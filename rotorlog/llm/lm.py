"""Language-model scores from log-frequency Bloom filters of word pairs.

A filter holds counts as powers of ``STEP``: a pair of level k was inserted with the
numbers 1 to k. A look-up asks for one number after another until one is missing, so
a count takes a few bits per level and no pair is stored.

The pairs of a corpus outgrow any one worker. Keys are therefore dealt out in shards,
each with a filter of its own, as large as its pairs need. Texts are tokenised once, in
pieces. A piece sends each shard its distinct words and pairs, with how often its
training texts hold them, and gets back the counts of the whole corpus. Words are
counted exactly. A very common word or pair travels once per piece.

A word's probability mixes how often it follows the word before it with how frequent
it is by itself. Counts of pairs are discounted first, since most pairs that were seen
once won't come again. That share isn't handed on, so probabilities add up to a little
less than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved
from rotorlog.llm.words import pieces, scrambled, word_hashes, words_of

#: Bits per inserted number, and how many of them each number sets: one in two hundred absent numbers seems present.
BITS_PER_LEVEL, PROBES = 16, 3
#: Counts are rounded down to a power of this.
STEP = 1.5
#: Weight of the word before, and what is taken off the count of each pair.
PAIR_WEIGHT, DISCOUNT = 0.3, 0.6
#: Tokens whose words and pairs make a shard, and bytes of text that make a piece.
SHARD_TOKENS, PIECE = 4 << 20, 8 << 20
_END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0x9FB21C651E98DF25)
_HALF = np.uint64(32)


@dataclass(frozen=True)
class CountFilter:
    """A log-frequency Bloom filter of 32-bit keys."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "CountFilter":
        """A filter of distinct keys and their counts, each at least 1."""
        levels = np.floor(np.log(counts) / math.log(STEP) + 1e-9).astype(np.int64) + 1
        held = cls(np.zeros(max(64, int(levels.sum()) * BITS_PER_LEVEL), bool))
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in held._positions(keys[levels >= level], level):
                held.bits[at] = True
        return held

    def _positions(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        mixed = scrambled(scrambled(keys.astype(np.uint64) + np.uint64(level << 32)) * _PAIR)
        for _ in range(PROBES):
            yield (mixed >> _HALF) * np.uint64(len(self.bits)) >> _HALF
            mixed = scrambled(mixed * _PAIR + _END)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, from one membership probe after another; 0 if the first one fails."""
        found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(left):
            level += 1
            held = np.ones(len(left), bool)
            for at in self._positions(keys[left], level):
                held &= self.bits[at]
            left = left[held]
            found[left] = level
        return found


def count_of(levels: np.ndarray) -> np.ndarray:
    """The rounded counts that levels stand for."""
    return np.where(levels, STEP ** (levels.astype(float) - 1), 0.0)


def tokenised(docs: DataFrame, learned: Column) -> DataFrame:
    """Texts in pieces: their tokens, each text closed by an end, as places among the piece's sorted word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, PIECE):
            # No word is empty, so the empty one serves as the end.
            words = [[*words_of(text), b""] for text in batch["text"].cast(pa.large_binary()).to_pylist()]
            distinct = [b"", *(set(chain.from_iterable(words)) - {b""})]
            place, sizes = dict(zip(distinct, range(len(distinct)))), np.array([len(w) for w in words], np.int64)
            hashes = word_hashes(distinct)
            hashes[0] = _END
            hashes, sorted_place = np.unique(hashes, return_inverse=True)
            places = sorted_place.astype(np.int32)[np.fromiter(
                map(place.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())]
            known = batch["learned"].fill_null(False).to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [pa.array([number]), pa.array([int(sizes.sum())]), pa.array([int(sizes[known].sum())]),
                 pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([column.tobytes()], pa.binary()) for column in (known, sizes, places, hashes))],
                names=["piece", "tokens", "train_tokens", "doc_ids", "learned", "sizes", "places", "hashes"])
            number += 1

    return docs.select("doc_id", "text", learned.alias("learned")).mapInArrow(
        run, "piece long, tokens long, train_tokens long, doc_ids array<long>, learned binary, sizes binary, places binary, hashes binary")


class Piece:
    """The words and pairs of one piece, in the order in which shards get and answer them."""

    def __init__(self, row: dict):
        self.sizes, self.places = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["places"], np.int32)
        self.hashes, self.learned = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["learned"], bool)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Before the first word of a text comes an end.
        self.before = np.concatenate([[0], self.places[:-1]]).astype(np.int64)
        self.before[self.starts] = np.searchsorted(self.hashes, _END)
        codes, self.pair_of = np.unique(self.before * len(self.hashes) + self.places, return_inverse=True)
        first, second = np.divmod(codes, len(self.hashes))
        keys = scrambled(self.hashes[first] * _PAIR + self.hashes[second])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def questions(self, shards: int) -> Iterator[tuple]:
        """(shard, words, their training counts, pairs, their training counts), packed, in the order of shards."""
        learned = np.repeat(self.learned, self.sizes)
        word_n = np.bincount(self.places[learned], minlength=len(self.hashes)).astype(np.int32)
        pair_n = np.bincount(self.pair_of[learned], minlength=len(self.keys)).astype(np.int32)[self.order]
        cuts = [np.searchsorted((keys >> _HALF) * np.uint64(shards) >> _HALF, np.arange(shards + 1)) for keys in (self.hashes, self.keys)]
        short = self.keys.astype(np.uint32)
        for shard in range(shards):
            words, pairs = (slice(cut[shard], cut[shard + 1]) for cut in cuts)
            if words.start < words.stop or pairs.start < pairs.stop:
                yield shard, *(a.tobytes() for a in (self.hashes[words], word_n[words], short[pairs], pair_n[pairs]))


_QUESTIONS = "piece long, shard int, words binary, word_n binary, pairs binary, pair_n binary"
_ANSWERS = "piece long, shard int, word_n binary, levels binary, distinct long"


def _answer(rows: pa.Table) -> pa.Table:
    """Counts in the whole corpus for all questions to one shard; its first row says how many words it learned."""
    def column(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), kind)

    def split(values: np.ndarray, name: str, size: int) -> pa.Array:
        ends = np.cumsum([len(packed) // size for packed in rows[name].to_pylist()])
        return pa.array([part.tobytes() for part in np.split(values, ends[:-1])], pa.binary())

    totals = []
    for keys, n in ((column("words", np.uint64), column("word_n", np.int32)), (column("pairs", np.uint32), column("pair_n", np.int32))):
        distinct, place = np.unique(keys, return_inverse=True)
        totals.append((distinct, place, np.bincount(place, n, len(distinct)).astype(np.int64)))
    (_, word, word_n), (pairs, pair, pair_n) = totals
    levels = CountFilter.of(pairs[pair_n > 0], pair_n[pair_n > 0]).levels(pairs)
    return pa.table({"piece": rows["piece"], "shard": rows["shard"], "word_n": split(word_n[word], "words", 8),
                     "levels": split(levels[pair], "pairs", 4),
                     "distinct": pa.array([int((word_n > 0).sum())] + [0] * (rows.num_rows - 1), pa.int64())})


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities) of every text.

    Learns from the documents for which ``learned``, a condition on doc_id, holds.
    ``base_score`` uses exact counts of single words, adding a half to each;
    ``score`` is the model's. A null text is one end token. Rows that share a doc_id are
    scored one by one.
    """
    texts = saved(tokenised(docs, learned), "tokenised")
    tokens, train_tokens = texts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "train_tokens"))).first()
    shards = -(-tokens // SHARD_TOKENS) or 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                questions = list(zip(*Piece(row).questions(shards)))
                yield pa.record_batch(
                    [pa.array([row["piece"]] * len(questions[0])), pa.array(questions[0], pa.int32()),
                     *(pa.array(packed, pa.binary()) for packed in questions[1:])],
                    names=["piece", "shard", "words", "word_n", "pairs", "pair_n"])

    answers = saved(texts.select("piece", "learned", "sizes", "places", "hashes").mapInArrow(ask, _QUESTIONS)
                    .groupBy("shard").applyInArrow(lambda rows: _answer(rows), _ANSWERS), "ngram-counts")
    distinct = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    total = train_tokens + 0.5 * (distinct + 1)

    def score(piece: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = piece.to_pylist()[0], answers.sort_by("shard")
        own = Piece(row)
        word_n = np.frombuffer(b"".join(answers["word_n"].to_pylist()), np.int64)
        pair_n = np.empty(len(own.keys))
        pair_n[own.order] = count_of(np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8))
        single = (word_n + 0.5) / total
        follows = np.clip(pair_n[own.pair_of] - DISCOUNT, 0, None) / np.maximum(word_n[own.before], 1)
        chance = PAIR_WEIGHT * np.minimum(follows, 1) + (1 - PAIR_WEIGHT) * single[own.places]
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(own.sizes),
            "n_known": pa.array(np.add.reduceat((word_n > 0)[own.places], own.starts, dtype=np.int64)),
            "base_score": pa.array(np.add.reduceat(np.log10(single)[own.places], own.starts)),
            "score": pa.array(np.add.reduceat(np.log10(chance), own.starts))})

    found = texts.drop("tokens", "train_tokens").groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
