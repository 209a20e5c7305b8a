"""Exact token counts at every prefix of a text, by dynamic programming.

The tokens of a merged word are fixed from left to right: its last token is the
only one that the tokens before it are compatible with, so the count at a prefix
is one more than the count where that token starts. One pass over a word gives the
count at each of its characters. A text's counts are those of its words, each on
top of the total before it.

With the counts of a text at hand, any question about truncation or budgets is a
look-up: how many tokens the first n characters have, or how many characters fit
into so many tokens.

The tokenizer files meant here lower-case texts, drop white space, cut letters,
single digits and other characters apart, and mark the end of a word.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rotorlog.llm.bpe import byte_alphabet
from rotorlog.llm.chunks import special_tokens

#: White space is what Unicode calls so, which leaves out U+001C to U+001F.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CONTRACTION = re.compile(r"'(?:re|ve|ll)\Z")

MAX_CACHED, MAX_CACHED_LENGTH = 500_000, 48
_COUNT = np.dtype("<i4")
_SHIFT = 32  # a pair of tokens as one number


class PrefixCounter:
    """Counts the tokens of one BPE tokenizer file with word ends."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        alphabet, end = byte_alphabet(), model["end_of_word_suffix"]

        def symbols(token: str) -> str:
            """A token as one character per byte; the last byte of a word counts 256 more."""
            text = token.removesuffix(end) if len(token) > len(end) else token
            body = "".join(chr(alphabet[c]) for c in text)
            return body if text == token else body[:-1] + chr(ord(body[-1]) + 256)

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._ranks = {(symbols(left), symbols(right)): rank for rank, (left, right) in enumerate(merges)}
        self._tokens = [symbols(token) for token in model["vocab"]]
        # Tokens by where they end: inside a word, or at its end.
        self._inner, self._final = ahocorasick.Automaton(), ahocorasick.Automaton()
        for number, token in enumerate(self._tokens):
            ends = ord(token[-1]) > 255
            text = token[:-1] + chr(ord(token[-1]) - 256) if ends else token
            (self._final if ends else self._inner).add_word(text, (number, len(token)))
        self._inner.make_automaton()
        self._final.make_automaton()
        self._apart: dict[int, bool] = {}
        self._words: dict[str, list[int]] = {}
        self._chunks: dict[str, bytes] = {}
        special = special_tokens(tokenizer_json)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def merged(self, symbols: str) -> list[str]:
        """Tokens that the merges make of a short string, applied in their order."""
        parts, ranks = list(symbols), self._ranks
        never = len(ranks)
        while len(parts) > 1:
            found = [ranks.get(pair, never) for pair in zip(parts, parts[1:])]
            rank = min(found)
            if rank == never:
                break
            at = found.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave the joined text of two tokens as these two; -1 on the left is a word's start."""
        pair = [self._tokens[token] for token in (left, right) if token >= 0]
        apart = self._apart[left << _SHIFT | right] = self.merged("".join(pair)) == pair
        return apart

    def word_counts(self, word: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of one word, each taken as a word of its own."""
        found = self._words.get(word)
        if found is not None:
            return found
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        known, check = self._apart.get, self._stay_apart
        # The token that the inside of a word ends with, and the number of tokens, at each byte.
        last, inside = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for at, (token, size) in self._inner.iter(text):
            start = at + 1 - size
            if not inside[at + 1]:
                apart = known(last[start] << _SHIFT | token)
                if apart or apart is None and check(last[start], token):
                    last[at + 1], inside[at + 1] = token, inside[start] + 1
        whole = [0] * (len(text) + 1)
        for at, (token, size) in self._final.iter(text):
            start = at + 1 - size
            if not whole[at + 1]:
                apart = known(last[start] << _SHIFT | token)
                if apart or apart is None and check(last[start], token):
                    whole[at + 1] = inside[start] + 1
        # Only bytes that end a character end a prefix.
        found = whole[1:] if len(text) == len(word) else [
            count for count, after in zip(whole[1:], text[1:] + "a") if ord(after) & 0xC0 != 0x80]
        if CONTRACTION.match(word):
            found[1] = 2  # a mark and a letter, until the third character joins them
        if len(word) <= MAX_CACHED_LENGTH and len(self._words) < MAX_CACHED:
            self._words[word] = found
        return found

    def _plain_counts(self, text: str) -> list[int]:
        """Counts at 0, 1, ... characters of a normalised text."""
        if text.isalpha():
            return [0, *self.word_counts(text)]
        counts = [0]
        for piece in PIECE.finditer(text):
            total = counts[-1]
            counts += [total] * (piece.start() + 1 - len(counts))
            counts += [total + count for count in self.word_counts(piece.group())]
        return counts + [counts[-1]] * (len(text) + 1 - len(counts))

    def _chunk_counts(self, chunk: str) -> bytes:
        """Packed counts at 0, 1, ... characters of a stretch without plain spaces."""
        plain = normalised(chunk)
        if len(plain) == len(chunk) and (plain.isascii() or unicodedata.is_normalized("NFC", chunk)):
            counts = self._plain_counts(plain)
        else:
            clusters = [cluster.group() for cluster in _CLUSTER.finditer(chunk)]
            forms = list(map(normalised, clusters))
            at_form, place, counts = self._plain_counts("".join(forms)), 0, [0]
            for cluster, form in zip(clusters, forms):
                place += len(form)
                counts += [at_form[place]] * len(cluster)
        packed = array("i", counts).tobytes()
        if len(chunk) <= MAX_CACHED_LENGTH and len(self._chunks) < MAX_CACHED:
            self._chunks[chunk] = packed
        return packed

    def _ordinary(self, text: str) -> np.ndarray:
        known, count = self._chunks.get, self._chunk_counts
        parts = [known(chunk) or count(chunk) for chunk in text.split(" ")]
        counts = np.frombuffer(b"".join(parts), _COUNT)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // _COUNT.itemsize
        totals = counts[np.cumsum(sizes) - 1]
        return counts + np.repeat(np.cumsum(totals, dtype=_COUNT) - totals, sizes)

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... code points of ``text``; the last entry is the whole text's.

        Where normalisation joins characters, such as a letter and its accent, a
        cut between them counts as one after them.
        """
        if not self._special or not self._special.search(text):
            return self._ordinary(text)
        parts, total = [np.zeros(1, _COUNT)], 0
        pieces = self._special.split(text)
        for i in range(0, len(pieces), 2):
            plain, special = pieces[i], "".join(pieces[i + 1:i + 2])
            # Up to its last character a special token is ordinary text.
            counts = self._ordinary(plain + special).copy()
            if special:
                counts[-1] = self._ordinary(plain)[-1] + 1
            parts.append(counts[1:] + total)
            total += int(counts[-1])
        return np.concatenate(parts)


#: A character with the marks and vowels that composition may join to it.
_CLUSTER = regex.compile(r"\X", regex.DOTALL)


def normalised(text: str) -> str:
    """Composed and lower-cased, every character by itself (a final sigma is none)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def longest_within(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


_counters: dict[int, PrefixCounter] = {}


def counter_of(tokenizer_json: str) -> PrefixCounter:
    """One counter per Python worker, so that its caches outlive a task."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters[key] = PrefixCounter(tokenizer_json)
    return _counters[key]


def read_tokenizer(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the 49k vocabulary with word ends in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer_json: str, budget: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and n_fitting, the characters of the longest prefix within ``budget`` tokens.

    A null text counts as empty. One row per row of ``docs``, whatever its doc_id;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(shared.value)
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                counts = counter.counts(text)
                n_tokens = int(counts[-1])
                rows.append((len(text) if text.isascii() else len(text.encode()), n_tokens,
                             len(text) if n_tokens <= budget else longest_within(counts, budget)))
            if rows:
                yield pa.record_batch([batch["doc_id"], *(pa.array(column, pa.int64()) for column in zip(*rows))],
                                      names=["doc_id", "n_bytes", "n_tokens", "n_fitting"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, n_fitting long")


def prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and counts (packed little-endian 32-bit numbers, one more than the text has code points) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(shared.value)
        for batch in batches:
            packed = [counter.counts(value.as_py() or "").astype(_COUNT).tobytes() for value in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, counts binary")
