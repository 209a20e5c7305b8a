"""Byte-level BPE encoding in linear time, and decoding through an offset table.

An Aho-Corasick automaton over the vocabulary finds the longest token that
starts at each byte. The encoder takes it, and keeps it if the token before it
and this one are a compatible pair: merging their joined bytes would leave them
apart. If not, it tries the next shorter token, and steps back over the last
accepted token when none fits. A reached position that has led nowhere is never
tried again, so the work is linear in the text. The result equals applying the
merges in order.

Ids travel as little-endian unsigned 32-bit bytes. Decoding gathers bytes from
one blob of all tokens by their offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotorlog.llm.chunks import PRETOKEN, ChunkedEncoder, special_tokens
from rotorlog.llm.words import pieces

MAX_KNOWN_PAIRS = 1_000_000
_NEVER = 1 << 40
_SHIFT = 32  # a pair of ids as one number


def byte_alphabet() -> dict[str, int]:
    """The characters by which tokenizer files write bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCodec:
    """Encoder and decoder of one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        alphabet, vocab = byte_alphabet(), model["vocab"]
        special = special_tokens(tokenizer_json)
        by_id = {number: bytes(alphabet[c] for c in text) for text, number in vocab.items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]

        self._merged: dict[int, int] = {}
        self._rank: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            token = vocab[left + right]
            self._merged[vocab[left] << _SHIFT | vocab[right]] = rank
            self._rank[token] = rank
            self._halves[token] = (vocab[left], vocab[right])
        self._compatible: dict[int, bool] = {}

        self._ids = {token: number for number, token in by_id.items()}
        self._automaton = ahocorasick.Automaton()
        for number, token in by_id.items():
            self._automaton.add_word(token.decode("latin-1"), number)
        self._automaton.make_automaton()
        self._sizes = [len(by_id.get(i, b"")) for i in range(max(by_id) + 1)]
        self._shorter = [self._longest_prefix(by_id.get(i, b"")) for i in range(max(by_id) + 1)]

        table = by_id | {number: text.encode() for text, number in special.items()}
        ordered = [table.get(i, b"") for i in range(max(table) + 1)]
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in ordered])]).astype(np.int64)
        self._blob = np.frombuffer(b"".join(ordered), np.uint8)
        self._texts = ChunkedEncoder(self._encode_chunk, special)

    def _longest_prefix(self, token: bytes) -> int:
        """The longest token that is a proper prefix of a token, -1 if there is none."""
        return next((self._ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ids), -1)

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        return self._texts.encode(text)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        starts, sizes = self._offsets[ids], self._offsets[ids + 1] - self._offsets[ids]
        shift = starts - (np.cumsum(sizes) - sizes)
        return self._blob[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in PRETOKEN.findall(chunk):
            ids += self.encode_bytes(piece.encode())
        return array("I", ids).tobytes()

    def encode_bytes(self, piece: bytes) -> list[int]:
        """Ids of one pretoken."""
        if (whole := self._ids.get(piece)) is not None:
            return [whole]
        text, compatible = piece.decode("latin-1"), self._compatible.get
        ids = [token for _, token in self._automaton.iter_long(text)]
        before = ids[0]
        for token in ids[1:]:
            if not compatible(before << _SHIFT | token) and not self.compatible(before, token):
                return self._backtrack(text)
            before = token
        return ids

    def _backtrack(self, text: str) -> list[int]:
        """Ids of a pretoken whose longest tokens in a row are not all compatible."""
        size, shorter, end = self._sizes, self._shorter, len(text)
        longest = [-1] * end
        for last, token in self._automaton.iter(text):
            longest[last + 1 - size[token]] = token
        ids: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            while token >= 0:
                if at + size[token] not in dead and (not ids or self.compatible(ids[-1], token)):
                    break
                token = shorter[token]
            if token < 0:
                dead.add(at)
                token = ids.pop()
                at -= size[token]
                token = shorter[token]
                continue
            ids.append(token)
            at += size[token]
            if at == end:
                return ids
            token = longest[at]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves exactly these two."""
        known = self._compatible.get(left << _SHIFT | right)
        if known is None:
            known = self._stay_apart(left, right)
            if len(self._compatible) < MAX_KNOWN_PAIRS:
                self._compatible[left << _SHIFT | right] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """No merge across the border comes up while both of its parts are still unmerged.

        A part at the border lives until the merge that makes its parent. Of equal
        merges the leftmost goes first, so one across the border wins a tie against
        a merge on its right and loses one against a merge on its left.
        """
        a, a_until = left, _NEVER
        while True:
            b, b_until = right, _NEVER
            while True:
                rank = self._merged.get(a << _SHIFT | b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
                if b not in self._halves:
                    break
                b, b_until = self._halves[b][0], self._rank[b]
            if a not in self._halves:
                return True
            a, a_until = self._halves[a][1], self._rank[a]


_codecs: dict[int, BpeCodec] = {}


def codec_of(tokenizer_json: str) -> BpeCodec:
    """One codec per Python worker, so that its caches outlive a task."""
    key = hash(tokenizer_json)
    if key not in _codecs:
        _codecs[key] = BpeCodec(tokenizer_json)
    return _codecs[key]


def read_tokenizer(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_tokens, ids (packed) and decoded text of every document.

    A null text counts as empty: no ids, empty decoded text. Rows are neither
    merged nor dropped, whatever their doc_id; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in pieces(batches):
            ids = [codec.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()),
                "decoded": pa.array([codec.decode(x) for x in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def digest_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of the ids and the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(text_sha, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
