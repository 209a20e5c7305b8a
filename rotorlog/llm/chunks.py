"""Token ids of whole texts, composed from cached chunks.

Byte-level BPE first cuts a text into pretokens, and a space that follows a
visible character always opens a new one. A text is therefore the concatenation
of its space-separated chunks, and most chunks repeat: their ids are kept as
little-endian unsigned 32-bit bytes, so a text costs one split, one look-up per
chunk and one join. The rare texts with longer runs of white space are cut by
the pretoken pattern itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import regex

# The white space of the pretoken pattern (Unicode White_Space).
_SPACE = r"\t\n\x0b\x0c\r \x85\xa0  -     　"
PRETOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# A space inside a run of white space is not always a pretoken boundary.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")

MAX_CACHED_CHUNKS = 1_000_000
MAX_CACHED_LENGTH = 48


class _Cache(dict):
    """Ids of chunks by text; a full cache keeps what it has, which is mostly the frequent chunks."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str):
        super().__init__()
        self._encode, self._prefix = encode, prefix

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encode(self._prefix + chunk)
        if len(chunk) <= MAX_CACHED_LENGTH and len(self) < MAX_CACHED_CHUNKS:
            self[chunk] = ids
        return ids


class _MarkedCache(_Cache):
    """As ``_Cache``; a word with marks after it is put together from the word's ids and the marks' ids."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str, marks: str):
        super().__init__(encode, prefix)
        self._marks, self._tails = marks, _Cache(encode, "")

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(self._marks)
        if len(word) == len(chunk) or not word.isalpha():
            return super().__missing__(chunk)
        ids = self[word] + self._tails[chunk[len(word):]]
        if len(chunk) <= MAX_CACHED_LENGTH and len(self) < MAX_CACHED_CHUNKS:
            self[chunk] = ids
        return ids


class ChunkedEncoder:
    """Encodes texts with ``encode``, which maps a text without special tokens to packed ids.

    ``marks`` are characters that never share a pretoken with letters before them. Words
    that they follow need no encoding of their own.
    """

    def __init__(self, encode: Callable[[str], bytes], special: dict[str, int], marks: str = ""):
        self._spaced, self._plain = (_MarkedCache(encode, p, marks) if marks else _Cache(encode, p) for p in (" ", ""))
        self._special = {text: number.to_bytes(4, "little") for text, number in special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode(self, text: str) -> bytes:
        if self._cut and self._cut.search(text):
            return b"".join(self._special.get(part) or self._ordinary(part)
                            for part in self._cut.split(text) if part)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        if _INNER_SPACE.search(text):
            return b"".join(map(self._plain.__getitem__, PRETOKEN.findall(text)))
        first, *rest = text.split(" ")
        return (self._plain[first] if first else b"") + b"".join(map(self._spaced.__getitem__, rest))


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Texts that a tokenizer file maps to one reserved id wherever they occur."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
