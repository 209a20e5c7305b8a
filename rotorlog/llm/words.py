"""Words and word shingles as 64-bit numbers.

Words are the stretches between ASCII white space (space and U+0009 to U+000D),
with A-Z in lower case and every other character as it is. UTF-8 keeps ASCII
bytes apart from all others, so both steps work on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lowered(text: bytes) -> bytes:
    return text.translate(_LOWER)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; a null text has none."""
    return lowered(text).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose results look independent of the input's order and pattern."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; fewer words make one shingle, none make an empty set."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    joined = hashes[:len(hashes) - width + 1].copy()
    for i in range(1, width):
        joined = scrambled(joined * _FACTOR + hashes[i:len(hashes) - width + 1 + i])
    joined.sort()
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def pieces(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that work arrays stay small; none is empty."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
