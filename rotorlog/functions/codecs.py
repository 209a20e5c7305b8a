"""Payload codecs of the series feed.

Each series payload is Base64 text of a zlib stream. Base64 is decoded inside
the JVM with built-in expressions; Spark has no inflate function, so zlib runs
in one Arrow-batched Python UDF per row batch. Unpacking the inflated bytes
into arrays also runs in an Arrow UDF, using numpy on whole batches.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TWO_32 = 4294967296
_TWO_31 = 2147483648

# The UDFs below travel to Python workers by value, so executors need only
# numpy and pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def lenient_base64(text: Column) -> Column:
    """Decode Base64 the forgiving way a stream decoder does.

    ``-`` and ``_`` count as ``+`` and ``/``; every other character outside the
    alphabet, ``=`` included, is skipped; a final partial group yields only its
    whole bytes. Empty text gives empty bytes.
    """
    plain = text
    for found, meant in (("-", "+"), ("_", "/")):
        plain = F.replace(plain, F.lit(found), F.lit(meant))
    clean = F.regexp_replace(plain, "([A-Za-z0-9+/]*+)[^A-Za-z0-9+/]*+", "$1")
    # The decoder takes text without padding, but not a single character after the last group.
    lenient = _computed_once(clean, lambda t: F.unbase64(
        F.when(F.length(t) % 4 == 1, F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)))
    # Well-formed text, which is nearly all, is decoded by the strict decoder many times faster than it can be cleaned.
    return F.coalesce(F.try_to_binary(text, F.lit("base64")), lenient)


INFLATED_TYPE = T.StructType([
    T.StructField("bytes", T.BinaryType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("bad", T.BooleanType()),
])


def _inflate_one(data: bytes | None) -> tuple[bytes | None, bool, bool]:
    if data is None:
        return None, False, False
    if len(data) == 0:
        return b"", False, False
    stream = zlib.decompressobj()
    try:
        out = stream.decompress(data)
    except zlib.error:
        return None, False, True
    return out, not stream.eof, False


def _inflate(payload: pa.Array) -> pa.Array:
    """Inflate one zlib stream per row.

    Returns every byte the stream yields up to its end or until the input runs
    out, whether the input stopped before the stream's end (``truncated``), and
    whether the header or data were corrupt (``bad``).
    """
    rows = [_inflate_one(v) for v in payload.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()),
         pa.array([r[1] for r in rows], pa.bool_()),
         pa.array([r[2] for r in rows], pa.bool_())],
        names=["bytes", "truncated", "bad"],
    )


inflate = F.arrow_udf(_inflate, INFLATED_TYPE)


def _pieces(columns: Sequence[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    """Consecutive rows of a batch whose payloads take about ``size`` bytes together."""
    lengths = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                  for c in columns if pa.types.is_binary(c.type))
    cuts = (np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(lengths)]):
        yield [c.slice(start, end - start) for c in columns]


#: Bytes of compressed and of inflated payloads that are worked on at once.
DEFLATED_PIECE, INFLATED_PIECE = 1 << 18, 1 << 21


@F.arrow_udf(T.StructType([T.StructField(name, INFLATED_TYPE) for name in ("valid", "offset", "value")]))
def inflate_chunk(payloads: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The three payloads of a chunk, each as :func:`inflate` gives it, with few rows in memory at a time."""
    for batch in payloads:
        for piece in _pieces(batch, DEFLATED_PIECE):
            yield pa.StructArray.from_arrays([_inflate(payload) for payload in piece], names=["valid", "offset", "value"])


def first_le_int32(data: Column) -> Column:
    """Little-endian signed int32 of the first four bytes; 0 when there are none."""
    h = F.hex(F.substring(data, 1, 4))
    big_endian = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    unsigned = F.conv(big_endian, 16, 10).cast("long")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.length(data) == 0, F.lit(0)).otherwise(signed).cast("int")


UNPACKED_TYPE = T.StructType([
    T.StructField("offsets", T.ArrayType(T.IntegerType(), containsNull=False)),
    T.StructField("valid", T.ArrayType(T.BooleanType(), containsNull=False)),
    T.StructField("values", T.ArrayType(T.DoubleType(), containsNull=False)),
])


def _items(column: pa.Array, missing: np.ndarray, stored: str, size: int, item: type, floats: np.ndarray | None = None) -> pa.Array:
    """One list of whole items per row, written straight into the memory of the result."""
    counts = np.where(missing, 0, pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) // size)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    flat = np.empty(ends[-1], item)
    for row in np.flatnonzero(counts):
        kind = "<f4" if floats is not None and floats[row] else stored
        found = np.frombuffer(column[int(row)].as_buffer(), kind, counts[row])
        flat[ends[row]:ends[row + 1]] = found != 0 if item is np.bool_ else found
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array(missing))


def _unpack(offset_bytes: pa.Array, valid_bytes: pa.Array, value_bytes: pa.Array,
            is_float: pa.Array) -> pa.Array:
    """Turn packed chunk bytes into parallel arrays.

    Offsets are little-endian int32; validity is one byte per sample, non-zero
    meaning valid; values are little-endian float32 when ``is_float`` and int32
    otherwise, both widened exactly to double. Trailing bytes too few for a
    whole 4-byte item are ignored.
    """
    missing = np.zeros(len(offset_bytes), bool)
    for column in (offset_bytes, valid_bytes, value_bytes):
        missing |= column.is_null().to_numpy(zero_copy_only=False)
    floats = pc.fill_null(is_float, False).to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays(
        [_items(offset_bytes, missing, "<i4", 4, np.int32),
         _items(valid_bytes, missing, "u1", 1, np.bool_),
         _items(value_bytes, missing, "<i4", 4, np.float64, floats)],
        names=["offsets", "valid", "values"],
    )


unpack_chunk = F.arrow_udf(_unpack, UNPACKED_TYPE)


@F.arrow_udf(UNPACKED_TYPE)
def unpack_chunks(packed: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """:func:`unpack_chunk` with few rows in memory at a time."""
    for batch in packed:
        for piece in _pieces(batch, INFLATED_PIECE):
            yield _unpack(*piece)
