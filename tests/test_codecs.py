"""Series payload decoding against golden Base64 / zlib payloads."""

import base64
import time
import tracemalloc
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from rotorlog.functions import codecs
from rotorlog.operators import keying, series

# Base64 payload, expected inflated hex (None for a corrupt stream), truncated.
GOLDEN_PAYLOADS = {
    "off_a": ("eJx7wczAcIGdgWEHNwMDABS/AoY=", "e8030000d0070000b80b0000", False),
    "off_b": ("eJz7/f///zusDAwAHU0E2g==", "fbffffffdc050000", False),
    "ok_a": ("eJxjZGAEAAAHAAM=", "010001", False),
    "ok_b": ("eJxjZAQAAAUAAw==", "0101", False),
    "flt_a": ("eJxjYDhgz8Cg4MDA0LAPAA2BAp4=", "0000c03f00002040000080be", False),
    "flt_b": ("eJxjYHjgwMDAcBAAB0kB4g==", "0000e040000000c1", False),
    "int_b": ("eJxjZ2Bg+PH//38AChoD/Q==", "07000000f8ffffff", False),
    "empty": ("eJwDAAAAAAE=", "", False),
    "cut": ("eJx7wczAcIGdgWEHNwMDAA==", "e8030000d0070000b80b0000", True),
    "short": ("eJxjZAIAAAYABA==", "0102", False),
    "junk": ("bm9wZQ==", None, False),
    "blank": ("", "", False),
}


def test_golden_payloads(spark):
    df = spark.createDataFrame([(k, v[0]) for k, v in GOLDEN_PAYLOADS.items()], "name string, text string")
    out = df.select("name", codecs.inflate(codecs.lenient_base64(F.col("text"))).alias("r")).collect()
    for row in out:
        want_hex, want_cut = GOLDEN_PAYLOADS[row.name][1:]
        if want_hex is None:
            assert row.r.bad, row.name
        else:
            assert not row.r.bad and bytes(row.r.bytes).hex() == want_hex, row.name
            assert row.r.truncated == want_cut, row.name


def test_lenient_base64_matches_python(spark):
    raw = zlib.compress(bytes(range(256)) * 3)
    std = base64.b64encode(raw).decode()
    urlsafe = base64.urlsafe_b64encode(raw).decode()
    # Made-up noisy encodings: line breaks, stray characters, missing padding, a dangling character.
    whole = raw[:len(raw) - len(raw) % 3]
    texts = [std, urlsafe, std.rstrip("="), " \r\n".join(std[i:i + 60] for i in range(0, len(std), 60)),
             "#" + std + "*", base64.b64encode(whole).decode() + "A"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [bytes(r.b) for r in df.select(codecs.lenient_base64(F.col("t")).alias("b")).collect()]
    assert all(g == raw for g in got[:5])
    assert got[5] == whole


def test_base64_of_many_payloads_decodes_quickly(spark):
    # Made-up payloads: 48 million characters, half of them with line breaks.
    text = base64.b64encode(bytes(range(256)) * 9).decode()
    texts = F.when(F.col("id") % 2 == 0, F.lit(text)).otherwise(F.lit("\r\n".join([text[:1000], text[1000:]])))
    # The number keeps each text its own, so that none is decoded ahead of time.
    payloads = spark.range(0, 16000, 1, 8).select(F.concat(texts, F.lpad(F.col("id").cast("string"), 8, "0")).alias("t"))
    decode = lambda rows, column: rows.select(F.sum(F.length(column))).first()[0]
    seconds = []
    for column in (F.unbase64(F.regexp_replace("t", "=", "")), codecs.lenient_base64(F.col("t"))):
        decode(payloads, column)
        start = time.perf_counter()
        assert decode(payloads, column) == 16000 * (256 * 9 + 6)
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 6 * seconds[0] + 1


def test_well_formed_base64_is_decoded_without_cleaning_it(spark):
    # Made-up payloads: 200 million characters without any that must be skipped.
    text = base64.b64encode(bytes(range(256)) * 9).decode()
    payloads = spark.range(0, 64000, 1, 8).select(F.concat(F.lit(text), F.lpad(F.col("id").cast("string"), 8, "0")).alias("t"))
    least = []
    for column in (F.unbase64("t"), codecs.lenient_base64(F.col("t"))):
        seconds = []
        for _ in range(3):
            start = time.perf_counter()
            assert payloads.select(F.sum(F.length(column))).first()[0] == 64000 * (256 * 9 + 6)
            seconds.append(time.perf_counter() - start)
        least.append(min(seconds))
    assert least[1] < 4 * least[0]


def test_first_offset(spark):
    df = spark.createDataFrame([(bytes.fromhex("e8030000d0070000"),), (bytes.fromhex("fbffffff"),), (b"",)], "b binary")
    got = [r.o for r in df.select(codecs.first_le_int32(F.col("b")).alias("o")).collect()]
    assert got == [1000, -5, 0]


def test_unpack(spark):
    df = spark.createDataFrame([
        (bytes.fromhex("e8030000d0070000b80b0000ff"), bytes.fromhex("010002"), bytes.fromhex("0000c03f00002040000080be"), True),
        (bytes.fromhex("fbffffffdc050000"), bytes.fromhex("0101"), bytes.fromhex("07000000f8ffffff"), False),
        (b"", b"", b"", False),
    ], "o binary, v binary, x binary, f boolean")
    got = df.select(codecs.unpack_chunk("o", "v", "x", "f").alias("u")).collect()
    assert (got[0].u.offsets, got[0].u.valid, got[0].u.values) == ([1000, 2000, 3000], [True, False, True], [1.5, 2.5, -0.25])
    assert (got[1].u.offsets, got[1].u.valid, got[1].u.values) == ([-5, 1500], [True, True], [7.0, -8.0])
    assert (got[2].u.offsets, got[2].u.valid, got[2].u.values) == ([], [], [])


def test_unpacking_needs_little_memory_beside_its_result():
    # Made-up chunks of 500 samples.
    rows, samples = 4000, 500
    packed = [pa.array([bytes(size * samples)] * rows, pa.binary()) for size in (4, 1, 4)]
    floats = pa.array([True, None] * (rows // 2), pa.bool_())
    tracemalloc.start()
    try:
        found = codecs.unpack_chunk.func(*packed, floats)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.field("values").flatten().null_count == 0 and len(found.field("valid").flatten()) == rows * samples
    assert peak < 1.5 * 13 * rows * samples


def test_large_batches_are_worked_on_in_pieces():
    # Made-up chunks of 1000 samples, and an empty and a missing one.
    rows, samples = 3000, 1000
    packed = [pa.array([b"", None] + [bytes([row % 2]) * (size * samples) for row in range(rows)], pa.binary()) for size in (4, 1, 4)]
    floats = pa.array([False] * (rows + 2), pa.bool_())
    pieces = list(codecs.unpack_chunks.func(iter([(*packed, floats)])))
    assert pa.concat_arrays(pieces).equals(codecs.unpack_chunk.func(*packed, floats))
    assert max(piece.field("values").flatten().nbytes for piece in pieces) < 2 * codecs.INFLATED_PIECE

    deflated = [pa.array([None if row is None else zlib.compress(row, 0) for row in column.to_pylist()], pa.binary()) for column in packed]
    pieces = list(codecs.inflate_chunk.func(iter([tuple(deflated)])))
    assert len(pieces) > 50
    for name, column in zip(("valid", "offset", "value"), packed):
        assert pa.concat_arrays([piece.field(name).field("bytes") for piece in pieces]).equals(column)
    assert [len(piece) for piece in codecs.unpack_chunks.func(iter([tuple(c.slice(0, 0) for c in (*packed, floats))]))] == [0]


def test_payloads_are_decoded_once(spark):
    lines = spark.createDataFrame([], "valid_z64 string, offset_z64 string, value_z64 string")
    decoded = keying.decode_payloads(lines).filter("payload_error IS NULL").select("*", F.lit("1").alias("param_id"))
    unpacked = series.unpack(decoded.select("valid_bytes", "offset_bytes", "value_bytes", "param_id"))
    plan = unpacked.filter(series.equal_lengths()).select("offsets", "values")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unpack_chunks(") == 1
