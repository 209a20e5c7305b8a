"""Series load, unpack, merge and summaries against brute-force Python.

The test packs made-up samples into feed lines the way recorders do
(little-endian arrays, zlib, Base64), loads them, and checks every series
operator against plain Python over the original samples.
"""

import base64
import math
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from rotorlog.operators import series
from rotorlog.plans import loads

OP_TIME = "2015-06-04T09:13:22.000+0000"
OP_MS = 1433409202000


def b64z(data: bytes, urlsafe=False, cut=False) -> str:
    z = zlib.compress(data)
    if cut:
        z = z[:-4]
    return (base64.urlsafe_b64encode(z) if urlsafe else base64.b64encode(z)).decode()


def pack(samples, is_float):
    offs = b"".join(struct.pack("<i", o) for o, _, _ in samples)
    valid = bytes(v for _, v, _ in samples)
    vals = b"".join(struct.pack("<f" if is_float else "<i", x) for _, _, x in samples)
    return valid, offs, vals


def line(sn, series_id, param_id, payloads, param_type="int", urlsafe=False, cut=False, tail=""):
    valid, offs, vals = payloads
    fields = [f"{sn}_20150604", sn, OP_TIME, series_id, param_id, param_type,
              b64z(valid, urlsafe), b64z(offs, urlsafe, cut), b64z(vals, urlsafe)]
    return "\t".join(fields) + tail


def make_series(n, start, step, is_float, seed):
    out = []
    for i in range(n):
        value = (seed * 7.25 + i * 0.5) if is_float else (seed * 100 + (i * 37) % 11 - 5)
        out.append((start + i * step, 0 if (i + seed) % 9 == 0 else 1 + (i % 2), value))
    return out


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    from rotorlog.plans.warehouse import work_dir
    root = work_dir(spark) + "/series-case"
    # Made-up series: (sn, series_id, param_id) -> samples, cut into chunks below.
    plan = {
        ("tail_num_000001", "3", "1"): make_series(23, -2000, 250, True, 1),
        ("tail_num_000001", "4", "2"): make_series(17, 0, 7000, False, 2),
        ("tail_num_000002", "3", "1"): make_series(9, 100, 125, True, 3),
    }
    lines, expected = [], {}
    for (sn, sid, pid), samples in plan.items():
        is_float = pid == "1"
        expected[(sn, sid, pid)] = samples
        cuts = [0, len(samples) // 3, 2 * len(samples) // 3, len(samples)]
        for a, b in zip(cuts, cuts[1:]):
            lines.append(line(sn, sid, pid, pack(samples[a:b], is_float), urlsafe=(a == 0)))
    # Odd rows, all made up: a header, an exact repeat, a corrupt payload, short
    # offsets, empty payloads, unequal lengths, a cut stream, a trailing CR.
    lines.insert(0, "RDF_NAME\tSN\tOPTIME\tSERIES_ID\tPARAM_ID\tPARAM_TYPE\tVALID\tOFFSETS\tVALUES")
    lines.append(lines[1])
    v, o, x = pack(make_series(4, 0, 500, False, 4), False)
    lines.append("\t".join([f"x", "tail_num_000003", OP_TIME, "5", "2", "int", "bm9wZQ==", b64z(o), b64z(x)]))
    lines.append(line("tail_num_000003", "6", "2", (v, b"\x01\x02", x)))
    lines.append(line("tail_num_000003", "7", "2", (b"", b"", b"")))
    lines.append(line("tail_num_000003", "8", "2", (v + b"\x01", o, x)))
    lines.append(line("tail_num_000003", "9", "2", (v, o, x), cut=True, tail="\r"))
    rows = [("s.tsv", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    manifest = spark.createDataFrame([("s.tsv", "series", "F1", 7, None)],
                                     "source_file string, feed string, fleet_id string, load_id bigint, arrived_at timestamp")
    table = loads.series_table(spark, f"{root}/table")
    report = loads.load_lines(df, manifest, table, "full")
    return table, expected, report, root


def test_load_report_and_rejects(spark, loaded):
    table, _, report, root = loaded
    assert report.loads == {7: loads.LineCounts(16, 1, 2)}
    rejects = {r.error for r in table.rejects().collect()}
    assert rejects == {"bad_payload", "short_offsets"}
    rows = table.visible().collect()
    assert len(rows) == 9 + 3
    by_sid = {r.series_id: r for r in rows if r.sn == "tail_num_000003"}
    assert by_sid["9"].truncated and not by_sid["8"].truncated
    assert by_sid["7"].offset == 0 and bytes(by_sid["7"].value_bytes) == b""


def test_merge_matches_samples(spark, loaded):
    table, expected, _, _ = loaded
    merged = {(r.sn, r.series_id, r.param_id): r for r in series.merge(series.unpack(table.visible())).collect()}
    for key, samples in expected.items():
        r = merged[key]
        want = sorted(samples, key=lambda s: s[0])
        assert r.n_chunks == 3 and r.n_samples == len(samples)
        assert r.offsets == [s[0] for s in want]
        assert r.valid == [s[1] != 0 for s in want]
        assert all(math.isclose(a, s[2], rel_tol=1e-6) for a, s in zip(r["values"], want))
    assert merged[("tail_num_000003", "7", "2")].n_samples == 0
    assert ("tail_num_000003", "8", "2") not in merged


def test_stats_gaps_quality(spark, loaded):
    table, expected, _, _ = loaded
    unpacked = series.unpack(table.visible())
    stats = {(r.sn, r.series_id): r for r in series.value_stats(unpacked).collect()}
    for (sn, sid, _), samples in expected.items():
        vals = [x for _, v, x in samples if v]
        r = stats[(sn, sid)]
        assert (r.n_samples, r.n_valid) == (len(samples), len(vals))
        assert math.isclose(r.min_value, min(vals), rel_tol=1e-6) and math.isclose(r.max_value, max(vals), rel_tol=1e-6)
        assert math.isclose(r.mean_value, sum(vals) / len(vals), rel_tol=1e-6)
        assert (r.first_offset, r.last_offset) == (samples[0][0], samples[-1][0])
    assert stats[("tail_num_000003", "7")].mean_value is None
    gaps = series.gaps(series.merge(unpacked), 5000).collect()
    assert {(g.series_id, g.gap_ms) for g in gaps} == {("4", 7000)}
    assert len(gaps) == 16
    quality = {r.row_key: r for r in series.chunk_quality(unpacked).collect()}
    assert sum(1 for r in quality.values() if not r.lengths_equal) == 1
    assert all(r.offsets_ascending for r in quality.values())


def test_samples_and_quantiles(spark, loaded):
    table, expected, _, _ = loaded
    samples = series.samples(series.unpack(table.visible()))
    assert samples.count() == sum(len(s) for s in expected.values()) + 4 + 0
    q = {r.param_id: r for r in series.param_quantiles(samples).collect()}
    floats = sorted(x for (_, _, p), s in expected.items() if p == "1" for _, v, x in s if v)
    n = len(floats)
    assert q["1"].n_valid == n
    for quant, got in ((0.5, q["1"].p50), (0.95, q["1"].p95), (0.99, q["1"].p99)):
        ranks = [i + 1 for i, x in enumerate(floats) if math.isclose(x, got, rel_tol=1e-6)]
        assert any(abs(rk - math.ceil(quant * n)) <= 0.01 * n + 1 for rk in ranks)
