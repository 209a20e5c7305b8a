"""Audit, census and feed queries on a small folder of made-up lines, against rows written by hand."""

import datetime as dt

import pytest

from rotorlog.functions import keys
from rotorlog.operators import series
from rotorlog.plans import event_queries, fleet_queries, series_queries
from tests.test_series import OP_MS, OP_TIME, make_series, pack
from tests.test_series import line as series_line

LATE = dt.datetime(2015, 6, 10)


def event(sn="tail_a", op_time=OP_TIME, event_id="7", event_time="2015-06-04T09:13:23.000+0000", exceedance="0"):
    return "\t".join([f"{sn}_20150604", sn, op_time, event_id, "E", event_time, "5", exceedance, "false", "false", "T", "F", "1", ""])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("audit"))
    samples = pack(make_series(5, 0, 500, False, 1), False)
    good = series_line("tail_a", "3", "2", samples)
    fields = good.split("\t")
    events = [("e1", "a\tSN\tOPTIME"), ("e1", event()), ("e1", event(event_id="8", exceedance="1")), ("e1", "short\tline"),
              ("e1", ""), ("e1", event(op_time="June 4, 2015")), ("e2", event()), ("e2", event(sn="tail|b")),
              ("e2", event(sn="tail_b", event_time="never"))]
    chunks = [("s1", good), ("s1", "\t".join(fields[:7] + ["aGVsbG8="] + fields[8:])), ("s1", "\t".join(fields[:8]))]
    numbered = lambda rows: [(name, i, text) for i, (name, text) in enumerate(rows, 1)]
    tables = {
        "event_lines": (numbered(events), "source_file string, line_no long, line string"),
        "series_lines": (numbered(chunks), "source_file string, line_no long, line string"),
        "feed_files": ([("e1", "event", "F1", 1, LATE), ("e2", "event", "F1", 2, LATE), ("s1", "series", "F1", 2, LATE)],
                       "source_file string, feed string, fleet_id string, load_id long, arrived_at timestamp"),
        "index_fields": ([("SN", "string", True, True)], "field_name string, field_type string, indexed boolean, stored boolean"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_quarantine_names_the_field_at_fault(spark, folder):
    got = fleet_queries.quarantine_by_load(spark, folder)
    assert rows(got, "load_id", "feed", "fleet_id", "line_no", "error", "bad_field", "bad_value") == {
        (1, "event", "F1", 4, "too_few_fields", "op_time", None),
        (1, "event", "F1", 5, "too_few_fields", "sn", None),
        (1, "event", "F1", 6, "bad_op_time", "op_time", "June 4, 2015"),
        (2, "event", "F1", 8, "separator_in_key", "sn", "tail|b"),
        (2, "event", "F1", 9, "bad_event_time", "event_time", "never"),
        (2, "series", "F1", 2, "bad_payload", "offset_z64", "aGVsbG8="),
        (2, "series", "F1", 3, "too_few_fields", "value_z64", None)}


def test_load_counts(spark, folder):
    got = fleet_queries.load_counts(spark, folder)
    assert rows(got, "load_id", "feed", "files", "lines", "headers", "loaded", "rejected") == {
        (1, "event", 1, 6, 1, 2, 3), (2, "event", 1, 3, 0, 1, 2), (2, "series", 1, 3, 0, 1, 2)}


def test_census(spark, folder):
    assert rows(fleet_queries.table_census(spark, folder), "table_name", "row_count", "cell_count") == {
        ("event", 2, 28), ("series", 1, 6)}
    salt = keys.salt_py("F1tail_a")
    assert rows(fleet_queries.census_by_prefix(spark, folder), "table_name", "salt", "row_count", "cell_count") == {
        ("event", salt, 2, 28), ("series", salt, 1, 6)}
    assert {r[1] for r in rows(fleet_queries.approx_table_census(spark, folder), "table_name", "approx_rows")} == {2, 1}


def test_series_feed_and_reject_summary(spark, folder):
    assert rows(series_queries.read_series_feed(spark, folder), "source_file", "line_no", "fleet_id", "sn", "series_id") == {
        ("s1", 1, "F1", "tail_a", "3"), ("s1", 2, "F1", "tail_a", "3")}
    assert rows(series_queries.series_reject_summary(spark, folder), "source_file", "error", "rejected") == {
        ("s1", "bad_payload", 1), ("s1", "too_few_fields", 1)}


def test_visible_events_come_from_the_latest_load(spark, folder):
    assert rows(event_queries.event_rows(spark, folder), "op_ms", "event_id", "load_id") == {(OP_MS, "7", 2), (OP_MS, "8", 1)}


def test_skew_report_names_the_top_aircraft(spark, folder):
    bucket = keys.salt_py("F1tail_a") // 10
    assert rows(fleet_queries.salt_skew_report(spark, folder), "table_name", "bucket", "rows", "entities", "row_share",
                "top_fleet_id", "top_sn", "top_rows") == {
        ("event", bucket, 2, 1, 1.0, "F1", "tail_a", 2), ("series", bucket, 1, 1, 1.0, "F1", "tail_a", 1)}


def test_samples_around_an_exceedance(spark, folder):
    # The event with an exceedance is one second into the operation, the samples are half a second apart.
    got = fleet_queries.event_series_context(spark, folder)
    assert rows(got, "series_id", "param_id", "delta_ms") == {("3", "2", d) for d in range(-1000, 1001, 500)}


def test_aligned_series_hold_their_last_value(spark, folder):
    values = [value for _, _, value in make_series(5, 0, 500, False, 1)]
    got = series_queries.series_operation_alignment(spark, folder)
    # The last sample, two seconds in, stands for five more seconds.
    assert {(r.grid_ms, r.series_ids[0], r.param_ids[0], r["values"][0]) for r in got.collect()} == {
        (1000 * second, "3", "2", values[min(2 * second, 4)]) for second in range(8)}


def test_the_last_of_equal_offsets_counts_and_invalid_samples_do_not(spark):
    merged = spark.createDataFrame(
        [("F1", "a", 0, "2", "1", [-1500, 0, 0, 400, 9000], [True, True, True, False, True], [1.0, 2.0, 3.0, 4.0, 5.0]),
         ("F1", "a", 0, "10", "1", [900], [True], [7.0])],
        "fleet_id string, sn string, op_ms long, series_id string, param_id string, offsets array<int>, valid array<boolean>, values array<double>")
    got = {r.grid_ms: dict(zip(r.series_ids, r["values"])) for r in series.align(merged).collect()}
    expected = {-1000: {"2": 1.0}, 0: {"2": 3.0}} | {1000 * s: {"10": 7.0, "2": 3.0} for s in range(1, 6)}
    assert got == expected | {1000 * s: {"2": 5.0} for s in range(9, 15)}
