"""Aircraft and tables over time, against brute force and rows written by hand. All rows are made up."""

import random

import pytest

from rotorlog.operators import history
from rotorlog.operators.running import with_earlier
from rotorlog.plans import table_queries
from tests.test_audit import folder, rows

EVENT = "fleet_id string, sn string, op_ms long, event_id string, offset long, exceedance string"
CHUNK = ("fleet_id string, sn string, param_id string, op_ms long, offsets array<int>, valid array<boolean>, "
         "values array<float>")


@pytest.fixture(params=[False, True], ids=["one part", "many parts"])
def many_parts(spark, request):
    """Small tables would be dealt into one part; a large aircraft lies in several."""
    if request.param:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_earlier_rows_of_a_group(spark, many_parts):
    rng = random.Random(2)
    data = [(group, order, rng.choice([None, rng.randint(-9, 9)])) for group in ("a", "b", None) for order in rng.sample(range(99), 60)]
    data += [("alone", 1, 5)]
    got = with_earlier(spark.createDataFrame(data, "g string, o int, v int").repartition(3), ["g"], "o", "v").collect()
    assert len(got) == len(data)
    for r in got:
        earlier = [v for g, o, v in data if g == r.g and o < r.o and v is not None]
        assert tuple(r.earlier) == ((len(earlier), sum(earlier), min(earlier), max(earlier)) if earlier else (0, None, None, None))


def test_runs_of_exceedances(spark, many_parts):
    rng = random.Random(4)
    events = [("F1", sn, op, event, i, rng.choice("0111 ")) for sn in "ab" for op in range(0, 4000, 100) for event in "xy"
              for i in range(rng.randint(0, 2))]
    expected = set()
    for sn in "ab":
        ops = sorted({e[2] for e in events if e[1] == sn})
        for event in "xy":
            run = []
            for op in [*ops, None]:
                hits = [e for e in events if e[1:4] == (sn, op, event) and e[5] == "1"]
                if hits:
                    run.append((op, len(hits)))
                else:
                    if len(run) > 1:
                        expected.add(("F1", sn, event, run[0][0], run[-1][0], len(run), sum(n for _, n in run)))
                    run = []
    got = history.recurring_exceedances(spark.createDataFrame(events, EVENT))
    assert got.columns == ["fleet_id", "sn", "event_id", "first_op_ms", "last_op_ms", "operations", "events"]
    assert len(expected) > 5 and {tuple(r) for r in got.collect()} == expected


def test_param_trends(spark, many_parts):
    nan, inf = float("nan"), float("inf")
    chunks = [("F1", "a", "2", 100, [0, 1], [True, True], [1.0, 3.0]), ("F1", "a", "2", 100, [2], [True], [8.0]),
              ("F1", "a", "2", 300, [0, 1, 2, 3], [True, False, True, True], [10.0, 99.0, nan, inf]),
              ("F1", "a", "2", 200, [0], [False], [5.0]), ("F1", "a", "2", 250, [0, 1], [True], [5.0]),
              ("F1", "a", "2", 400, [0], [True], [1.0]), ("F1", "a", "1", 400, [0], [True], [7.0])]
    got = history.param_trends(spark.createDataFrame(chunks, CHUNK))
    assert {tuple(r)[2:] for r in got.collect()} == {
        ("2", 100, 3, 4.0, 0, None, None, None), ("2", 300, 1, 10.0, 1, 4.0, 4.0, 4.0),
        ("2", 400, 1, 1.0, 2, 7.0, 4.0, 10.0), ("1", 400, 1, 7.0, 0, None, None, None)}


def test_idle_times_look_at_all_earlier_operations(spark, many_parts):
    events = [("F1", "a", 100, "x", 5000, "0"), ("F1", "a", 200, "x", -50, "0"), ("F1", "a", 9000, "x", 0, "0"), ("F1", "b", 0, "x", 1, "0")]
    chunks = [("F1", "a", "2", 300, [10, 70, 20], [True, False, True], [1.0, 1.0, 1.0]), ("F1", "a", "2", 500, [], [], []),
              ("F1", "b", "2", 0, [9, 10], [True], [1.0])]
    got = history.timeline(spark.createDataFrame(events, EVENT), spark.createDataFrame(chunks, CHUNK))
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("a", 100, 5100, None), ("a", 200, 200, -4900), ("a", 300, 370, -4800), ("a", 9000, 9000, 3900), ("b", 0, 1, None)}


def test_conditions_at_exceedances(spark):
    texts = [(b"1", "x", "1", "alt=10; alt = 20 ;ias=-1.5;=3;note;ias=+2;t=1e5;t=5.;a=b=7"), (b"2", "x", "0", " alt=4;ALT=1"),
             (b"3", "x", "1", "alt=1;big=" + "9" * 400), (b"4", "x", None, "alt=6"), (b"5", "x", "1", None), (b"6", "y", "1 ", "alt=2\n")]
    readings = history.condition_readings(spark.createDataFrame(texts, "row_key binary, event_id string, exceedance string, lds_data string"))
    assert {tuple(r) for r in history.compare_conditions(readings).collect()} == {
        ("x", "alt", 2, 8.0, 2, 5.0), ("x", "ias", 1, -1.5, 0, None), ("x", "ALT", 0, None, 1, 1.0)}


def test_changes_that_each_load_brought(spark):
    versions = [(b"k", 1, "a", "b"), (b"k", 1, "a", "a"), (b"k", 3, "a", "c"), (b"k", 4, "a", "c"), (b"k", 5, None, "d"), (b"l", 3, "a", "a")]
    got = history.changes(spark.createDataFrame(versions, "row_key binary, load_id long, p string, q string"), ["p", "q"])
    assert {(bytes(r.row_key), r.load_id, r.change, *r.changed_fields, r.q) for r in got.collect()} == {
        (b"k", 1, "insert", "p", "q", "b"), (b"k", 3, "update", "q", "c"), (b"k", 5, "update", "p", "q", "d"),
        (b"l", 3, "insert", "p", "q", "a")}


def test_batches_of_both_feeds(spark, folder):
    got = table_queries.ingest_load_batches(spark, folder)
    assert rows(got, "load_id", "event_new", "event_replaced", "event_rejected", "event_rows",
                "series_new", "series_replaced", "series_rejected", "series_rows") == {
        (1, 2, 0, 3, 2, 0, 0, 0, 0), (2, 0, 1, 2, 2, 1, 0, 2, 1)}


def test_census_finds_the_tables_of_every_namespace(spark, folder):
    assert rows(table_queries.census_named_tables(spark, folder), "namespace", "table_name", "row_count", "cell_count") == {
        ("F1", "event", 2, 28), ("F1", "series", 1, 6)}
