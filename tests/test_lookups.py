"""One aircraft's history, cells, readable keys, lags and operations, against rows written by hand. All lines are made up."""

import datetime as dt

import pytest

from rotorlog.functions import keys
from rotorlog.plans import event_queries, fleet_queries, series_queries
from tests.test_audit import event, rows
from tests.test_series import OP_MS, make_series, pack
from tests.test_series import line as series_line

SN = "tail_num_000073"
TIMES = {"2015-05-31T23:59:59.999Z": 1433116799999, "2015-06-01T00:00:00.000Z": 1433116800000,
         "2015-06-20T10:00:00.000Z": 1434794400000, "2015-06-30T23:59:59.999Z": 1435708799999,
         "2015-07-01T00:00:00.000Z": 1435708800000}
IN_JUNE = sorted(TIMES.values())[1:4]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lookups"))
    samples = pack(make_series(3, 10, 500, False, 1), False)
    events = [event(sn=SN, op_time=time, event_time=time, event_id=str(i)) for time in TIMES for i in (1, 2)]
    # The same aircraft number in another fleet is another aircraft.
    others = [event(sn=SN, op_time="2015-06-20T10:00:00.000Z", event_time="2015-06-20T10:00:00.000Z"), event(sn="tail_num_0000735")]
    chunks = [series_line(SN, "3", "2", samples), series_line(SN, "4", "2", samples), series_line("tail_num_000074", "3", "1", samples)]
    landed = dt.datetime(2015, 7, 2)
    tables = {
        "event_lines": ([("e1", i, text) for i, text in enumerate(events)] + [("e2", i, text) for i, text in enumerate(others)],
                        "source_file string, line_no long, line string"),
        "series_lines": ([("s1", i, text) for i, text in enumerate(chunks)], "source_file string, line_no long, line string"),
        "feed_files": ([("e1", "event", "F1", 1, landed), ("e2", "event", "F2", 2, landed), ("s1", "series", "F1", 2, dt.datetime(2015, 6, 4, 10))],
                       "source_file string, feed string, fleet_id string, load_id long, arrived_at timestamp"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_event_history_of_one_aircraft(spark, folder):
    got = event_queries.entity_event_history(spark, folder)
    expected = [(op_ms, event_id) for op_ms in reversed(IN_JUNE) for event_id in "12"]
    assert [(r.op_ms, r.event_id) for r in sorted(got.collect(), key=lambda r: r["rank"])] == expected
    assert rows(got, "rank") == {(i + 1,) for i in range(6)}


def test_event_history_stops_at_its_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(event_queries, "HISTORY_LIMIT", 3)
    assert rows(event_queries.entity_event_history(spark, folder), "rank", "op_ms", "event_id") == {
        (1, IN_JUNE[2], "1"), (2, IN_JUNE[2], "2"), (3, IN_JUNE[1], "1")}


def test_series_history_of_one_aircraft(spark, folder):
    assert rows(series_queries.entity_series_history(spark, folder), "rank", "op_ms", "series_id", "param_id", "offset") == {
        (1, OP_MS, "3", "2", 10), (2, OP_MS, "4", "2", 10)}


def test_series_cells_and_back(spark, folder):
    valid, offsets, values = pack(make_series(3, 10, 500, False, 1), False)
    stored = {r.series_id: bytes(r.row_key) for r in series_queries.series_rows(spark, folder).filter(f"sn = '{SN}'").collect()}
    got = series_queries.series_cells(spark, folder).collect()
    assert len(got) == 18 and {(r.family, r.load_id) for r in got} == {("f", 2)}
    assert {r.qualifier: bytes(r.value) for r in got if bytes(r.row_key) == stored["4"]} == {
        "F": f"{SN}_20150604".encode(), "R": b"2", "Y": b"int", "D": valid, "T": offsets, "V": values}
    back = {bytes(r.row_key): r for r in series_queries.series_cells_to_records(spark, folder).collect()}
    record = back[stored["3"]]
    assert len(back) == 3 and (record.rdf_name, record.param_id, record.param_type) == (f"{SN}_20150604", "2", "int")
    assert (bytes(record.valid_bytes), bytes(record.offset_bytes), bytes(record.value_bytes)) == (valid, offsets, values)


def test_readable_keys(spark, folder):
    got = {(r.table_name, r.text_key) for r in fleet_queries.text_salt_keys(spark, folder).collect()}
    rev = keys.LONG_MAX - IN_JUNE[1]
    # Events are salted by the serial number alone, series by fleet and serial number.
    assert ("event", f"{keys.salt_py(SN):03d}|F1|{SN}|{rev}|1|0") in got
    assert ("series", f"{keys.salt_py('F1' + SN):03d}|F1|{SN}|{keys.LONG_MAX - OP_MS}|3|10") in got
    assert len(got) == 15 and keys.salt_py(SN) != keys.salt_py("F1" + SN)


def test_lag_of_each_fleet(spark, folder):
    day = 86400000
    assert rows(fleet_queries.ingest_lag_by_fleet(spark, folder), "fleet_id", "feed", "lines", "max_lag_ms", "late_lines") == {
        ("F1", "event", 10, 31 * day + 1, 6), ("F2", "event", 2, 1435795200000 - OP_MS, 2),
        ("F1", "series", 3, 1433412000000 - OP_MS, 0)}


def test_operations_of_each_aircraft(spark, folder):
    got = rows(fleet_queries.entity_operations(spark, folder).filter(f"fleet_id = 'F1' AND sn = '{SN}'"),
               "op_rank", "op_ms", "events", "chunks", "series")
    newest_first = sorted([*TIMES.values(), OP_MS], reverse=True)
    assert got == {(i + 1, op, 0 if op == OP_MS else 2, 2 if op == OP_MS else 0, 2 if op == OP_MS else 0)
                   for i, op in enumerate(newest_first)}
