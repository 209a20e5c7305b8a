"""Corrected, compacted and withdrawn loads, text landing files, and the index that follows them. All lines are made up."""

import os

import pytest
from pyspark.sql import functions as F
from rotorlog.plans import loads, maintenance
from rotorlog.schemas import DOCUMENT_MAPPING
from rotorlog.sources.feeds import text_lines
from rotorlog.streaming.alerts import ExceedanceAlerts, start_alert_stream
from rotorlog.streaming.ingest import start_ingest

KNOWN = frozenset(field for _, field, _ in DOCUMENT_MAPPING) - {"Insert_IDX"}
INDEXED = ("Duration", "Event_Name", "SN")


def line(event, name="E", duration="1", sn="tail_num_000001", op_time="2015-06-04T09:00:00.000Z"):
    return "\t".join([f"{sn}_1", sn, op_time, str(event), name, "2015-06-04T09:00:01.000Z", duration, "0", "false", "false",
                      "T", "F", "1", ""])


def lines_of(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def manifest_of(spark, load_of):
    return spark.createDataFrame([(name, "event", "F1", load_id, None) for name, load_id in load_of.items()],
                                 "source_file string, feed string, fleet_id string, load_id long, arrived_at timestamp")


def shown(table):
    return {r.event_id: (r.load_id, r.event_name) for r in table.visible().collect()}


def test_a_corrected_load_replaces_all_of_its_rows_and_rejects(spark, scratch):
    table = loads.event_table(spark, scratch)
    manifest = manifest_of(spark, {"a": 1, "b": 2})
    loads.apply_load(lines_of(spark, {"a": [line(i) for i in range(8)] + ["broken"]}), manifest, table, 1)
    assert table.visible().count() == 8 and table.rejects().count() == 1
    report = loads.apply_load(lines_of(spark, {"a": [line(3, "better")]}), manifest, table, 1)
    assert report.loads == {1: loads.LineCounts(1, 0, 0)}
    assert shown(table) == {"3": (1, "better")} and table.rejects().count() == 0


def test_bulk_loads_report_each_load_and_fail_on_unlisted_files(spark, scratch):
    table = loads.event_table(spark, scratch)
    lines = lines_of(spark, {"a": [line(1), "x\ty\tOPTIME"], "b": [line(2), "", ""]})
    with pytest.raises(ValueError, match="doesn't list b"):
        loads.load_lines(lines, manifest_of(spark, {"a": 1}), table, "full")
    assert table.log.latest().number == 0
    report = loads.load_lines(lines, manifest_of(spark, {"a": 1, "b": 2}), table, "full")
    assert report.loads == {1: loads.LineCounts(2, 1, 0), 2: loads.LineCounts(3, 0, 2)}
    assert report.total.loaded == 2


def test_many_loads_share_few_writes_but_count_one_after_the_other(spark, scratch):
    table = loads.event_table(spark, scratch)
    files = {f"f{i}": [line(0, f"of {i}"), line(i)] + ["broken"] * (i % 2) for i in range(1, 25)}
    lines, manifest = lines_of(spark, files), manifest_of(spark, {f"f{i}": i for i in range(1, 25)})
    for i, report in enumerate(loads.apply_loads(lines, manifest, table, list(range(1, 25))), 1):
        assert report.loads == {i: loads.LineCounts(2 + i % 2, 0, i % 2)}
        if i in (3, 8):
            assert table.log.latest().number == i
            assert shown(table) == {"0": (i, f"of {i}")} | {str(n): (n, "E") for n in range(1, i + 1)}
            assert table.rejects().count() == (i + 1) // 2
        if i == 8:
            assert len(table.log.latest().of("event")) <= loads.WRITES_AT_ONCE
        if i == 9:
            # What doesn't count yet is neither compacted nor withdrawn.
            assert maintenance.compact(table) and maintenance.withdraw_files(table, ["f2", "f10", "f24"])
            loads.apply_load(lines_of(spark, {"f5": [line(5, "better")]}), manifest, table, 5)
    assert shown(table) == {"0": (24, "of 24"), "5": (5, "better")} | {str(n): (n, "E") for n in range(1, 25) if n not in (2, 5)}
    assert table.rejects().count() == 11


def test_loads_committed_during_a_compaction_stay(spark, scratch, monkeypatch):
    table = loads.event_table(spark, scratch)
    manifest = manifest_of(spark, {"a": 1, "b": 2})
    lines = lines_of(spark, {"a": [line(1), line(2)], "b": [line(3)]})
    loads.apply_load(lines, manifest, table, 1)
    loads.apply_load(lines, manifest, table, 2)
    stage = type(table).stage

    def stage_slowly(self, rows):
        written = stage(self, rows)
        monkeypatch.undo()
        loads.apply_load(lines_of(spark, {"a": [line(1, "corrected")]}), manifest, table, 1)
        return written

    monkeypatch.setattr(type(table), "stage", stage_slowly)
    maintenance.compact(table)
    assert shown(table) == {"1": (1, "corrected"), "3": (2, "E")}


def test_text_files_load_in_bulk_and_as_a_stream(spark, scratch):
    landing = f"{scratch}/landing".removeprefix("file:")
    texts = {"fleet=F1/a b+c%.tsv": f"{line(1)}\r\n\r\n\n{line(2, 'é “x” ')}\rbroken", "fleet=F1/new/b.tsv": f"{line(1, 'new')}\n",
             "fleet=F1/s.tsv": "of another feed\n"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    names = list(texts)
    manifest = manifest_of(spark, {names[0]: 1, names[1]: 2}).unionByName(
        manifest_of(spark, {names[2]: 2}).withColumn("feed", F.lit("series")))
    table = loads.event_table(spark, f"{scratch}/bulk")
    for _ in range(2):
        loads.load_lines(text_lines(spark.read, landing), manifest, table, "landing")
        assert shown(table) == {"1": (2, "new"), "2": (1, "é “x” ")}
        rejects = table.rejects().collect()
        assert sorted((r.source_file, r.line_no, r.error, r.line) for r in rejects) == [
            (names[0], None, "too_few_fields", ""), (names[0], None, "too_few_fields", ""),
            (names[0], None, "too_few_fields", "broken")]
    # A stream that takes the same files into the same table adds nothing.
    start_ingest(spark, landing, lambda: manifest, table, f"{scratch}/point", text=True).awaitTermination()
    assert shown(table) == {"1": (2, "new"), "2": (1, "é “x” ")} and table.rejects().count() == 3
    streamed = loads.event_table(spark, f"{scratch}/streamed")
    with pytest.raises(Exception, match="doesn't list"):
        start_ingest(spark, landing, lambda: manifest.limit(1), streamed, f"{scratch}/other", text=True).awaitTermination()
    assert streamed.log.latest().number == 0
    start_ingest(spark, landing, lambda: manifest, streamed, f"{scratch}/other", text=True).awaitTermination()
    assert shown(streamed) == shown(table) and streamed.rejects().count() == 3


def test_commits_of_two_applications_both_count(spark, scratch):
    first, second = (loads.event_table(spark, scratch).log for _ in range(2))

    def slowly(state):
        # The other application commits between this one's look at the state and its own commit.
        if state.number == 0:
            second.commit(lambda now: now.with_batch("event", "theirs", "w2"))
        return state.with_batch("event", "ours", "w1")

    assert first.commit(slowly).number == 2
    assert {write.id for write in second.latest().of("event")} == {"w1", "w2"}
    assert first.commit(lambda state: state).number == 2
    # Each goes on from its own last commit, but sees what the other did since.
    assert second.commit(lambda now: now.with_batch("event", "theirs", "w3")).number == 3
    assert first.commit(lambda now: now.with_batch("event", "ours", "w4")).number == 4
    assert second.commit(lambda now: now).number == 4
    assert {write.id for write in first.latest().of("event")} == {"w3", "w4"}


def exceedance(event, shown, name="E"):
    fields = line(event, name).split("\t")
    return "\t".join([*fields[:7], shown, *fields[8:]])


def test_each_exceedance_is_alerted_once(spark, scratch):
    table = loads.event_table(spark, scratch)
    alerts = ExceedanceAlerts(table)
    manifest = manifest_of(spark, {name: i for i, name in enumerate("abcd", 1)})
    files = {"a": [exceedance(1, "1", "first"), exceedance(2, "0"), exceedance(3, " 1")],
             "b": [exceedance(1, "0"), exceedance(2, "1", "late")],
             "c": [exceedance(2, "1", "again"), exceedance(4, "1", "A"), exceedance(4, "0", "B")],
             "d": [exceedance(4, "1", "C"), exceedance(1, "1", "again")]}
    expected = {("1", 1, "first"), ("2", 2, "late"), ("4", 4, "C")}

    def raised():
        rows = [(r.event_id, r.load_id, r.event_name) for r in alerts.raised().collect()]
        assert len(rows) == len(set(rows))
        return set(rows)

    # Two loads at once, then one after the other, with a stop after each.
    for names in ("ab", "c", "d", "b"):
        loads.load_lines(lines_of(spark, {name: files[name] for name in names}), manifest, table, f"loads-{names}")
        start_alert_stream(alerts, f"{scratch}-alerts").awaitTermination()
    assert raised() == expected
    maintenance.compact(table)
    alerts.sync()
    assert raised() == expected
    # All at once.
    other = loads.event_table(spark, f"{scratch}/bulk")
    loads.load_lines(lines_of(spark, files), manifest, other, "full")
    alerts = ExceedanceAlerts(other)
    alerts.sync()
    assert raised() == expected
