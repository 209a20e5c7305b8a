"""Streaming ingest keeps every line: several streams, late and missing manifest rows. All lines are made up."""

import pytest

from rotorlog.plans import loads
from rotorlog.streaming.ingest import start_ingest


def _line(sn, event):
    return "\t".join([f"{sn}_1", sn, "2015-06-04T09:00:00.000Z", str(event), "E", "2015-06-04T09:00:01.000Z", "1", "0",
                      "false", "false", "T", "F", "1", ""])


def _drop(spark, folder, name, events):
    rows = [(name, i + 1, _line("tail_num_000001", event)) for i, event in enumerate(events)]
    spark.createDataFrame(rows, "source_file string, line_no long, line string").write.mode("append").parquet(folder)


def _manifest(spark, *names):
    return lambda: spark.createDataFrame([(n, "event", "F1", 1, None) for n in names],
                                         "source_file string, feed string, fleet_id string, load_id long, arrived_at timestamp")


def _run(spark, scratch, landing, manifest, checkpoint):
    table = loads.event_table(spark, f"{scratch}/table")
    start_ingest(spark, f"{scratch}/{landing}", manifest, table, f"{scratch}/{checkpoint}").awaitTermination()
    return table.visible().count()


def test_streams_with_other_checkpoints_add_to_the_table(spark, scratch):
    _drop(spark, f"{scratch}/one", "a", range(60))
    _drop(spark, f"{scratch}/two", "b", range(60, 120))
    assert _run(spark, scratch, "one", _manifest(spark, "a"), "first") == 60
    assert _run(spark, scratch, "two", _manifest(spark, "b"), "second") == 120


def test_files_listed_while_a_stream_waits(spark, scratch):
    _drop(spark, f"{scratch}/in", "a", range(20))
    assert _run(spark, scratch, "in", _manifest(spark, "a"), "point") == 20
    _drop(spark, f"{scratch}/in", "b", range(20, 40))
    with pytest.raises(Exception, match="doesn't list b"):
        _run(spark, scratch, "in", _manifest(spark, "a"), "point")
    assert _run(spark, scratch, "in", _manifest(spark, "a", "b"), "point") == 40


def test_one_large_file_keeps_all_cores_busy(spark, scratch, monkeypatch):
    spread = []
    load = loads.load_lines

    def counted(lines, *rest):
        spread.append(lines.rdd.getNumPartitions())
        return load(lines, *rest)

    monkeypatch.setattr(loads, "load_lines", counted)
    rows = [("a", i + 1, _line("tail_num_000001", i)) for i in range(100)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    lines.coalesce(1).write.parquet(f"{scratch}/in")
    assert _run(spark, scratch, "in", _manifest(spark, "a"), "point") == 100
    assert spread == [spark.sparkContext.defaultParallelism]
