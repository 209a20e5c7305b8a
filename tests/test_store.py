"""Keyed table writes: idempotent batches, latest-wins reads, pruned and pushed-down scans."""

import pytest
from pyspark.sql import functions as F

from rotorlog.functions import keys
from rotorlog.operators import scans
from rotorlog.plans import catalog, loads
from rotorlog.schemas import KeyLayout


def _rows(spark, items):
    """Made-up keyed rows: (salt, key text, load_id, value)."""
    data = []
    for salt, text, load_id, value in items:
        data.append(("F1", "sn", 0, "1", 0, salt, text, salt.to_bytes(2, "big") + text.encode(), salt // 10,
                     load_id, "r", "t", "n", "t", "1", "0", "true", "false", "E", "fn", "1", value))
    return spark.createDataFrame(data, loads.EVENT_TABLE_SCHEMA)


def test_latest_load_wins_and_reruns_change_nothing(spark, scratch):
    table = loads.event_table(spark, f"{scratch}/t")
    first = [(4, "a", 10, "old"), (55, "b", 10, "keep"), (4, "a", 10, "older")]
    table.write_batch(_rows(spark, first), "load-10")
    table.write_batch(_rows(spark, [(4, "a", 20, "new")]), "load-20")
    table.write_batch(_rows(spark, [(4, "a", 20, "new")]), "load-20")
    got = {r.logical_key: (r.load_id, r.lds_data) for r in table.visible().collect()}
    assert got == {"a": (20, "new"), "b": (10, "keep")}
    assert table.stored().count() == 3


def test_interrupted_batch_is_replaced_by_rerun(spark, scratch):
    table = loads.event_table(spark, f"{scratch}/t")
    batch = _rows(spark, [(4, "a", 30, "x"), (71, "c", 30, "y")])
    table.write_batch(batch.filter(F.col("bucket") < 5), "load-30")
    assert table.visible().count() == 1
    table.write_batch(batch, "load-30")
    assert sorted(r.logical_key for r in table.visible().collect()) == ["a", "c"]
    assert table.stored().count() == 2


def test_range_scan_prunes_buckets_and_pushes_key_bounds(spark, scratch):
    table = loads.event_table(spark, f"{scratch}/t")
    table.write_batch(_rows(spark, [(s, f"k{s}", 1, "v") for s in range(0, 100, 3)]), "full")
    found = scans.scan_range(table, b"\x00\x06", b"\x00\x08")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters")[1][:200]
    assert "PushedFilters" in plan and "row_key" in plan.split("PushedFilters")[1][:300]
    assert [r.salt for r in found.collect()] == [6]


def test_prefix_and_entity_bounds():
    assert scans.prefix_successor(b"\x00\x07ab") == b"\x00\x07ac"
    assert scans.prefix_successor(b"\x00\xff\xff") == b"\x01"
    assert scans.prefix_successor(b"\xff\xff") is None
    lo, hi = scans.entity_bounds("F1", "tail_num_000073", 1433116800000, 1435708800000)
    prefix = keys.entity_prefix("F1", "tail_num_000073")
    inside = prefix + f"{keys.LONG_MAX - 1433116800000}|1|0".encode()
    newest = prefix + f"{keys.LONG_MAX - 1435708799999}|1|0".encode()
    outside = prefix + f"{keys.LONG_MAX - 1435708800000}|1|0".encode()
    assert lo <= inside < hi and lo <= newest < hi and not (lo <= outside < hi)


def test_global_position_is_key_order(spark):
    from rotorlog.operators.ordering import with_global_position
    df = spark.range(0, 5000, 1, 7).select(F.sha1(F.col("id").cast("string")).cast("binary").alias("row_key"))
    got = with_global_position(df.repartition(5), "row_key", "rank").collect()
    ordered = sorted(got, key=lambda r: bytes(r.row_key))
    assert [r["rank"] for r in ordered] == list(range(1, 5001))


def test_files_of_a_bucket_follow_each_other_in_key_order(spark, scratch):
    table = loads.event_table(spark, f"{scratch}/t")
    # Small partitions would be written as one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.write_batch(_rows(spark, [(s % 10, f"k{s:04d}", 1, "v") for s in range(3000)]).repartition(4), "full")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans = (table.stored().groupBy(F.input_file_name()).agg(F.min("row_key"), F.max("row_key")).collect())
    spans = sorted((bytes(low), bytes(high)) for _, low, high in spans)
    assert len(spans) > 1
    assert all(high < low for (_, high), (low, _) in zip(spans, spans[1:]))


def test_another_session_opens_a_named_table_by_its_own_layout(spark, scratch):
    lines = [("a", i, "\t".join(["r", "tail_num_000009", "2015-06-04T09:00:00.000Z", str(i), "E",
                                 "2015-06-04T09:00:01.000Z", "1", "0", "false", "false", "T", "F", "1", ""]))
             for i in range(30)]  # made up
    manifest = spark.createDataFrame([("a", "event", "F1", 1, None)], "source_file string, feed string, fleet_id string, "
                                     "load_id long, arrived_at timestamp")
    created = catalog.create_table(spark, scratch, "F1", "june", "event", KeyLayout(10, 5))
    assert created.visible().count() == 0
    loads.load_lines(spark.createDataFrame(lines, "source_file string, line_no long, line string"), manifest, created, "full")
    table = catalog.open_table(spark.newSession(), scratch, "F1", "june")
    assert table.layout.num_salts == 50
    assert table.visible().agg(F.max("salt")).first()[0] == keys.salt_py("F1tail_num_000009", 50)
    assert scans.scan_entity(table, "F1", "tail_num_000009", None, None).count() == 30
    key = bytes(table.visible().agg(F.min("row_key")).first()[0])
    assert scans.get_row(table, key).count() == 1
    with pytest.raises(Exception, match="(?i)exist"):
        catalog.create_table(spark, scratch, "F1", "june", "event")
    assert catalog.open_table(spark, scratch, "F1", "june").layout == KeyLayout(10, 5)
    assert table.visible().count() == 30
