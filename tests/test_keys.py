"""Row keys, salts and line classification against golden values."""

from pyspark.sql import functions as F

from rotorlog.functions import keys
from rotorlog.operators import keying
from rotorlog.schemas import LINES_SCHEMA

# Java String.hashCode and salt of 100 for each input (the last two show a
# surrogate pair and a collision with "BB").
GOLDEN_HASHES = [
    ("F1tail_num_009004", -953248904, 4),
    ("F1SN001", -817399765, 65),
    ("polygenelubricants", -2147483648, 48),
    ("F1é😀", 68103041, 41),
    ("Aa", 2112, 12),
]


def test_java_hash_and_salt(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in GOLDEN_HASHES] + [("x" * 57,), ("",)], "s string")
    for _ in range(1):
        hexed = df.withColumn("hx", keys.utf16_hex("s"))
        got = hexed.withColumn("h", keys.java_hash_of_utf16_hex("hx")).withColumn("salt", keys.salt_of(F.col("h")))
        want = {s: (h, salt) for s, h, salt in GOLDEN_HASHES}
        want["x" * 57] = (keys.java_string_hash_py("x" * 57), keys.salt_py("x" * 57))
        want[""] = (0, 0)
        assert {r.s: (r.h, r.salt) for r in got.collect()} == want
    assert keys.with_java_hash(df, "s", "h").count() == len(GOLDEN_HASHES) + 2
    assert {r.s: r.h for r in keys.with_java_hash(df, "s", "h").collect()} == {s: h for s, (h, _) in want.items()}
    for s, h, salt in GOLDEN_HASHES:
        assert keys.java_string_hash_py(s) == h
        assert keys.salt_py(s) == salt


def test_the_hash_runs_once_for_each_text(spark):
    df = spark.createDataFrame([], "hx string")
    plan = df.select(keys.java_hash_of_utf16_hex("hx").alias("h"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1


def _line(sn, op_time, event_id, event_time, extra=""):
    fields = [f"{sn}_20150604", sn, op_time, event_id, "APU_START", event_time, "5", "0", "false", "true",
              "TREND", "fn_1", "7", "k=v"]
    return "\t".join(fields) + extra


def _keyed(spark, lines, fleet="F1", load_id=1):
    rows = [("f.tsv", i + 1, line, fleet, load_id) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, fleet_id string, load_id bigint")
    return keying.key_event_lines(df)


def test_event_keys(spark):
    # Made-up feed lines for four events of three aircraft.
    lines = [
        _line("tail_num_009004", "2015-06-04T09:13:22.000+0000", "175", "2015-06-04T09:13:22.000+0000"),
        _line("tail_num_009004", "2015-06-05T09:13:22.000Z", "9", "2015-06-05T09:13:22.312Z"),
        _line("tail_num_009005", "2015-06-04T11:13:22.000+02:00", "10", "2015-06-04T09:13:21.995Z"),
        _line("tail_num_009001", "2015-06-04T09:13:22.000Z", "312", "2015-06-04T09:14:22.000Z"),
    ]
    got = _keyed(spark, lines).orderBy("line_no").collect()
    assert [r.error for r in got] == [None] * 4
    assert [r.logical_key for r in got] == [
        "F1|tail_num_009004|9223370603445573807|175|0",
        "F1|tail_num_009004|9223370603359173807|9|312",
        "F1|tail_num_009005|9223370603445573807|10|-5",
        "F1|tail_num_009001|9223370603445573807|312|60000",
    ]
    assert [bytes(r.row_key[:2]).hex() for r in got] == ["0004", "0004", "0003", "0007"]
    assert [r.bucket for r in got] == [0, 0, 0, 0]
    order = sorted(range(4), key=lambda i: bytes(got[i].row_key))
    assert order == [2, 1, 0, 3]


def test_line_checks(spark):
    good = _line("tail_num_1", "2015-06-04T09:13:22.000Z", "1", "2015-06-04T09:13:22.000Z")
    # Made-up damaged lines, one per check.
    lines = [
        "RDF_NAME\tSN\tOPTIME\tEVENT_ID",
        "",
        "\t".join(good.split("\t")[:13]),
        good + "\textra",
        good.replace("k=v", '"k=v'),
        _line("tail_num_1", "2015-06-04T09:13:22Z", "1", "2015-06-04T09:13:22.000Z"),
        _line("tail_num_1", "2015-06-04T09:13:22.000", "1", "2015-06-04T09:13:22.000Z"),
        _line("tail_num_1", "1969-12-31T23:59:59.000Z", "1", "2015-06-04T09:13:22.000Z"),
        _line("tail_num_1", "2015-06-04T09:13:22.000Z", "1", "June 4, 2015"),
        _line("tail|num", "2015-06-04T09:13:22.000Z", "1", "2015-06-04T09:13:22.000Z"),
    ]
    got = {r.line_no: r.error for r in _keyed(spark, lines).collect()}
    assert 1 not in got
    assert got == {2: "too_few_fields", 3: "too_few_fields", 4: None, 5: None, 6: "bad_op_time",
                   7: "bad_op_time", 8: "op_before_1970", 9: "bad_event_time", 10: "separator_in_key"}


def test_key_parts_round_trip(spark):
    lines = [_line(f"tail_num_{i:06d}", "2015-06-04T09:13:22.000+0000", str(i), "2015-06-04T09:13:20.000Z")
             for i in range(40)]
    keyed = _keyed(spark, lines, fleet="F3")
    parts = keys.split_key("row_key")
    back = keyed.select(keys.key_salt("row_key").alias("s"), "salt", parts[0].alias("f"), "fleet_id",
                        parts[1].alias("n"), "sn", (F.lit(keys.LONG_MAX) - parts[2].cast("long")).alias("o"), "op_ms",
                        parts[4].cast("long").alias("x"), "offset").collect()
    for r in back:
        assert (r.s, r.f, r.n, r.o, r.x) == (r.salt, r.fleet_id, r.sn, r.op_ms, r.offset)


def test_lines_schema_is_what_loads_read():
    assert LINES_SCHEMA.fieldNames() == ["source_file", "line_no", "line"]
