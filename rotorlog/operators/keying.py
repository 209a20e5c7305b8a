"""Validate, key and classify feed lines.

Every non-header line gets either a full set of key columns or an ``error``
naming the first check it fails. Good and bad lines come out of one pass, so
a load can split them without parsing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlog.functions import codecs, keys
from rotorlog.schemas import DEFAULT_LAYOUT, EVENT_FIELDS, SERIES_FIELDS, KeyLayout
from rotorlog.sources.feeds import parse_lines


def _has_bar(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).contains("|")
    return cond


def _first_error(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _with_key(df: DataFrame, ident: str, offset: Column, layout: KeyLayout) -> DataFrame:
    """Salt, logical key, binary row key and bucket of rows that passed validation."""
    ok = F.col("error").isNull()
    hashed = keys.with_java_hash(df, F.when(ok, F.concat(F.col("fleet_id"), F.col("sn"))), "_entity_hash")
    salt = keys.salt_of(F.col("_entity_hash"), layout.num_salts)
    out = hashed.withColumns({"offset": F.when(ok, offset), "salt": F.when(ok, salt)}).drop("_entity_hash")
    out = out.withColumn("logical_key", F.when(ok, keys.logical_key("fleet_id", "sn", "op_ms", ident, "offset")))
    return out.withColumns({"row_key": keys.row_key("salt", "logical_key"), "bucket": keys.bucket_of("salt", layout.regions, layout.salts_per_region)})


def classify_event_lines(lines_with_manifest: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Classify and key event lines that already carry fleet_id and load_id.

    Returns every input line with ``is_header`` and ``error``; ``error`` is
    null for a header and for a line that keys cleanly. The checks, in order:
    too_few_fields, bad_op_time, op_before_1970, bad_event_time,
    separator_in_key.
    """
    parsed = parse_lines(lines_with_manifest, EVENT_FIELDS)
    parsed = parsed.withColumns({"op_ms": keys.iso_millis("op_time"), "event_ms": keys.iso_millis("event_time")})
    error = _first_error([
        ("too_few_fields", F.col("n_fields") < len(EVENT_FIELDS)),
        ("bad_op_time", F.col("op_ms").isNull()),
        ("op_before_1970", F.col("op_ms") < 0),
        ("bad_event_time", F.col("event_ms").isNull()),
        ("separator_in_key", _has_bar("fleet_id", "sn", "event_id")),
    ])
    parsed = parsed.withColumn("error", F.when(~F.col("is_header"), error))
    return _with_key(parsed, "event_id", F.col("event_ms") - F.col("op_ms"), layout)


def key_event_lines(lines_with_manifest: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every non-header event line, keyed or marked with its first failed check."""
    return classify_event_lines(lines_with_manifest, layout).filter(~F.col("is_header"))


def decode_payloads(parsed: DataFrame) -> DataFrame:
    """Add the inflated payload bytes, ``truncated``, ``first_offset`` and ``payload_error``.

    ``payload_error`` is 'bad_payload' when any payload is not a readable zlib
    stream, else 'short_offsets' when the offsets hold 1 to 3 bytes. On an
    error the byte columns and ``first_offset`` are null.
    """
    payloads = [codecs.lenient_base64(F.col(name)) for name in ("valid_z64", "offset_z64", "value_z64")]
    out = parsed.withColumn("_of", codecs.inflate_chunk(*payloads))
    bad = F.col("_of.valid.bad") | F.col("_of.offset.bad") | F.col("_of.value.bad")
    off_len = F.length(F.col("_of.offset.bytes"))
    payload_error = (F.when(bad, F.lit("bad_payload"))
                     .when((off_len >= 1) & (off_len <= 3), F.lit("short_offsets")))
    out = out.withColumn("payload_error", payload_error)
    ok = F.col("payload_error").isNull()
    out = out.withColumns({
        "valid_bytes": F.when(ok, F.col("_of.valid.bytes")),
        "offset_bytes": F.when(ok, F.col("_of.offset.bytes")),
        "value_bytes": F.when(ok, F.col("_of.value.bytes")),
        "truncated": F.col("_of.valid.truncated") | F.col("_of.offset.truncated") | F.col("_of.value.truncated"),
    })
    out = out.withColumn("first_offset", F.when(ok, codecs.first_le_int32(F.col("offset_bytes"))))
    return out.drop("_of")


def classify_series_lines(lines_with_manifest: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Classify, decode and key series lines that already carry fleet_id and load_id.

    Returns every input line with ``is_header`` and ``error``. Payloads are
    decoded before the time is parsed, so a line with both faults reports
    'bad_payload'. The checks, in order: too_few_fields, bad_payload,
    short_offsets, bad_op_time, op_before_1970, separator_in_key. Header lines
    skip decoding.
    """
    parsed = parse_lines(lines_with_manifest, SERIES_FIELDS)
    parsed = parsed.withColumns({c: F.when(~F.col("is_header"), F.col(c))
                                 for c in ("valid_z64", "offset_z64", "value_z64")})
    parsed = decode_payloads(parsed)
    parsed = parsed.withColumn("op_ms", keys.iso_millis("op_time"))
    error = _first_error([
        ("too_few_fields", F.col("n_fields") < len(SERIES_FIELDS)),
        ("bad_payload", F.col("payload_error") == "bad_payload"),
        ("short_offsets", F.col("payload_error") == "short_offsets"),
        ("bad_op_time", F.col("op_ms").isNull()),
        ("op_before_1970", F.col("op_ms") < 0),
        ("separator_in_key", _has_bar("fleet_id", "sn", "series_id")),
    ])
    parsed = parsed.withColumn("error", F.when(~F.col("is_header"), error))
    return _with_key(parsed, "series_id", F.col("first_offset"), layout)


def key_series_lines(lines_with_manifest: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every non-header series line, decoded and keyed or marked with its first failed check."""
    return classify_series_lines(lines_with_manifest, layout).filter(~F.col("is_header"))


def rejects_of(keyed: DataFrame) -> DataFrame:
    """Lines that failed a check, as quarantine rows."""
    return keyed.filter(F.col("error").isNotNull()).select("source_file", "line_no", "error", "line")


def good_of(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("error").isNull() & ~F.col("is_header"))
