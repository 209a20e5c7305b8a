"""Key scans over a keyed table: ranges, prefixes, patterns, point reads.

Rows of a keyed table sort by their binary ``row_key`` (unsigned bytes, the
salt first). A range or prefix becomes two binary comparisons on ``row_key``
that Spark pushes into the Parquet scan, plus a ``bucket`` predicate that
prunes whole key ranges (partitions). All of these are key predicates, so
they run before versions are resolved and only matching keys are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlog.functions import keys
from rotorlog.operators.ordering import with_global_position
from rotorlog.schemas import DEFAULT_LAYOUT, NUM_SALTS, KeyLayout
from rotorlog.sources.store import KeyedTable


def prefix_successor(prefix: bytes) -> bytes | None:
    """Smallest key greater than every key starting with ``prefix``; None when unbounded."""
    p = bytearray(prefix)
    while p and p[-1] == 0xFF:
        p.pop()
    if not p:
        return None
    p[-1] += 1
    return bytes(p)


def range_predicate(start: bytes | None, stop: bytes | None, layout: KeyLayout = DEFAULT_LAYOUT) -> Column:
    """``start <= row_key < stop`` with empty or None bounds open, plus the bucket range."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(bytearray(start))) & (F.col("bucket") >= layout.bucket_of_key(start))
    if stop:
        last_bucket = layout.bucket_of_key(stop)
        cond = cond & (F.col("row_key") < F.lit(bytearray(stop))) & (F.col("bucket") <= last_bucket)
    return cond


def prefix_predicate(prefix: bytes, layout: KeyLayout = DEFAULT_LAYOUT) -> Column:
    return range_predicate(prefix, prefix_successor(prefix), layout) if prefix else F.lit(True)


def with_key_rank(df: DataFrame, name: str = "key_rank") -> DataFrame:
    """1-based position by ``row_key`` ascending (unsigned byte order).

    Rows are range-partitioned by key and numbered per partition, so no single
    task holds the whole result.
    """
    return with_global_position(df, "row_key", name)


def scan_range(table: KeyedTable, start: bytes | None, stop: bytes | None) -> DataFrame:
    """Visible rows with ``start <= row_key < stop``."""
    return table.visible(range_predicate(start, stop, table.layout))


def scan_prefix(table: KeyedTable, prefix: bytes) -> DataFrame:
    """Visible rows whose row key starts with ``prefix``."""
    return table.visible(prefix_predicate(prefix, table.layout))


def key_matches(pattern: str) -> Column:
    """A key predicate, for use before versions are resolved: the logical key contains a match of ``pattern``."""
    return F.col("logical_key").rlike(pattern)


def filter_key_regex(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose logical key contains a match of ``pattern`` (unanchored; salt bytes not searched)."""
    return df.filter(key_matches(pattern))


def get_row(table: KeyedTable, key: bytes) -> DataFrame:
    """The visible row whose key equals ``key`` exactly, or nothing."""
    cond = (F.col("row_key") == F.lit(bytearray(key))) & (F.col("bucket") == table.layout.bucket_of_key(key))
    return table.visible(cond)


def find_id_offset(table: KeyedTable, ident_col: str, ident: str, offset: int) -> DataFrame:
    """Rows of any aircraft and operation with this exact id text and offset."""
    return table.visible((F.col(ident_col) == F.lit(ident)) & (F.col("offset") == F.lit(offset)))


def entity_bounds(fleet_id: str, sn: str, since_ms: int | None, until_ms: int | None,
                  num_salts: int = NUM_SALTS) -> tuple[bytes, bytes | None]:
    """Key range of one aircraft's operations with ``since_ms <= op_ms < until_ms``.

    Newer operations sort first, so the time bounds swap: the range starts at
    the reversed ``until`` (exclusive, so one past it) and stops after the
    reversed ``since``.
    """
    prefix = keys.entity_prefix(fleet_id, sn, num_salts)
    lo = prefix if until_ms is None else prefix + f"{keys.LONG_MAX - until_ms + 1}".encode() + b"|"
    hi = prefix_successor(prefix) if since_ms is None else prefix + f"{keys.LONG_MAX - since_ms}".encode() + b"}"
    return lo, hi


def scan_entity(table: KeyedTable, fleet_id: str, sn: str, since_ms: int | None,
                until_ms: int | None) -> DataFrame:
    """One aircraft's rows with operations in ``[since_ms, until_ms)``, as a key range scan.

    The reversed time is 19 digits for every operation after 1970 until far in
    the future, so text order of the reversed time matches numeric order and the
    window is a contiguous key range. The exact ``op_ms`` test guards the ends.
    """
    lo, hi = entity_bounds(fleet_id, sn, since_ms, until_ms, table.layout.num_salts)
    cond = range_predicate(lo, hi, table.layout) & (F.col("fleet_id") == fleet_id) & (F.col("sn") == sn)
    if since_ms is not None:
        cond = cond & (F.col("op_ms") >= since_ms)
    if until_ms is not None:
        cond = cond & (F.col("op_ms") < until_ms)
    return table.visible(cond)


def count_rows_cells(df: DataFrame, cells_per_row: int) -> DataFrame:
    """One row: the number of rows and of stored cells (every field, empty ones included)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("rows"), (F.col("rows") * cells_per_row).alias("cells"))
