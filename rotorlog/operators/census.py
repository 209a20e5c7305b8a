"""Counting keyed tables: exact census, per-salt census, estimates and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def census(rows: DataFrame, table_name: str, cells_per_row: int) -> DataFrame:
    """One row: visible rows and cells of a table (an empty table gives 0 and 0)."""
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        (F.col("row_count") * cells_per_row).alias("cell_count"))


def census_by_salt(rows: DataFrame, table_name: str, cells_per_row: int) -> DataFrame:
    """Rows and cells per salt (the first two key bytes)."""
    per_salt = rows.groupBy("salt").agg(F.count(F.lit(1)).alias("row_count"))
    return per_salt.select(F.lit(table_name).alias("table_name"), "salt", "row_count",
                           (F.col("row_count") * cells_per_row).alias("cell_count"))


def approx_census(stored: DataFrame, table_name: str, lg_k: int = 16) -> DataFrame:
    """Estimated rows, aircraft and operations of a table, in one pass and no shuffle of rows.

    Every stored version of a key carries the same key parts, so distinct
    counts over the stored versions equal those over the visible rows; the
    version-resolving shuffle is skipped and HyperLogLog sketches are merged
    instead. With ``lg_k`` = 16 the relative standard error is about 0.4%.
    Key parts never contain the separator, so joining them with it is exact.
    """
    entity = F.concat_ws("|", "fleet_id", "sn")
    operation = F.concat_ws("|", "fleet_id", "sn", F.col("op_ms").cast("string"))

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))

    return stored.agg(
        estimate(F.col("row_key")).alias("approx_rows"),
        estimate(entity).alias("approx_entities"),
        estimate(operation).alias("approx_operations"),
    ).select(F.lit(table_name).alias("table_name"), "approx_rows", "approx_entities", "approx_operations")


def skew_report(rows: DataFrame, table_name: str) -> DataFrame:
    """Per bucket: rows, aircraft, share of all rows, and the aircraft with most rows.

    Rows are first counted per (bucket, aircraft); the top aircraft of a bucket
    is then a plain minimum, which adds up from parts.
    """
    per_aircraft = rows.groupBy("bucket", "fleet_id", "sn").agg(F.count(F.lit(1)).alias("n"))
    per_bucket = per_aircraft.groupBy("bucket").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("entities"),
        F.min(F.struct((-F.col("n")).alias("less"), "fleet_id", "sn")).alias("top"),
    )
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per_bucket.select(
        F.lit(table_name).alias("table_name"), "bucket", "rows", "entities",
        (F.col("rows") / total).alias("row_share"),
        F.col("top.fleet_id").alias("top_fleet_id"), F.col("top.sn").alias("top_sn"),
        (-F.col("top.less")).alias("top_rows"))
