"""Jobs that follow aircraft and tables over time. Each takes a Spark session and the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorlog.operators import history, series
from rotorlog.plans.event_queries import event_rows
from rotorlog.plans.series_queries import series_rows
from rotorlog.plans.warehouse import Warehouse
from rotorlog.schemas import EVENT_FIELDS


def event_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each load changed in the event table, for those who keep a copy of it."""
    table = Warehouse.of(spark, folder).events
    return history.changes(table.versions(table.log.latest().of(table.name)), EVENT_FIELDS)


def recurring_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Exceedances that came back in one operation after another, for maintenance follow-up."""
    return history.recurring_exceedances(event_rows(spark, folder))


def param_trend_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Each parameter's level in an operation beside the aircraft's earlier ones, to expose drift."""
    return history.param_trends(series.unpack(series_rows(spark, folder)))


def aircraft_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each aircraft was in operation and how long it stood idle before; overlaps point to wrong clocks."""
    return history.timeline(event_rows(spark, folder), series.unpack(series_rows(spark, folder)))


def exceedance_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded conditions at an event's exceedances beside those at its other occurrences.

    The readings are kept as a table of their own, with the key of their event.
    """
    path = Warehouse.of(spark, folder).fresh_dir("condition-readings")
    history.condition_readings(event_rows(spark, folder)).write.parquet(path)
    return history.compare_conditions(spark.read.parquet(path))
