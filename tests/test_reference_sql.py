"""Event and search queries equal their reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from rotorlog.plans import event_queries, fleet_queries, history_queries, table_queries
from rotorlog.plans.reference_sql import reference_sql
from tests.compare import diff, duck

QUERIES = {
    "read_event_feed": event_queries.read_event_feed,
    "key_event_rows": event_queries.key_event_rows,
    "event_load_rejects": event_queries.event_load_rejects,
    "event_reject_summary": event_queries.event_reject_summary,
    "load_event_feed": event_queries.load_event_feed,
    "withdraw_landing_files": table_queries.withdraw_landing_files,
    "compact_keyed_table": table_queries.compact_keyed_table,
    "named_event_table": table_queries.named_event_table,
    "event_change_feed": history_queries.event_change_feed,
    "recurring_exceedances": history_queries.recurring_exceedances,
    "latest_event_rows": event_queries.latest_event_rows,
    "overwritten_event_keys": event_queries.overwritten_event_keys,
    "filter_key_regex": event_queries.filter_key_regex,
    "scan_salt_range_regex": event_queries.scan_salt_range_regex,
    "scan_count_rows_cells": event_queries.scan_count_rows_cells,
    "scan_key_range": event_queries.scan_key_range,
    "scan_key_prefix": event_queries.scan_key_prefix,
    "get_event_row": event_queries.get_event_row,
    "find_event_id_offset": event_queries.find_event_id_offset,
    "entity_event_history": event_queries.entity_event_history,
    "daily_event_type_counts": event_queries.daily_event_type_counts,
    "operation_event_summary": fleet_queries.operation_event_summary,
    "event_cells": fleet_queries.event_cells,
    "cells_to_records": fleet_queries.cells_to_records,
    "redelivered_lines": fleet_queries.redelivered_lines,
}


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, data_dir, name):
    sql = reference_sql()[name]
    for folder in folders(data_dir):
        extra, missing, n_spark, n_sql = diff(QUERIES[name](spark, folder), duck(folder), sql)
        assert not extra and not missing, (folder, n_spark, n_sql, extra, missing)


def test_incremental_load_equals_bulk_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    extra, missing, _, _ = diff(event_queries.upsert_event_batch(spark, folder), duck(folder),
                                reference_sql()["upsert_event_batch"])
    assert not extra and not missing


def test_incremental_series_load_equals_bulk_load(spark, data_dir):
    from rotorlog.plans import series_queries
    folder = os.path.join(data_dir, "sf0.001")
    incremental = series_queries.upsert_series_batch(spark, folder)
    bulk = series_queries.load_series_feed(spark, folder)
    assert incremental.count() == bulk.count() > 0
    assert incremental.exceptAll(bulk).count() == 0 and bulk.exceptAll(incremental).count() == 0
