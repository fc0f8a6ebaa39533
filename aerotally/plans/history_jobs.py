"""Runnable jobs that follow up loads: changes by delivery, differences between loads, checks, named tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators import consistency, history, latency, named_tables, text
from aerotally.operators.flight_table import PARTITION_COLUMNS
from aerotally.operators.ingest import ingest_rejects, stored_flights
from aerotally.operators.prepared import bulk_load_rows
from aerotally.sources.tables import new_workspace, read_table, stored

log = logging.getLogger(__name__)


def flight_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later delivery changed in a stored flight."""
    return history.change_log(read_table(spark, data_dir, "flight_legs"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights loaded from raw lines against those of the prepared export, key by key.

    Logs the number of keys in each state, and for each column how many flights differ.
    """
    compared = stored(history.compare_loads(
        stored_flights(read_table(spark, data_dir, "flight_legs")),
        bulk_load_rows(read_table(spark, data_dir, "prepared_rows")), ("legs", "prepared")), "load_reconciliation")
    for row in history.keys_by_status(compared).collect() + history.differences_by_column(compared).collect():
        log.info("%s: %d", *row)
    return compared.select("key", "status", F.size("differing").alias("different_columns"))


def flight_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored flights break each consistency rule; writes every finding with its key."""
    checked = stored(consistency.checked_flights(stored_flights(read_table(spark, data_dir, "flight_legs"))), "checked_flights")
    consistency.broken_rules(checked).write.parquet(f"{new_workspace(spark, 'flight_consistency')}/findings")
    return consistency.rule_counts(checked)


def named_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refills the service's tables by name from the delivered data and describes what they hold."""
    legs, records = read_table(spark, data_dir, "flight_legs"), read_table(spark, data_dir, "time_records")
    runs = read_table(spark, data_dir, "latency_logs")
    named_tables.replace_named_table(stored_flights(legs), "flights", tuple(PARTITION_COLUMNS))
    named_tables.replace_named_table(ingest_rejects(legs), "rejected_lines")
    named_tables.replace_named_table(text.request_times(records).where("readable").select("export_file", "id", "tempo"), "request_times")
    named_tables.replace_named_table(text.keyed_sum(records), "request_totals")
    named_tables.replace_named_table(latency.latency_percentiles(latency.pooled_samples(runs)), "latency_percentiles")
    return named_tables.describe_named_tables(
        spark, ["flights", "rejected_lines", "request_times", "request_totals", "latency_percentiles"])
