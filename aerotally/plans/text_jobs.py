"""Runnable word-count and keyed-sum jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aerotally.operators import text
from aerotally.sources.files import json_records_scan
from aerotally.sources.tables import new_workspace, read_table

log = logging.getLogger(__name__)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts space-separated words of ``text_lines`` and writes ``(word,count)`` lines."""
    ws = new_workspace(spark, "word_count")
    text.word_count_spaces(read_table(spark, data_dir, "text_lines")).write.parquet(f"{ws}/table")
    counts = spark.read.parquet(f"{ws}/table")
    text.write_pair_lines(counts, f"{ws}/counts")
    return counts


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count_whitespace(read_table(spark, data_dir, "text_lines"))


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_word_frequencies(read_table(spark, data_dir, "text_lines"))


def keyed_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums tempos per lower-cased id, writes JSON lines and loads the result table from them.

    Logs the number of rejected records and the ten largest sums.
    """
    ws = new_workspace(spark, "keyed_sum")
    records = read_table(spark, data_dir, "time_records")
    text.write_json_lines(text.keyed_sum(records), f"{ws}/json")
    text.replace_table(json_records_scan(spark, f"{ws}/json", "word string, word_count bigint"), f"{ws}/table")
    log.info("rejected records: %d", text.keyed_sum_rejects(records).count())
    for row in text.keyed_sum_preview(spark.read.parquet(f"{ws}/table")).collect():
        log.info("%s\t%d", row["word"], row["word_count"])
    return spark.read.parquet(f"{ws}/table")


def request_times_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the exported JSON records into a typed table, and unreadable ones into a rejects table."""
    ws = new_workspace(spark, "request_times")
    text.load_request_times(read_table(spark, data_dir, "time_records"), f"{ws}/table", f"{ws}/rejects")
    return spark.read.parquet(f"{ws}/table")
