"""What stored results leave on disk."""

from __future__ import annotations

import glob

from aerotally.llm import common
from aerotally.sources.tables import checkpoint_root


def test_passing_tables_and_shuffle_files_go(spark):
    numbers = spark.range(1000).repartition(3, "id")
    root = checkpoint_root(spark)
    held = set(glob.glob(f"{root.removeprefix('file:')}/aerotally/*"))
    with common.passing_tables(spark) as passing:
        assert passing(numbers, "passing").count() == 1000
        assert set(glob.glob(f"{root.removeprefix('file:')}/aerotally/*")) - held
    assert set(glob.glob(f"{root.removeprefix('file:')}/aerotally/*")) == held
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = blocks.shuffleStatuses().size()
    assert common.stored(numbers, "kept").count() == 1000
    assert blocks.shuffleStatuses().size() <= before + 1  # that of the count
