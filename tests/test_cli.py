"""The command line lists jobs and runs one."""

from __future__ import annotations

import pytest

from aerotally.__main__ import main
from aerotally.plans import jobs


def test_list_and_run(capsys, spark, sf0001, scratch_dir):
    assert main(["list"]) == 0
    assert "flights_per_aircraft" in capsys.readouterr().out
    assert main(["traffic_by_month", sf0001, "--output", f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 12
