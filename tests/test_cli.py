"""The command-line runner resolves job names and writes results."""

from __future__ import annotations

import pytest

from sellscope.__main__ import main, resolve
from sellscope.plans import monthly


def test_resolve_finds_plans_and_streaming_jobs():
    assert resolve("monthly.sell_through_trend") is monthly.sell_through_trend
    assert resolve("monthly_totals.stream_monthly_totals").__name__ == "stream_monthly_totals"
    with pytest.raises(SystemExit):
        resolve("monthly.no_such_job")


def test_main_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "trend")
    main(["monthly.sell_through_trend", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == monthly.sell_through_trend(spark, small_dir).count()
