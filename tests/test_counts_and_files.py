"""Exact truncation of counts, and files of the clean tables."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from sellscope.functions.numbers import is_count_text, truncated_count
from sellscope.plans import etl


def test_counts_are_truncated_without_rounding(spark):
    expected = {
        "12.9999999": 12, "-0.9999999": 0, "-3.9": -3, "+7": 7, " 8.0 ": 8, ".5": 0, "-.5": 0, "5.": 5, "1e3": 1000, "1.29E1": 12,
        "9223372036854775807.9": 9223372036854775807, "99999999999999999999": 0, "n/d": 0, "": 0, None: 0, "12a": 0,
    }
    table = spark.createDataFrame([(k,) for k in expected], "t string")
    found = {r[0]: (r[1], r[2]) for r in table.select("t", truncated_count(F.col("t")), F.coalesce(is_count_text(F.col("t")), F.lit(False))).collect()}
    assert {k: v[0] for k, v in found.items()} == expected
    assert {k for k, v in found.items() if not v[1]} == {"99999999999999999999", "n/d", "", None, "12a"}


def test_clean_table_has_few_files(spark, small_dir, tmp_path):
    rows = etl.sell_in_rows(spark, small_dir).repartition(40)
    etl.write_clean_table(rows, str(tmp_path / "clean"))
    months = len(glob.glob(str(tmp_path / "clean" / "month=*")))
    assert months > 20 and len(glob.glob(str(tmp_path / "clean" / "month=*" / "*.parquet"))) <= 2 * months
