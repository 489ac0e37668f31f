"""Export-ready report tables: the monthly metrics report with US separators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions import formatting as fmt
from sellscope.plans.monthly import MONTHLY_METRICS_SQL, monthly_metrics


def format_report(metrics: DataFrame) -> DataFrame:
    """Monthly metrics as display text: ``R$ 1,235``, ``1,234``, ``85.00%``, ``R$ 1,234.56``, ``12.34%``."""
    return metrics.select(
        "month_key",
        fmt.us_money(F.col("sell_in_amount"), 0).alias("sell_in_text"),
        fmt.us_money(F.col("sell_out_amount"), 0).alias("sell_out_text"),
        fmt.us_grouped(F.col("sell_out_units"), 0).alias("units_text"),
        fmt.dot_percent(F.col("sell_through_rate") * F.lit(100.0), 2).alias("rate_text"),
        fmt.us_money(F.col("ticket"), 2).alias("ticket_text"),
        fmt.dot_percent(F.col("sell_in_growth_pct"), 2).alias("growth_text"),
    )


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly metrics table (shared months), formatted for export."""
    return format_report(monthly_metrics(spark, data_dir))


# The monthly report as display text.
MONTHLY_REPORT_SQL = f"""
WITH m AS ({MONTHLY_METRICS_SQL})
SELECT month_key, 'R$ ' || format('{{:,.0f}}', CAST(sell_in_amount AS DOUBLE)) AS sell_in_text,
  'R$ ' || format('{{:,.0f}}', CAST(sell_out_amount AS DOUBLE)) AS sell_out_text,
  format('{{:,.0f}}', CAST(sell_out_units AS DOUBLE)) AS units_text,
  replace(format('{{:,.2f}}', sell_through_rate * 100), ',', '') || '%' AS rate_text,
  'R$ ' || format('{{:,.2f}}', ticket) AS ticket_text,
  replace(format('{{:,.2f}}', sell_in_growth_pct), ',', '') || '%' AS growth_text
FROM m
"""
