"""One scheduled refresh producing every dashboard table.

The raw feeds are cleaned once (the ETL run writes the clean tables); every
dashboard table is then computed from those written tables, which are small
next to the raw feeds and already typed, and written under
``<output>/dashboard/<table>``. The returned manifest lists each table with
its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.months import month_label
from sellscope.operators import aggregates as ag
from sellscope.operators import alignment as al
from sellscope.operators import forecast as fc
from sellscope.operators.cleaning import since_month
from sellscope.plans import etl, exchange, forecasting, kpis, monthly
from sellscope.session import output_dir
from sellscope.sources import tables
from sellscope.sources.tables import CLEAN_SELL_IN_SCHEMA, CLEAN_SELL_OUT_SCHEMA


def dashboard_tables(sell_in: DataFrame, sell_out: DataFrame, plans: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard table from clean sell-in, clean sell-out and the saved rate plans."""
    series = forecasting.left_series(sell_in, sell_out)
    sma = fc.forecast_sma(series, forecasting.SERIES, forecasting.WINDOW, forecasting.HORIZON)
    plan = forecasting.plan_simulation(sma, plans).select(
        "plan_id",
        "step",
        "month",
        month_label(F.col("month")).alias("month_label"),
        F.col("sell_in_mi").alias("forecast_sell_in_mi"),
        "rate_pct",
        "planned_sell_out_mi",
    )
    trend = monthly.trend_rows(
        al.combine_monthly(since_month(sell_in, monthly.TREND_START), since_month(sell_out, monthly.TREND_START))
    )
    return {
        "kpi_cards": kpis.format_kpis(kpis.kpi_table(sell_in, sell_out)),
        "sell_through_trend": trend,
        "top5_type_share": ag.top_k_share(sell_in, "product_type", "amount", 5),
        "region_share": ag.share_by(sell_in, "region", "amount"),
        "forecast_sma_extended": forecasting.extended(series, "sma", forecasting.WINDOW),
        "forecast_ewma_extended": forecasting.extended(series, "ewma", forecasting.SPAN),
        "rate_plan_simulation": plan,
    }


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean both feeds once, write every dashboard table, return ``table, rows`` per written table."""
    base = out_dir or output_dir(spark, data_dir, "dashboard_refresh")
    # As plain text the processed CSVs would be most of what a refresh writes.
    exchange.etl_run(spark, data_dir, base, csv_compression="gzip")
    sell_in = etl.read_clean_table(spark, output_dir(spark, data_dir, "sell_in", base=base), CLEAN_SELL_IN_SCHEMA)
    sell_out = etl.read_clean_table(spark, output_dir(spark, data_dir, "sell_out", base=base), CLEAN_SELL_OUT_SCHEMA)
    manifest = None
    for name, df in dashboard_tables(sell_in, sell_out, tables.read_rate_plans(spark, data_dir)).items():
        path = output_dir(spark, data_dir, "dashboard", name, base=base)
        df.write.mode("overwrite").parquet(path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest
