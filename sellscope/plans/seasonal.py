"""Sell-in forecasts that follow season and trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, sell_in_rows
from sellscope.plans.forecasting import HORIZON


def seasonal_forecast(rows: DataFrame, by: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Least-squares fit of a level for each calendar month and one trend, continued for ``horizon`` months.

    ``rows`` has the ``by`` columns, month and amount. Within a calendar month, time moves
    in whole years, so the trend is the joint slope of all calendar months around
    their own means. Each is summed up by its means and products, and a series by at most twelve
    of those. The forecast (in millions) is null for a calendar month never seen and
    where no calendar month has two years.
    """
    by = list(by)
    monthly = rows.where("month is not null").groupBy(*by, "month").agg((F.sum("amount").cast(AMOUNT_TYPE).cast("double") / 1e6).alias("y"))
    year, y = F.year("month").cast("double"), F.col("y")
    seasons = monthly.groupBy(*by, F.month("month").alias("season")).agg(
        F.count(F.lit(1)).alias("n"), F.max("month").alias("last"), F.avg(year).alias("year"), F.avg(y).alias("level"),
        F.covar_pop(year, y).alias("joint"), F.var_pop(year).alias("spread"),
    )
    levels = F.map_from_entries(F.collect_list(F.struct("season", F.struct("year", "level"))))
    series = seasons.groupBy(*by).agg(
        F.sum("n").alias("months"), F.max("last").alias("last"), levels.alias("levels"),
        F.try_divide(F.sum(F.col("joint") * F.col("n")), F.sum(F.col("spread") * F.col("n"))).alias("slope"),
    )
    steps = series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("month", F.add_months("last", F.col("step")))
    own = F.try_element_at("levels", F.month("month"))
    fitted = own["level"] + F.col("slope") * (F.year("month") - own["year"])
    return steps.select(*by, "step", "month", fitted.alias("forecast_mi"), "months")


def seasonal_forecast_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month seasonal sell-in forecast of every SKU."""
    return seasonal_forecast(sell_in_rows(spark, data_dir, ["sku", "month", "amount"]), ["sku"])


# The same fit with time in months and deviations from each calendar month's means.
SEASONAL_FORECAST_BY_SKU_SQL = f"""WITH si AS ({CLEAN_SELL_IN_SQL}),
p AS (SELECT sku, month, CAST(CAST(sum(amount) AS DECIMAL(24,6)) AS DOUBLE) / 1e6 AS y, year(month) * 12 + month(month) AS t FROM si GROUP BY sku, month),
d AS (SELECT *, avg(t) OVER w AS tm, avg(y) OVER w AS ym FROM p WINDOW w AS (PARTITION BY sku, month(month))),
s AS (SELECT sku, max(month) AS last, count(*) AS months, sum((t - tm) * (y - ym)) / nullif(sum((t - tm) * (t - tm)), 0) AS slope FROM d GROUP BY sku),
l AS (SELECT DISTINCT ON (sku, month(month)) sku, month(month) AS season, tm, ym FROM d),
f AS (SELECT sku, CAST(step AS INT) AS step, CAST(last + to_months(CAST(step AS INT)) AS DATE) AS month, months, slope FROM s, range(1, 7) r(step))
SELECT f.sku, f.step, f.month, l.ym + f.slope * (year(f.month) * 12 + month(f.month) - l.tm) AS forecast_mi, f.months
FROM f LEFT JOIN l ON l.sku IS NOT DISTINCT FROM f.sku AND l.season = month(f.month)
"""
