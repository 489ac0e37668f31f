"""Forecast tab jobs: smoothing, six-month forecasts, what-if plans and backtests.

The series is sell-in's months (the left alignment): x_in and x_out are the
month's sell-in and sell-out value in millions, sell-out 0 when it has none.
Keyed versions run one series per SKU in parallel; a series' values travel as
one sorted array, so the per-series work is a fold, not a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.months import month_label
from sellscope.operators import alignment as al
from sellscope.operators import forecast as fc
from sellscope.operators import series as se
from sellscope.plans.etl import CLEAN_SELL_IN_SQL, CLEAN_SELL_OUT_SQL, sell_in_rows, sell_in_values, sell_out_rows
from sellscope.sources import tables

WINDOW = 3
SPAN = 3
HORIZON = 6
DEFAULT_RATE_PCT = 85
BACKTEST_SIZES = list(range(2, 13))
SERIES = {"sell_in_mi": "sell_in_mi", "sell_out_mi": "sell_out_mi"}


def left_series(sell_in: DataFrame, sell_out: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, month, sell_in_mi, sell_out_mi`` over sell-in's months."""
    by = list(by)
    left = al.align_left(al.combine_monthly(sell_in, sell_out, by), by)
    return se.scale_measures(left, {"sell_in_amount": "sell_in_mi", "sell_out_amount": "sell_out_mi"}).select(
        *by, "month", "sell_in_mi", "sell_out_mi"
    )


def _series(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    si = sell_in_rows(spark, data_dir, [*by, "month", "amount"])
    so = sell_out_rows(spark, data_dir, [*by, "month", "amount"]).withColumn("units", F.lit(0).cast("bigint"))
    return left_series(si, so, by)


def moving_average(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Trailing moving average of both monthly series in millions."""
    out = se.moving_average(_series(spark, data_dir), {"sell_in_mi": "sell_in_avg", "sell_out_mi": "sell_out_avg"}, window)
    return out.select("month", "sell_in_mi", "sell_out_mi", "sell_in_avg", "sell_out_avg")


def ewma_history(spark: SparkSession, data_dir: str, span: int = SPAN) -> DataFrame:
    """Exponentially weighted mean of both monthly series in millions."""
    return fc.ewma(_series(spark, data_dir), {"sell_in_mi": "sell_in_ewma", "sell_out_mi": "sell_out_ewma"}, span)


def future_months(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The calendar months after the last sell-in month, with display labels."""
    months = sell_in_values(spark, data_dir, ["month"])
    return fc.future_months(months, horizon).withColumn("month_label", month_label(F.col("month")))


def forecast_sma(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Recursive moving-average forecast of sell-in and sell-out, in millions."""
    return fc.forecast_sma(_series(spark, data_dir), SERIES, window, horizon)


def forecast_ewma(spark: SparkSession, data_dir: str, span: int = SPAN, horizon: int = HORIZON) -> DataFrame:
    """Flat forecast at the last exponentially smoothed value, in millions."""
    return fc.forecast_ewma(_series(spark, data_dir), SERIES, span, horizon)


def forecast_sma_by_sku(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Recursive moving-average forecast for every SKU in parallel."""
    return fc.forecast_sma(_series(spark, data_dir, ["sku"]), SERIES, window, horizon, ["sku"])


def forecast_ewma_by_sku(spark: SparkSession, data_dir: str, span: int = SPAN, horizon: int = HORIZON) -> DataFrame:
    """Flat exponentially smoothed forecast for every SKU in parallel."""
    return fc.forecast_ewma(_series(spark, data_dir, ["sku"]), SERIES, span, horizon, ["sku"])


_EXTENDED = {"sell_in_mi": ("sell_in_mi", "sell_in_line"), "sell_out_mi": ("sell_out_mi", "sell_out_line")}


def extended(series: DataFrame, method: str, size: int, horizon: int = HORIZON, by: Sequence[str] = ()) -> DataFrame:
    """History with its smoothed line followed by the forecast, for both series."""
    return fc.extend_series(series, _EXTENDED, method, size, horizon, by)


def forecast_sma_extended(spark: SparkSession, data_dir: str, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Forecast tab, moving-average method: history, trailing mean, then six recursive months."""
    return extended(_series(spark, data_dir), "sma", window, horizon)


def forecast_ewma_extended(spark: SparkSession, data_dir: str, span: int = SPAN, horizon: int = HORIZON) -> DataFrame:
    """Forecast tab, exponential method: smoothed history, then six flat months."""
    return extended(_series(spark, data_dir), "ewma", span, horizon)


def plan_simulation(forecast: DataFrame, plans: DataFrame) -> DataFrame:
    """Planned sell-out per plan and forecast step: forecast sell-in x the plan's rate."""
    rates = fc.plan_rates(plans, HORIZON, DEFAULT_RATE_PCT)
    return fc.apply_rate_plan(forecast, rates, "sell_in_mi", "planned_sell_out_mi")


def rate_plan_simulation(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Planned sell-out for the next six months under every saved rate plan."""
    forecast = fc.forecast_sma(_series(spark, data_dir), SERIES, window, HORIZON)
    out = plan_simulation(forecast, tables.read_rate_plans(spark, data_dir))
    return out.select(
        "plan_id",
        "step",
        "month",
        month_label(F.col("month")).alias("month_label"),
        F.col("sell_in_mi").alias("forecast_sell_in_mi"),
        "rate_pct",
        "planned_sell_out_mi",
    )


def rate_plan_by_sku(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Planned sell-out per SKU for the next six months under every saved rate plan."""
    forecast = fc.forecast_sma(_series(spark, data_dir, ["sku"]), SERIES, window, HORIZON, ["sku"])
    out = plan_simulation(forecast, tables.read_rate_plans(spark, data_dir))
    return out.select("plan_id", "sku", "step", "month", "rate_pct", "planned_sell_out_mi")


def _mae(error_sum: str, points: str):
    return F.when(F.col(points) > 0, F.col(error_sum) / F.col(points).cast("double"))


def sma_window_backtest(spark: SparkSession, data_dir: str, windows: Sequence[int] = BACKTEST_SIZES) -> DataFrame:
    """One-step-ahead mean absolute error of the moving average for each window."""
    arrays = fc.series_arrays(_series(spark, data_dir), list(SERIES))
    errs = fc.sma_backtest(arrays, ["sell_in_mi", "sell_out_mi"], windows)
    return errs.select(
        "window",
        "points",
        _mae("sell_in_mi_error_sum", "points").alias("sell_in_mae"),
        _mae("sell_out_mi_error_sum", "points").alias("sell_out_mae"),
    )


def ewma_span_backtest(spark: SparkSession, data_dir: str, spans: Sequence[int] = BACKTEST_SIZES) -> DataFrame:
    """One-step-ahead mean absolute error of the exponential method for each span."""
    arrays = fc.series_arrays(_series(spark, data_dir), list(SERIES))
    errs = fc.ewma_backtest(arrays, ["sell_in_mi", "sell_out_mi"], spans)
    return errs.select(
        "span",
        "points",
        _mae("sell_in_mi_error_sum", "points").alias("sell_in_mae"),
        _mae("sell_out_mi_error_sum", "points").alias("sell_out_mae"),
    )


def best_window_by_sku(spark: SparkSession, data_dir: str, windows: Sequence[int] = BACKTEST_SIZES, min_months: int = 13) -> DataFrame:
    """Per SKU with enough history, the moving-average window with the lowest sell-in error.

    Every window's error is computed inside the SKU's own array; the best is
    the smallest (mae, window) pair, so ties go to the smaller window.
    """
    arrays = fc.series_arrays(_series(spark, data_dir, ["sku"]), ["sell_in_mi"], ["sku"])
    arrays = arrays.where(F.size("sell_in_mi") >= min_months)
    errs = fc.sma_backtest(arrays, ["sell_in_mi"], windows, ["sku"])
    mae = F.col("sell_in_mi_error_sum") / F.col("points").cast("double")
    scored = errs.select("sku", "window", "points", mae.alias("mae"))
    best = scored.groupBy("sku").agg(
        F.min(F.struct("mae", "window")).alias("b"), F.max(F.col("points") + F.col("window")).alias("months")
    )
    return best.select(
        "sku",
        F.col("months").cast("bigint").alias("months"),
        F.col("b.window").cast("int").alias("best_window"),
        F.col("b.mae").alias("best_mae"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_CLEAN = f"si AS ({CLEAN_SELL_IN_SQL}), so AS ({CLEAN_SELL_OUT_SQL})"


def _series_sql(key: str = "") -> str:
    sel = f"{key}, " if key else ""
    on = f"mi.{key} IS NOT DISTINCT FROM mo.{key} AND " if key else ""
    mi_sel = f"mi.{key}, " if key else ""
    return f"""WITH {_CLEAN},
mi AS (SELECT {sel}month, sum(amount) AS a FROM si GROUP BY {sel}month),
mo AS (SELECT {sel}month, sum(amount) AS a FROM so WHERE month IS NOT NULL GROUP BY {sel}month),
series AS (SELECT {mi_sel}mi.month, CAST(CAST(mi.a AS DECIMAL(24,6)) AS DOUBLE) / 1e6 AS sell_in_mi,
             CAST(CAST(coalesce(mo.a, 0) AS DECIMAL(24,6)) AS DOUBLE) / 1e6 AS sell_out_mi
           FROM mi LEFT JOIN mo ON {on}mi.month = mo.month)"""


_LABEL = "['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(m)] || '/' || strftime(m, '%y')"

# Trailing three-month moving average.
MOVING_AVERAGE_SQL = f"""{_series_sql()}
SELECT month, sell_in_mi, sell_out_mi,
  CASE WHEN count(*) OVER w = 3 THEN (lag(sell_in_mi, 2) OVER o + lag(sell_in_mi, 1) OVER o + sell_in_mi) / 3 END AS sell_in_avg,
  CASE WHEN count(*) OVER w = 3 THEN (lag(sell_out_mi, 2) OVER o + lag(sell_out_mi, 1) OVER o + sell_out_mi) / 3 END AS sell_out_avg
FROM series WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), o AS (ORDER BY month)
"""

_KEEP = repr(1.0 - 2.0 / (SPAN + 1))
_ALPHA = repr(2.0 / (SPAN + 1))

# Exponentially weighted mean (span 3) of both series.
EWMA_HISTORY_SQL = f"""{_series_sql()},
arr AS (SELECT list(sell_in_mi ORDER BY month) AS xi, list(sell_out_mi ORDER BY month) AS xo, list(month ORDER BY month) AS ms FROM series)
SELECT ms[t] AS month, xi[t] AS sell_in_mi, xo[t] AS sell_out_mi,
  list_reduce(list_slice(xi, 1, t), lambda y, x: {_KEEP} * y + {_ALPHA} * x) AS sell_in_ewma,
  list_reduce(list_slice(xo, 1, t), lambda y, x: {_KEEP} * y + {_ALPHA} * x) AS sell_out_ewma
FROM arr, range(1, len(xi) + 1) r(t)
"""

# The six months after the last sell-in month.
FUTURE_MONTHS_SQL = f"""WITH {_CLEAN},
f AS (SELECT CAST(s AS INT) AS step, CAST(max_m + to_months(CAST(s AS INT)) AS DATE) AS m
      FROM (SELECT max(month) AS max_m FROM si) x, range(1, 7) r(s) WHERE max_m IS NOT NULL)
SELECT step, m AS month, {_LABEL} AS month_label FROM f
"""


def _sma_forecast_sql(key: str = "", window: int = WINDOW) -> str:
    sel = f"{key}, " if key else ""
    grp = f"GROUP BY {key}" if key else ""
    m = f"least({window}, len(xi))"
    mo = f"least({window}, len(xo))"
    return "WITH RECURSIVE " + _series_sql(key).removeprefix("WITH ") + f""",
arr AS (SELECT {sel}list(sell_in_mi ORDER BY month) AS xi, list(sell_out_mi ORDER BY month) AS xo, max(month) AS last FROM series {grp}),
rec AS (
  SELECT {sel}0 AS step, last, xi, xo FROM arr
  UNION ALL
  SELECT {sel}step + 1, last,
    list_append(xi, list_sum(list_slice(xi, len(xi) - {m} + 1, len(xi))) / {m}),
    list_append(xo, list_sum(list_slice(xo, len(xo) - {mo} + 1, len(xo))) / {mo})
  FROM rec WHERE step < 6)
SELECT {sel}CAST(step AS INT) AS step, CAST(last + to_months(step) AS DATE) AS month, xi[len(xi)] AS sell_in_mi, xo[len(xo)] AS sell_out_mi
FROM rec WHERE step > 0
"""


def _ewma_forecast_sql(key: str = "") -> str:
    sel = f"{key}, " if key else ""
    grp = f"GROUP BY {key}" if key else ""
    return f"""{_series_sql(key)},
arr AS (SELECT {sel}list(sell_in_mi ORDER BY month) AS xi, list(sell_out_mi ORDER BY month) AS xo, max(month) AS last FROM series {grp})
SELECT {sel}CAST(s AS INT) AS step, CAST(last + to_months(CAST(s AS INT)) AS DATE) AS month,
  list_reduce(xi, lambda y, x: {_KEEP} * y + {_ALPHA} * x) AS sell_in_mi,
  list_reduce(xo, lambda y, x: {_KEEP} * y + {_ALPHA} * x) AS sell_out_mi
FROM arr, range(1, 7) r(s)
"""


# Recursive moving-average forecast.
FORECAST_SMA_SQL = _sma_forecast_sql()
# Flat exponential forecast.
FORECAST_EWMA_SQL = _ewma_forecast_sql()
# Recursive moving-average forecast per SKU.
FORECAST_SMA_BY_SKU_SQL = _sma_forecast_sql("sku")
# Flat exponential forecast per SKU.
FORECAST_EWMA_BY_SKU_SQL = _ewma_forecast_sql("sku")

_EXT_COLS = "step, month, {label} AS month_label, is_forecast, sell_in_mi, sell_out_mi, sell_in_line, sell_out_line"

# Moving-average forecast tab: history with its trailing mean, then the forecast.
FORECAST_SMA_EXTENDED_SQL = f"""
WITH h AS ({MOVING_AVERAGE_SQL}), f AS ({FORECAST_SMA_SQL}),
u AS (SELECT 0 AS step, month AS m, false AS is_forecast, sell_in_mi, sell_out_mi, sell_in_avg AS sell_in_line, sell_out_avg AS sell_out_line FROM h
      UNION ALL
      SELECT step, month, true, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), sell_in_mi, sell_out_mi FROM f)
SELECT CAST(step AS INT) AS step, m AS month, {_LABEL} AS month_label, is_forecast, sell_in_mi, sell_out_mi, sell_in_line, sell_out_line FROM u
"""

# Exponential forecast tab: smoothed history, then flat months.
FORECAST_EWMA_EXTENDED_SQL = f"""
WITH h AS ({EWMA_HISTORY_SQL}), f AS ({FORECAST_EWMA_SQL}),
u AS (SELECT 0 AS step, month AS m, false AS is_forecast, sell_in_mi, sell_out_mi, sell_in_ewma AS sell_in_line, sell_out_ewma AS sell_out_line FROM h
      UNION ALL
      SELECT step, month, true, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), sell_in_mi, sell_out_mi FROM f)
SELECT CAST(step AS INT) AS step, m AS month, {_LABEL} AS month_label, is_forecast, sell_in_mi, sell_out_mi, sell_in_line, sell_out_line FROM u
"""

_RATES = """rates AS (
  SELECT p.plan_id, CAST(s AS INT) AS step, CAST(coalesce(r.rate_pct, 85) AS INT) AS rate_pct
  FROM (SELECT DISTINCT plan_id FROM rate_plans) p CROSS JOIN range(1, 7) g(s)
  LEFT JOIN (SELECT DISTINCT plan_id, step, rate_pct FROM rate_plans) r ON r.plan_id = p.plan_id AND r.step = s)"""

# What-if plans over the total sell-in forecast.
RATE_PLAN_SIMULATION_SQL = f"""
WITH f AS ({FORECAST_SMA_SQL}), {_RATES}
SELECT rates.plan_id, f.step, f.month AS month,
  ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(f.month)] || '/' || strftime(f.month, '%y') AS month_label,
  f.sell_in_mi AS forecast_sell_in_mi, rates.rate_pct, f.sell_in_mi * rates.rate_pct / 100 AS planned_sell_out_mi
FROM f JOIN rates ON rates.step = f.step
"""

# What-if plans over every SKU's sell-in forecast.
RATE_PLAN_BY_SKU_SQL = f"""
WITH f AS ({FORECAST_SMA_BY_SKU_SQL}), {_RATES}
SELECT rates.plan_id, f.sku, f.step, f.month, rates.rate_pct, f.sell_in_mi * rates.rate_pct / 100 AS planned_sell_out_mi
FROM f JOIN rates ON rates.step = f.step
"""


def _sma_errors_sql(x: str) -> str:
    return (
        f"CASE WHEN len({x}) > w THEN list_sum(list_transform(range(w + 1, len({x}) + 1), "
        f"lambda t: abs({x}[t] - list_sum(list_slice({x}, t - w, t - 1)) / w))) / (len({x}) - w) END"
    )


# Moving-average backtest per window.
SMA_WINDOW_BACKTEST_SQL = f"""{_series_sql()},
arr AS (SELECT list(sell_in_mi ORDER BY month) AS xi, list(sell_out_mi ORDER BY month) AS xo FROM series)
SELECT CAST(w AS INT) AS window, CAST(greatest(len(xi) - w, 0) AS BIGINT) AS points,
  {_sma_errors_sql("xi")} AS sell_in_mae, {_sma_errors_sql("xo")} AS sell_out_mae
FROM arr, range(2, 13) r(w)
"""


def _ewma_errors_sql(x: str) -> str:
    return (
        f"CASE WHEN len({x}) > 1 THEN list_sum(list_transform(range(2, len({x}) + 1), "
        f"lambda t: abs({x}[t] - list_reduce(list_slice({x}, 1, t - 1), lambda y, v: (1 - 2 / (s + 1)) * y + (2 / (s + 1)) * v))))"
        f" / (len({x}) - 1) END"
    )


# Exponential-method backtest per span.
EWMA_SPAN_BACKTEST_SQL = f"""{_series_sql()},
arr AS (SELECT list(sell_in_mi ORDER BY month) AS xi, list(sell_out_mi ORDER BY month) AS xo FROM series)
SELECT CAST(s AS INT) AS span, CAST(len(xi) - 1 AS BIGINT) AS points,
  {_ewma_errors_sql("xi")} AS sell_in_mae, {_ewma_errors_sql("xo")} AS sell_out_mae
FROM arr, range(2, 13) r(s)
"""

# Best moving-average window per SKU with at least 13 months.
BEST_WINDOW_BY_SKU_SQL = f"""{_series_sql("sku")},
arr AS (SELECT sku, list(sell_in_mi ORDER BY month) AS xi FROM series GROUP BY sku HAVING count(*) >= 13),
e AS (SELECT sku, len(xi) AS n, CAST(w AS INT) AS w, {_sma_errors_sql("xi")} AS mae FROM arr, range(2, 13) r(w)),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY mae, w) AS rn FROM e)
SELECT sku, CAST(n AS BIGINT) AS months, w AS best_window, mae AS best_mae FROM r WHERE rn = 1
"""


def forecast_accuracy_by_month(spark: SparkSession, data_dir: str, window: int = WINDOW, span: int = SPAN) -> DataFrame:
    """Each month's actual against both methods' one-step-ahead forecasts, in millions.

    For month t of the series, the moving-average forecast is the mean of the
    ``window`` values before t (null until they exist) and the exponential
    forecast is the smoothed value of t - 1 (null on the first month). Built
    as one chain over monthly rows: the EWMA fold, the trailing mean, then
    lags; no join.
    """
    from pyspark.sql import Window

    series = _series(spark, data_dir)
    smoothed = fc.ewma(series, {"sell_in_mi": "in_ewma", "sell_out_mi": "out_ewma"}, span)
    averaged = se.moving_average(smoothed, {"sell_in_mi": "in_avg", "sell_out_mi": "out_avg"}, window)
    w = Window.orderBy("month")
    return averaged.select(
        "month",
        "sell_in_mi",
        F.lag("in_avg").over(w).alias("sell_in_sma_forecast"),
        F.lag("in_ewma").over(w).alias("sell_in_ewma_forecast"),
        "sell_out_mi",
        F.lag("out_avg").over(w).alias("sell_out_sma_forecast"),
        F.lag("out_ewma").over(w).alias("sell_out_ewma_forecast"),
    )


# One-step-ahead forecasts of both methods beside the actuals.
FORECAST_ACCURACY_BY_MONTH_SQL = f"""
WITH h AS ({MOVING_AVERAGE_SQL}), e AS ({EWMA_HISTORY_SQL})
SELECT h.month, h.sell_in_mi,
  lag(h.sell_in_avg) OVER (ORDER BY h.month) AS sell_in_sma_forecast,
  lag(e.sell_in_ewma) OVER (ORDER BY h.month) AS sell_in_ewma_forecast,
  h.sell_out_mi,
  lag(h.sell_out_avg) OVER (ORDER BY h.month) AS sell_out_sma_forecast,
  lag(e.sell_out_ewma) OVER (ORDER BY h.month) AS sell_out_ewma_forecast
FROM h JOIN e ON h.month = e.month
"""
