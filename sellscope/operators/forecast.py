"""Smoothing, forecasts, backtests and what-if rate plans over monthly series.

Recurrences (the exponentially weighted mean and the recursive moving-average
forecast) cannot be written as window functions, because a window cannot
read its own output. Each series is therefore folded over one array of its
monthly values, sorted by month. A series has one element per observed month
(a century is 1,200 months), so arrays stay small while the work scales out
across series: the shuffle is one per ``by`` key, after monthly aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellscope.functions.months import month_label


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def mean_of_last(arr: Column, window: int | Column) -> Column:
    """Mean of the last ``min(window, size)`` elements, summed oldest first."""
    m = F.least(F.lit(window), F.size(arr))
    return _sum(F.slice(arr, -m, m)) / m.cast("double")


def sma_extend(values: Column, window: int | Column, horizon: int) -> Column:
    """Forecast array: each step is the mean of the last ``window`` values, earlier forecasts included."""
    full = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        values,
        lambda acc, _: F.concat(acc, F.array(mean_of_last(acc, window))),
    )
    return F.slice(full, F.size(values) + 1, horizon)


def ewma_fold(values: Column, span: int) -> Column:
    """Array of ``y1 = x1, yt = (1 - a) * y(t-1) + a * xt`` with ``a = 2 / (span + 1)``."""
    a = 2.0 / (span + 1)
    keep = 1.0 - a
    empty = F.array().cast("array<double>")
    return F.aggregate(
        values,
        empty,
        lambda acc, x: F.concat(
            acc,
            F.array(
                F.when(F.size(acc) == 0, x).otherwise(F.lit(keep) * F.try_element_at(acc, F.lit(-1)) + F.lit(a) * x)
            ),
        ),
    )


def series_arrays(monthly: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per series: ``*by, months`` (sorted) and one value array per column."""
    by = list(by)
    packed = F.array_sort(F.collect_list(F.struct(F.col("month"), *[F.col(c) for c in cols])))
    grouped = monthly.groupBy(*by).agg(packed.alias("_s")) if by else monthly.agg(packed.alias("_s"))
    return grouped.where(F.size("_s") > 0).select(
        *by,
        F.col("_s.month").alias("months"),
        *[F.col(f"_s.{c}").cast("array<double>").alias(c) for c in cols],
    )


def ewma(monthly: DataFrame, cols: dict[str, str], span: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Exponentially weighted mean of each column (recursive form, no warm-up nulls).

    Returns ``*by, month``, the source columns as doubles and one smoothed
    column per entry of ``cols`` (source to output name).
    """
    by = list(by)
    arrays = series_arrays(monthly, list(cols), by)
    folded = arrays.select(*by, "months", *cols, *[ewma_fold(F.col(c), span).alias(out) for c, out in cols.items()])
    exploded = folded.select(*by, F.posexplode("months").alias("_i", "month"), *cols, *cols.values())
    at = F.col("_i") + 1
    return exploded.select(
        *by,
        "month",
        *[F.element_at(F.col(c), at).alias(c) for c in cols],
        *[F.element_at(F.col(o), at).alias(o) for o in cols.values()],
    )


def future_months(monthly: DataFrame, horizon: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """``*by, step, month``: the ``horizon`` calendar months after each series' last month."""
    by = list(by)
    last = F.max("month").alias("_last")
    agg = monthly.groupBy(*by).agg(last) if by else monthly.agg(last)
    return agg.where(F.col("_last").isNotNull()).select(
        *by,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "_last",
    ).select(*by, F.col("step").cast("int").alias("step"), F.add_months(F.col("_last"), F.col("step")).alias("month"))


def _forecast_rows(arrays: DataFrame, cols: dict[str, str], by: Sequence[str], horizon: int, extend) -> DataFrame:
    by = list(by)
    fc = arrays.select(
        *by,
        F.element_at(F.col("months"), -1).alias("_last"),
        *[extend(F.col(c)).alias(out) for c, out in cols.items()],
    )
    steps = fc.select(*by, "_last", *cols.values(), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(
        *by,
        F.col("step").cast("int").alias("step"),
        F.add_months(F.col("_last"), F.col("step")).alias("month"),
        *[F.element_at(F.col(o), F.col("step")).alias(o) for o in cols.values()],
    )


def forecast_sma(monthly: DataFrame, cols: dict[str, str], window: int = 3, horizon: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Recursive moving-average forecast: ``*by, step, month`` and one column per series column."""
    arrays = series_arrays(monthly, list(cols), by)
    return _forecast_rows(arrays, cols, by, horizon, lambda v: sma_extend(v, window, horizon))


def forecast_ewma(monthly: DataFrame, cols: dict[str, str], span: int = 3, horizon: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Flat forecast at the last exponentially smoothed value of each series."""
    arrays = series_arrays(monthly, list(cols), by)

    def flat(v: Column) -> Column:
        last = F.element_at(ewma_fold(v, span), -1)
        return F.array_repeat(last, horizon)

    return _forecast_rows(arrays, cols, by, horizon, flat)


def extend_series(
    monthly: DataFrame,
    cols: dict[str, tuple[str, str]],
    method: str = "sma",
    size: int = 3,
    horizon: int = 6,
    by: Sequence[str] = (),
) -> DataFrame:
    """History with its smoothed line, followed by the forecast, on one timeline.

    ``cols`` maps a series column to ``(actual_out, line_out)``. History rows
    have ``step`` 0; forecast rows have steps 1..horizon, null actuals and
    ``is_forecast`` true. ``method`` is 'sma' (trailing mean, recursive
    forecast) or 'ewma' (smoothed history, flat forecast).
    """
    from sellscope.operators.series import moving_average

    by = list(by)
    lines = {c: line for c, (_, line) in cols.items()}
    if method == "sma":
        history = moving_average(monthly, lines, size, by)
        future = forecast_sma(monthly, lines, size, horizon, by)
    elif method == "ewma":
        history = ewma(monthly, lines, size, by)
        future = forecast_ewma(monthly, lines, size, horizon, by)
    else:
        raise ValueError(f"unknown method {method!r}")
    hist = history.select(
        *by,
        F.lit(0).alias("step"),
        "month",
        F.lit(False).alias("is_forecast"),
        *[F.col(c).cast("double").alias(actual) for c, (actual, _) in cols.items()],
        *[F.col(line) for line in lines.values()],
    )
    fut = future.select(
        *by,
        "step",
        "month",
        F.lit(True).alias("is_forecast"),
        *[F.lit(None).cast("double").alias(actual) for actual, _ in cols.values()],
        *[F.col(line) for line in lines.values()],
    )
    out = hist.unionByName(fut)
    return out.select(
        *by,
        F.col("step").cast("int").alias("step"),
        "month",
        month_label(F.col("month")).alias("month_label"),
        "is_forecast",
        *[actual for actual, _ in cols.values()],
        *lines.values(),
    )


def plan_rates(plans: DataFrame, horizon: int = 6, default_pct: int = 85) -> DataFrame:
    """``plan_id, step, rate_pct`` for every plan and step 1..horizon.

    Repeated identical rows count once; a step the plan omits, or saves
    without a rate, takes ``default_pct``. The plan grid is generated per plan
    with ``explode(sequence(...))``, not by a join.
    """
    grid = plans.select("plan_id").distinct().select("plan_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    saved = plans.select("plan_id", "step", "rate_pct").dropDuplicates(["plan_id", "step"])
    rates = grid.join(saved, on=["plan_id", "step"], how="left")
    return rates.select(
        "plan_id",
        F.col("step").cast("int").alias("step"),
        F.coalesce(F.col("rate_pct"), F.lit(default_pct)).cast("int").alias("rate_pct"),
    )


def apply_rate_plan(forecast: DataFrame, rates: DataFrame, value: str, out: str) -> DataFrame:
    """Planned sell-out = forecast sell-in x rate_pct / 100, for every plan and forecast row.

    ``rates`` is a plan table of fixed size (plans x horizon rows); the join is
    on ``step`` and the planner broadcasts the plan side when its estimate is
    under the broadcast threshold.
    """
    joined = forecast.join(rates, on="step", how="inner")
    return joined.withColumn(out, F.col(value) * F.col("rate_pct").cast("double") / F.lit(100.0))


def _sma_error_sum(values: Column, window: Column) -> Column:
    """Summed one-step-ahead absolute error of the plain moving average."""
    n = F.size(values)
    ends = F.when(n > window, F.sequence(window + 1, n)).otherwise(F.array().cast("array<int>"))
    return _sum(F.transform(ends, lambda t: F.abs(F.element_at(values, t) - _sum(F.slice(values, t - window, window)) / window.cast("double"))))


def best_window(values: Column, windows: Sequence[int]) -> Column:
    """The window with the smallest mean one-step-ahead error, the smaller one on ties. The series is longer than all windows."""
    points = lambda w: (F.size(values) - w).cast("double")
    tried = [F.struct((_sma_error_sum(values, F.lit(w)) / points(w)).alias("error"), F.lit(w).alias("window")) for w in windows]
    return F.array_min(F.array(*tried))["window"]


def sma_backtest(arrays: DataFrame, cols: Sequence[str], windows: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """One-step-ahead error of the plain moving average, per series and window.

    ``arrays`` comes from :func:`series_arrays` (all columns of a series have
    the same length). For each t from w + 1 to n the forecast of x_t is the
    mean of the w values before it. Returns ``*by, window, points`` and a
    ``<col>_error_sum`` per column; every window gets a row, with 0 points when
    the series is too short. The window list is exploded per series.
    """
    by = list(by)
    per = arrays.select(*by, *cols, F.explode(F.array(*[F.lit(w) for w in windows])).alias("window"))
    n = F.size(F.col(cols[0]))
    w = F.col("window")
    return per.select(
        *by,
        w.cast("int").alias("window"),
        F.greatest(n - w, F.lit(0)).cast("bigint").alias("points"),
        *[_sma_error_sum(F.col(c), w).alias(f"{c}_error_sum") for c in cols],
    )


def ewma_backtest(arrays: DataFrame, cols: Sequence[str], spans: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Per span, the summed one-step-ahead absolute error of the exponential method.

    ``arrays`` comes from :func:`series_arrays`. The forecast of x_t is
    y(t-1); errors are summed in one fold per series, column and span.
    Returns ``*by, span, points`` and a ``<col>_error_sum`` per column.
    """
    by = list(by)
    per = arrays.select(*by, *cols, F.explode(F.array(*[F.lit(s) for s in spans])).alias("span"))
    alpha = F.lit(2.0) / (F.col("span").cast("double") + F.lit(1.0))
    keep = F.lit(1.0) - alpha

    def error_sum(c: str) -> Column:
        init = F.struct(F.lit(None).cast("double").alias("y"), F.lit(0.0).alias("err"))
        fold = F.aggregate(
            F.col(c),
            init,
            lambda acc, x: F.struct(
                F.when(acc["y"].isNull(), x).otherwise(keep * acc["y"] + alpha * x).alias("y"),
                F.when(acc["y"].isNull(), acc["err"]).otherwise(acc["err"] + F.abs(x - acc["y"])).alias("err"),
            ),
        )
        return fold["err"].alias(f"{c}_error_sum")

    return per.select(
        *by,
        F.col("span").cast("int").alias("span"),
        (F.size(F.col(cols[0])) - 1).cast("bigint").alias("points"),
        *[error_sum(c) for c in cols],
    )
