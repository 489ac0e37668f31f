"""Derived monthly measures and window functions over monthly series.

Series are sparse: a month without rows has no row, and every window counts
rows, not calendar months. Windows run on monthly aggregates only (one row per
series and month), partitioned by the series keys ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellscope.functions.numbers import round_half_even, safe_ratio


def series_window(by: Sequence[str] = (), order: str = "month", descending: bool = False):
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*by).orderBy(o) if by else Window.orderBy(o)


def monthly_rate(aligned: DataFrame, out: str = "sell_through_rate") -> DataFrame:
    """Sell-out over sell-in value per month, an uncapped fraction; null when sell-in is 0."""
    return aligned.withColumn(out, safe_ratio(F.col("sell_out_amount"), F.col("sell_in_amount")))


def monthly_ticket(aligned: DataFrame, out: str = "ticket") -> DataFrame:
    """Sell-out value per unit sold in the month; null when no units."""
    return aligned.withColumn(out, safe_ratio(F.col("sell_out_amount"), F.col("sell_out_units")))


def capped_rate_expr(sell_in: Column, sell_out: Column, lo: float = 0.0, hi: float = 150.0) -> Column:
    """Monthly sell-through percentage clipped to ``[lo, hi]``.

    A month without sell-in is ``hi`` when sell-out is positive, ``lo`` when
    negative and null when both are 0.
    """
    pct = sell_out.cast("double") / sell_in.cast("double") * F.lit(100.0)
    return (
        F.when(sell_in != 0, F.least(F.greatest(pct, F.lit(lo)), F.lit(hi)))
        .when(sell_out > 0, F.lit(hi))
        .when(sell_out < 0, F.lit(lo))
        .cast("double")
    )


def capped_rate(aligned: DataFrame, lo: float = 0.0, hi: float = 150.0, target: float = 85.0) -> DataFrame:
    """Add ``rate_pct`` (clipped monthly rate) and the constant ``target_pct``."""
    return aligned.withColumns(
        {
            "rate_pct": capped_rate_expr(F.col("sell_in_amount"), F.col("sell_out_amount"), lo, hi),
            "target_pct": F.lit(float(target)),
        }
    )


def scale_measures(df: DataFrame, cols: dict[str, str], divisor: float = 1e6) -> DataFrame:
    """Add ``out = col / divisor`` as doubles; ``cols`` maps source to output name."""
    return df.withColumns({out: F.col(c).cast("double") / F.lit(divisor) for c, out in cols.items()})


def growth_expr(x: Column, prev: Column, places: int = 2) -> Column:
    """``(x / prev - 1) * 100`` rounded half to even; null when ``prev`` is 0 or null."""
    return round_half_even((safe_ratio(x, prev) - F.lit(1.0)) * F.lit(100.0), places)


def mom_growth(monthly: DataFrame, col: str, by: Sequence[str] = (), out: str = "growth_pct") -> DataFrame:
    """Month-over-month growth against the previous observed row of the series."""
    prev = F.lag(F.col(col)).over(series_window(by))
    return monthly.withColumn(out, growth_expr(F.col(col), prev))


def period_growth(monthly: DataFrame, col: str = "amount", n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Last ``n`` observed months against the ``n`` before, per series.

    Columns: ``*by, months, recent, prior, growth_pct``. With fewer than
    ``2n`` months recent and prior are null and growth is 0; growth is null
    when prior sums to 0.
    """
    by = list(by)
    rn = F.row_number().over(series_window(by, descending=True))
    ranked = monthly.where(F.col("month").isNotNull()).withColumn("_rn", rn)
    dtype = monthly.schema[col].dataType
    agg = [
        F.count(F.lit(1)).alias("months"),
        F.sum(F.when(F.col("_rn") <= n, F.col(col))).alias("recent"),
        F.sum(F.when((F.col("_rn") > n) & (F.col("_rn") <= 2 * n), F.col(col))).alias("prior"),
    ]
    out = ranked.groupBy(*by).agg(*agg) if by else ranked.agg(*agg)
    enough = F.col("months") >= 2 * n
    recent = F.when(enough, F.col("recent")).cast(dtype)
    prior = F.when(enough, F.col("prior")).cast(dtype)
    growth = F.when(enough, safe_ratio(recent - prior, prior) * F.lit(100.0)).otherwise(F.lit(0.0))
    return out.select(*by, F.col("months").cast("bigint").alias("months"), recent.alias("recent"), prior.alias("prior"), growth.alias("growth_pct"))


def moving_average(monthly: DataFrame, cols: dict[str, str], window: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Trailing mean of the current row and the ``window - 1`` rows before it.

    Null until the window is full. ``cols`` maps source to output name. The
    sum is a left fold over lags, oldest first.
    """
    if not 1 <= window:
        raise ValueError("window must be positive")
    w = series_window(by)
    updates = {}
    for c, out in cols.items():
        total = None
        for back in range(window - 1, -1, -1):
            term = F.lag(F.col(c), back).over(w) if back else F.col(c)
            total = term if total is None else total + term
        updates[out] = total / F.lit(float(window))
    return monthly.withColumns(updates)


def label_months(df: DataFrame, col: str = "month", out: str = "month_label") -> DataFrame:
    """Add the display label of a month column: ``Fev/23`` for 2023-02-01; null stays null."""
    from sellscope.functions.months import month_label

    return df.withColumn(out, month_label(F.col(col)))
