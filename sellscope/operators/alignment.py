"""Monthly totals of both feeds, side by side.

The feeds meet only on month (and optional series keys ``by``). Rather than
aggregating each side and joining the aggregates, both sides are projected to
one shape, unioned and aggregated once: a single shuffle on ``(*by, month)``
with map-side partial sums, and presence counts that give the inner, left and
full alignments exactly. Null ``by`` keys group together, as a series of
their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE


def _null_amount():
    return F.lit(None).cast(AMOUNT_TYPE)


def _null_units():
    return F.lit(None).cast("bigint")


def monthly_totals(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sum of each measure per observed ``(*by, month)``; rows without a month count nowhere."""
    by = list(by)
    aggs = [F.sum(m).alias(m) for m in measures]
    out = df.where(F.col("month").isNotNull()).groupBy(*by, "month").agg(*aggs)
    return out.select(*by, "month", *[_keep_type(df, m) for m in measures])


def _keep_type(df: DataFrame, m: str):
    return F.coalesce(F.col(m), F.lit(0)).cast(df.schema[m].dataType).alias(m)


def combine_monthly(sell_in: DataFrame, sell_out: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both feeds' monthly totals in one aggregate.

    Columns: ``*by, month, sell_in_amount, sell_out_amount, sell_out_units,
    sell_in_rows, sell_out_rows``. A side without rows for the month has 0
    totals and 0 rows. Null months are left out.
    """
    by = list(by)
    side_in = sell_in.where(F.col("month").isNotNull()).select(
        *by,
        "month",
        F.col("amount").alias("sell_in_amount"),
        _null_amount().alias("sell_out_amount"),
        _null_units().alias("sell_out_units"),
        F.lit(1).alias("is_in"),
        F.lit(None).cast("int").alias("is_out"),
    )
    side_out = sell_out.where(F.col("month").isNotNull()).select(
        *by,
        "month",
        _null_amount().alias("sell_in_amount"),
        F.col("amount").alias("sell_out_amount"),
        F.col("units").alias("sell_out_units"),
        F.lit(None).cast("int").alias("is_in"),
        F.lit(1).alias("is_out"),
    )
    agg = side_in.unionByName(side_out).groupBy(*by, "month").agg(
        F.sum("sell_in_amount").alias("sell_in_amount"),
        F.sum("sell_out_amount").alias("sell_out_amount"),
        F.sum("sell_out_units").alias("sell_out_units"),
        F.count("is_in").alias("sell_in_rows"),
        F.count("is_out").alias("sell_out_rows"),
    )
    return agg.select(
        *by,
        "month",
        F.coalesce(F.col("sell_in_amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("sell_in_amount"),
        F.coalesce(F.col("sell_out_amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("sell_out_amount"),
        F.coalesce(F.col("sell_out_units"), F.lit(0)).cast("bigint").alias("sell_out_units"),
        "sell_in_rows",
        "sell_out_rows",
    )


_ALIGNED = ["month", "sell_in_amount", "sell_out_amount", "sell_out_units"]


def align_inner(combined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Months both sides have."""
    rows = combined.where((F.col("sell_in_rows") > 0) & (F.col("sell_out_rows") > 0))
    return rows.select(*by, *_ALIGNED)


def align_outer(combined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Months either side has; the missing side is 0."""
    return combined.select(*by, *_ALIGNED)


def align_left(combined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sell-in's months only; missing sell-out is 0 and sell-out-only months go."""
    return combined.where(F.col("sell_in_rows") > 0).select(*by, *_ALIGNED)


def side_monthly_totals(sell_in: DataFrame, sell_out: DataFrame) -> DataFrame:
    """One row per (side, month) with rows: amount, and units (null for sell-in)."""
    side_in = sell_in.select(F.lit("sell_in").alias("side"), "month", "amount", _null_units().alias("units"))
    side_out = sell_out.select(F.lit("sell_out").alias("side"), "month", "amount", F.col("units").cast("bigint"))
    agg = (
        side_in.unionByName(side_out)
        .where(F.col("month").isNotNull())
        .groupBy("side", "month")
        .agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"))
    )
    return agg.select(
        "side",
        "month",
        F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
        F.when(F.col("side") == "sell_out", F.coalesce(F.col("units"), F.lit(0))).cast("bigint").alias("units"),
    )


def unpivot_series(aligned: DataFrame, measures: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """Wide monthly table to ``(*by, month, metric, value)``; ``measures`` maps column to metric name."""
    renamed = aligned.select(*by, "month", *[F.col(c).alias(name) for c, name in measures.items()])
    return renamed.unpivot([*by, "month"], list(measures.values()), "metric", "value")
