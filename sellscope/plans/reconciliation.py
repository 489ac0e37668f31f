"""Sell-in forecasts for products, product types and the total that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.operators.forecast import best_window, sma_extend
from sellscope.plans.etl import sell_in_rows
from sellscope.plans.forecasting import BACKTEST_SIZES, HORIZON, WINDOW

LEAST_MONTHS = max(BACKTEST_SIZES) + 1


def base_forecasts(sell_in: DataFrame) -> DataFrame:
    """Moving-average forecasts in millions of the total, every product type and every sku of a type, each on its own.

    ``sell_in`` has product_type, sku, month and amount. Every series covers all months of the
    table, 0 where it has no rows, and takes the window that would have served it best so far.
    """
    levels = [("product_type", "sku", "month"), ("product_type", "month"), ("month",)]
    level = F.when(F.grouping("product_type") == 1, "total").when(F.grouping("sku") == 1, "type").otherwise("sku")
    monthly = sell_in.groupBy("product_type", "sku", "month").agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
    monthly = monthly.groupingSets(levels, "product_type", "sku", "month").agg(level.alias("level"), (F.sum("amount").cast(AMOUNT_TYPE).cast("double") / 1e6).alias("y"))
    months = sell_in.agg(F.sort_array(F.collect_set("month"))).scalar()
    sold = monthly.groupBy("level", "product_type", "sku").agg(F.map_from_entries(F.collect_list(F.struct("month", "y"))).alias("sold"))
    values = F.transform("months", lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0)))
    series = sold.withColumn("months", months).withColumn("values", values)
    window = F.when(F.size("months") >= LEAST_MONTHS, best_window(F.col("values"), BACKTEST_SIZES)).otherwise(WINDOW)
    ahead = series.withColumn("window", window).select("level", "product_type", "sku", F.element_at("months", -1).alias("last"), F.posexplode(sma_extend(F.col("values"), F.col("window"), HORIZON)).alias("step", "base_mi"))
    step = (F.col("step") + 1).cast("int")
    return ahead.select("level", "product_type", "sku", step.alias("step"), F.add_months("last", step).alias("month"), "base_mi")


def reconcile(base: DataFrame) -> DataFrame:
    """Add ``forecast_mi``: the values that add up with the smallest sum of squared changes, each over the size of its forecast.

    In a tree this needs no equations to be solved at once. What the skus of a type say about its
    value is their sum, with their sizes added up as its variance; weighed against the type's own
    forecast it tells the total the same way. The total is then settled, and what it and the types
    moved by is shared out below in proportion to size. Forecasts of 0 stay 0.
    """
    at_top = F.col("level") == "total"
    of_skus = lambda value: F.coalesce(F.sum(F.when(F.col("level") == "sku", value)), F.lit(0.0))
    own = F.sum(F.when(F.col("level") != "sku", F.col("base_mi")))
    types = base.groupBy(at_top.alias("at_top"), F.col("product_type").alias("type"), F.col("step").alias("at")).agg(own.alias("own"), of_skus(F.col("base_mi")).alias("below"), of_skus(F.abs("base_mi")).alias("room"))
    agreed = lambda own, below, room: F.coalesce(F.try_divide(own * room + F.abs(own) * below, F.abs(own) + room), F.lit(0.0))
    types = types.withColumn("mean", agreed(F.col("own"), F.col("below"), F.col("room"))).withColumn("variance", F.coalesce(F.try_divide(F.abs("own") * F.col("room"), F.abs("own") + F.col("room")), F.lit(0.0)))

    of_types = lambda value: F.sum(F.when(~F.col("at_top"), F.col(value)))
    top = types.groupBy(F.col("at").alias("top_at")).agg(F.max(F.when(F.col("at_top"), F.col("own"))).alias("top_own"), of_types("mean").alias("top_below"), of_types("variance").alias("top_room"))
    top = top.withColumn("total", agreed(F.col("top_own"), F.col("top_below"), F.col("top_room")))
    share = lambda size, moved, room: F.coalesce(F.try_divide(size * moved, room), F.lit(0.0))
    settled = F.when(F.col("at_top"), F.col("total")).otherwise(F.col("mean") + share(F.col("variance"), F.col("total") - F.col("top_below"), F.col("top_room")))
    types = types.join(top, F.col("at") == F.col("top_at")).select("at_top", "type", "at", "below", "room", settled.alias("settled"))

    same = (at_top == F.col("at_top")) & F.col("product_type").eqNullSafe(F.col("type")) & (F.col("step") == F.col("at"))
    of_sku = F.col("base_mi") + share(F.abs("base_mi"), F.col("settled") - F.col("below"), F.col("room"))
    return base.join(types, same).select(*base.columns, F.when(F.col("level") == "sku", of_sku).otherwise(F.col("settled")).alias("forecast_mi"))


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month sell-in forecasts for skus, product types and the total that add up, so that product plans and the overall plan agree."""
    return reconcile(base_forecasts(sell_in_rows(spark, data_dir, ["product_type", "sku", "month", "amount"])))
