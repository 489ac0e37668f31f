"""Months in which a product's sell-in moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.numbers import AMOUNT_TYPE
from sellscope.plans.etl import sell_in_rows
from sellscope.session import ship_package

SHORTEST_RUN = 3
_EQUAL = 1e-9


def level_breaks(series: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """Where each series (a row) starts a new level, as a table of flags.

    A series is split into runs of at least ``shortest`` values so that the squared deviations
    from the runs' means, plus 2 ln(n) variances for each break, are smallest; of equal sums the
    fewest, then the earliest breaks win. The best split of every tail follows from those of
    shorter tails, for all series at once.
    """
    count, n = series.shape
    flags = np.zeros((count, n), bool)
    spread = series.std(axis=1, keepdims=True)
    if n < 2 * shortest or not count:
        return flags
    level = np.where(spread > _EQUAL * np.abs(series).max(axis=1, keepdims=True), (series - series.mean(axis=1, keepdims=True)) / np.where(spread, spread, 1), 0)
    total, squares = (np.concatenate([np.zeros((count, 1)), np.cumsum(x, axis=1)], axis=1) for x in (level, level**2))
    best, breaks, after = np.full((count, n + 1), np.inf), np.zeros((count, n + 1), int), np.full((count, n + 1), n)
    best[:, n] = -2 * np.log(n)
    every = np.arange(count)
    for start in range(n - shortest, -1, -1):
        stop = np.arange(start + shortest, n + 1)
        within = squares[:, stop] - squares[:, [start]] - (total[:, stop] - total[:, [start]]) ** 2 / (stop - start)
        sums = within + best[:, stop] + 2 * np.log(n)
        used = np.where(sums <= sums.min(axis=1, keepdims=True) + _EQUAL, breaks[:, stop] + (stop < n), n + 1)
        choice = used.argmin(axis=1)
        best[:, start], breaks[:, start], after[:, start] = sums[every, choice], used[every, choice], stop[choice]
    at = after[:, 0]
    while (at < n).any():
        flags[every[at < n], at[at < n]] = True
        at = np.where(at < n, after[every, at], n)
    return flags


def _breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        series = batch.column("series").flatten().to_numpy().reshape(len(batch), -1)
        row, place = np.nonzero(level_breaks(series))
        last, first = np.append(row[1:] != row[:-1], True)[: len(row)], np.append(True, row[1:] != row[:-1])[: len(row)]
        start, stop = np.where(first, 0, np.roll(place, 1)), np.where(last, series.shape[1], np.roll(place, -1))
        total = np.concatenate([np.zeros((len(batch), 1)), np.cumsum(series, axis=1)], axis=1)
        means = [(total[row, b] - total[row, a]) / (b - a) for a, b in ((start, place), (place, stop))]
        yield pa.RecordBatch.from_arrays([batch.column("sku").take(pa.array(row)), pa.array(place + 1, pa.int32()), *map(pa.array, means)], names=["sku", "place", "before_mi", "after_mi"])


def trend_breaks(sell_in: DataFrame) -> DataFrame:
    """New levels of every sku's monthly sell-in (in millions): the month each starts, and the means before and after it.

    ``sell_in`` has sku, month and amount. A sku's series covers all months that any sku has, 0 where it sold nothing.
    """
    ship_package(sell_in.sparkSession)
    monthly = sell_in.where("sku is not null").groupBy("sku", "month").agg((F.sum("amount").cast(AMOUNT_TYPE).cast("double") / 1e6).alias("y"))
    months = monthly.agg(F.sort_array(F.collect_set("month"))).scalar()
    sold = monthly.groupBy("sku").agg(F.map_from_entries(F.collect_list(F.struct("month", "y"))).alias("sold"))
    series = F.transform("months", lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0)))
    found = sold.withColumn("months", months).select("sku", series.alias("series")).mapInArrow(_breaks, "sku string, place int, before_mi double, after_mi double")
    return found.withColumn("months", months).select("sku", F.element_at("months", F.col("place")).alias("month"), "before_mi", "after_mi")


def trend_breaks_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a product's sell-in moved to a new level, such as a listing won or lost, to explain forecasts that miss."""
    return trend_breaks(sell_in_rows(spark, data_dir, ["sku", "month", "amount"]))
