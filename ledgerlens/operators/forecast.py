"""Seasonal forecasts and lasting changes of level in quarterly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Quarters in a season.
SEASON = 4

#: Shares of a forecast's error that go into the level, the trend and the season.
LEVEL_RATE, TREND_RATE, SEASON_RATE = 0.5, 0.05, 0.2

#: Quarters that a level must last, and the likelihood ratio (twice its logarithm) that a split must
#: exceed. About 1% of steady series exceed it anywhere, whatever their length.
LEAST_QUARTERS, SPLIT_RATIO = 4, 12.35


def seasonal_forecast(df: DataFrame, keys: Sequence[str], t: str, y: str, least: int = 2 * SEASON) -> DataFrame:
    """Next value of every series by exponential smoothing with an additive season.

    ``t`` counts quarters and has one row each in a series. Level and trend start from the
    straight line through the series, the season from zero; each quarter then corrects all three by its
    forecast's error. Missing quarters and NULL values are stepped over along the trend. Returns ``points``,
    ``next_t``, ``forecast`` and ``typical_error`` (root mean square of the one-quarter forecasts'
    errors). Series with under ``least`` values are left out. A series is one short array
    of quarters, so the smoothing runs within a row.
    """
    known = df.where(F.col(y).isNotNull()).withColumns({"_t": F.col(t).cast("long"), "_y": F.col(y).cast("double")})
    series = known.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_t", "_y"))).alias("_series"),
        F.regr_slope("_y", "_t").alias("_slope"), F.avg("_t").alias("_mid"), F.avg("_y").alias("_mean"),
    ).where(F.size("_series") >= least)
    first = F.col("_series")[0]["_t"]

    def state(at: Column, level: Column, trend: Column, season: Column, squares: Column) -> Column:
        return F.struct(at.alias("at"), level.alias("level"), trend.alias("trend"), season.alias("season"), squares.alias("squares"))

    def ahead(s: Column, at: Column) -> Column:
        return s["level"] + s["trend"] * (at - s["at"]) + F.get(s["season"], (at % SEASON).cast("int"))

    def step(s: Column, point: Column) -> Column:
        at, error = point["_t"], point["_y"] - ahead(s, point["_t"])
        season = F.transform(s["season"], lambda v, i: F.when(i == at % SEASON, v + SEASON_RATE * error).otherwise(v))
        return state(at, s["level"] + s["trend"] * (at - s["at"]) + LEVEL_RATE * error, s["trend"] + TREND_RATE * error, season, s["squares"] + error * error)

    start = state(first - 1, F.col("_mean") + F.col("_slope") * (first - 1 - F.col("_mid")), F.col("_slope"), F.array(*[F.lit(0.0)] * SEASON), F.lit(0.0))
    smoothed = series.withColumn("_end", F.aggregate("_series", start, step))
    end, points = F.col("_end"), F.size("_series")
    return smoothed.select(
        *keys, points.alias("points"), (end["at"] + 1).alias("next_t"), ahead(end, end["at"] + 1).alias("forecast"), F.sqrt(end["squares"] / points).alias("typical_error")
    )


def level_shifts(df: DataFrame, keys: Sequence[str], t: str, y: str, least: int = LEAST_QUARTERS, split_ratio: float = SPLIT_RATIO) -> DataFrame:
    """The quarters from which a series keeps to another level, with the mean before and after.

    Cumulated sums of the deviations from the mean are largest where the level
    changes. A stretch is split there if both parts have ``least`` values and the
    split explains enough of the variance; the parts are searched in the same way
    until none splits. ``t`` is unique within a series; NULL and NaN values are left out. All series
    are searched together, each in a window of its own few quarters.
    """
    keys = list(keys)
    parts = df.where(F.col(y).isNotNull() & ~F.isnan(F.col(y).cast("double"))).select(*keys, F.col(t).alias("_t"), F.col(y).cast("double").alias("_y"))
    parts = parts.withColumns({"_part": F.min("_t").over(Window.partitionBy(*keys)), "_open": F.lit(True)}).checkpoint()
    whole = Window.partitionBy(*keys, "_part")
    order = whole.orderBy("_t")
    while not parts.where("_open").isEmpty():
        n, before = F.col("_n"), F.col("_before")
        sums = parts.where("_open").withColumns({"_n": F.count("_t").over(whole), "_mean": F.avg("_y").over(whole), "_before": F.row_number().over(order) - 1})
        sums = sums.withColumn("_off", F.col("_y") - F.col("_mean"))
        sums = sums.withColumns({"_sum": F.sum("_off").over(order) - F.col("_off"), "_all": F.sum(F.col("_off") ** 2).over(whole)})
        gain = F.try_divide(F.col("_sum") ** 2 * n, before * (n - before))
        # the second term is the trace of variance that rounding leaves in a constant series
        chance = F.col("_all") * (1 - F.exp(-split_ratio / n)) + 1e-12 * n * F.col("_mean") ** 2
        splits = (before >= least) & (n - before >= least) & (gain > chance)
        cut = F.max(F.when(splits, F.struct(gain.alias("gain"), F.col("_t").alias("at")))).over(whole)["at"]
        searched = sums.withColumn("_cut", cut).select(
            *keys, "_t", "_y", F.when(F.col("_t") >= F.col("_cut"), F.col("_cut")).otherwise(F.col("_part")).alias("_part"), F.col("_cut").isNotNull().alias("_open")
        )
        parts = parts.where("NOT _open").unionByName(searched).checkpoint()
    levels = parts.groupBy(*keys, "_part").agg(F.avg("_y").alias("level_after"))
    before = F.lag("level_after").over(Window.partitionBy(*keys).orderBy("_part"))
    return levels.withColumn("level_before", before).where("level_before IS NOT NULL").select(*keys, F.col("_part").alias(t), "level_before", "level_after")
