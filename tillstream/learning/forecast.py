"""Forecast hourly orders per channel using daily and weekly seasonality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR

CHANNELS = ("web", "mobile", "store", "partner")

_EPOCH = date(1970, 1, 1)
_POISSON_MEDIAN_SHIFT = 1 / 3
# Pseudo-counts, in orders, that shrink each seasonal factor towards its prior to stabilize low-volume channels.
_FLAT_PRIOR_WEIGHT = 5.0
_GLOBAL_PRIOR_WEIGHT = 200.0


def forecast_hourly_orders(
    valid_df: DataFrame,
    train_from: date,
    forecast_from: date,
    days: int = 2,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return actual and forecast orders per channel and UTC hour for `days` days starting at `forecast_from`.

    Order counts are modeled as Poisson, with a rate equal to the channel's hourly mean times hour-of-day and
    day-of-week factors. The forecast is the median, which minimizes absolute error. The training window runs
    from `train_from` (inclusive) to `forecast_from` (exclusive).
    """
    if train_from >= forecast_from or days < 1:
        raise ValueError(
            "a forecast needs at least one training day and one day to forecast"
        )
    start_hour, cutoff_hour = (
        (day - _EPOCH).days * 24 for day in (train_from, forecast_from)
    )
    hour = F.col("hour")
    # From here on there is one row per hour and channel, so the size depends on the arguments, not on data volume.
    series_df = _hourly_counts(
        valid_df, start_hour, cutoff_hour + days * 24, channels
    ).withColumns(
        {
            "trained": F.when(hour < cutoff_hour, F.col("actual_orders")),
            "hour_of_day": F.pmod(hour, 24),
            "day_of_week": F.pmod(F.floor(hour / 24), 7),
        }
    )
    baseline_df = series_df.withColumn(
        "level", F.avg("trained").over(Window.partitionBy("sales_channel"))
    )
    rate = (
        F.col("level")
        * _seasonal_factor("hour_of_day")
        * _seasonal_factor("day_of_week")
    )
    return (
        baseline_df.withColumn(
            "forecast_orders", F.floor(rate + _POISSON_MEDIAN_SHIFT).cast("double")
        )
        .filter(hour >= cutoff_hour)
        .select(
            F.timestamp_seconds(hour * int(HOUR.total_seconds())).alias("hour_start"),
            "sales_channel",
            "actual_orders",
            "forecast_orders",
        )
    )


def _hourly_counts(
    df: DataFrame, start_hour: int, end_hour: int, channels: Sequence[str]
) -> DataFrame:
    """Count orders per channel and epoch hour in [start_hour, end_hour), filling missing hours with zero."""
    hour = F.floor(F.unix_seconds("event_timestamp") / HOUR.total_seconds())
    counts_df = (
        df.filter(F.col("sales_channel").isin(*channels))
        .groupBy(hour.alias("hour"), "sales_channel")
        .count()
    )
    grid_df = df.sparkSession.range(start_hour, end_hour, numPartitions=1).select(
        F.col("id").alias("hour"),
        F.explode(F.lit(list(channels))).alias("sales_channel"),
    )
    joined_df = grid_df.join(counts_df, ["hour", "sales_channel"], "left")
    return joined_df.select(
        "hour", "sales_channel", F.zeroifnull("count").alias("actual_orders")
    )


def _seasonal_factor(season_col: str) -> Column:
    """Return the channel's observed-to-expected order ratio per season, shrunk towards the all-channel ratio."""
    expected = F.when(F.col("trained").isNotNull(), F.col("level"))

    def smoothed_ratio(
        partition_cols: Sequence[str], prior: Column, prior_weight: float
    ) -> Column:
        window = Window.partitionBy(*partition_cols)
        observed_sum, expected_sum = (
            F.coalesce(F.sum(col).over(window), F.lit(0))
            for col in ("trained", expected)
        )
        return (observed_sum + prior_weight * prior) / (expected_sum + prior_weight)

    global_factor = smoothed_ratio([season_col], F.lit(1.0), _FLAT_PRIOR_WEIGHT)
    return smoothed_ratio(
        [season_col, "sales_channel"], global_factor, _GLOBAL_PRIOR_WEIGHT
    )
