"""Calibration against the sun, and the optical depth of the atmosphere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import in_window, is_finite_value

CHANNEL_TIME = ["station_id", "channel", "day", "day_frac"]
#: Above this airmass the air bends the light too much for the straight line.
MOST_AIRMASS = 6.0
#: Airmasses that the calibration line needs: from where, and over what range.
LINE_FROM, LINE_RANGE = 2.0, 1.0


def sun_height(latitude: Column, day: Column, day_frac: Column) -> Column:
    """Sine of the sun's height above the horizon at a local solar time."""
    tilt = F.radians(F.lit(23.45)) * F.sin(F.radians(F.lit(360.0) * (284 + day) / 365))
    hour = F.radians(F.lit(360.0) * (day_frac - 0.5))
    place = F.radians(latitude)
    return F.sin(place) * F.sin(tilt) + F.cos(place) * F.cos(tilt) * F.cos(hour)


def optical_depth(irradiance: DataFrame, ratio: DataFrame, stations: DataFrame, *, window=config.WINDOW,
                  max_variability: float = config.MAX_VARIABILITY) -> DataFrame:
    """Per station, channel and day: the number of clear midday times, the log
    signal that the sun would give outside the atmosphere, and the mean optical
    depth.

    On a clear day the log of the direct beam falls in a straight line with the
    airmass; its value at airmass 0 calibrates the channel. The median over all
    days whose line is long enough is used for every day. Repeated times count
    once, with their mean. The samples are aggregated once per day, and only
    daily rows meet the calibration."""
    def means(samples: DataFrame, value: str) -> DataFrame:
        steady = F.col("variability").isNotNull() & (F.col("variability") <= F.lit(float(max_variability)))
        usable = samples.where(steady & is_finite_value(value) & (F.col(value) > 0))
        return usable.groupBy(*CHANNEL_TIME).agg(F.avg(value).alias(value))

    times = means(irradiance, "irradiance").join(means(ratio, "ratio"), CHANNEL_TIME).join(
        stations.select("station_id", "latitude"), "station_id")
    times = times.withColumn("height", sun_height(F.col("latitude"), F.col("day"), F.col("day_frac")))
    times = times.where(F.col("height") > 0).withColumn("airmass", 1 / F.col("height")).where(F.col("airmass") <= MOST_AIRMASS)
    low = F.col("airmass") >= LINE_FROM
    midday = in_window("day_frac", window)
    beam = F.log(F.col("irradiance") * F.col("ratio") / F.col("height"))
    daily = times.withColumn("beam", beam).groupBy("station_id", "channel", "day").agg(
        (F.max(F.when(low, F.col("airmass"))) - F.min(F.when(low, F.col("airmass")))).alias("_range"),
        F.regr_intercept(F.when(low, F.col("beam")), F.when(low, F.col("airmass"))).alias("_intercept"),
        F.count_if(midday).alias("n_times"),
        F.avg(F.when(midday, F.col("height"))).alias("_height"),
        F.avg(F.when(midday, F.col("beam") * F.col("height"))).alias("_beam"))
    calibration = F.median(F.when(F.col("_range") >= LINE_RANGE, F.col("_intercept")))
    return (daily.withColumn("log_v0", calibration.over(Window.partitionBy("station_id", "channel")))
            .where(F.col("log_v0").isNotNull() & (F.col("n_times") > 0))
            .select("station_id", "channel", "day", "n_times", "log_v0",
                    (F.col("log_v0") * F.col("_height") - F.col("_beam")).alias("optical_depth")))
