"""Per-day statistics of the screened samples.

Every aggregate here is a built-in Spark aggregate with partial (map-side)
aggregation, so a station or day holding a large share of the rows costs
one pre-aggregated row per map task, not a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import in_window, is_finite_value, nan_safe_double
from sunscore.operators.screening import filter_clear, filter_stable, filter_sunny, sunny_condition

DAY_KEYS = ("station_id", "channel", "day")
STATION_DAY = ("station_id", "day")


def ratio_daily_stats(ratio: DataFrame, *, min_samples: int = config.MIN_SAMPLES,
                      window=config.WINDOW, max_variability=config.MAX_VARIABILITY,
                      keys=DAY_KEYS) -> DataFrame:
    """Mean and population standard deviation of the direct-to-diffuse ratio
    per station, channel and day under stable midday skies, for groups with at
    least ``min_samples`` counted samples. A null or NaN ratio makes both NaN."""
    value = nan_safe_double("ratio")
    return (
        filter_stable(ratio, window, max_variability)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("ratio_mean"),
             F.stddev_pop(value).alias("ratio_std"))
        .where(F.col("n") >= F.lit(int(min_samples)))
    )


def variability_daily_stats(variability: DataFrame, *, min_samples: int = config.MIN_SAMPLES,
                            window=config.WINDOW, clear_below=config.CLEAR_BELOW,
                            keys=STATION_DAY) -> DataFrame:
    """Mean and population standard deviation of sky variability per station
    and day under clear midday skies, with at least ``min_samples`` samples."""
    value = F.col("variability").cast("double")
    return (
        filter_clear(variability, window, clear_below)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("variability_mean"),
             F.stddev_pop(value).alias("variability_std"))
        .where(F.col("n") >= F.lit(int(min_samples)))
    )


def min_sample_groups(ratio: DataFrame, variability: DataFrame, *,
                      min_samples: int = config.MIN_SAMPLES, window=config.WINDOW,
                      max_variability=config.MAX_VARIABILITY,
                      clear_below=config.CLEAR_BELOW) -> DataFrame:
    """Every ratio (station, channel, day) and variability (station, day;
    channel 0) group with a counted sample, its count and whether it reaches
    ``min_samples``."""
    r = (filter_stable(ratio, window, max_variability).groupBy(*DAY_KEYS)
         .agg(F.count(F.lit(1)).alias("n"))
         .select(F.lit("ratio").alias("source"), "station_id", "channel", "day", "n"))
    v = (filter_clear(variability, window, clear_below).groupBy(*STATION_DAY)
         .agg(F.count(F.lit(1)).alias("n"))
         .select(F.lit("variability").alias("source"), "station_id",
                 F.lit(0).cast("int").alias("channel"), "day", "n"))
    return r.unionByName(v).withColumn("kept", F.col("n") >= F.lit(int(min_samples)))


def daily_series(irradiance: DataFrame, *, window=config.WINDOW,
                 max_variability=config.MAX_VARIABILITY) -> DataFrame:
    """Each group's sunny midday samples as one list of (day_frac, irradiance)
    points, sorted by time then value (NaN last); repeats stay."""
    pts = F.sort_array(F.collect_list(F.struct(F.col("day_frac"), F.col("irradiance"))))
    return (
        filter_sunny(irradiance, window, max_variability)
        .groupBy(*DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), pts.alias("points"))
    )


def clear_sky_fraction(irradiance: DataFrame, *, window=config.WINDOW,
                       max_variability=config.MAX_VARIABILITY) -> DataFrame:
    """Share of midday samples that pass the sunny-sky test per group."""
    sunny = sunny_condition(window, max_variability)
    return (
        irradiance.where(in_window("day_frac", window))
        .groupBy(*DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("n_window"),
             F.sum(F.when(sunny, 1).otherwise(0)).alias("_clear"))
        .select(*DAY_KEYS, "n_window", (F.col("_clear") / F.col("n_window")).alias("clear_fraction"))
    )


def daily_sample_coverage(irradiance: DataFrame, *, window=config.WINDOW,
                          max_variability=config.MAX_VARIABILITY) -> DataFrame:
    """Raw, midday and sunny sample counts per group, and the first and last
    sample time."""
    frac = F.when(~F.isnan("day_frac"), F.col("day_frac"))
    return irradiance.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.when(in_window("day_frac", window), 1).otherwise(0)).cast("long").alias("n_window"),
        F.sum(F.when(sunny_condition(window, max_variability), 1).otherwise(0)).cast("long").alias("n_sunny"),
        F.min(frac).alias("first_frac"),
        F.max(frac).alias("last_frac"),
    )


def sample_cadence_gaps(irradiance: DataFrame, *, gap_minutes: float = 5.0) -> DataFrame:
    """Largest gap between consecutive distinct sample times per group and the
    number of gaps longer than ``gap_minutes``.

    Distinct times are formed first with partial aggregation, so repeated
    samples collapse before any exchange; the window then orders only the
    distinct times of a day.
    """
    w = Window.partitionBy(*DAY_KEYS).orderBy("day_frac")
    limit = float(gap_minutes) / 1440.0
    steps = (
        irradiance.where(is_finite_value("day_frac"))
        .select(*DAY_KEYS, "day_frac").distinct()
        .withColumn("_step", F.col("day_frac") - F.lag("day_frac").over(w))
    )
    return steps.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_times"),
        F.coalesce(F.max("_step"), F.lit(0.0)).alias("max_gap"),
        F.sum(F.when(F.col("_step") > F.lit(limit), 1).otherwise(0)).cast("long").alias("n_long_gaps"),
    )


def diurnal_irradiance_profile(irradiance: DataFrame, *,
                               max_variability=config.MAX_VARIABILITY,
                               slots_per_day: int = 144) -> DataFrame:
    """Mean, least and greatest sunny irradiance per station, channel and
    ten-minute slot of the day."""
    ok = (
        is_finite_value("day_frac") & (F.col("day_frac") >= 0) & (F.col("day_frac") < 1)
        & F.col("variability").isNotNull() & ~F.isnan("variability")
        & (F.col("variability") <= F.lit(float(max_variability)))
        & is_finite_value("irradiance")
    )
    slot = F.floor(F.col("day_frac") * F.lit(slots_per_day)).cast("int")
    return (
        irradiance.where(ok)
        .groupBy("station_id", "channel", slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("irradiance").alias("mean_irradiance"),
             F.min("irradiance").alias("min_irradiance"), F.max("irradiance").alias("max_irradiance"))
    )


def approx_sample_quantiles(irradiance: DataFrame, *, window=config.WINDOW,
                            max_variability=config.MAX_VARIABILITY,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of sunny midday irradiance per
    station and channel (mergeable sketch; rank error at most n / accuracy)."""
    q = F.percentile_approx("irradiance", [0.01, 0.5, 0.99], accuracy)
    return (
        filter_sunny(irradiance, window, max_variability)
        .where(is_finite_value("irradiance"))
        .groupBy("station_id", "channel")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("station_id", "channel", "n", F.col("_q")[0].alias("q01"),
                F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q99"))
    )


def approx_daily_ratio_median(ratio: DataFrame, *, window=config.WINDOW,
                              max_variability=config.MAX_VARIABILITY,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median of the finite stable-sky ratios per station, channel
    and day."""
    return (
        filter_stable(ratio, window, max_variability)
        .where(is_finite_value("ratio"))
        .groupBy(*DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("ratio", 0.5, accuracy).alias("ratio_median"))
    )


def variability_clear_day_agreement(variability: DataFrame, irradiance: DataFrame, *,
                                    window=config.WINDOW, clear_below=config.CLEAR_BELOW,
                                    max_variability=config.MAX_VARIABILITY,
                                    channel: int = 1) -> DataFrame:
    """Per station and day, the clear share by the sky-variability series and
    by the channel's irradiance screening, and their difference."""
    def share(df, passes):
        return (df.where(in_window("day_frac", window))
                .groupBy(*STATION_DAY)
                .agg((F.sum(F.when(passes, 1).otherwise(0)) / F.count(F.lit(1))).alias("_f")))

    v_ok = F.col("variability").isNotNull() & ~F.isnan("variability") & (F.col("variability") < F.lit(float(clear_below)))
    i_ok = F.col("variability").isNotNull() & ~F.isnan("variability") & (F.col("variability") <= F.lit(float(max_variability)))
    v = share(variability, v_ok).withColumnRenamed("_f", "var_clear_fraction")
    i = share(irradiance.where(F.col("channel") == channel), i_ok).withColumnRenamed("_f", "irr_clear_fraction")
    return v.join(i, list(STATION_DAY)).select(
        *STATION_DAY, "var_clear_fraction", "irr_clear_fraction",
        (F.col("var_clear_fraction") - F.col("irr_clear_fraction")).alias("difference"))


def scaled_min_samples(ratio: DataFrame) -> int:
    """The minimum sample count for the most frequent interval between
    successive samples: 1000 at 20 seconds, fewer for coarser sampling."""
    seconds = F.round(F.col("day_frac") * 86400).cast("long")
    times = ratio.where(is_finite_value("day_frac")).select("station_id", "channel", "day", seconds.alias("t")).distinct()
    step = F.col("t") - F.lag("t").over(Window.partitionBy("station_id", "channel", "day").orderBy("t"))
    most = times.select(step.alias("step")).where("step IS NOT NULL").groupBy("step").count().orderBy(
        F.desc("count"), "step").first()
    return -(-20_000 // most["step"]) if most else config.MIN_SAMPLES


def total_irradiation(irradiance: DataFrame, ratio: DataFrame) -> DataFrame:
    """Energy in J/m2 per station, channel and day: the area under the straight
    lines between the total irradiances at the times that both tables have.
    Repeated times count once, with their mean."""
    keys = ["station_id", "channel", "day"]

    def means(df: DataFrame, value: str) -> DataFrame:
        usable = df.where(is_finite_value("day_frac") & is_finite_value(value))
        return usable.groupBy(*keys, "day_frac").agg(F.avg(value).alias(value))

    total = means(irradiance, "irradiance").join(means(ratio, "ratio"), [*keys, "day_frac"]).select(
        *keys, "day_frac", (F.col("irradiance") * (1 + F.col("ratio"))).alias("total"))
    before = Window.partitionBy(*keys).orderBy("day_frac")
    area = (F.col("total") + F.lag("total").over(before)) / 2 * (F.col("day_frac") - F.lag("day_frac").over(before)) * 86400
    return (total.withColumn("area", area).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_times"), F.min("day_frac").alias("first_frac"),
                 F.max("day_frac").alias("last_frac"), F.sum("area").alias("energy"))
            .where("n_times > 1"))


# Reference SQL (DuckDB) of the daily statistics, with the default parameters.
_STABLE = ("day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac) "
           "AND variability <= 0.05 AND NOT isnan(variability)")
_CLEAR = ("day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac) "
          "AND variability < 1.0 AND NOT isnan(variability)")

DAILY_RATIO_STATS_SQL = f"""
SELECT station_id, channel, day, count(*) AS n,
       avg(coalesce(ratio, 'NaN'::DOUBLE)) AS ratio_mean,
       stddev_pop(coalesce(ratio, 'NaN'::DOUBLE)) AS ratio_std
FROM ratio_obs WHERE {_STABLE}
GROUP BY station_id, channel, day HAVING count(*) >= 1000
"""

DAILY_VARIABILITY_STATS_SQL = f"""
SELECT station_id, day, count(*) AS n, avg(variability) AS variability_mean,
       stddev_pop(variability) AS variability_std
FROM variability_obs WHERE {_CLEAR}
GROUP BY station_id, day HAVING count(*) >= 1000
"""

MIN_SAMPLE_GROUPS_SQL = f"""
SELECT 'ratio' AS source, station_id, channel, day, count(*) AS n, count(*) >= 1000 AS kept
FROM ratio_obs WHERE {_STABLE} GROUP BY station_id, channel, day
UNION ALL
SELECT 'variability', station_id, 0, day, count(*), count(*) >= 1000
FROM variability_obs WHERE {_CLEAR} GROUP BY station_id, day
"""

CLEAR_SKY_FRACTION_SQL = """
SELECT station_id, channel, day, count(*) AS n_window,
       avg(CASE WHEN variability <= 0.05 AND NOT isnan(variability) THEN 1.0 ELSE 0.0 END) AS clear_fraction
FROM irradiance_obs WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)
GROUP BY station_id, channel, day
"""

DAILY_SAMPLE_COVERAGE_SQL = """
SELECT station_id, channel, day, count(*) AS n_all,
       count(*) FILTER (WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)) AS n_window,
       count(*) FILTER (WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)
                        AND variability <= 0.05 AND NOT isnan(variability)) AS n_sunny,
       min(CASE WHEN isfinite(day_frac) OR isinf(day_frac) THEN day_frac END) AS first_frac,
       max(CASE WHEN isfinite(day_frac) OR isinf(day_frac) THEN day_frac END) AS last_frac
FROM irradiance_obs GROUP BY station_id, channel, day
"""

SAMPLE_CADENCE_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT station_id, channel, day, day_frac FROM irradiance_obs WHERE isfinite(day_frac)
), g AS (
  SELECT *, day_frac - lag(day_frac) OVER (PARTITION BY station_id, channel, day ORDER BY day_frac) AS step
  FROM t
)
SELECT station_id, channel, day, count(*) AS n_times, coalesce(max(step), 0.0) AS max_gap,
       count(*) FILTER (WHERE step > 5.0 / 1440.0) AS n_long_gaps
FROM g GROUP BY station_id, channel, day
"""

DIURNAL_IRRADIANCE_PROFILE_SQL = """
SELECT station_id, channel, CAST(floor(day_frac * 144) AS INTEGER) AS slot, count(*) AS n,
       avg(irradiance) AS mean_irradiance, min(irradiance) AS min_irradiance,
       max(irradiance) AS max_irradiance
FROM irradiance_obs
WHERE isfinite(day_frac) AND day_frac >= 0 AND day_frac < 1
  AND variability <= 0.05 AND NOT isnan(variability) AND isfinite(irradiance)
GROUP BY ALL
"""

VARIABILITY_CLEAR_DAY_AGREEMENT_SQL = """
WITH v AS (
  SELECT station_id, day,
         avg(CASE WHEN variability < 1.0 AND NOT isnan(variability) THEN 1.0 ELSE 0.0 END) AS f
  FROM variability_obs WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac) GROUP BY ALL
), i AS (
  SELECT station_id, day,
         avg(CASE WHEN variability <= 0.05 AND NOT isnan(variability) THEN 1.0 ELSE 0.0 END) AS f
  FROM irradiance_obs WHERE channel = 1 AND day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)
  GROUP BY ALL
)
SELECT v.station_id, v.day, v.f AS var_clear_fraction, i.f AS irr_clear_fraction, v.f - i.f AS difference
FROM v JOIN i USING (station_id, day)
"""
