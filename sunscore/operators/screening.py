"""Sample screening: keep midday samples taken under steady skies.

All three tests are plain predicates, so Catalyst pushes them into the
Parquet scan. Bounds are inclusive except the strict clear-sky bound; null
or NaN in the tested columns fails, and there is no lower bound on
variability (the -9999 sentinel passes, as in the source files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunscore import config
from sunscore.functions import in_window


def _not_nan(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def sunny_condition(window=config.WINDOW, max_variability=config.MAX_VARIABILITY,
                    x: str = "day_frac", variability: str = "variability") -> Column:
    return in_window(x, window) & _not_nan(variability) & (F.col(variability) <= F.lit(float(max_variability)))


def clear_condition(window=config.WINDOW, clear_below=config.CLEAR_BELOW,
                    x: str = "day_frac", variability: str = "variability") -> Column:
    return in_window(x, window) & _not_nan(variability) & (F.col(variability) < F.lit(float(clear_below)))


def filter_sunny(irradiance: DataFrame, window=config.WINDOW,
                 max_variability=config.MAX_VARIABILITY) -> DataFrame:
    """Irradiance samples inside the midday window with variability at most
    ``max_variability``. The irradiance value itself is not tested."""
    return irradiance.where(sunny_condition(window, max_variability))


def filter_stable(ratio: DataFrame, window=config.WINDOW,
                  max_variability=config.MAX_VARIABILITY) -> DataFrame:
    """Direct-to-diffuse ratio samples under the same test as ``filter_sunny``."""
    return ratio.where(sunny_condition(window, max_variability))


def filter_clear(variability: DataFrame, window=config.WINDOW,
                 clear_below=config.CLEAR_BELOW) -> DataFrame:
    """Sky-variability samples inside the window, variability strictly below
    ``clear_below``."""
    return variability.where(clear_condition(window, clear_below))


# Reference SQL (DuckDB) of the three screens over the typed tables.
SUNNY_IRRADIANCE_SAMPLES_SQL = """
SELECT * FROM irradiance_obs
WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)
  AND variability <= 0.05 AND NOT isnan(variability)
"""

STABLE_RATIO_SAMPLES_SQL = """
SELECT * FROM ratio_obs
WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)
  AND variability <= 0.05 AND NOT isnan(variability)
"""

CLEAR_VARIABILITY_SAMPLES_SQL = """
SELECT * FROM variability_obs
WHERE day_frac BETWEEN 0.3 AND 0.7 AND NOT isnan(day_frac)
  AND variability < 1.0 AND NOT isnan(variability)
"""
