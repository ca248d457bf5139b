"""The anomaly scores as they stood at the start of each month.

Late and re-sent files change a station-day only at a few months. So each
station-day's samples are read once per state that its files put it in, not once
per month, and only the daily feature rows are repeated for the months that a
state lasted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunscore.operators.features import STATION_DAY, in_test_days, in_train_days, model_frame
from sunscore.operators.quality import IDENTITY
from sunscore.operators.regression import fit_models, predict, squared_residual
from sunscore.plans.anomaly import Params, measured_features
from sunscore.plans.storage import materialize, stored

MODEL_KEYS = ["as_of", "station_id"]


def _next_month(received: str) -> Column:
    """Number of the first month that starts after ``received``."""
    return F.year(received) * 12 + F.month(received)


def _month_start(number: Column) -> Column:
    """The first day, 00:00, of a month numbered by ``_next_month``."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)).cast("timestamp")


def months_held(deliveries: DataFrame) -> DataFrame:
    """``delivery_id``, ``kind`` and the months [``since``, ``until``) at whose start
    a delivery was the latest of its identity; ``until`` is null for those that
    still are. A delivery replaced within the month of its receipt has no row."""
    order = Window.partitionBy(*IDENTITY).orderBy("received_at", "delivery_id")
    since = _next_month("received_at")
    return (deliveries.select("delivery_id", "kind", since.alias("since"), F.lead(since).over(order).alias("until"))
            .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))


def feature_history(samples: dict[str, DataFrame], deliveries: DataFrame, p: Params = Params()) -> DataFrame:
    """The features of every complete station-day in each of its states, with the
    months [``since``, ``until``) that the state lasted. ``samples`` holds the
    irradiance, ratio and variability tables by kind."""
    held = stored(months_held(deliveries), "months-held")
    dated = {kind: rows.join(held.where(F.col("kind") == kind).drop("kind"), "delivery_id").distinct()
             for kind, rows in samples.items()}
    changes = None
    for rows in dated.values():
        ends = rows.select(*STATION_DAY, F.explode(F.array("since", "until")).alias("_from")).where("_from is not null").distinct()
        changes = ends if changes is None else changes.unionByName(ends)
    following = F.lead("_from").over(Window.partitionBy(*STATION_DAY).orderBy("_from"))
    states = stored(changes.distinct().withColumn("_to", following), "day-states")
    # A state of a day takes the place of a station in the feature table.
    state = F.concat_ws("/", "_from", "station_id")
    present = (F.col("_from") >= F.col("since")) & (F.col("until").isNull() | (F.col("_from") < F.col("until")))
    tables = [dated[kind].join(states.drop("_to"), STATION_DAY).where(present)
              .withColumn("station_id", state).select(samples[kind].columns) for kind in ("irradiance", "ratio", "variability")]
    features = measured_features(*tables, p)
    lasted = states.select(state.alias("_state"), "day", "station_id", F.col("_from").alias("since"), F.col("_to").alias("until"))
    return features.withColumnRenamed("station_id", "_state").join(lasted, ["_state", "day"]).drop("_state")


def score_history(samples: dict[str, DataFrame], deliveries: DataFrame, p: Params = Params()) -> DataFrame:
    """Scores per month start ``as_of``, station and test day, computed from the
    deliveries received before it, with ``previous``, the day's squared residual
    one month earlier (null if it had none). The months run from the first after
    the earliest receipt to the first after the latest."""
    last = deliveries.agg(F.max(_next_month("received_at"))).first()[0]
    until = F.coalesce(F.col("until") - 1, F.lit(last))
    table = feature_history(samples, deliveries, p).withColumn("as_of", F.explode(F.sequence("since", until)))
    table = materialize(table.drop("since", "until"))
    frame = model_frame(table, label=p.label, channels=p.channels, keys=["as_of", *STATION_DAY])
    models = fit_models(frame.where(in_train_days(p.train_days)), reg_param=p.reg_param, group_keys=MODEL_KEYS)
    scores = squared_residual(predict(frame.where(in_test_days(p.train_days)), models, keys=MODEL_KEYS))
    before = Window.partitionBy(*STATION_DAY).orderBy("as_of").rangeBetween(-1, -1)
    return scores.select(_month_start(F.col("as_of")).alias("as_of"), *STATION_DAY, "label", "prediction", "squared_residual",
                         F.max("squared_residual").over(before).alias("previous"))
