"""Daily energy, the scaled sample minimum and the quarantine, by hand."""

import math

from sunscore.operators.daily import scaled_min_samples, total_irradiation
from sunscore.plans.quarantine import split_samples

SAMPLE = "station_id long, channel int, day double, day_frac double, {} double, variability double, delivery_id long"


def test_energy_between_shared_times(spark):
    diffuse = [(1, 1, 5.0, f, v, 0.0, 9) for f, v in [(0.5, 100.0), (0.25, 80.0), (0.25, 120.0), (0.75, 50.0), (0.6, math.nan)]]
    ratio = [(1, 1, 5.0, f, v, 0.0, 9) for f, v in [(0.25, 1.0), (0.5, 0.0), (0.75, 1.0), (0.6, 1.0), (0.9, 1.0)]]
    got = total_irradiation(
        spark.createDataFrame(diffuse * 2, SAMPLE.format("irradiance")), spark.createDataFrame(ratio, SAMPLE.format("ratio"))
    ).collect()
    # totals 200, 100 and 100 at a quarter, half and three quarters of the day
    assert [tuple(r) for r in got] == [(1, 1, 5.0, 3, 0.25, 0.75, 150 * 21600.0 + 100 * 21600.0)]


def test_minimum_follows_the_interval(spark):
    times = [(1, 1, 1.0, (30_000 + 40 * i) / 86400, 1.0, 0.0, 1) for i in range(50)]
    table = spark.createDataFrame(times * 2, SAMPLE.format("ratio"))
    assert scaled_min_samples(table) == 500
    assert scaled_min_samples(table.limit(0)) == 1000


def test_each_bad_row_has_its_first_reason(spark, scratch):
    deliveries = spark.createDataFrame(
        [(1, 7, "ratio", 2), (2, 7, "variability", None)], "delivery_id long, station_id long, kind string, channel int"
    )
    ratio = [
        (7, 2, 1.0, 0.5, 1.0, 0.0, 1),
        (7, 2, 1.0, 0.5, 1.0, 0.0, 5),
        (7, 3, 1.0, 7.0, 1.0, 0.0, 1),
        (7, 2, 1.0, 1.5, None, 0.0, 1),
        (7, 2, 1.0, 0.5, -9999.0, 0.0, 1),
        (7, 2, 1.0, 0.5, 1.0, -9999.0, 1),
    ]
    sky = spark.createDataFrame([(7, 1.0, 0.5, 0.3, 2), (8, 1.0, 0.5, 0.3, 2)], "station_id long, day double, day_frac double, variability double, delivery_id long")
    tables = {"ratio_obs": spark.createDataFrame(ratio, SAMPLE.format("ratio")), "variability_obs": sky}
    clean, bad = split_samples(spark, tables, deliveries, f"{scratch}/out")
    reasons = sorted((r["table_name"], r["reason"]) for r in bad.collect())
    assert reasons == [
        ("ratio_obs", "bad_time"), ("ratio_obs", "bad_value"), ("ratio_obs", "bad_value"), ("ratio_obs", "no_delivery"),
        ("ratio_obs", "wrong_source"), ("variability_obs", "wrong_source"),
    ]
    assert clean["variability_obs"].count() == 1
    assert [tuple(r) for r in clean["ratio_obs"].collect()] == ratio[:1]
