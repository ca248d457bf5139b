"""Runs of low or shifted days, their match with the log, and optical depth."""

import math
import statistics

import pytest

from sunscore.operators import optics, service, trends

LEVELS = "station_id long, channel int, day double, level double"
ENTRIES = "entry_id long, station_id long, channel int, start_day double, end_day double, category string, is_fault boolean"


def test_every_status(spark):
    days = {1: [(1, 0.8), (2, 0.7), (5, 0.85), (6, 0.95), (7, 0.5), (8, 0.5), (9, 0.9), (10, 0.1), (11, 0.2), (20, 0.3)], 2: [(1, 1.0), (9, 1.0)]}
    levels = spark.createDataFrame([(4, c, float(d), v) for c, own in days.items() for d, v in own] + [(4, 2, math.nan, 0.1)], LEVELS)
    losses = trends.lasting_losses(levels)
    assert sorted(tuple(r) for r in losses.collect()) == [(4, 1, 1.0, 5.0, 3, 0.7), (4, 1, 10.0, 20.0, 3, 0.1)]
    faults = [
        (1, 4, None, 5.0, 10.0, "detector", True),  # meets both losses
        (2, 4, 2, 0.0, None, "detector", True),
        (3, 4, 2, 2.0, 8.0, "detector", True),
        (4, 5, 1, 1.0, 9.0, "detector", True),
        (5, 4, 1, 1.0, 9.0, "cleaning", False),
    ]
    got = {(r["status"], r["entry_id"], r["loss_start"], r["delay_days"]) for r in service.reconcile_faults(losses, levels, spark.createDataFrame(faults, ENTRIES)).collect()}
    assert got == {("logged", 1, 1.0, 4.0), ("logged", 1, 10.0, -5.0), ("unseen", 2, None, None), ("no_data", 3, None, None), ("no_data", 4, None, None)}
    alone = service.reconcile_faults(losses, levels, spark.createDataFrame(faults[3:], ENTRIES)).where("station_id = 4").collect()
    assert [(r["status"], r["channel"], r["n_days"], r["entry_id"]) for r in alone] == [("unlogged", 1, 3, None)] * 2


def test_noon_that_moves_in_all_channels(spark):
    def phase(day, channel):
        return 0.5 + channel / 100 + {10: 0.03, 12: 0.05, 13: -0.04, 15: 0.04}.get(day, 0.0) * (channel < 5) + (0.3 if (day, channel) == (14, 1) else 0)

    fits = [(1, c, float(d), phase(d, c)) for d in [*range(10, 17), *range(30, 61)] for c in range(1, 7) if d != 11 and (d, c) not in [(15, 1), (15, 2), (15, 3)]]
    shifts = trends.noon_shifts(spark.createDataFrame(fits, "station_id long, channel int, day double, phase double"))
    assert shifts.where("day = 15").count() == 0
    spans = trends.misaligned_spans(shifts)
    entries = [(1, 1, None, 12.0, 12.5, "shadowband", True), (2, 1, None, 13.0, None, "visit", False), (3, 1, 2, 0.0, 12.0, "shadowband", True)]
    got = [tuple(r) for r in service.with_log(spans, spark.createDataFrame(entries, ENTRIES), "shadowband").orderBy("first_day").collect()]
    assert got == [(1, 10.0, 12.0, 2, pytest.approx(1440 * 0.04), True), (1, 13.0, 13.0, 1, pytest.approx(-1440 * 0.04), False)]


def height(latitude, day, x):
    tilt = math.radians(23.45) * math.sin(math.radians(360 * (284 + day) / 365))
    place, hour = math.radians(latitude), math.radians(360 * (x - 0.5))
    return math.sin(place) * math.sin(tilt) + math.cos(place) * math.cos(tilt) * math.cos(hour)


def test_planted_optical_depth(spark):
    """Days of different depth under one calibration; the short day has no line."""
    depths, log_v0 = {80: 0.1, 81: 0.3, 82: 0.2, 83: 0.25}, 7.0
    irradiance, ratio = [], []
    for day, depth in depths.items():
        for i in range(60):
            x = (0.35 if day == 83 else 0.2) + (0.3 if day == 83 else 0.6) * i / 59
            c = height(48.0, day, x)
            if c <= 0:
                continue
            beam = math.exp(log_v0 - depth / c) * (2 if day == 82 else 1)
            irradiance += [(1, 1, float(day), x, 0.01, beam * c / 2 * f, 1) for f in (0.5, 1.5)]
            ratio.append((1, 1, float(day), x, 2.0, 0.01, 1))
    irradiance += [(1, 1, 80.0, 0.5001, 0.2, 1.0, 1), (1, 1, 80.0, 0.5002, 0.01, -4.0, 1), (2, 1, 80.0, 0.5, 0.01, 4.0, 1)]
    ratio += [(1, 1, 80.0, x, 1.0, 0.01, 1) for x in (0.5001, 0.5002, 0.5003)] + [(2, 1, 80.0, 0.5, 1.0, 0.01, 1)]
    columns = "station_id long, channel int, day double, day_frac double, {} double, {} double, delivery_id long"
    got = optics.optical_depth(
        spark.createDataFrame(irradiance, columns.format("variability", "irradiance")), spark.createDataFrame(ratio, columns.format("ratio", "variability")),
        spark.createDataFrame([(1, 48.0), (2, 10.0)], "station_id long, latitude double")).orderBy("day").collect()
    assert [r["day"] for r in got] == [80.0, 81.0, 82.0, 83.0]
    assert [r["log_v0"] for r in got] == pytest.approx([log_v0] * 4)
    at = [0.2 + 0.6 * i / 59 for i in range(60)]
    assert got[0]["n_times"] == sum(0.3 <= x <= 0.7 for x in at)
    doubled = statistics.mean(0.2 - math.log(2) * height(48.0, 82, x) for x in at if 0.3 <= x <= 0.7)
    assert [r["optical_depth"] for r in got] == pytest.approx([0.1, 0.3, doubled, 0.25])
