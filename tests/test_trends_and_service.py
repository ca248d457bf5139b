"""Levels, onsets, trends and the service log on small tables built here."""

import pytest

from sunscore.operators import service, trends

FITS = "station_id long, channel int, day double, n long, amplitude double, omega double, phase double, fit_error double"


def test_relative_level_and_onset(spark):
    amps = {d: 100.0 for d in range(30, 61)}
    amps.update({70: 85.0, 71: 95.0, 72: 80.0, 75: 80.0, 80: 70.0, 81: 60.0})
    fits = spark.createDataFrame([(1, 1, float(d), 10, a, 6.0, 0.5, 0.1) for d, a in amps.items()], FITS)
    levels = trends.relative_amplitude_level(fits)
    lv = {r["day"]: r["level"] for r in levels.collect()}
    assert lv[70.0] == pytest.approx(0.85) and lv[45.0] == 1.0
    onset = trends.level_drop_onset(levels).first()
    # 70 is followed by 71 (0.95): no run; 72, 75, 80 are three converged days below 0.9
    assert (onset["onset_day"], onset["onset_level"]) == (72.0, pytest.approx(0.8))


def test_amplitude_trend(spark):
    fits = spark.createDataFrame([(1, 2, float(d), 10, 500.0 - 2 * d, 6.0, 0.5, 0.1) for d in range(1, 11)], FITS)
    r = trends.channel_amplitude_trend(fits).first()
    assert r["n_days"] == 10 and r["slope"] == pytest.approx(-2.0) and r["intercept"] == pytest.approx(500.0)
    assert r["relative_slope"] == pytest.approx(-2.0 / 489.0)


def test_service_log_categories_and_windows(spark):
    # made-up operator notes for the test
    rows = [(1, 9, None, 10.0, 20.0, " Shadow Band ", "n"), (2, 9, 1, 30.0, None, "RECAL", "n"),
            (3, 9, None, 5.0, 6.0, "cleaning", "n"), (4, 9, None, 5.0, 6.0, None, "n"),
            (5, 9, 2, 5.0, 6.0, "gremlins", "n"), (2, 9, 1, 30.0, None, "RECAL", "n")]
    log = spark.createDataFrame(rows, "entry_id long, station_id long, channel int, start_day double, "
                                      "end_day double, category string, note string")
    norm = {r["entry_id"]: r for r in service.service_log_normalized(log).collect()}
    assert len(norm) == 5
    assert [norm[i]["category"] for i in range(1, 6)] == ["shadowband", "recalibration", "cleaning", "unknown", "unknown"]
    assert [norm[i]["is_fault"] for i in range(1, 6)] == [True, True, False, False, False]
    scores = spark.createDataFrame([(9, 15.0, 4.0), (9, 25.0, 1.0), (9, 90.0, 9.0), (9, 12.0, 2.0)],
                                   "station_id long, day double, squared_residual double")
    win = {r["entry_id"]: r for r in service.service_window_scores(service.service_log_normalized(log), scores).collect()}
    assert (win[1]["n_scored"], win[1]["max_score"], win[1]["mean_score"]) == (2, 4.0, 3.0)
    assert (win[2]["n_scored"], win[2]["max_score"]) == (1, 9.0)
    top = service.top_anomalous_days(scores, k=2)
    assert [(r["rank"], r["day"]) for r in top.orderBy("rank").collect()] == [(1, 90.0), (2, 15.0)]
    q = service.anomaly_detection_quality(top, service.service_log_normalized(log)).first()
    assert (q["n_top"], q["n_top_in_fault"], q["precision"], q["n_fault_entries"]) == (2, 2, 1.0, 2)
