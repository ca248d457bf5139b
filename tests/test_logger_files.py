"""Scoring from a folder of real text files, and rejected lines."""

import os

import pytest

from sunscore.operators.regression import NoTrainingDaysError
from sunscore.plans.anomaly import Params
from sunscore.plans.files import score_logger_files
from sunscore.sources.lines import read_logger_files


def write(folder, station, name, lines, sub=""):
    place = os.path.join(folder, f"station_id={station}", sub)
    os.makedirs(place, exist_ok=True)
    with open(os.path.join(place, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def planted_files(folder, station, days):
    """Made-up samples, eight a day, that give every feature a value."""
    at = [0.3 + 0.05 * i for i in range(8)]
    for c in range(1, 7):
        name = f"irradiance_data_filter{c}.csv"
        lines = [f"{d},{x},0.01,{(800 + d * c % 23) * (1 - 9 * (x - 0.5) ** 2)}" for d in days for x in at]
        write(folder, station, name.upper() if c == 2 else name, lines)
        ratio = [f"{d},{x},{1 + d * c % 7 + x},0.01" for d in days for x in at]
        write(folder, station, f" direct_to_diff_data_filter{c}.csv", ["day,day_frac,ratio,variability", *ratio[:9]], "file_id=1")
        write(folder, station, f"direct_to_diff_data_filter{c}.csv", ["﻿" + ratio[9], *ratio[10:], "", "7,0.5"], "file_id=2")
    write(folder, station, "variability_data.csv", [f"{d},{x},{d % 5 / 10 + x / 9}\r" for d in days for x in at])
    write(folder, station, "all_days.csv", ["not", "read"])


def test_names_give_kind_and_channel(spark, scratch):
    for name in ["Irradiance_Data_Filter6.CSV", " direct_to_diff_data_filter1.csv ", "a+b %.csv", "irradiance_data_filter7.csv", "variability_data.csv"]:
        write(scratch, 1 << 40, name, ["1"])
    got = {(r["file"], r["kind"], r["channel"], r["station_id"]) for r in read_logger_files(spark, scratch).collect()}
    assert got == {
        ("Irradiance_Data_Filter6.CSV", "irradiance", 6, 1 << 40), (" direct_to_diff_data_filter1.csv ", "ratio", 1, 1 << 40),
        ("variability_data.csv", "variability", None, 1 << 40),
    }


def test_names_are_taken_apart_once_per_file(spark, scratch):
    write(scratch, 1, "variability_data.csv", ["1,0.5,0.1"])
    plan = read_logger_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    per_line, per_file = plan.split("BroadcastExchange")
    assert "FileScan text" in per_line and "regexp_extract" not in per_line
    assert "FileScan binaryFile" in per_file and "content" not in per_file


def test_scores_from_files(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    planted_files(source, 3, range(28, 66))
    planted_files(source, 4, range(70, 75))  # no training day
    scores = {(r["station_id"], r["day"]): r["squared_residual"] for r in score_logger_files(spark, source, out, Params(min_samples=8)).collect()}
    assert sorted(scores) == [(3, float(d)) for d in (28, 29, 61, 62, 63, 64, 65)]
    text = {}
    for name in ("test_days", "squared_residuals"):
        parts = sorted(os.listdir(f"{out}/{name}/station_id=3"))
        text[name] = [float(x) for p in parts if p.startswith("part") for x in open(f"{out}/{name}/station_id=3/{p}")]
    assert {(3, d): s for d, s in zip(*text.values())} == scores and text["test_days"] == sorted(text["test_days"])
    rejected = spark.read.parquet(f"{out}/rejected_lines").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejected} == {"not_a_number": 12, "too_few_fields": 12}
    planted_files(f"{scratch}/late", 4, range(70, 75))
    with pytest.raises(NoTrainingDaysError):
        score_logger_files(spark, f"{scratch}/late", f"{scratch}/none", Params(min_samples=8))
