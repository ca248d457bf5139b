"""Text outputs: line i of the days and of the scores is the same day."""

from pyspark.sql import functions as F

from sunscore.plans import export


def test_round_trip_over_partitions(spark, scratch):
    rows = [(5, float(d), float(d * 7 % 11)) for d in range(1, 200, 3)]
    scores = spark.createDataFrame(rows, "station_id long, day double, squared_residual double").repartition(7, F.rand(3))
    export.write_test_days(scores, f"{scratch}/days")
    export.write_scores(scores, f"{scratch}/scores")
    days = {r["line_no"]: r["day"] for r in export.read_numbered_lines(spark, f"{scratch}/days", "day").collect()}
    vals = {r["line_no"]: r["squared_residual"]
            for r in export.read_numbered_lines(spark, f"{scratch}/scores", "squared_residual").collect()}
    expected = sorted(rows, key=lambda r: r[1])
    assert [days[i + 1] for i in range(len(rows))] == [r[1] for r in expected]
    assert [vals[i + 1] for i in range(len(rows))] == [r[2] for r in expected]


def test_every_station_has_its_own_lines(spark, scratch):
    rows = [(s, float(d), float(d * s) / 7) for s in (5, 1 << 40) for d in range(1, 60, 3)]
    scores = spark.createDataFrame(rows, "station_id long, day double, squared_residual double").repartition(7, F.rand(3))
    export.write_test_days(scores, f"{scratch}/days", by_station=True)
    export.write_scores(scores, f"{scratch}/scores", by_station=True)
    days = export.read_station_lines(spark, f"{scratch}/days", "day")
    values = export.read_station_lines(spark, f"{scratch}/scores", "squared_residual")
    joined = days.join(values, ["station_id", "line_no"]).orderBy("station_id", "line_no")
    assert [(r["station_id"], r["day"], r["squared_residual"]) for r in joined.collect()] == rows
    export.write_test_days(scores.limit(0), f"{scratch}/none", by_station=True)
    assert export.read_station_lines(spark, f"{scratch}/none", "day").count() == 0
