"""CSV line parsing: accepted values, ignored extras and rejection reasons."""

from sunscore.sources import lines

DELIVERIES = "delivery_id long, station_id long, kind string, channel int"


def parse(spark, rows, kind="irradiance"):
    raw = spark.createDataFrame([(1, i + 1, r) for i, r in enumerate(rows)], "delivery_id long, line_no int, line string")
    d = spark.createDataFrame([(1, 9, kind, 3 if kind in ("irradiance", "ratio") else None)], DELIVERIES)
    good, bad = lines.ingest_lines(raw, d)
    return ({r["line_no"]: r for r in good.collect()}, {r["line_no"]: r["reason"] for r in bad.collect()})


# The lines below, including the corrupted ones, are made up for the tests.


def test_irradiance_layout_and_extras(spark):
    good, bad = parse(spark, ["1,0.5,0.01,9", "1,0.5,0.01,9,77", "1, 0.5 ,0.01,9", "1,0.5,nan,9",
                              "\ufeff2,0.4,0.02,8\r", "3,0.5,-9999,inf"])
    assert not bad and sorted(good) == [1, 2, 3, 4, 5, 6]
    r = good[1]
    assert (r["day"], r["day_frac"], r["variability"], r["value"], r["channel"], r["station_id"]) == (1.0, 0.5, 0.01, 9.0, 3, 9)
    assert good[2]["value"] == 9.0 and good[3]["day_frac"] == 0.5
    assert good[4]["variability"] != good[4]["variability"]  # NaN is a value
    assert (good[5]["day"], good[5]["value"]) == (2.0, 8.0)
    assert good[6]["variability"] == -9999.0 and good[6]["value"] == float("inf")


def test_ratio_layout_swaps_value_and_variability(spark):
    good, _ = parse(spark, ["1,0.5,0.01,9"], kind="ratio")
    assert good[1]["value"] == 0.01 and good[1]["variability"] == 9.0


def test_rejections_and_empty_lines(spark):
    good, bad = parse(spark, ["day,day_frac,variability,irradiance", "1,0.5,0.01", "1,0.5,,9", "", "   ",
                              "#N/A,0.5,0.01,9", "x" * 5000, "1,0.5,0.01,9"])
    assert sorted(good) == [8]
    assert bad == {1: "not_a_number", 2: "too_few_fields", 3: "not_a_number", 6: "not_a_number", 7: "too_few_fields"}


def test_variability_and_days_layouts(spark):
    good, _ = parse(spark, ["1,0.5,0.4"], kind="variability")
    r = good[1]
    assert (r["day"], r["day_frac"], r["value"], r["variability"], r["channel"]) == (1.0, 0.5, None, 0.4, None)
    good, bad = parse(spark, ["31", "32,extra", "x"], kind="days")
    assert [good[i]["day"] for i in (1, 2)] == [31.0, 32.0] and bad == {3: "not_a_number"}


def test_fields_of_plain_characters_read_as_floats(spark):
    fields = ["1.", ".5", "+7", "-0", "1e5", "1E+3", "1e-05", "1e999", ".", "e5", "1e", "--1", "+-1", "1.2.3", "1e5.2", "1-2", "-", "2e+"]
    expected = {}
    for i, text in enumerate(fields, 1):
        try:
            expected[i] = float(text)
        except ValueError:
            pass
    good, bad = parse(spark, fields, kind="days")
    assert {i: r["day"] for i, r in good.items()} == expected and set(bad) == set(range(1, len(fields) + 1)) - set(expected)


def test_repeated_lines_give_repeated_rows(spark):
    good, _ = parse(spark, ["1,0.5,0.01,9", "1,0.5,0.01,9"])
    assert len(good) == 2
