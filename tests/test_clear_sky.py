"""Clear and cloudy samples of made-up days."""

import math

from sunscore.operators.clear_sky import detect_clear_sky

SAMPLE = "station_id long, channel int, day double, day_frac double, irradiance double, delivery_id long"


def test_clouds_under_a_smooth_curve(spark):
    rows, cloudy = [], set()
    for day in (1.0, 2.0):
        for i in range(200):
            at = 0.3 + 0.4 * i / 200
            light = 300 * day * math.cos(5 * (at - 0.49)) * (1 + 0.01 * (-1) ** i)
            if i % 3 == 0 or 90 < i < 110:  # single clouds, and an overcast spell
                light *= 0.4 + 0.4 * (i % 7) / 7
                cloudy.add((day, at))
            rows.append((1, 1, day, at, light, 1))
    rows += [rows[0], rows[1]]
    odd = [(1, 1, 1.0, 0.1, 5.0, 1), (1, 1, 1.0, 0.5, None, 1), (1, 1, 1.0, 0.5, math.nan, 1), (1, 1, 1.0, None, 5.0, 1),
           (2, 1, 1.0, 0.4, 0.0, 1), (2, 1, None, 0.4, 9.0, 1), (3, 1, 1.0, 0.4, 9.0, 1)]
    got = [tuple(r) for r in detect_clear_sky(spark.createDataFrame(rows + odd, SAMPLE)).collect()]
    expected = [(*r, (r[2], r[3]) not in cloudy) for r in rows]
    expected += [(*odd[4], False), (*odd[5], False), (*odd[6], True)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert detect_clear_sky(spark.createDataFrame([], SAMPLE)).count() == 0
