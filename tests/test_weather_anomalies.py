import datetime as dt
import random
import statistics

import pytest

from siterank.operators.weather import weather_anomalies


def test_anomalies_equal_direct_computation(spark):
    rng = random.Random(6)  # made-up weather with a few extreme days
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    rows = [(1 + i % 2, d, rng.gauss(20, 3) + 40 * (i % 97 == 0), None if i % 5 else 4.0, rng.choice([0.0, 0.0, 0.0, 9.0]), 0.1) for i, d in enumerate(days)]
    table = spark.createDataFrame(rows, "city_id long, date date, temp_max double, temp_min double, precipitation double, wind_speed double")
    expected = {}
    for column, measure in ((2, "temp_max"), (4, "precipitation")):
        for r in rows:
            month = [x[column] for x in rows if x[0] == r[0] and x[1].month == r[1].month]
            z = (r[column] - statistics.mean(month)) / statistics.stdev(month)
            if abs(z) > 3:
                expected[r[0], r[1], measure] = z
    got = {(r.city_id, r.date, r.measure): r.z for r in weather_anomalies(table).collect()}
    assert got == pytest.approx(expected) and len(got) > 3
    assert weather_anomalies(table.limit(1)).count() == 0
