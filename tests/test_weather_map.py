"""Grid points near stations against a search of the whole grid."""

import math

from gustline.operators.weather_map import points_near


def test_points_near_match_the_whole_grid(spark):
    stations = [(1, 10.8, 106.6), (2, 89.7, 3.0), (3, -88.9, -179.9), (4, 0.0, 180.0), (5, 65.2, -180.0), (6, 91.0, 0.0), (7, -90.0, 0.0)]

    def km(a, b, c, d):
        h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))

    expected = {(i, r / 2, c / 2) for i, lat, lng in stations if abs(lat) <= 90 for r in range(-180, 181) for c in range(-360, 360)
                if km(lat, lng, r / 2, c / 2) <= 100}
    got = [(r.location_id, r.lat, r.lng) for r in points_near(spark.createDataFrame(stations, "location_id long, lat double, lng double")).collect()]
    assert len(got) == len(expected) and set(got) == expected
