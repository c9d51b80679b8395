"""The rebuilt statistics against a plain computation; all messages are made up."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from gustline.functions.measures import sum_lanes, total_of_lanes

T0 = 1748822400


def test_sums_do_not_depend_on_order(spark):
    rng = random.Random(3)
    groups = {
        0: [rng.uniform(-50, 50) for _ in range(500)],
        1: [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 17) for _ in range(500)],
        2: [-0.1] * 7 + [None], 3: [1e300, 2.5, -1.0], 4: [1.0, math.inf], 5: [math.nan, 2.0], 6: [None], 7: [-2.0**62] * 3,
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    results = []
    for parts in (1, 3, 8):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "g int, x double").repartition(parts)
        sums = df.groupBy("g").agg(*[F.sum(lane).alias(f"s{i}") for i, lane in enumerate(sum_lanes(F.col("x")))])
        results.append({r.g: r.total for r in sums.select("g", total_of_lanes(*[F.col(f"s{i}") for i in range(5)]).alias("total")).collect()})
    assert all({k: repr(v) for k, v in r.items()} == {k: repr(v) for k, v in results[0].items()} for r in results)
    got = results[0]
    for g in (0, 1, 2, 7):
        exact = float(sum(Fraction(x) for x in groups[g] if x is not None))
        assert abs(got[g] - exact) <= 2 * math.ulp(exact)
    assert got[3] == 1e300 and got[4] == math.inf and math.isnan(got[5]) and got[6] is None
