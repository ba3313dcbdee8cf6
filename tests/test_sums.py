"""Sums of doubles in any order of the rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from emberline.functions.sums import order_free_sums


def test_sums_ignore_the_order_of_rows(spark):
    draw = random.Random(2)
    values = [draw.uniform(-400, 400) for _ in range(500)] + [0.1] * 7 + [1e25, -3e300, 1e25, 1e-12, 5e-324, 0.0, None, 1e9, -1e-6]
    rows = [(k, v, draw.random()) for k in range(3) for v in values[k * 100 :]]
    seen = set()
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        table = spark.createDataFrame(rows, "k int, v double, w double").repartition(seed + 1, F.rand(seed))
        seen.add(tuple(sorted(map(tuple, order_free_sums(table, ["k"], ["v", "w"]).collect()))))
    assert len(seen) == 1
    for k, n, v, w in seen.pop():
        own = [r for r in rows if r[0] == k]
        assert n == len(own)
        assert math.isclose(v, math.fsum(r[1] or 0 for r in own), rel_tol=1e-12)
        assert math.isclose(w, math.fsum(r[2] for r in own), rel_tol=1e-12)


def test_small_values_keep_their_digits(spark):
    table = spark.createDataFrame([(1, 1.25e-20), (1, 2.5e-20), (2, 3e-9)], "k int, v double")
    got = {r.k: r.v for r in order_free_sums(table, ["k"], ["v"]).collect()}
    assert math.isclose(got[1], 3.75e-20, rel_tol=1e-12) and math.isclose(got[2], 3e-9, rel_tol=1e-12)
