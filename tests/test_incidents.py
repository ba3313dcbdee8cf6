"""Fire incidents against a brute-force search for linked detections."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from emberline.operators.components import components

COLUMNS = "geoid string, date date, bright_ti4 double, confidence string, frp double, latitude double, longitude double"
START = dt.date(2024, 7, 1)


def detection(x: float, y: float, day: int, geoid: str | None = "01001", frp: float = 1.0):
    return (geoid, START + dt.timedelta(days=day), 300.0, "n", frp, float(y), float(x))


def brute_force(rows, distance=0.02, days=3):
    rows = [r for r in rows if r[5] is not None and r[6] is not None]
    left, out = set(range(len(rows))), []
    while left:
        group, reached = set(), [left.pop()]
        while reached:
            i = reached.pop()
            group.add(i)
            near = {
                j for j in left
                if abs((rows[i][1] - rows[j][1]).days) <= days
                and math.hypot(rows[i][6] - rows[j][6], rows[i][5] - rows[j][5]) <= distance + 1e-9
            }
            left -= near
            reached += near
        own = [rows[i] for i in group]
        first = min((r[1], r[5], r[6]) for r in own)
        frp = [r[4] for r in own]
        out.append((*first, max(r[1] for r in own), len(own), sorted({r[0] for r in own if r[0]}), max(frp), math.fsum(frp) / len(frp)))
    return out


def test_components_of_chains_and_stars(spark, scratch):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {k: 100 for k in range(101, 130)}
