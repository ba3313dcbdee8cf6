"""Stored feeds, feed coverage, boundary releases and response files on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from emberline import schemas
from emberline.operators import coverage, releases, spatial
from emberline.plans import fires
from emberline.sources import files, tables

DAY = dt.date(2024, 5, 1)
FEEDS = ("VIIRS_NOAA20_NRT", "VIIRS_NOAA21_NRT", "VIIRS_SNPP_NRT")


def days_after(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def detections(spark, rows):
    """Rows of (run day, feed, longitude, latitude); other columns alike."""
    filled = [
        {"run_date": days_after(d), "source": s, "longitude": x, "latitude": y, "acq_date": days_after(d), "frp": 1.0}
        for d, s, x, y in rows
    ]
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in schemas.DETECTION_COLUMNS)
    return spark.createDataFrame([tuple(r.get(n) for n, _ in schemas.DETECTION_COLUMNS) for r in filled], schema)


def test_status_of_stored_feeds(spark, scratch):
    a, b, c = FEEDS
    table = detections(spark, [(0, a, -100.0, 40.0)] * 2 + [(0, b, -100.0, 40.0), (0, c, -100.0, 40.0), (3, b, -100.0, 40.0), (3, c, 0.0, 0.0)])
    root = f"{scratch}/landing"

    def status():
        report = coverage.landed_feed_status(files.read_landed_detections(spark, root), table)
        return {(r.run_date - DAY).days: tuple(r)[1:] for r in report.collect()}

    fires.land_detections(table, root, "all")
    nothing = (0, 3, list(FEEDS), 0, 500)
    first = {0: (3, 0, [], 4, 200), 1: nothing, 2: nothing, 3: (1, 2, [a, c], 1, 207)}
    assert status() == first
    # the first day lands again without one feed: that feed is emptied, other days stay
    fires.land_detections(table.where(f"source != '{b}' or run_date > '{DAY}'"), root, [DAY])
    assert status() == first | {0: (2, 1, [b], 3, 207)}


def test_coverage_of_a_feed_that_falls_silent(spark):
    a, b, _ = FEEDS
    rows = [(day, a, "01001", n) for day in range(3) for n in range(2)] + [(day, b, "01001", 0) for day in range(6)] + [(5, b, "01003", 0)]
    rows += rows[:3] + [(2, a, None, 0)]  # repeats and rows without county don't count
    table = spark.createDataFrame(
        [(days_after(d), s, g, n) for d, s, g, n in rows], "run_date date, source string, county_geoid string, frp int"
    )
    got = {(r.source, r.geoid, (r.run_date - DAY).days): tuple(r)[3:] for r in coverage.feed_coverage_by_county(table, window=4).collect()}

    counts = Counter((s, g, d) for s, g, d, n in {(s, g, d, n) for d, s, g, n in rows if g})
    want = {}
    for feed in (a, b):
        for county in ("01001", "01003"):
            for day in range(6):
                own = counts[feed, county, day]
                before = [counts[feed, county, d] for d in range(max(0, day - 4), day)]
                usual = sum(before) / len(before) if before else None
                if own or usual:
                    others = sum(n for (s, g, d), n in counts.items() if s != feed and (g, d) == (county, day))
                    want[feed, county, day] = (own, others, usual, own / usual if usual else None)
    assert got == want
    assert got[a, "01001", 5] == (0, 1, 1.0, 0.0)


def test_coverage_reads_detections_once(spark, scratch):
    a, b, _ = FEEDS
    rows = [(days_after(d), s, "01001", n) for d in range(3) for s in (a, b) for n in range(d + 1)]
    spark.createDataFrame(rows, "run_date date, source string, county_geoid string, frp int").write.parquet(f"{scratch}/enriched")
    table = spark.read.parquet(f"{scratch}/enriched")
    report = coverage.feed_coverage_by_county(table, work=scratch)
    assert sorted(report.collect()) == sorted(coverage.feed_coverage_by_county(table).collect())
    assert all("/enriched/" not in f for f in report.inputFiles())


def test_enriching_all_days_needs_no_list_of_days(spark, scratch, monkeypatch):
    a, b, _ = FEEDS
    table = detections(spark, [(0, a, 0.5, 40.5), (0, b, -100.0, 40.0), (2, a, -100.0, 40.0)])
    fires.land_detections(table, f"{scratch}/landing", "all")
    index = spatial.build_county_index(spark.createDataFrame([square(1, "01001", -101.0, -99.0)], BOUNDARIES), f"{scratch}/index")

    def refuse(rows):
        raise AssertionError("landed files are read an extra time")

    with monkeypatch.context() as m:
        m.setattr(type(table), "collect", refuse)
        fires.enrich_run_days(spark, f"{scratch}/landing", index, f"{scratch}/enriched", "all")
    stored = files.read_enriched_detections(spark, f"{scratch}/enriched")
    assert sorted(((r.run_date - DAY).days, r.source, r.county_geoid) for r in stored.collect()) == [(0, b, "01001"), (2, a, "01001")]


def square(number: int, geoid: str, x0: float, x1: float):
    ring = [{"x": float(x), "y": y} for x, y in ((x0, 0.0), (x1, 0.0), (x1, 1.0), (x0, 1.0), (x0, 0.0))]
    return (number, {"GEOID": geoid}, [[ring]])


BOUNDARIES = "feature_no long, properties map<string,string>, geometry array<array<array<struct<x:double,y:double>>>>"


def test_release_diff_follows_moved_borders_and_ids(spark, scratch):
    old = spark.createDataFrame([square(1, "01", 0, 1), square(2, "02", 1, 2), square(3, "03", 2, 3), square(4, "04", 3, 4)], BOUNDARIES)
    new = spark.createDataFrame([square(7, "01", 0, 1.5), square(8, "02", 1.5, 2), square(9, "33", 2, 3), square(5, "04", 3, 4)], BOUNDARIES)
    before, after = (spatial.build_county_index(b, f"{scratch}/{n}") for n, b in (("old", old), ("new", new)))
    points = [(0.5, 0.5)] * 3 + [(1.2, 0.5)] * 4 + [(1.7, 0.5), (2.5, 0.5), (2.5, 0.4), (3.5, 0.5), (None, 0.5), (float("nan"), 0.5)]
    table = tables.clean_detections(detections(spark, [(0, FEEDS[0], x, y) for x, y in points]))

    def diff(a, b, name):
        return {r.geoid: tuple(r)[1:] for r in releases.boundary_release_diff(table, a, b, f"{scratch}/{name}").collect()}

    forth = diff(before, after, "forth")
    assert forth == {
        "01": (3, 7, 0, 4, [], ["02"]),
        "02": (5, 1, 4, 0, ["01"], []),
        "03": (2, 0, 2, 0, ["33"], []),
        "33": (0, 2, 0, 2, [], ["03"]),
    }
    assert diff(after, before, "back") == {g: (v[1], v[0], v[3], v[2], v[5], v[4]) for g, v in forth.items()}
    assert diff(before, before, "same") == {}
