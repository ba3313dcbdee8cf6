"""Score drift, hit rate and the next-day fire model on hand-worked and made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import PipelineModel

from emberline import schemas
from emberline.operators import prediction, risk, risk_checks

DAY = dt.date(2024, 6, 1)


def joined(spark, rows):
    """weather_fire_join rows from (geoid, day, maximum temperature, fires); other features differ
    between the two counties and stay put."""
    schema = "date date, geoid string, temp_max_f double, temp_min_f double, rain_sum_in double, wind_speed_max_mph double, wind_gusts_max_mph double, sunshine_duration_s double, num_fires long, avg_bright double, avg_frp double"
    assert [c.split()[0] for c in schema.split(", ")] == schemas.COMBINED_NAMES
    out = []
    for geoid, day, hot, n in rows:
        other = float(geoid == "02")
        out.append((DAY + dt.timedelta(days=day), geoid, hot, other, other, 1.0, other, other, n, n and 300.0 + other, n and 1.0 + other))
    return spark.createDataFrame(out, schema)


def test_drift_tells_rescaling_from_new_data(spark):
    before = [("01", 0, 50.0, 2), ("02", 0, 100.0, 4), ("02", 1, 60.0, None)]
    # a new extreme of 150 degrees halves every place on the scale of temperatures
    earlier, later = joined(spark, before), joined(spark, [*before, ("01", 0, 75.0, 2), ("01", 5, 150.0, None)])
    got = {r.geoid: r for r in risk_checks.risk_score_drift(earlier, later).collect()}
    assert set(got) == {"01", "02"}
    a, b = got["01"], got["02"]
    place = 0.05 * (300 / 301) + 0.05 * (1 / 2) + 0.10 * (2 / 4)
    assert a.earlier_risk == round(place, 4)
    assert a.rescaled_risk == a.earlier_risk and a.rescaling == 0
    assert a.later_risk == round(place + 0.2 * 25 / 100, 4) and a.drift == 0.05
    assert b.rescaling == b.drift == -0.1
    same = risk_checks.risk_score_drift(earlier, earlier).collect()
    assert same and all(r.drift == r.rescaling == 0 for r in same)


def test_hit_rate_by_tenths_of_the_score(spark):
    days = lambda n: DAY + dt.timedelta(days=n)
    rows = [("01", 0, 0.3), ("01", 0, 0.1), ("01", 1, 0.3999), ("02", 0, -0.05), ("02", 1, None), ("01", 9, 0.5), ("01", 2, 0.7)]
    report = spark.createDataFrame([(g, days(d), r) for g, d, r in rows], "geoid string, date date, risk_index double")
    burned = spark.createDataFrame([("01", days(1)), ("02", days(2)), ("01", days(10)), (None, days(1))], "geoid string, date date")
    got = {r.band: tuple(r)[1:] for r in risk_checks.risk_score_hit_rate(report, burned, days(3)).collect()}
    assert got == {3: (2, 1, 0.5), -1: (1, 0, 0.0), None: (1, 1, 1.0), 7: (1, 0, 0.0)}


def test_model_beats_the_base_rate_and_survives_storage(spark, scratch):
    draw = random.Random(6)
    schema = joined(spark, [("01", 0, 1.0, 1)]).schema
    rows, burning = [], []
    for county in range(30):
        for day in range(100):
            hot, n = draw.uniform(40, 110), draw.choice([None, None, 3])
            date = DAY + dt.timedelta(days=day)
            rows.append((date, f"{county:05d}", hot if draw.random() > 0.02 else None, 1.0, draw.random(), 5.0, draw.random(), 9.0, n, n and 300.0, n and 2.0))
            if draw.random() < (0.7 if hot > 85 or n else 0.05):
                burning.append((f"{county:05d}", date + dt.timedelta(days=1)))
    rows.append((None, "00001", *rows[0][2:]))
    fires = spark.createDataFrame(burning, "geoid string, date date")
    last = DAY + dt.timedelta(days=99)
    table = prediction.next_day_rows(spark.createDataFrame(rows, schema), fires, last, held_out_days=30)
    assert table.count() == 3000 and table.where("held_out").count() == 900
    assert table.where("burned is null").count() == 30  # the day after the last run day isn't known
    model = prediction.learn(table)
    scored = prediction.predicted(table, model)
    assert scored.where("(probability is null) != (temp_max_f is null)").count() == 0
    assert scored.where("probability <= 0 or probability >= 1").count() == 0
    quality = prediction.model_quality(scored).first()
    assert quality.log_loss < 0.9 * quality.base_log_loss
    model.write().save(f"{scratch}/model")
    again = prediction.predicted(table, PipelineModel.load(f"{scratch}/model"))
    assert sorted(map(str, again.collect())) == sorted(map(str, scored.collect()))


def test_nothing_to_learn_from_gives_even_chances(spark):
    table = prediction.next_day_rows(joined(spark, [("01", 0, 1.0, 1)]), spark.createDataFrame([], "geoid string, date date"), None)
    assert prediction.learn(table) is None
    assert [r.probability for r in prediction.predicted(table, None).collect()] == [0.5]
    one_kind = joined(spark, [("01", d, 1.0 + d, 1) for d in range(80)])
    table = prediction.next_day_rows(one_kind, spark.createDataFrame([], "geoid string, date date"), DAY + dt.timedelta(days=99))
    chances = {r.probability for r in prediction.predicted(table, prediction.learn(table)).collect()}
    assert all(0 < p < 0.01 for p in chances)


def test_missing_weather_lies_between_its_neighbours(spark):
    weather = joined(spark, [("01", 0, 50.0, 1), ("01", 0, 60.0, 1), ("01", 4, 75.0, 1), ("01", 5, None, 1), ("02", 3, 90.0, 2), ("02", 9, 10.0, 2)])
    wanted = [("01", 1), ("01", 5), ("01", -2), ("02", 6), ("03", 1)]
    days = spark.createDataFrame(
        [(g, DAY + dt.timedelta(days=d), 3, 300.5, 9.0) for g, d in wanted], "geoid string, date date, num_fires long, avg_bright double, avg_frp double"
    )
    got = {(r.geoid, (r.date - DAY).days): r for r in risk_checks.unmatched_fire_risk(days, weather, weather).collect()}
    temperatures = {k: r.temp_max_f for k, r in got.items()}
    # a day that has a forecast without this measure takes it from its neighbours too
    assert temperatures == {("01", 1): 60.0, ("01", 5): 75.0, ("01", -2): 55.0, ("02", 6): 50.0, ("03", 1): None}
    assert got["03", 1].risk_index is None
    # within the published ranges: temperature (60 - 10) / 80, fires (3 - 1) / 1, brightness 0.5, power (9 - 1) / 1
    assert got["01", 1].risk_index == round(0.2 * 50 / 80 + 0.1 * 2 + 0.05 * 8 + 0.05 * 0.5, 4)
