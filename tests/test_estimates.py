"""Approximate and statistical reports against brute-force values."""

import datetime
import math
import os

import numpy as np
from pyspark.sql import functions as F

from starforge.plans import reviews


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_users_within_error_bounds(spark):
    store = reviews.ReviewStore(spark, _folder())
    fact = store.fact()
    exact = {r[0]: r[1] for r in fact.groupBy("business_id").agg(F.countDistinct("user_id")).collect()}
    approx = {r[0]: r[1] for r in reviews.approx_distinct_users(fact).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[b] - exact[b]) / exact[b] for b in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_median_stars_within_rank_bound(spark):
    store = reviews.ReviewStore(spark, _folder())
    fact = store.fact()
    stars = {}
    for r in fact.filter(F.col("stars").isNotNull()).select("business_id", "stars").collect():
        stars.setdefault(r[0], []).append(r[1])
    for r in reviews.approx_median_stars(fact).collect():
        values = sorted(stars[r["business_id"]])
        n = len(values)
        assert r["rows"] == n
        target, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["median_stars"]]
        assert any(abs(p - target) <= slack for p in positions)


def test_regression_matches_numpy_least_squares(spark):
    rows = reviews._stars_weather(reviews.ReviewStore(spark, _folder()))
    got = {r["term"]: (r["coefficient"], r["n"]) for r in reviews.stars_weather_regression(rows).collect()}
    data = []
    for r in rows.collect():
        p = r["precipitation"]
        p = p.strip() if p is not None else None
        amount = 0.0 if p in ("T", "t") else (float(p) if p and p.replace(".", "", 1).isdigit() else None)
        if None not in (r["stars"], r["max"], r["min"], amount):
            data.append((r["stars"], r["max"], r["min"], amount))
    a = np.array(data, dtype=float)
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(a)), a[:, 1:]]), a[:, 0], rcond=None)[0]
    for term, value in zip(["intercept", "max", "min", "precipitation"], beta):
        assert got[term][0] == __import__("pytest").approx(value, rel=1e-6, abs=1e-9)
        assert got[term][1] == len(a)


def test_effect_study_counts_every_weather_matched_review(spark):
    store = reviews.ReviewStore(spark, _folder())
    study = reviews.weather_effect_study_job(spark, _folder())
    rows = reviews._stars_weather(store).filter(F.col("stars").isNotNull()).count()
    per_factor = {r[0]: r[1] for r in study.groupBy("factor").agg(F.sum("reviews")).collect()}
    assert per_factor == {"precipitation": rows, "max_temperature_band": rows}


def test_effect_study_finds_weather_but_not_the_day(spark):
    """Made-up reviews: all of a day share a mood; it follows the rain in one set and not in the other."""
    random, first = np.random.default_rng(8), datetime.date(2020, 1, 1)
    days = [first + datetime.timedelta(n) for n in range(300)]
    wet = random.random(300) < 0.5
    readings = spark.createDataFrame([(day, "0.5" if rain else "0.00", "0") for day, rain in zip(days, wet)],
                                     "date date, precipitation string, precipitation_normal string")
    warmth = spark.createDataFrame([(day, 40, 55) for day in days], "date date, min long, max long")
    for effect in (0.0, 1.0):
        mood = random.normal(size=300) * 0.5 - effect * wet
        rows = [(f"b{b}", day, float(b % 3 + m + random.normal() / 5)) for day, m in zip(days, mood) for b in range(20)]
        study = reviews.weather_effect_study(spark.createDataFrame(rows, "business_id string, date date, stars double"), warmth, readings)
        found = {row.level: row for row in study.filter("factor = 'precipitation'").collect()}
        assert found["wet"].significant == found["dry"].significant == bool(effect)
        own = np.array([row[2] for row in rows]).reshape(300, 20)
        deviations = (own - own.mean(axis=0)).sum(axis=1)[wet]
        assert abs(found["wet"].std_error - deviations.std(ddof=1) / np.sqrt(wet.sum()) / 20) < 1e-9
