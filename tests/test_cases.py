"""Hand-worked cases for the matching rules the pipelines keep on purpose."""

import datetime as dt

import pytest

from starforge.plans import cleaning, reviews

D = dt.date
# Made-up people and sites for the tests.
SITES = {"A": ("North", "Alpha St 1", "Alphaville", "AA"), "B": ("North", "Beta Rd 2", "Betatown", "BB")}
BASE = [
    ("E1", "Ada", "Director", "HQ", None, D(2010, 1, 1), D(2100, 1, 1), "A"),
    ("E2", "Bo", "Analyst", "IT", "Ada", D(2012, 1, 1), D(2014, 12, 31), "A"),
    ("E2", "Bo", "Manager", "IT", "Ada", D(2015, 1, 1), D(2100, 6, 30), "A"),
    ("E3", "Cy", "Analyst", "IT", "Bo", D(2016, 1, 1), D(2100, 1, 1), "B"),
]


def _ods(spark, **overrides):
    base = {
        "complex": ([("C1", "One"), ("C2", "Two")], "complex_id string, complex_name string"),
        "employee": ([(7, "Ann", "Lee", "Active", "Site 1")],
                     "employee_id bigint, first_name string, last_name string, badge_status string, work_from string"),
        "protocol": ([(1, 1, "Step 1")], "protocol_id bigint, step_id bigint, step_name string"),
        "hightouchareas": ([(5, "door")], "spot_id bigint, high_touch_area string"),
        "frequency": ([(1, 7)], "frequency_id bigint, frequency bigint"),
        "facility": ([(3, "Hall", "1000", "C1")], "building_id bigint, building_name string, sqft string, complex_id string"),
        "floors": ([(30, "Floor 0", 3), (31, "Floor 1", 3)], "floor_id bigint, floor_name string, building_id bigint"),
        "rooms": ([(9, "Room", 30, 3, "100", "50")],
                  "room_id bigint, room_name string, floor_id bigint, building_id bigint, total_area string, cleaned_area string"),
        "cleaningschedule": ([(100, 1, "2020-01-01", 1, 3, 31, 9, 7, 5, 2.5, -2.5)],
                             "transaction_id bigint, step_id bigint, cleaned_on string, frequency_id bigint, building_id bigint, "
                             "floor_id bigint, room_id bigint, employee_id bigint, spot_id bigint, test_value double, efficiency double"),
    }
    base.update(overrides)
    return cleaning.load_ods({k: spark.createDataFrame(rows, ddl) for k, (rows, ddl) in base.items()})


def test_cleaning_fact_cases(spark):
    ods = _ods(spark)
    fact = cleaning.cleaning_fact(ods).collect()
    assert len(fact) == 1
    assert fact[0]["floor_id"] == 30  # the room's floor, not the schedule's
    assert (fact[0]["test_value"], fact[0]["efficiency"]) == (3, -3)
    assert cleaning.cleaning_fact(ods, join_complex=False).count() == 2
    twice = _ods(spark, protocol=([(1, 1, "Step 1"), (2, 1, "Step 1 again")],
                                  "protocol_id bigint, step_id bigint, step_name string"))
    assert cleaning.cleaning_fact(twice).count() == 2
    report = cleaning.constraint_report(twice).collect()
    assert report == []


def test_reviews_repeated_user_doubles_fact_and_readings_multiply(spark):
    review = spark.createDataFrame([("r1", "u1", "b1", 5, D(2020, 1, 1))],
                                   "review_id string, user_id string, business_id string, stars bigint, date date")
    users = spark.createDataFrame([("u1",), ("u1",)], "user_id string")
    business = spark.createDataFrame([("b1",)], "business_id string")
    fact = reviews.review_fact(review, users, business)
    assert fact.count() == 2
    temps = spark.createDataFrame([(D(2020, 1, 1), 1, 2, 3, 4), (D(2020, 1, 1), 5, 6, 3, 4)],
                                  "date date, min bigint, max bigint, normal_min bigint, normal_max bigint")
    dim_review = reviews.build_dimension(review, ["review_id", "date", "stars"])
    assert reviews.review_temperature(dim_review, temps).count() == 2


def test_checkin_lists_split_trim_and_parse(spark):
    # Made-up check-in lists with blanks, empty pieces, a bad piece, an impossible date and a repeat.
    rows = [("b1", "2020-01-02 03:04:05, 2020-01-02 03:04:05,,  2021-12-31 23:59:59 "),
            ("b2", "not a time, 2020-02-30 10:00:00, , 2020-1-2 3:4:5")]
    dim = spark.createDataFrame(rows, "business_id string, dates string")
    got = [(r[0], r[1]) for r in reviews.checkin_times(dim).collect()]
    ts = dt.datetime
    assert sorted(got, key=str) == sorted([
        ("b1", ts(2020, 1, 2, 3, 4, 5)), ("b1", ts(2020, 1, 2, 3, 4, 5)), ("b1", ts(2021, 12, 31, 23, 59, 59)),
        ("b2", None), ("b2", None), ("b2", None)], key=str)


def test_weather_coverage_labels_and_top_business_ties(spark):
    fact = spark.createDataFrame(
        [("b2", "u", "r1", 5, D(2020, 1, 1)), ("b1", "u", "r2", 4, D(2020, 1, 2)),
         ("b1", "u", "r3", 3, D(2020, 1, 3)), ("b2", "u", "r4", 3, D(2020, 1, 4))],
        "business_id string, user_id string, review_id string, stars bigint, date date")
    temps = spark.createDataFrame([(D(2020, 1, 1), 1, 2, 3, 4), (D(2020, 1, 3), 1, 2, 3, 4)],
                                  "date date, min bigint, max bigint, normal_min bigint, normal_max bigint")
    precs = spark.createDataFrame([(D(2020, 1, 1), "T", "0.1"), (D(2020, 1, 2), "0.00", "0.1")],
                                  "date date, precipitation string, precipitation_normal string")
    got = {r["date"]: (r["missing"], r["fact_rows"]) for r in reviews.weather_coverage(fact, temps, precs).collect()}
    assert got == {D(2020, 1, 2): ("temperature", 1), D(2020, 1, 3): ("precipitation", 1),
                   D(2020, 1, 4): ("both", 1)}
    top = [tuple(r) for r in reviews.top_businesses(fact, limit=1).collect()]
    assert top == [(1, "b1", 2)]
