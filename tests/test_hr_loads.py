"""Loads and monthly reports of the HR warehouse against plain Python, over whole sheets."""
from datetime import date, timedelta

import pytest
from starforge.plans import hr_loads, hr_months
from starforge.sources.store import TableStore


def test_a_delivery_loaded_again_adds_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    row = {"job_title": "Cook", "education_lvl": None, "location": "East"}  # made-up rows
    load = lambda titles, number: hr_loads.load_lookups(
        spark.createDataFrame([tuple((row | {"job_title": title}).values()) for title in titles], "job_title string, education_lvl string, location string"), number, store)
    load([], 1)
    for _ in range(2):
        load(["b", None, "b"], 2)
        load(["a", "b", "c"], 3)
    assert sorted(store.read("job").collect()) == [(1, "b", 2), (2, None, 2), (3, "a", 3), (4, "c", 3)]


def months_of(rows):
    first, last = (get(row.start_dt for row in rows).replace(day=1) for get in (min, max))
    while first <= last:
        yield first
        first = (first + timedelta(days=31)).replace(day=1)


def test_a_split_stint_changes_nothing(spark):
    day = date
    schema = "emp_id string, start_dt date, end_dt date, department_nm string, salary int"  # made-up stints
    whole = [("E1", day(2020, 1, 1), day(2020, 12, 31), "IT", 5), ("E2", day(2020, 2, 3), day(2020, 2, 20), "IT", 7), ("E3", day(2020, 8, 9), day(2100, 1, 1), None, None)]
    split = [("E1", day(2020, 1, 1), day(2020, 5, 10), "IT", 5), ("E1", day(2020, 5, 11), day(2020, 12, 31), "IT", 5), *whole[1:]]
    first, second = (hr_months.payroll_by_month(spark.createDataFrame(rows, schema)).collect() for rows in (whole, split))
    assert sorted(map(str, first)) == sorted(map(str, second)) and len(first) == 8
