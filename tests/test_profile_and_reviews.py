"""Column profiles, and loads and trends of the reviews warehouse, against plain Python over whole tables."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starforge.plans import cleaning, profile, review_loads, review_trends
from starforge.plans.reviews import DIMENSIONS, FACT_COLUMNS, ReviewStore, build_warehouse
from starforge.session import work_folder
from starforge.sources.store import TableStore
from tests.plain import folder, null_last, same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(spark, request):
    path = folder(request.param)
    return path, {name: spark.read.parquet(f"{path}/{name}.parquet").collect() for name in profile.SOURCES}


def test_column_profile(spark, source):
    path, tables = source
    expected = []
    for table, rows in tables.items():
        for column in rows[0].asDict():
            counts = Counter(row[column] for row in rows)
            nulls = counts.pop(None, 0)
            expected.append((table, column, len(rows), nulls, len(counts), sum(n for n in counts.values() if n > 1)))
    same(profile.column_profile_job(spark, path), expected)


def test_column_profile_of_odd_values(spark):
    rows = [(0.0, "x" * 5000, ""), (-0.0, "x" * 5000, " "), (math.nan, "x" * 4999 + "y", "a"), (math.nan, None, "A"), (1.5, "=", None)]
    tables = {"t": spark.createDataFrame(rows, "d double, long string, short string"), "none": spark.createDataFrame([], "a int")}
    same(profile.column_profile(tables), [("t", "d", 5, 0, 3, 4), ("t", "long", 5, 1, 3, 2), ("t", "short", 5, 1, 4, 0), ("none", "a", 0, 0, 0, 0)])


def test_business_activity(spark, source):
    path, tables = source
    found = defaultdict(lambda: [0, 0, 0])
    for _, business, day in {(row.review_id, row.business_id, row.date) for row in tables["review"]}:
        found[business, day.replace(day=1)][0] += 1
    for business, day, *_ in {(row.business_id, row.date, row.user_id, row.compliment_count) for row in tables["tip"]}:
        found[business, day.replace(day=1)][1] += 1
    for business, times in {(row.business_id, row.dates) for row in tables["checkin"]}:
        for time in times.split(","):
            found[business, datetime.strptime(time.strip(), "%Y-%m-%d %H:%M:%S").date().replace(day=1)][2] += 1
    same(review_trends.business_activity_job(spark, path), [(*key, *counts) for key, counts in found.items()])


def test_takeout_trend(spark, source):
    path, tables = source
    known = {row.business_id for row in tables["business"]}, {row.user_id for row in tables["reviewer"]}
    offers = defaultdict(bool)
    for row in tables["covid"]:
        offers[row.business_id] |= row.delivery_or_takeout == "TRUE"
    groups = defaultdict(list)
    for row in {row.review_id: row for row in tables["review"]}.values():
        if row.business_id in known[0] and row.user_id in known[1]:
            groups[row.date.replace(day=1), offers.get(row.business_id)].append((row.business_id, row.stars))
    got = {(row.month, row.takeout): (row.reviews, row.businesses, round(row.avg_stars, 9)) for row in review_trends.takeout_trend_job(spark, path).collect()}
    assert got == {key: (len(rows), len({b for b, _ in rows}), round(sum(s for _, s in rows) / len(rows), 9)) for key, rows in groups.items()}


def test_clean_load(spark, source):
    path, tables = source
    stored, aside = {}, {}
    for name, (table, columns) in DIMENSIONS.items():
        rows = {tuple(row[column] for column in columns) for row in tables[table]}
        key = {"dim_business": 0, "dim_user": 0, "dim_review": 0}.get(name)
        kept = {}
        for row in sorted(rows, key=null_last):
            kept.setdefault(row if key is None else row[key], row)
        stored[name], aside[name] = list(kept.values()), len(rows) - len(kept)
    ids = [{row[0] for row in stored[name]} for name in ("dim_business", "dim_user", "dim_review")]
    facts = {tuple(row[column] for column in FACT_COLUMNS) for row in tables["review"]}
    stored["fact_table"] = [row for row in facts if all(row[i] in known for i, known in enumerate(ids))]
    aside["fact_table"] = len(facts) - len(stored["fact_table"])
    same(review_loads.clean_load_job(spark, path), [(name, len(rows), aside[name]) for name, rows in stored.items()])
    store = TableStore(spark, work_folder(spark, "reviews-clean", path))
    for name, rows in stored.items():
        same(store.read(name), rows)
    assert store.read("quarantine").agg(F.sum("rows")).first()[0] == (sum(aside.values()) or None)


def test_deliveries_add_up_to_a_whole_build(spark, scratch_dir):
    day = lambda n: date(2020, 1, n)
    schemas = {"review": "business_id string, user_id string, review_id string, stars long, date date", "tip": "compliment_count long, date date, business_id string, user_id string",
               "reviewer": "user_id string, name string", "business": "business_id string, name string", "checkin": "business_id string, dates string",
               "covid": ", ".join(f"{name} string" for name in DIMENSIONS["dim_covid"][1]),
               "precipitation": "date date, precipitation string, precipitation_normal string", "temperature": "date date, min long, max long, normal_min long, normal_max long"}
    # Made-up deliveries: users and businesses that come after their reviews, repeats within and between deliveries, NULLs.
    parts = [{"review": [("b1", "u1", "r1", 5, day(1)), ("b1", "u1", "r1", 5, day(1)), ("b1", "u2", "r2", 4, day(1)), ("b2", "u1", "r3", 3, day(2))],
              "reviewer": [("u1", "Ann"), ("u1", "Ann")], "business": [("b1", None)], "tip": [(0, day(1), "b1", "u1")]},
             {"review": [("b2", "u2", "r4", 2, day(3)), ("b1", "u1", "r1", 5, day(1))], "reviewer": [("u2", None), ("u1", "Ann"), ("u1", "ANN")],
              "business": [("b2", "Bar"), ("b1", None)], "tip": [(0, day(1), "b1", "u1"), (1, day(1), "b1", None)]}, {"reviewer": [("u3", "Cy")]}]
    frames = [{name: spark.createDataFrame(part.get(name, []), schema) for name, schema in schemas.items()} for part in parts]
    union = lambda parts: {name: spark.createDataFrame([row for part in parts for row in part.get(name, [])], schema) for name, schema in schemas.items()}
    store = TableStore(spark, f"{scratch_dir}/deliveries")
    for number in (1, 2, 2, 3, 1):
        review_loads.load_delivery(number, frames[number - 1], union(parts[:number - 1]), store)
    for name, df in union(parts).items():
        df.write.parquet(f"{scratch_dir}/source/{name}.parquet")
    whole = TableStore(spark, f"{scratch_dir}/whole")
    build_warehouse(spark, ReviewStore(spark, f"{scratch_dir}/source"), whole)
    for name in review_loads.TABLES:
        same(store.read(name), whole.read(name).collect())
    assert store.read("deliveries").count() == 27 and store.copies("dim_user") == 3


def test_append_reports_both_deliveries(spark, source):
    path, _ = source
    store = ReviewStore(spark, path)
    added = defaultdict(int)
    for row in review_loads.append_job(spark, path).collect():
        added[row.table_name] += row.rows_added
    assert added == {**{name: store.dimension(name).count() for name in DIMENSIONS}, "fact_table": store.fact().count()}


def test_prune_leaves_current_copies_and_other_tables(spark, source, scratch_dir):
    path, _ = source
    assert {row.copies_left for row in review_loads.prune_job(spark, path).collect()} == {1}
    store, other = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    other.replace("kept", spark.range(1))
    for n in range(3):
        store.replace("t", spark.range(n))
        other.replace("kept", spark.range(n))
    store.append({"t": spark.range(5)})
    assert len(store.remove_outdated(["t", "kept", "never stored"])) == 2 and store.remove_outdated(["t"]) == []
    assert store.read("t").count() == 7 and store.copies("t") == 2 and other.copies("kept") == 4 and store.copies("never stored") == 0


def test_late_rooms_and_skipped_steps(spark):
    # Made-up cleanings: room 1 twice on one day and late once, room 2 once, rows without room, frequency, step or day.
    rows = [(1, 1, "2020-01-01", 5), (1, 1, "2020-01-01", 5), (1, 1, "2020-01-08", 6), (1, 1, "2020-01-16", None), (2, 1, "2020-01-01", 5), (1, 2, "2020-03-01", 5),
            (None, 1, "2020-01-02", 5), (1, None, "2020-06-01", 6), (1, 1, None, 5)]
    schedule = spark.createDataFrame(rows, "room_id long, frequency_id long, cleaned_on string, step_id long")
    frequency = spark.createDataFrame([(1, 7), (2, 14), (None, None)], "frequency_id long, frequency long")
    same(cleaning.late_rooms(schedule, frequency), [(1, 1, 7, 3, 1, 8), (2, 1, 7, 1, 0, None), (1, 2, 14, 1, 0, None)])
    protocol = spark.createDataFrame([(1, 5), (2, 6), (3, 6), (4, 7), (5, None)], "protocol_id long, step_id long")
    same(cleaning.skipped_steps(schedule, protocol), [(1, 5, 5, 3, "2020-03-01"), (1, 6, 5, 3, "2020-06-01"), (1, 7, 5, 5, None),
                                                      (2, 5, 1, 0, "2020-01-01"), (2, 6, 1, 1, None), (2, 7, 1, 1, None)])
