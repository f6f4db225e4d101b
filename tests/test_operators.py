"""Operators on small hand-built tables, including NULLs and repeats."""

import datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions.numeric import floor_band, precipitation_amount, precipitation_class
from starforge.functions.stats import ols_fit, pearson_from_parts, pearson_parts
from starforge.operators import checks
from starforge.operators.graph import ancestors
from starforge.operators.keys import with_surrogate_key
from starforge.operators.modeling import date_range
from starforge.operators.rows import append_values, current_rows, deal_out, delete_where, update_where
from starforge.plans.cleaning import employee_workload
from starforge.sources.store import TableStore
from starforge.sources.tables import conform
from starforge.specs import TableSpec, schema


def test_surrogate_keys_match_a_global_numbering_whatever_the_partitioning(spark):
    rows = [(f"k{i % 997:04d}", i % 3 if i % 11 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "name string, grp int").distinct()
    expected = df.select(F.row_number().over(
        Window.orderBy(F.col("name").asc_nulls_last(), F.col("grp").asc_nulls_last())).alias("k"),
        "name", "grp").collect()
    for parts in (1, 7, 31):
        keyed = with_surrogate_key(df.repartition(parts), "k", ["name", "grp"])
        assert sorted(keyed.collect()) == sorted(expected)


def test_surrogate_keys_order_by_code_point_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("é",), ("a ",), ("a",)], "t string")
    keyed = {r["t"]: r["k"] for r in with_surrogate_key(df, "k", ["t"]).collect()}
    assert keyed == {"B": 1, "a": 2, "a ": 3, "b": 4, "é": 5, None: 6}


def test_surrogate_keys_restart_per_group(spark):
    df = spark.createDataFrame([(0, "x"), (0, "y"), (1, "a"), (1, "b"), (1, "c")], "g int, v string")
    got = sorted(tuple(r) for r in with_surrogate_key(df, "k", ["v"], restart_by="g").collect())
    assert got == [(1, 0, "x"), (1, 1, "a"), (2, 0, "y"), (2, 1, "b"), (3, 1, "c")]


def test_update_and_delete_leave_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "id int, t string")
    updated = update_where(df, F.col("id") == 1, {"t": "z"}).collect()
    assert sorted(updated, key=str) == sorted([(1, "z"), (None, "b"), (3, "c")], key=str)
    kept = delete_where(df, F.col("id") == 3).collect()
    assert sorted(kept, key=str) == sorted([(1, "a"), (None, "b")], key=str)


def test_append_values_takes_next_key_and_starts_at_one_when_empty(spark):
    empty = spark.createDataFrame([], "job_id int, job_title string")
    assert append_values(empty, "job_id", [{"job_title": "x"}]).collect() == [(1, "x")]
    some = spark.createDataFrame([(4, "a")], "job_id int, job_title string")
    got = sorted(append_values(some, "job_id", [{"job_title": "b"}, {"job_title": "a"}]).collect())
    assert got == [(4, "a"), (5, "b"), (6, "a")]


def test_conform_rounds_half_away_from_zero_and_binds_by_name(spark):
    spec = TableSpec("t", schema("id bigint, m bigint, missing string"))
    df = spark.createDataFrame([(2.5, 1), (-2.5, 2), (2.4, 3)], "m double, id int")
    assert sorted(conform(df, spec).collect()) == [(1, 3, None), (2, -3, None), (3, 2, None)]


def test_current_rows_is_a_pushed_date_range(spark):
    df = spark.createDataFrame([(datetime.date(2100, 1, 1),), (datetime.date(2100, 12, 31),),
                                (datetime.date(2099, 12, 31),), (None,)], "end_dt date")
    assert current_rows(df, "end_dt").count() == 2


def test_date_range_of_empty_input_is_one_null_row(spark):
    empty = spark.createDataFrame([], "date date")
    assert date_range(empty).collect() == [(None, None)]


def test_checks_report_injected_violations(spark):
    parent = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (None, "n")], "id int, v string")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "pid int")
    pk = {(r["table_name"], r["key_value"], r["occurrences"]) for r in
          checks.primary_key_report({"p": parent}, {"p": ["id"]}).collect()}
    assert pk == {("p", "2", 2), ("p", "NULL", 1)}
    fk = checks.foreign_key_report({"p": parent, "c": child},
                                   [checks.Reference("c", ("pid",), "p", ("id",))]).collect()
    assert [tuple(r) for r in fk] == [("c", "pid", "3", 2)]
    codes = spark.createDataFrame([("AB",), ("ABC",), ("AB  ",), (None,)], "state_code string")
    lengths = checks.length_report({"state": codes}, {"state": {"state_code": 2}}).collect()
    assert [tuple(r) for r in lengths] == [("state", "state_code", "ABC", 3, 1)]


def test_ancestors_shortest_depth_and_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "b"), ("d", "c"), ("e", None)],
                                  "emp_id string, mgr_id string")
    got = {(r["emp_id"], r["ancestor_id"]): r["depth"] for r in ancestors(edges).collect()}
    assert got[("a", "a")] == 3 and got[("a", "c")] == 2 and got[("d", "c")] == 1
    assert got[("d", "a")] == 2 and ("e", None) not in got
    assert len(got) == 12


def test_pearson_matches_numpy_and_guards_zero_variance(spark):
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=200), rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)], "x double, y double, c double")
    got = df.agg(*pearson_parts(F.col("x"), F.col("y"), "p"), *pearson_parts(F.col("x"), F.col("c"), "q")).select(
        pearson_from_parts("p").alias("p"), pearson_from_parts("q").alias("q")).first()
    assert got["p"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert got["q"] is None


def test_ols_matches_numpy_and_is_null_when_singular(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(300, 3))
    y = 1.5 + X @ np.array([0.5, -2.0, 0.25]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(v), *map(float, r)) for v, r in zip(y, X)], "y double, a double, b double, c double")
    got = {r["term"]: r["coefficient"] for r in ols_fit(df, "y", ["a", "b", "c"]).collect()}
    beta = np.linalg.lstsq(np.column_stack([np.ones(300), X]), y, rcond=None)[0]
    for term, value in zip(["intercept", "a", "b", "c"], beta):
        assert got[term] == pytest.approx(value, abs=1e-8)
    collinear = df.withColumn("c", F.col("a") * 2)
    assert all(r["coefficient"] is None for r in ols_fit(collinear, "y", ["a", "b", "c"]).collect())


def test_precipitation_text(spark):
    df = spark.createDataFrame([("T",), (" t ",), ("0.00",), ("0.12",), ("abc",), (None,), ("-1",)], "p string")
    got = [(r[0], r[1], r[2]) for r in df.select("p", precipitation_class("p"), precipitation_amount("p")).collect()]
    assert got == [("T", "trace", 0.0), (" t ", "trace", 0.0), ("0.00", "dry", 0.0), ("0.12", "wet", 0.12),
                   ("abc", "unknown", None), (None, "unknown", None), ("-1", "unknown", -1.0)]
    bands = spark.createDataFrame([(59,), (-3,), (None,)], "m bigint").select(floor_band("m", 10)).collect()
    assert [r[0] for r in bands] == [50, -10, None]


def test_store_versions_keep_prior_readable(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("job")
    first = store.publish({"job": spark.createDataFrame([(1, "a")], "job_id int, job_title string")})
    store.publish({"job": store.read("job").withColumn("job_title", F.lit("b"))})
    assert store.read("job").collect() == [(1, "b")]
    assert spark.read.parquet(first["job"]).collect() == [(1, "a")]
    assert store.versions("job").count() == 2


def test_a_large_table_is_dealt_out_to_tasks_of_bounded_size(spark):
    rows = spark.range(0, 10_000, numPartitions=1)
    assert deal_out(rows, "id", each=10_000).rdd.getNumPartitions() == 1
    dealt = deal_out(rows, "id", each=500)
    assert dealt.rdd.getNumPartitions() == 20 and dealt.distinct().count() == 10_000
    assert max(dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 1_000


def test_workload_counts_distinct_values_without_copying_the_fact_for_each(spark):
    # Made-up cleanings, with repeats and NULLs.
    fact = spark.createDataFrame(
        [(1, 10, 5, "2020-01-02"), (1, 10, 5, "2020-01-02"), (1, 10, 6, "2020-01-01"), (1, None, 6, "2019-01-01"),
         (1, 11, None, None), (2, None, None, None), (None, 12, 5, "2021-01-01")],
        "employee_id bigint, transaction_id bigint, room_id bigint, cleaned_on string")
    report = employee_workload(fact)
    assert {tuple(r) for r in report.collect()} == {
        (1, 2, 2, "2019-01-01", "2020-01-02"), (2, 0, 0, None, None), (None, 1, 1, "2021-01-01", "2021-01-01")}
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_keys_of_a_join_are_checked_on_its_two_sides(spark):
    # Made-up managers and sites: repeated and missing keys on either side.
    heads = spark.createDataFrame([("IT", "a"), ("IT", "a"), ("IT", "b"), ("HR", "a"), ("HR", None), ("HR", "c"), (None, "d"),
                                   ("Law", "e")], "name string, mgr string")
    sites = spark.createDataFrame([(1, "IT"), (2, "IT"), (2, "HR"), (3, "HR"), (None, "HR"), (4, "Law"), (5, "Law")],
                                  "dept int, name string")
    whole, few = heads.join(sites, "name"), checks.joined_rows_to_check(heads, sites, "name", "mgr", "dept")

    def report(rows):
        return sorted(tuple(r) for r in checks.primary_key_report({"t": rows}, {"t": ("dept", "mgr")}).collect())
    assert report(few) == report(whole) and len(report(whole)) == 7
    sound = checks.joined_rows_to_check(heads.filter("name = 'Law'"), sites.filter("name = 'Law'"), "name", "mgr", "dept")
    assert sound.count() == 0
