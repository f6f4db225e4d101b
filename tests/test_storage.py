"""Stored tables and stream progress outlive a session; tables can be folders of part files."""

import os
import shutil
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

from starforge.plans import reviews
from starforge.session import checkpoint_root
from starforge.sources.store import TableStore
from starforge.streaming import jobs

OTHER_SESSION = """
import sys
from starforge.session import build_session, work_folder
from starforge.sources.store import TableStore
from starforge.streaming import jobs
spark = build_session("local[2]", conf={"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
print("ROWS", TableStore(spark, work_folder(spark, "reviews", sys.argv[2])).read("dim_tip").count(),
      jobs.fact_stream_job(spark, sys.argv[2]).count())
"""


def test_another_session_finds_tables_and_resumes_streams(spark, data_root, scratch_dir):
    for name in ("review", "reviewer", "business", "tip"):
        (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
         .repartition(2).write.parquet(os.path.join(scratch_dir, f"{name}.parquet")))
    tips = reviews.dim_tip_table(spark, scratch_dir).count()
    facts = jobs.fact_stream_job(spark, scratch_dir).count()
    assert facts == reviews.fact_table(spark, scratch_dir).count() > 0
    assert jobs.tip_stream_job(spark, scratch_dir).count() == tips
    assert jobs.daily_stars_job(spark, scratch_dir).count() > 0
    done = subprocess.run([sys.executable, "-c", OTHER_SESSION, checkpoint_root(spark), scratch_dir],
                          capture_output=True, text=True, timeout=300)
    assert f"ROWS {tips} {facts}" in done.stdout, done.stderr[-2000:]


def test_replace_returns_its_own_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = store.replace("t", spark.range(1))
    second = store.replace("t", spark.range(2))
    assert (first.count(), second.count(), store.read("t").count()) == (1, 2, 2)


def test_jobs_publish_to_one_store_at_the_same_time(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    with ThreadPoolExecutor(8) as pool:
        sizes = list(pool.map(lambda n: store.replace(f"t{n % 4}", spark.range(n)).count(), range(16)))
    assert sizes == list(range(16))
    assert [store.versions(f"t{n}").count() for n in range(4)] == [4] * 4


def test_streams_read_single_files(spark, data_root, scratch_dir):
    for name in ("review", "reviewer", "business", "tip"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), scratch_dir)
    assert jobs.fact_stream_job(spark, scratch_dir).count() == reviews.fact_table(spark, scratch_dir).count() > 0
    assert jobs.tip_stream_job(spark, scratch_dir).count() == reviews.dim_tip_table(spark, scratch_dir).count() > 0
    assert jobs.daily_stars_job(spark, scratch_dir).count() > 0


def test_weather_report_on_made_up_rows(spark):
    frame = spark.createDataFrame
    report = reviews.weather_report(
        frame([("b1", "u1", "r1", 1), ("b1", "u9", "r2", 1), ("b1", "u1", "r3", 2)],
              "business_id string, user_id string, review_id string, date int"),
        frame([("u1",), ("u1",)], "user_id string"), frame([("b1",)], "business_id string"), {
            "dim_business": frame([("b1", "Inn"), ("b1", "INN")], "business_id string, name string"),
            "dim_user": frame([("u1", "Ann")], "user_id string, name string"),
            "dim_review": frame([("r1", 4), ("r2", 5), ("r3", 1)], "review_id string, stars long"),
            "dim_temperature": frame([(1, 50, 60)], "date int, min long, max long"),
            "dim_precipitation": frame([(1, "T", "0.1")], "date int, precipitation string, precipitation_normal string")})
    # r2's user is unknown, r3's day has no weather; the user sent twice and the second name each double r1.
    assert sorted(map(tuple, report.collect())) == [("INN", "Ann", 4, 50, 60, "T", "0.1")] * 2 + [
        ("Inn", "Ann", 4, 50, 60, "T", "0.1")] * 2
