"""Streams resume after a stop without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from starforge.plans import reviews
from starforge.streaming.reviews import (REVIEW_SCHEMA, TIP_SCHEMA, daily_stars_stream, file_stream,
                                         latest_daily_stars, review_fact_stream, run_until_caught_up,
                                         tip_dimension_stream)


def _land(df, folder, parts):
    """Split ``df`` into ``parts`` Parquet files in ``folder`` (named in arrival order)."""
    rows = df.withColumn("_part", F.abs(F.hash("*")) % parts)
    for i in range(parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/batch{i:03d}")


def test_fact_and_rollup_streams_resume_exactly(spark, scratch_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = reviews.ReviewStore(spark, src)
    review = spark.read.parquet(f"{src}/review.parquet")
    staged = f"{scratch_dir}/staged"
    _land(review, staged, 4)
    landing = f"{scratch_dir}/landing"
    users, business = store.table("reviewer", ["user_id"]), store.table("business", ["business_id"])

    def run_once():
        stream = file_stream(spark, landing, REVIEW_SCHEMA, "*.parquet", files_per_batch=1)
        run_until_caught_up(review_fact_stream(stream, users, business, f"{scratch_dir}/fact", f"{scratch_dir}/ck1"))
        stream = file_stream(spark, landing, REVIEW_SCHEMA, "*.parquet", files_per_batch=1)
        run_until_caught_up(daily_stars_stream(stream, f"{scratch_dir}/daily", f"{scratch_dir}/ck2"))

    os.makedirs(landing)
    for i in range(2):
        for f in os.listdir(f"{staged}/batch{i:03d}"):
            if f.endswith(".parquet"):
                os.link(f"{staged}/batch{i:03d}/{f}", f"{landing}/b{i}_{f}")
    run_once()
    for i in range(2, 4):
        for f in os.listdir(f"{staged}/batch{i:03d}"):
            if f.endswith(".parquet"):
                os.link(f"{staged}/batch{i:03d}/{f}", f"{landing}/b{i}_{f}")
    run_once()
    run_once()
    expected = sorted(store.fact().collect())
    assert sorted(spark.read.parquet(f"{scratch_dir}/fact").collect()) == expected
    daily = {r["date"]: (r["reviews"], r["stars_sum"]) for r in latest_daily_stars(spark, f"{scratch_dir}/daily").collect()}
    exact = {r[0]: (r[1], r[2]) for r in review.groupBy("date").agg(F.count(F.lit(1)), F.sum("stars")).collect()}
    assert daily == exact


def test_tip_stream_drops_late_copies(spark, scratch_dir):
    # Made-up tips: the third arrives later and repeats the first except for its text.
    first = spark.createDataFrame([("u1", "b1", "nice", None, 2), ("u2", "b1", None, None, 0)], TIP_SCHEMA)
    late = spark.createDataFrame([("u1", "b1", "nice (edited)", None, 2)], TIP_SCHEMA)
    landing = f"{scratch_dir}/tips"
    first.coalesce(1).write.parquet(f"{landing}/a")
    out, ck = f"{scratch_dir}/dim_tip", f"{scratch_dir}/ck"
    run_until_caught_up(tip_dimension_stream(file_stream(spark, f"{landing}/a", TIP_SCHEMA), out, ck))
    late.coalesce(1).write.parquet(f"{landing}/b")
    for f in os.listdir(f"{landing}/b"):
        if f.endswith(".parquet"):
            os.link(f"{landing}/b/{f}", f"{landing}/a/late-{f}")
    run_until_caught_up(tip_dimension_stream(file_stream(spark, f"{landing}/a", TIP_SCHEMA), out, ck))
    assert spark.read.parquet(out).count() == 2
