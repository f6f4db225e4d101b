"""Physical plan properties: no Python in the hot path, filters at the scan, no stray cross joins."""

import os

from starforge.plans import cleaning, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reviews.business_ratings_job(spark, _folder()))
    review_scan = [line for line in plan.splitlines() if "review.parquet" in line][0]
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:bigint,date:date>" in review_scan
    assert "text:" not in plan and "useful" not in plan


def _shuffled(df, column: str) -> list[str]:
    """The shuffles of the plan that deal rows out by ``column``."""
    return [line for line in _plan(df).splitlines() if "Exchange hashpartitioning" in line and column in line]


def test_a_schedule_is_not_dealt_out_by_its_few_steps_and_frequencies(spark):
    ods = cleaning.load_ods({name: spark.createDataFrame([], spec.schema) for name, spec in cleaning.ODS.items()})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = cleaning.cleaning_fact({name: df.repartition(2) for name, df in ods.items()}, join_complex=False)
        assert _shuffled(fact, "_s_spot")
        assert not _shuffled(fact, "_s_step") and not _shuffled(fact, "_s_frequency")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
