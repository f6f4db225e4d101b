"""Streaming jobs over a source folder, drained to completion: (spark, source_dir) -> DataFrame.

Each job keeps its sink and checkpoint in a stable folder under the
session's checkpoint directory, so running it again resumes where it
stopped: files already committed are not read twice.  A table can be one file or a
folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import work_folder
from starforge.sources.tables import read_table, table_path
from starforge.streaming.reviews import (
    REVIEW_SCHEMA, TIP_SCHEMA, daily_stars_stream, file_stream, latest_daily_stars, review_fact_stream,
    run_until_caught_up, tip_dimension_stream)


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: str) -> DataFrame:
    """A table's files as a stream.  Spark takes a plain path for a folder; a pattern also matches a single file."""
    folder, _, file = table_path(source_dir, name).rpartition("/")
    return file_stream(spark, f"{folder}/{{{file}}}", schema)


def fact_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the review file into the fact table and return the table."""
    root = work_folder(spark, "stream-review-fact", source_dir)
    reviews = table_stream(spark, source_dir, "review", REVIEW_SCHEMA)
    run_until_caught_up(review_fact_stream(
        reviews, read_table(spark, source_dir, "reviewer", ["user_id"]),
        read_table(spark, source_dir, "business", ["business_id"]),
        f"{root}/fact_table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/fact_table")


def tip_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the tip file into the tip dimension and return it."""
    root = work_folder(spark, "stream-tip-dimension", source_dir)
    tips = table_stream(spark, source_dir, "tip", TIP_SCHEMA)
    run_until_caught_up(tip_dimension_stream(tips, f"{root}/dim_tip", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/dim_tip")


def daily_stars_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the review file into per-date counts and return the latest complete result."""
    root = work_folder(spark, "stream-daily-stars", source_dir)
    reviews = table_stream(spark, source_dir, "review", REVIEW_SCHEMA)
    run_until_caught_up(daily_stars_stream(reviews, f"{root}/daily", f"{root}/checkpoint"))
    return latest_daily_stars(spark, f"{root}/daily")
