"""Structured Streaming versions of the review fact and its rollups.

Reviews and tips arrive as Parquet files in a landing folder.  Each job reads
them as a file stream (in file order), keeps its progress in a checkpoint
folder, and writes to a sink that commits each micro-batch exactly once, so a
restart after a stop resumes from the last committed batch and neither loses
nor repeats rows.  ``run_until_caught_up`` drains whatever has landed and
stops (``availableNow``), which is how the batch entry points use them; the
same query objects can run continuously with another trigger.

* ``review_fact_stream``  - stream-static inner joins with users and
  businesses, appended to a Parquet table.  No deduplication, late rows
  included: the final table equals the batch fact.
* ``tip_dimension_stream`` - distinct tips over (count, date, business,
  user).  A copy arriving however late adds no row, so the dedup state has no
  watermark; it lives in the RocksDB state store and grows with the number
  of distinct tips, not with the stream.
* ``daily_stars_stream``  - per-date review counts and star sums.  State is
  one row per calendar day, so no watermark is needed and late rows always
  count; each micro-batch writes the complete result as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.reviews import FACT_COLUMNS, review_fact

REVIEW_SCHEMA = ("review_id string, user_id string, business_id string, stars bigint, useful bigint, "
                 "funny bigint, cool bigint, text string, date date")
TIP_SCHEMA = "user_id string, business_id string, text string, date date, compliment_count bigint"
TIP_COLUMNS = ["compliment_count", "date", "business_id", "user_id"]


def file_stream(spark: SparkSession, folder: str, schema: str, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (files matching ``file_glob``), oldest files first."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def review_fact_stream(reviews: DataFrame, users: DataFrame, businesses: DataFrame,
                       output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append matched reviews to the fact table at ``output``."""
    fact = review_fact(reviews.select(*FACT_COLUMNS), users.select("user_id"),
                       businesses.select("business_id"))
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def tip_dimension_stream(tips: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each tip (count, date, business, user) the first time it is seen."""
    distinct = tips.select(*TIP_COLUMNS).dropDuplicates(TIP_COLUMNS)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_stars_stream(reviews: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-date review counts and star sums; every batch stores the full result.

    Each micro-batch overwrites only its own ``batch_id`` partition, so a
    replayed batch rewrites the same version instead of adding rows.
    """
    totals = reviews.groupBy("date").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.sum("stars").alias("stars_sum"))

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_daily_stars(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete per-date result written by ``daily_stars_stream``."""
    versions = spark.read.parquet(output)
    newest = versions.agg(F.max("batch_id").alias("_newest"))
    return (versions.join(newest, F.col("batch_id") == F.col("_newest"))
            .select("date", F.col("reviews").cast("bigint").alias("reviews"),
                    F.col("stars_sum").cast("bigint").alias("stars_sum"),
                    (F.col("stars_sum") / F.col("reviews")).alias("avg_stars")))
