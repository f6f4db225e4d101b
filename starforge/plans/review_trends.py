"""Monthly reports that bring facts of different grain together.

Each fact is counted by business and month first, so no join multiplies rows and a busy
business is one row for each month and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.checks import union_all
from starforge.plans.reviews import ReviewStore, checkin_times

KINDS = ["reviews", "tips", "checkins"]


def _month(day: str) -> Column:
    return F.trunc(day, "month").alias("month")


def business_activity(reviews: DataFrame, dim_tip: DataFrame, times: DataFrame) -> DataFrame:
    """business_id, month, and the number of distinct reviews, of tips and of check-ins, 0 where there are none."""
    rows = {"reviews": reviews.select("business_id", _month("date"), "review_id").distinct(), "tips": dim_tip.select("business_id", _month("date")),
            "checkins": times.filter("checkin_time is not null").select("business_id", _month("checkin_time"))}
    counted = [df.groupBy("business_id", "month").agg(*[F.count(F.lit(1)).alias(name) if name == kind else F.lit(0).cast("bigint").alias(name)
                                                        for name in KINDS]) for kind, df in rows.items()]
    return union_all(counted).groupBy("business_id", "month").agg(*[F.sum(name).alias(name) for name in KINDS])


def takeout_trend(fact: DataFrame, covid: DataFrame) -> DataFrame:
    """month, takeout, reviews, businesses and avg_stars.

    ``takeout`` is TRUE if any row of the business says so, FALSE if none of its rows does, NULL if it has none.
    A review counts once, however often it is in ``fact``.
    """
    rated = (fact.select("review_id", "business_id", "date", "stars").distinct().groupBy("business_id", _month("date"))
             .agg(F.count(F.lit(1)).alias("_reviews"), F.count("stars").alias("_rated"), F.sum("stars").alias("_stars")))
    offers = covid.groupBy("business_id").agg(F.max(F.coalesce(F.col("delivery_or_takeout") == "TRUE", F.lit(False))).alias("takeout"))
    return rated.join(offers, "business_id", "left").groupBy("month", "takeout").agg(
        F.sum("_reviews").alias("reviews"), F.count(F.lit(1)).alias("businesses"),
        F.try_divide(F.sum("_stars"), F.sum("_rated")).alias("avg_stars"))


# -- jobs over a source folder (spark, source_dir) -> DataFrame ------------------

def business_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, tips and check-ins of each business and month."""
    store = ReviewStore(spark, source_dir)
    return business_activity(store.table("review", ["review_id", "business_id", "date"]), store.dimension("dim_tip"),
                             checkin_times(store.dimension("dim_checkin")))


def takeout_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and stars by month of businesses with and without delivery or takeout."""
    store = ReviewStore(spark, source_dir)
    known = [store.table(name, [key]).distinct() for name, key in (("reviewer", "user_id"), ("business", "business_id"))]
    fact = store.table("review", ["review_id", "user_id", "business_id", "date", "stars"]).join(known[0], "user_id").join(known[1], "business_id")
    return takeout_trend(fact, store.table("covid", ["business_id", "delivery_or_takeout"]))
