"""Reviews warehouse: a star schema of business reviews joined to daily weather.

The operational store holds businesses, users (``reviewer``), reviews, tips,
check-ins, pandemic attributes and two daily weather series.  The job builds
eight distinct-row dimensions and one narrow review fact, then reports how
ratings line up with the day's weather.

Semantics kept on purpose: dimensions are ``SELECT DISTINCT`` over their
columns, so a key is not forced unique; the fact keeps every review row and is
multiplied by repeated users or businesses; weather is joined by date alone,
so a missing day drops a review and a day with two readings doubles it.

Scale notes.  Only the columns a job uses are read.  The weather series are
daily (a few thousand rows whatever the data size) and are joined first, so
they broadcast and drop unmatched reviews before any shuffle.  Business and
user joins are equi-joins that Spark plans as broadcast or sort-merge from
measured sizes; the hot business and hot user are split by AQE's skew-join
handling.  Every aggregate (ratings, medians, distinct users, correlations,
regression moments) is partial-aggregated in each task before its shuffle,
so a business holding a tenth of all reviews is one small partial state per
task, never a single task's whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.numeric import floor_band, precipitation_amount, precipitation_class
from starforge.functions.stats import ols_fit, pearson_from_parts, pearson_parts
from starforge.operators import checks
from starforge.operators.keys import with_surrogate_key
from starforge.operators.modeling import build_dimension, date_range
from starforge.session import work_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table

# Dimension name -> (source table, columns).
DIMENSIONS: dict[str, tuple[str, list[str]]] = {
    "dim_business": ("business", ["business_id", "name"]),
    "dim_user": ("reviewer", ["user_id", "name"]),
    "dim_review": ("review", ["review_id", "date", "stars"]),
    "dim_checkin": ("checkin", ["business_id", "dates"]),
    "dim_covid": ("covid", ["call_to_action_enabled", "covid_banner", "grubhub_enabled",
                            "request_a_quote_enabled", "temporary_closed_until",
                            "virtual_services_offered", "business_id", "delivery_or_takeout",
                            "highlights"]),
    "dim_tip": ("tip", ["compliment_count", "date", "business_id", "user_id"]),
    "dim_precipitation": ("precipitation", ["date", "precipitation", "precipitation_normal"]),
    "dim_temperature": ("temperature", ["date", "min", "max", "normal_min", "normal_max"]),
}
FACT_COLUMNS = ["business_id", "user_id", "review_id", "stars", "date"]

# Dimensions whose declared key the schema names (and the check looks at).
DIMENSION_KEYS = {"dim_business": ["business_id"], "dim_user": ["user_id"], "dim_review": ["review_id"]}


class ReviewStore:
    """The operational store of one source folder, read column-pruned."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.source_dir, name, columns)

    def dimension(self, name: str) -> DataFrame:
        source, columns = DIMENSIONS[name]
        return build_dimension(self.table(source), columns)

    def fact(self) -> DataFrame:
        return review_fact(self.table("review", FACT_COLUMNS), self.table("reviewer", ["user_id"]),
                           self.table("business", ["business_id"]))


def review_fact(review: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose user and business exist; one row per matching combination.

    Plain inner joins, not semi joins: a user or business present twice in
    the store doubles its reviews, exactly as the fact is defined.
    """
    u = users.select(F.col("user_id").alias("_u_id"))
    b = businesses.select(F.col("business_id").alias("_b_id"))
    return (review.join(b, F.col("business_id") == F.col("_b_id"))
            .join(u, F.col("user_id") == F.col("_u_id"))
            .select(*FACT_COLUMNS))


def _weather(fact: DataFrame, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Fact rows combined with every temperature and precipitation row of their date."""
    t = temperature.select(F.col("date").alias("_t_date"), "min", "max")
    p = precipitation.select(F.col("date").alias("_p_date"), "precipitation", "precipitation_normal")
    return (fact.join(t, F.col("date") == F.col("_t_date"))
            .join(p, F.col("date") == F.col("_p_date")))


def stars_weather(fact: DataFrame, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Stars of every fact review with that day's temperature and precipitation."""
    return _weather(fact, temperature, precipitation).select(
        "stars", "min", "max", "precipitation", "precipitation_normal")


def weather_report(review: DataFrame, users: DataFrame, businesses: DataFrame,
                   dims: dict[str, DataFrame]) -> DataFrame:
    """Business name, user name, stars (from the review dimension) and the day's weather.

    The rows are those of the review fact (reviews with a known user and
    business).  Weather comes first: two small tables, before any large shuffle.
    Known businesses and users are matched with their names before they meet the
    reviews.  As those names are read back from a checkpoint, each join has a
    shuffle of its own on both sides, and Spark can split a hot business or user.
    """
    rated = _weather(review.select("business_id", "user_id", "review_id", "date"),
                     dims["dim_temperature"], dims["dim_precipitation"])

    def named(known: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
        return known.select(key).join(dimension.select(key, F.col("name").alias(name)), key).checkpoint()

    return (rated.join(named(businesses, dims["dim_business"], "business_id", "business_name"), "business_id")
            .join(named(users, dims["dim_user"], "user_id", "user_name"), "user_id")
            .join(dims["dim_review"].select("review_id", "stars"), "review_id")
            .select("business_name", "user_name", "stars", "min", "max", "precipitation", "precipitation_normal"))


def review_temperature(dim_review: DataFrame, dim_temperature: DataFrame) -> DataFrame:
    """Every distinct review with each temperature reading of its date."""
    t = dim_temperature.select(F.col("date").alias("temperature_date"), "min", "max", "normal_min", "normal_max")
    return (dim_review.join(t, F.col("date") == F.col("temperature_date"))
            .select("review_id", F.col("date").alias("review_date"), "stars", "temperature_date",
                    "min", "max", "normal_min", "normal_max"))


def daily_weather(dim_temperature: DataFrame, dim_precipitation: DataFrame) -> DataFrame:
    """Each day's temperature readings paired with its precipitation readings."""
    p = dim_precipitation.select(F.col("date").alias("_p_date"), "precipitation", "precipitation_normal")
    return (dim_temperature.join(p, F.col("date") == F.col("_p_date"))
            .select("date", "min", "max", "normal_min", "normal_max", "precipitation", "precipitation_normal"))


def weather_coverage(fact: DataFrame, dim_temperature: DataFrame, dim_precipitation: DataFrame) -> DataFrame:
    """Fact dates lacking a temperature or precipitation reading, with their fact rows.

    Fact rows are counted per date first, so only one row per date meets
    the two (tiny) weather date sets.
    """
    per_date = fact.groupBy("date").agg(F.count(F.lit(1)).alias("fact_rows"))
    t = dim_temperature.select(F.col("date").alias("_t_date")).distinct()
    p = dim_precipitation.select(F.col("date").alias("_p_date")).distinct()
    joined = (per_date.join(t, F.col("date") == F.col("_t_date"), "left")
              .join(p, F.col("date") == F.col("_p_date"), "left"))
    no_t, no_p = F.col("_t_date").isNull(), F.col("_p_date").isNull()
    missing = (F.when(no_t & no_p, F.lit("both")).when(no_t, F.lit("temperature"))
               .when(no_p, F.lit("precipitation")))
    return (joined.select("date", missing.alias("missing"), F.col("fact_rows").cast("bigint").alias("fact_rows"))
            .filter(F.col("missing").isNotNull()))


def business_ratings(fact: DataFrame) -> DataFrame:
    """Per business: fact rows, mean stars, first and last review date."""
    return fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.avg("stars").alias("avg_stars"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def top_businesses(fact: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` businesses with the most fact rows, ties by business_id.

    Counts are aggregated first; the top-k is Spark's distributed
    take-ordered, so only ``limit`` rows per task reach the final merge.
    """
    counts = fact.groupBy("business_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    order = [F.col("fact_rows").desc(), F.col("business_id").asc_nulls_last()]
    top = counts.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "business_id", F.col("fact_rows").cast("bigint").alias("fact_rows"))


# A check-in time exactly as the lists write it.
CHECKIN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def checkin_times(dim_checkin: DataFrame) -> DataFrame:
    """One row per business and check-in time of its comma-separated list.

    Pieces are trimmed; empty pieces are skipped; a piece that is not a
    valid ``yyyy-MM-dd HH:mm:ss`` time gives NULL.  Each list is split by its
    own task, so a half-megabyte list is just a longer explode.
    """
    pieces = dim_checkin.select("business_id", F.explode(F.split("dates", ",")).alias("_piece"))
    t = F.trim(F.col("_piece"))
    parsed = F.when(t.rlike(CHECKIN_TIME_PATTERN), F.expr("try_cast(trim(_piece) AS timestamp_ntz)"))
    return pieces.filter(t != "").select("business_id", parsed.alias("checkin_time"))


def stars_by_precipitation(rows: DataFrame) -> DataFrame:
    """Review count and mean stars per kind of precipitation (trace, dry, wet, unknown)."""
    return (rows.groupBy(precipitation_class("precipitation").alias("precip_class"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def stars_by_temperature(rows: DataFrame) -> DataFrame:
    """Review count and mean stars per ten-degree band of the day's maximum."""
    return (rows.groupBy(floor_band("max", 10).alias("max_band"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))


def tip_summary(dim_tip: DataFrame) -> DataFrame:
    """Per business: distinct tips, compliments received, first and last tip date."""
    return dim_tip.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"), F.sum("compliment_count").alias("compliments"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def user_keys(reviewer: DataFrame) -> DataFrame:
    """Dense 1..n keys for the distinct non-NULL user ids, in code point order."""
    ids = reviewer.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return with_surrogate_key(ids, "user_key", ["user_id"], key_type="bigint")


# Relative standard error of the distinct-user sketch: 4096 registers (about
# 3 KB of state per business), typical error 1.7%.
DISTINCT_USERS_RSD = 0.02


def approx_distinct_users(fact: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per business."""
    return fact.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))


def approx_median_stars(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median stars per business (rank error at most n / accuracy)."""
    rated = fact.filter(F.col("stars").isNotNull())
    return rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("stars", 0.5, accuracy).cast("bigint").alias("median_stars"))


def weather_correlation(rows: DataFrame) -> DataFrame:
    """Pearson correlation of stars with max, min and the precipitation amount."""
    measures = {"max": F.col("max"), "min": F.col("min"),
                "precipitation": precipitation_amount("precipitation")}
    parts = []
    for name, column in measures.items():
        parts += pearson_parts(F.col("stars"), column, name)
    moments = rows.agg(*parts)
    stacked = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"{name}_n").alias("n"),
                                 pearson_from_parts(name).alias("correlation")) for name in measures])
    return moments.select(F.explode(stacked).alias("m")).select(
        "m.measure", F.col("m.n").cast("bigint").alias("n"), "m.correlation")


def stars_weather_regression(rows: DataFrame) -> DataFrame:
    """Least-squares fit of stars on max, min and precipitation amount, one row per term."""
    data = rows.select("stars", "max", "min", precipitation_amount("precipitation").alias("precipitation"))
    return ols_fit(data, "stars", ["max", "min", "precipitation"])


def weather_effect_study(fact: DataFrame, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Does weather move ratings?  Stars by weather condition, adjusted for the business.

    Busy businesses differ in both rating and review dates, so a raw average
    per weather condition mixes business effects into weather effects.  Each
    review is therefore compared with its own business's mean stars; for
    every condition (precipitation kind, ten-degree band of the maximum
    temperature) the report gives the raw mean, the mean deviation from the
    business mean, its standard error and t statistic, and whether the
    deviation differs from zero at the 5% level (|t| > 1.96).

    All reviews of a day share its weather and whatever else happened that day, so days, not reviews, are the
    independent observations behind the standard error.  A condition seen on one day has none.

    Reviews are summed by business and day first: the busiest business then has one row for each day.
    """
    sums = [F.sum(name).alias(name) for name in ("n", "stars")]
    days = (fact.filter(F.col("stars").isNotNull()).groupBy("business_id", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    means = days.groupBy(F.col("business_id").alias("_b_id")).agg((F.sum("stars") / F.sum("n")).alias("_mean"))
    adjusted = (days.join(means, F.col("business_id") == F.col("_b_id")).groupBy("date")
                .agg(*sums, F.sum(F.col("stars") - F.col("n") * F.col("_mean")).alias("dev")))
    conditions = F.array(
        F.struct(F.lit("precipitation").alias("factor"),
                 precipitation_class("precipitation").alias("level")),
        F.struct(F.lit("max_temperature_band").alias("factor"),
                 floor_band("max", 10).cast("string").alias("level")),
    )
    by_day = (_weather(adjusted, temperature, precipitation).select(F.explode(conditions).alias("c"), "date", "n", "stars", "dev")
              .groupBy("c.factor", "c.level", "date").agg(*sums, F.sum("dev").alias("dev")))
    n, dev = F.col("n"), F.col("dev")
    stats = by_day.groupBy("factor", "level").agg(
        F.sum("n").alias("reviews"), F.sum("stars").alias("_stars"), F.sum("dev").alias("_dev"), F.count(F.lit(1)).alias("_days"),
        F.sum(dev * dev).alias("_dd"), F.sum(dev * n).alias("_dn"), F.sum(n * n).alias("_nn"))
    mean = F.col("_dev") / F.col("reviews")
    spread = F.greatest(F.lit(0.0), F.col("_dd") - 2 * mean * F.col("_dn") + mean * mean * F.col("_nn"))
    se = F.when(F.col("_days") >= 2, F.sqrt(spread * F.try_divide(F.col("_days"), F.col("_days") - 1)) / F.col("reviews"))
    t = F.when(se > 0, F.try_divide(mean, se))
    return stats.select("factor", "level", F.col("reviews").cast("bigint").alias("reviews"), (F.col("_stars") / F.col("reviews")).alias("avg_stars"),
                        mean.alias("avg_vs_business"), se.alias("std_error"), t.alias("t_stat"),
                        F.coalesce(F.abs(t) > 1.96, F.lit(False)).alias("significant"))


def ods_validation(review: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Repeated ids in business, reviewer and review, and review ids pointing nowhere.

    Returns (check, key_value, rows); NULL ids are neither repeated nor orphans.
    """
    def repeated(df: DataFrame, column: str, check: str) -> DataFrame:
        return (df.filter(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
                .select(F.lit(check).alias("check"), F.col(column).alias("key_value"), "rows"))

    def orphan(column: str, parent: DataFrame, check: str) -> DataFrame:
        return (checks.orphans(review, parent, [column], [column])
                .select(F.lit(check).alias("check"), F.col(column).alias("key_value"), "rows"))

    return checks.union_all([
        repeated(businesses, "business_id", "repeated_business"),
        repeated(users, "user_id", "repeated_user"),
        repeated(review, "review_id", "repeated_review"),
        orphan("user_id", users, "orphan_user"),
        orphan("business_id", businesses, "orphan_business"),
    ]).select("check", "key_value", F.col("rows").cast("bigint").alias("rows"))


def dimension_key_report(dims: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL declared keys of the business, user and review dimensions."""
    return checks.primary_key_report(dims, DIMENSION_KEYS)


def build_warehouse(spark: SparkSession, store: ReviewStore, target: TableStore) -> DataFrame:
    """Rebuild the eight dimensions and the fact, store them, return their row counts.

    Dimensions are written before the fact and all nine versions are
    published together, replacing earlier versions whole; a first run with no
    prior tables works the same.  Row counts are read back from the stored
    tables.
    """
    tables = {name: store.dimension(name) for name in DIMENSIONS}
    tables["fact_table"] = store.fact()
    written = target.publish(tables)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, path in written.items()]
    return checks.union_all(counts).select("table_name", F.col("row_count").cast("bigint").alias("row_count"))


# -- jobs over a source folder (spark, source_dir) -> DataFrame ------------------

def _stored(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return TableStore(spark, work_folder(spark, "reviews", source_dir)).replace(name, df)


def _dim_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _stored(spark, source_dir, name, ReviewStore(spark, source_dir).dimension(name))
    job.__name__ = f"{name}_table"
    job.__doc__ = f"Store the {name} dimension, distinct rows of its source columns, and return it."
    return job


dim_business_table = _dim_job("dim_business")
dim_user_table = _dim_job("dim_user")
dim_review_table = _dim_job("dim_review")
dim_checkin_table = _dim_job("dim_checkin")
dim_covid_table = _dim_job("dim_covid")
dim_tip_table = _dim_job("dim_tip")
dim_precipitation_table = _dim_job("dim_precipitation")
dim_temperature_table = _dim_job("dim_temperature")


def fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the review fact and return it."""
    return _stored(spark, source_dir, "fact_table", ReviewStore(spark, source_dir).fact())


def _dims(store: ReviewStore, *names: str) -> dict[str, DataFrame]:
    return {n: store.dimension(n) for n in names}


def weather_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ReviewStore(spark, source_dir)
    return weather_report(store.table("review", FACT_COLUMNS), store.table("reviewer", ["user_id"]),
                          store.table("business", ["business_id"]),
                          _dims(store, "dim_business", "dim_user", "dim_review",
                                "dim_temperature", "dim_precipitation"))


def _stars_weather(store: ReviewStore) -> DataFrame:
    return stars_weather(store.fact(), store.dimension("dim_temperature"),
                         store.dimension("dim_precipitation"))


def stars_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stars_weather(ReviewStore(spark, source_dir))


def temperature_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_range(ReviewStore(spark, source_dir).dimension("dim_temperature"))


def review_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_range(ReviewStore(spark, source_dir).dimension("dim_review"))


def precipitation_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_range(ReviewStore(spark, source_dir).table("precipitation", ["date"]))


def review_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ReviewStore(spark, source_dir)
    return review_temperature(store.dimension("dim_review"), store.dimension("dim_temperature"))


def daily_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ReviewStore(spark, source_dir)
    return daily_weather(store.dimension("dim_temperature"), store.dimension("dim_precipitation"))


def weather_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ReviewStore(spark, source_dir)
    return weather_coverage(store.fact(), store.dimension("dim_temperature"),
                            store.dimension("dim_precipitation"))


def business_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return business_ratings(ReviewStore(spark, source_dir).fact())


def top_businesses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_businesses(ReviewStore(spark, source_dir).fact())


def checkin_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkin_times(ReviewStore(spark, source_dir).dimension("dim_checkin"))


def stars_by_precipitation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stars_by_precipitation(_stars_weather(ReviewStore(spark, source_dir)))


def stars_by_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stars_by_temperature(_stars_weather(ReviewStore(spark, source_dir)))


def tip_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tip_summary(ReviewStore(spark, source_dir).dimension("dim_tip"))


def user_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_keys(ReviewStore(spark, source_dir).table("reviewer", ["user_id"]))


def approx_distinct_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_users(ReviewStore(spark, source_dir).fact())


def approx_median_stars_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_median_stars(ReviewStore(spark, source_dir).fact())


def weather_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_correlation(_stars_weather(ReviewStore(spark, source_dir)))


def stars_weather_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stars_weather_regression(_stars_weather(ReviewStore(spark, source_dir)))


def weather_effect_study_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ReviewStore(spark, source_dir)
    return weather_effect_study(store.fact(), store.dimension("dim_temperature"),
                                store.dimension("dim_precipitation"))


def ods_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the validation report as a table and return it."""
    store = ReviewStore(spark, source_dir)
    report = ods_validation(store.table("review", ["review_id", "user_id", "business_id"]),
                            store.table("reviewer", ["user_id"]), store.table("business", ["business_id"]))
    target = TableStore(spark, work_folder(spark, "reviews-validation", source_dir))
    target.publish({"ods_validation": report})
    return target.read("ods_validation")


def dimension_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ReviewStore(spark, source_dir)
    return dimension_key_report(_dims(store, *DIMENSION_KEYS))


def warehouse_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, ReviewStore(spark, source_dir),
                           TableStore(spark, work_folder(spark, "reviews-warehouse", source_dir)))


def fact_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact table, read back in full after a warehouse build."""
    target = TableStore(spark, work_folder(spark, "reviews-warehouse", source_dir))
    build_warehouse(spark, ReviewStore(spark, source_dir), target)
    return target.read("fact_table")
