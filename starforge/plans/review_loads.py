"""Loads of the reviews warehouse: from a dirty store, in several deliveries, and over earlier builds."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.checks import union_all
from starforge.operators.cleaning import judge_rows, quarantined, tally
from starforge.operators.modeling import build_dimension
from starforge.plans.reviews import DIMENSION_KEYS, DIMENSIONS, FACT_COLUMNS, ReviewStore, build_warehouse, review_fact
from starforge.session import work_folder
from starforge.sources.store import TableStore

TABLES = [*DIMENSIONS, "fact_table"]
#: Source tables that the fact is made of, with the columns that it needs.
FACT_SOURCES = {"review": FACT_COLUMNS, "reviewer": ["user_id"], "business": ["business_id"]}


def load_clean(source: ReviewStore, store: TableStore) -> DataFrame:
    """Build the eight dimensions and the fact so that their keys and references hold, and store them.

    Of dimension rows that share a key, the first one by their other columns stays.  The fact has each distinct review
    whose ids are all in their dimensions.  The rows set aside go to the table ``quarantine``.
    Returns table_name, row_count (rows stored) and set_aside.
    """
    judged, written, parents = {}, {}, {}
    for name in TABLES:
        if name == "fact_table":
            fact = source.table("review", FACT_COLUMNS).distinct()
            judged[name] = judge_rows(fact, FACT_COLUMNS[:3], parents=parents, unique=False)
        elif name in DIMENSION_KEYS:
            judged[name] = judge_rows(source.dimension(name), DIMENSION_KEYS[name])
        else:
            judged[name] = source.dimension(name).withColumns({"kept": F.lit(1), "set_aside": F.lit(0), "rule": F.lit(None).cast("string")})
        judged[name] = judged[name].checkpoint()
        written[name] = store.write_version(name, judged[name].filter("kept = 1").drop("kept", "set_aside", "rule"))
        if name in DIMENSION_KEYS:
            parents[DIMENSION_KEYS[name][0]] = (source.spark.read.parquet(written[name]), DIMENSION_KEYS[name])
    written["quarantine"] = store.write_version("quarantine", union_all([quarantined(*table) for table in judged.items()]))
    store.commit(written)
    return tally(judged)


def load_delivery(number: int, new: Mapping[str, DataFrame], earlier: Mapping[str, DataFrame], store: TableStore) -> None:
    """Add what a delivery brings to the stored dimensions and fact, so that they equal a build from all rows so far.

    ``new`` and ``earlier`` hold the source tables' rows of this delivery and of those before it.  Stored rows aren't written again.
    The fact gains new reviews, and earlier ones whose user or business comes only now.
    A delivery is known by its number: once loaded, it adds nothing.
    """
    spark = store.spark
    if store.exists("deliveries") and not store.read("deliveries").filter(F.col("delivery") == number).isEmpty():
        return
    added = {}
    for name, (source, columns) in DIMENSIONS.items():
        rows = build_dimension(new[source], columns)
        if store.exists(name):
            stored = store.read(name).select(*[F.col(column).alias(f"_{column}") for column in columns])
            same = [F.col(column).eqNullSafe(F.col(f"_{column}")) for column in columns]
            rows = rows.join(stored, same, "left_anti")
        added[name] = rows
    now, before = ({name: tables[name].select(*columns) for name, columns in FACT_SOURCES.items()} for tables in (new, earlier))
    users, businesses = before["reviewer"].union(now["reviewer"]), before["business"].union(now["business"])
    added["fact_table"] = union_all([
        review_fact(now["review"], users, businesses), review_fact(before["review"], now["reviewer"], businesses),
        review_fact(before["review"], before["reviewer"], now["business"])])
    written = {name: store.write_version(name, rows) for name, rows in added.items()}
    counts = union_all([spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_added"))
                        .select(F.lit(name).alias("table_name"), F.lit(number).alias("delivery"), "rows_added") for name, path in written.items()])
    written["deliveries"] = store.write_version("deliveries", counts)
    store.commit(written, adding=True)


# -- jobs over a source folder (spark, source_dir) -> DataFrame ------------------

def clean_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store what is usable of a dirty review store; returns rows stored and set aside for each table."""
    return load_clean(ReviewStore(spark, source_dir), TableStore(spark, work_folder(spark, "reviews-clean", source_dir)))


def append_job(spark: SparkSession, source_dir: str, until: str = "2020-01-01") -> DataFrame:
    """Load what is dated before ``until`` (and all undated tables), then the rest; returns the rows that each added."""
    dated = {"review": "date", "tip": "date", "precipitation": "date", "temperature": "date", "reviewer": "member_since"}
    source, first, second = ReviewStore(spark, source_dir), {}, {}
    for name in {table for table, _ in DIMENSIONS.values()}:
        rows = source.table(name)
        early = F.coalesce(F.col(dated[name]) < F.lit(until).cast("date"), F.lit(False)) if name in dated else F.lit(True)
        first[name], second[name] = rows.filter(early), rows.filter(~early)
    store = TableStore(spark, f"{work_folder(spark, 'reviews-deliveries', source_dir)}/{uuid.uuid4().hex}")
    load_delivery(1, first, {name: rows.limit(0) for name, rows in first.items()}, store)
    load_delivery(2, second, first, store)
    return store.read("deliveries")


def prune_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse twice, remove the outdated copies, and count what is left of each table.

    Both builds go to a folder of their own: a job removes only copies that it made itself.
    """
    store = TableStore(spark, f"{work_folder(spark, 'reviews-pruned', source_dir)}/{uuid.uuid4().hex}")
    for _ in range(2):
        build_warehouse(spark, ReviewStore(spark, source_dir), store)
    store.remove_outdated(TABLES)
    return union_all([store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(store.copies(name)).cast("bigint").alias("copies_left")) for name in TABLES])
