"""Loads of the HR warehouse from sheets that are dirty, or that come in several deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.checks import union_all
from starforge.operators.cleaning import judge_rows, quarantined, tally
from starforge.operators.keys import append_new_values
from starforge.plans.hr import STAGING, TABLES, HrModel, hr_dataset, read_staging
from starforge.session import work_folder
from starforge.sources.store import TableStore, stored
from starforge.sources.tables import conform

#: References to employees that a row may lose: they become NULL where the manager has no row left.
OPTIONAL = {("emp", "mgr_id"), ("job_history", "mgr_id")}


def load_clean(spark: SparkSession, staging: DataFrame, store: TableStore) -> DataFrame:
    """Build the eleven tables, set aside rows that break their rules, and store the rest.

    Tables are cleaned parents first, so what is stored passes the key, reference and length checks.
    The rows set aside go to the table ``quarantine``.  All twelve become current together.
    Returns table_name, row_count (rows stored) and set_aside.
    """
    model, judged, written = HrModel(staging), {}, {}
    kept: dict[str, DataFrame] = {}
    for name, spec in TABLES.items():
        parents = {",".join(ref.columns): (kept[ref.parent], ref.parent_columns) for ref in spec.foreign_keys
                   if (name, ref.columns[0]) not in OPTIONAL}
        judged[name] = stored(judge_rows(conform(model.table(name), spec), spec.primary_key, spec.max_lengths, parents))
        rows = judged[name].filter("kept = 1").select(*spec.columns)
        if (name, "mgr_id") in OPTIONAL:
            staff = (rows if name == "emp" else kept["emp"]).select(F.col("emp_id").alias("_boss"))
            rows = rows.join(staff, F.col("mgr_id") == F.col("_boss"), "left").withColumn("mgr_id", F.col("_boss")).select(*spec.columns)
        written[name] = store.write_version(name, rows)
        kept[name] = spark.read.parquet(written[name])
    written["quarantine"] = store.write_version("quarantine", union_all([quarantined(*table) for table in judged.items()]))
    store.commit(written)
    return tally(judged)


#: The lookups that take deliveries: their sheet column, key and text column.
LOOKUPS = {"job": ("job_title", "job_id", "job_title"), "education_level": ("education_lvl", "id", "level"),
           "location": ("location", "loc_id", "loc_name")}


def load_lookups(sheet: DataFrame, delivery: int, store: TableStore) -> None:
    """Add the delivery's values that the stored lookups lack, under the keys after the largest one.

    Stored rows keep their keys and aren't written again.  A delivery loaded again adds nothing.
    """
    added = {}
    for name, (source, key, column) in LOOKUPS.items():
        values = sheet.select(F.col(source).alias(column)).distinct()
        stored = store.read(name) if store.exists(name) else None
        added[name] = append_new_values(stored, values, key, column).withColumn("delivery", F.lit(delivery))
    store.append(added)


def lookup_rows(store: TableStore) -> DataFrame:
    """table_name, id, value and the delivery that brought it, for all rows of the stored lookups."""
    return union_all([store.read(name).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.col(column).alias("value"), "delivery")
                      for name, (_, key, column) in LOOKUPS.items()])


def reconcile(sheet: DataFrame, dataset: DataFrame) -> DataFrame:
    """Rows that occur in ``sheet`` and in ``dataset`` (the same columns by place) a different number of times.

    Both are stacked and counted once over all columns, which compares two tables with repeated rows without a join.
    """
    columns = sheet.columns
    tagged = [rows.toDF(*columns).withColumn("sheet_rows", F.lit(one)).withColumn("dataset_rows", F.lit(1 - one))
              for rows, one in ((sheet, 1), (dataset, 0))]
    counts = [F.sum(name).cast("bigint").alias(name) for name in ("sheet_rows", "dataset_rows")]
    return tagged[0].unionByName(tagged[1]).groupBy(*columns).agg(*counts).filter("sheet_rows != dataset_rows")


# -- jobs over a source folder (spark, source_dir) -> DataFrame ------------------

def clean_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store what is usable of a dirty sheet; returns rows stored and set aside for each table."""
    return load_clean(spark, read_staging(spark, source_dir), TableStore(spark, work_folder(spark, "hr-clean", source_dir)))


def lookup_append_job(spark: SparkSession, source_dir: str, until: str = "2000-01-01") -> DataFrame:
    """Load stints that began before ``until``, then all others, into new lookups; returns the lookups' rows."""
    store = TableStore(spark, f"{work_folder(spark, 'hr-lookups', source_dir)}/{uuid.uuid4().hex}")
    sheet = read_staging(spark, source_dir)
    early = F.coalesce(F.col("start_dt") < F.lit(until).cast("date"), F.lit(False))
    load_lookups(sheet.filter(early), 1, store)
    load_lookups(sheet.filter(~early), 2, store)
    return lookup_rows(store)


def reconcile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the sheet that normalizing lost, multiplied or altered."""
    sheet = read_staging(spark, source_dir)
    renamed = {"salary": "amount", "department_nm": "department", "education_lvl": "education level"}
    return reconcile(sheet, hr_dataset(HrModel(sheet)).select(*[renamed.get(name, name) for name in STAGING.columns]))
