"""Cleaning warehouse: facility cleaning records from staging to a star schema.

Nine staging tables (complexes, staff, protocol steps, high-touch spots,
buildings, floors, rooms, frequencies and the cleaning schedule) are copied
into an operational store with declared types, checked for key and reference
breaks (reported, never blocking), and turned into eight dimensions and one
wide fact table.

Semantics kept on purpose: the fact reads the operational tables, not the
dimensions; protocol is matched on ``step_id`` (not its key), so a repeated
step multiplies facts; floor and building come from the room, not from the
schedule row.  With ``join_complex=False`` the complex table gets no join
condition, so every fact pairs with every complex (the fact as originally
specified); the default joins each building to its own complex.

Scale notes.  The dimension side of the fact is assembled first: rooms are
joined to floors, buildings and complexes (all far smaller than the
schedule), so the large schedule meets each dimension in exactly one join.
Small dimensions broadcast from their measured size.  Steps and frequencies have few
values, each in a large part of the schedule; dealt out by them, the schedule would fill a few
tasks, so these two are counted first and broadcast if they are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators import checks
from starforge.operators.modeling import broadcast_few, build_dimension
from starforge.operators.rows import spread
from starforge.sources.store import TableStore
from starforge.sources.tables import conform
from starforge.specs import TableSpec, fk, schema

# Operational tables, parents before children.
ODS: dict[str, TableSpec] = {spec.name: spec for spec in [
    TableSpec("complex", schema("complex_id string, complex_name string"), ("complex_id",),
              required=("complex_id",), unique=("complex_id",)),
    TableSpec("employee", schema("employee_id bigint, first_name string, last_name string, "
                                 "badge_status string, work_from string"), ("employee_id",)),
    TableSpec("protocol", schema("protocol_id bigint, step_id bigint, step_name string"), ("protocol_id",)),
    TableSpec("hightouchareas", schema("spot_id bigint, high_touch_area string"), ("spot_id",)),
    TableSpec("frequency", schema("frequency_id bigint, frequency bigint"), ("frequency_id",)),
    TableSpec("facility", schema("building_id bigint, building_name string, sqft string, complex_id string"),
              ("building_id",), (fk("complex_id", "complex"),)),
    TableSpec("floors", schema("floor_id bigint, floor_name string, building_id bigint"), ("floor_id",),
              (fk("building_id", "facility"),)),
    TableSpec("rooms", schema("room_id bigint, room_name string, floor_id bigint, building_id bigint, "
                              "total_area string, cleaned_area string"), ("room_id",),
              (fk("floor_id", "floors"), fk("building_id", "facility"))),
    TableSpec("cleaningschedule", schema(
        "transaction_id bigint, step_id bigint, cleaned_on string, frequency_id bigint, building_id bigint, "
        "floor_id bigint, room_id bigint, employee_id bigint, spot_id bigint, test_value bigint, "
        "efficiency bigint"), ("transaction_id",),
        (fk("frequency_id", "frequency"), fk("building_id", "facility"), fk("floor_id", "floors"),
         fk("room_id", "rooms"), fk("employee_id", "employee"), fk("spot_id", "hightouchareas"))),
]}

# Dimension name -> (operational table, columns).
DIMENSIONS: dict[str, tuple[str, list[str]]] = {
    "dimemployee": ("employee", ["employee_id", "first_name", "last_name"]),
    "dimprotocol": ("protocol", ["step_id", "step_name"]),
    "dimhightouchareas": ("hightouchareas", ["spot_id", "high_touch_area"]),
    "dimfrequency": ("frequency", ["frequency_id", "frequency"]),
    "dimroom": ("rooms", ["room_id", "room_name"]),
    "dimfloors": ("floors", ["floor_id", "floor_name"]),
    "dimfacility": ("facility", ["building_id", "building_name"]),
    "dimcomplex": ("complex", ["complex_id", "complex_name"]),
}

FACT_COLUMNS = [
    "transaction_id", "employee_id", "first_name", "last_name", "step_id", "step_name", "spot_id",
    "high_touch_area", "frequency_id", "frequency", "room_id", "room_name", "floor_id", "floor_name",
    "building_id", "building_name", "complex_id", "complex_name", "sqft", "total_area", "cleaned_area",
    "test_value", "efficiency", "cleaned_on"]
FACT_TABLE = "facttable_cleaningschedule"


def load_ods(staging: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging tables fitted to the declared layouts, every row kept.

    Columns bind by name; fractional measures become whole numbers rounded
    half away from zero.  Nothing is deduplicated or dropped: breaks are the
    business of ``constraint_report``.
    """
    return {name: conform(staging[name], spec) for name, spec in ODS.items()}


REFERENCES = [checks.Reference(name, ref.columns, ref.parent, ref.parent_columns)
              for name, spec in ODS.items() for ref in spec.foreign_keys]


def constraint_report(ods: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, check, key_value, rows): key breaks and references pointing nowhere.

    ``check`` is 'primary_key' or 'foreign_key:<column>'.  The report never
    stops a load.
    """
    pk = checks.primary_key_report(ods, {n: s.primary_key for n, s in ODS.items()}).select(
        "table_name", F.lit("primary_key").alias("check"), "key_value",
        F.col("occurrences").alias("rows"))
    refs = checks.foreign_key_report(ods, REFERENCES).select(
        "table_name", F.concat(F.lit("foreign_key:"), F.col("column_name")).alias("check"),
        "key_value", "rows")
    return pk.unionByName(refs)


def dimensions(ods: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight distinct-row dimensions."""
    return {name: build_dimension(ods[source], columns) for name, (source, columns) in DIMENSIONS.items()}


def _room_hierarchy(ods: Mapping[str, DataFrame], join_complex: bool) -> DataFrame:
    """Rooms with their floor, building and complex attributes (the fact's dimension side)."""
    r = ods["rooms"].select("room_id", "room_name", F.col("floor_id").alias("_r_floor"),
                            F.col("building_id").alias("_r_building"), "total_area", "cleaned_area")
    fl = ods["floors"].select("floor_id", "floor_name")
    fa = ods["facility"].select("building_id", "building_name", "sqft",
                                F.col("complex_id").alias("_fa_complex"))
    c = ods["complex"].select("complex_id", "complex_name")
    rooms = (r.join(fl, F.col("_r_floor") == F.col("floor_id"))
             .join(fa, F.col("_r_building") == F.col("building_id")))
    if join_complex:
        return rooms.join(c, F.col("_fa_complex") == F.col("complex_id"))
    # No condition: every room row pairs with every complex.
    return rooms.crossJoin(c)


def cleaning_fact(ods: Mapping[str, DataFrame], join_complex: bool = True) -> DataFrame:
    """The wide cleaning fact: each schedule row with all its dimension attributes.

    One output row per matching combination; a missing match drops the
    schedule row and NULL keys match nothing.
    """
    s = ods["cleaningschedule"].select(
        "transaction_id", F.col("employee_id").alias("_s_employee"), F.col("step_id").alias("_s_step"),
        F.col("spot_id").alias("_s_spot"), F.col("frequency_id").alias("_s_frequency"),
        F.col("room_id").alias("_s_room"), "test_value", "efficiency", "cleaned_on")
    e = ods["employee"].select("employee_id", "first_name", "last_name")
    p = broadcast_few(ods["protocol"].select("step_id", "step_name"))
    h = ods["hightouchareas"].select("spot_id", "high_touch_area")
    f = broadcast_few(ods["frequency"].select("frequency_id", "frequency"))
    rooms = _room_hierarchy(ods, join_complex)
    return (s.join(e, F.col("_s_employee") == F.col("employee_id"))
            .join(p, F.col("_s_step") == F.col("step_id"))
            .join(h, F.col("_s_spot") == F.col("spot_id"))
            .join(f, F.col("_s_frequency") == F.col("frequency_id"))
            .join(rooms, F.col("_s_room") == F.col("room_id"))
            .select(*FACT_COLUMNS))


def efficiency_by_building(fact: DataFrame) -> DataFrame:
    """Per building: fact rows, mean efficiency and total test value."""
    return fact.groupBy("building_id", "building_name").agg(
        F.count(F.lit(1)).alias("transactions"), F.avg("efficiency").alias("avg_efficiency"),
        F.sum("test_value").alias("total_test_value"))


def employee_workload(fact: DataFrame) -> DataFrame:
    """Per employee: distinct transactions and rooms, first and last cleaning day.

    Each fact row gives its transaction, with the day, and its room.  These are dealt out to all tasks and
    made distinct there, so no task sorts a large part of the fact and a busy employee is shared by many.
    """
    day, none = F.col("cleaned_on"), F.lit(None).cast("string")
    seen = fact.select("employee_id", F.inline(F.array(
        F.struct(F.lit("transaction").alias("kind"), F.col("transaction_id").alias("id"), day.alias("day")),
        F.struct(F.lit("room").alias("kind"), F.col("room_id").alias("id"), none.alias("day")))))
    distinct = spread(seen, "employee_id", "kind", "id").groupBy("employee_id", "kind", "id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return distinct.groupBy("employee_id").agg(
        F.count(F.when(F.col("kind") == "transaction", F.col("id"))).alias("transactions"),
        F.count(F.when(F.col("kind") == "room", F.col("id"))).alias("rooms"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def late_rooms(schedule: DataFrame, frequency: DataFrame) -> DataFrame:
    """Per room and frequency: cleaning days, and gaps between them that are longer than the frequency allows.

    ``frequency`` is the most days from one cleaning to the next.  Days are made distinct before they are
    put in order, so a room has a row for each day at most.  Time before the first and after the last day isn't judged.
    """
    days = (schedule.select("room_id", "frequency_id", F.to_date("cleaned_on").alias("day")).na.drop().distinct())
    order = Window.partitionBy("room_id", "frequency_id").orderBy("day")
    gaps = days.withColumn("gap", F.date_diff("day", F.lag("day").over(order)))
    allowed = frequency.select(F.col("frequency_id").alias("_id"), "frequency").distinct()
    return gaps.join(allowed, F.col("frequency_id") == F.col("_id"), "left").groupBy("room_id", "frequency_id", "frequency").agg(
        F.count(F.lit(1)).alias("cleaning_days"), F.count(F.when(F.col("gap") > F.col("frequency"), 1)).alias("late_gaps"),
        F.max("gap").alias("longest_gap"))


def skipped_steps(schedule: DataFrame, protocol: DataFrame) -> DataFrame:
    """Per room and step of the protocol: cleaning days, how many of them lack the step, and when it was last done.

    The report has a row for each room and step, also where the room never had the step.  A protocol has few steps.
    """
    days = schedule.select("room_id", "step_id", "cleaned_on").filter("room_id is not null and cleaned_on is not null").distinct()
    rooms = days.select("room_id", "cleaned_on").distinct().groupBy("room_id").agg(F.count(F.lit(1)).alias("cleaning_days"))
    done = days.groupBy(F.col("room_id").alias("_room"), F.col("step_id").alias("_step")).agg(
        F.count(F.lit(1)).alias("_done"), F.max("cleaned_on").alias("last_done"))
    steps = protocol.select("step_id").na.drop().distinct()
    return (rooms.crossJoin(steps).join(done, (F.col("room_id") == F.col("_room")) & (F.col("step_id") == F.col("_step")), "left")
            .select("room_id", "step_id", "cleaning_days",
                    (F.col("cleaning_days") - F.coalesce("_done", F.lit(0))).alias("skipped_days"), "last_done"))


def _counts(spark: SparkSession, written: Mapping[str, str]) -> DataFrame:
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, path in written.items()]
    return checks.union_all(frames)


def load_operational_store(spark: SparkSession, staging: Mapping[str, DataFrame], store_root: str) -> DataFrame:
    """Copy the nine staging tables into the store, report breaks, and carry on.

    Tables are written parents first and published together with the
    violation report (one row per table, check and offending value).  Returns (table_name, row_count, violations) read back from what
    was stored.  A rerun publishes a fresh identical version.
    """
    ods = load_ods(staging)
    store = TableStore(spark, store_root)
    written = {name: store.write_version(name, df) for name, df in ods.items()}
    stored = {name: spark.read.parquet(path) for name, path in written.items()}
    report_path = store.write_version("constraint_violations", constraint_report(stored))
    store.commit({**written, "constraint_violations": report_path})
    report = spark.read.parquet(report_path)
    violations = report.groupBy("table_name").agg(F.sum("rows").alias("violations"))
    return (_counts(spark, written).join(violations, "table_name", "left")
            .select("table_name", F.col("row_count").cast("bigint").alias("row_count"),
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


def build_warehouse(spark: SparkSession, store_root: str) -> DataFrame:
    """Build the eight dimensions and the fact from the stored operational tables.

    Reads the current operational versions, writes the dimensions and then
    the fact (which reads the operational tables, not the dimensions), and
    publishes all nine together.  Returns (table_name, row_count).
    """
    store = TableStore(spark, store_root)
    ods = {name: store.read(name) for name in ODS}
    tables = dimensions(ods)
    tables[FACT_TABLE] = cleaning_fact(ods)
    written = store.publish(tables)
    return _counts(spark, written).select("table_name", F.col("row_count").cast("bigint").alias("row_count"))
