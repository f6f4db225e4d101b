"""Monthly HR reports from the dated job history, as sweeps over the ends of stints.

A stint becomes two events: the first month that it covers and the first one that it no longer does.
Running totals of the events give every month's figures, so the work grows with the number of
stints, not with the months that they last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.hr import read_staging

STINT = ["emp_id", "start_dt", "end_dt", "department_nm", "salary"]


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def _later(month: str | Column, months: int = 1) -> Column:
    return F.add_months(month, months)


def covered_months(stints: DataFrame) -> DataFrame:
    """Stints with ``first`` and ``last``, the first and last month on whose first day they are active.

    Months end with that of the latest ``start_dt``.  Stints that cover no first day of a month are left out.
    """
    final = stints.agg(_month(F.max("start_dt"))).first()[0]
    first = F.when(F.dayofmonth("start_dt") == 1, F.col("start_dt")).otherwise(_later(_month("start_dt")))
    return (stints.withColumn("first", first).withColumn("last", F.least(_month("end_dt"), F.lit(final).cast("date")))
            .filter("first <= last and end_dt is not null"))


def merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (``first``, ``last``) of each key with those joined that overlap or adjoin.

    Equal spans are dropped first, so one key has no more rows than there are pairs of months.
    """
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.select(*keys, "first", "last").distinct()
               .withColumn("_new", F.coalesce((F.col("first") > _later(reach)).cast("int"), F.lit(1)))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return islands.groupBy(*keys, "_island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_island")


def payroll_by_month(stints: DataFrame) -> DataFrame:
    """month, department_nm, employees and yearly_pay of the stints active on each month's first day.

    Rows alike in all columns of ``STINT`` are one stint.  An employee with several stints in a department counts
    once; the pay of all of them counts.  Departments without an active stint in a month have no row.
    """
    spans = covered_months(stints.select(*STINT).distinct())
    people = merged(spans, ["emp_id", "department_nm"])

    def events(df: DataFrame, employees: Column, pay: Column, paid: Column) -> DataFrame:
        both = F.array(*[F.struct(month.alias("month"), F.lit(sign).alias("sign")) for month, sign in
                         ((F.col("first"), 1), (_later("last"), -1))])
        return (df.select("department_nm", employees.alias("e"), pay.alias("p"), paid.alias("n"), F.explode(both).alias("at"))
                .select("department_nm", "at.month", *[(F.col(name) * F.col("at.sign")).cast("bigint").alias(name) for name in "epn"]))

    none = F.lit(0)
    moves = (events(people, F.lit(1), none, none)
             .union(events(spans, none, F.coalesce(F.col("salary").cast("bigint"), none), F.col("salary").isNotNull().cast("int")))
             .groupBy("department_nm", "month").agg(*[F.sum(name).alias(name) for name in "epn"]))
    order = Window.partitionBy("department_nm").orderBy("month")  # one row for each month
    totals = moves.select("department_nm", "month", F.lead("month").over(order).alias("until"), *[
        F.sum(name).over(order).alias(name) for name in "epn"]).filter("e > 0")
    months = F.explode(F.sequence("month", _later("until", -1), F.expr("interval 1 month")))
    return totals.select(months.alias("month"), "department_nm", F.col("e").alias("employees"),
                         F.when(F.col("n") > 0, F.col("p")).alias("yearly_pay"))


def turnover_by_month(stints: DataFrame) -> DataFrame:
    """month, department_nm, hired, moved_in, moved_out and departed, from one month's first day to the next.

    Who comes from, or goes to, no department at all was hired or has departed; the others moved.
    """
    spans = covered_months(stints.select("emp_id", "department_nm", "start_dt", "end_dt").distinct())
    final = stints.agg(_month(F.max("start_dt"))).first()[0]
    places, careers = merged(spans, ["emp_id", "department_nm"]), merged(spans, ["emp_id"])

    def ends(df: DataFrame, *keys: str) -> DataFrame:
        both = F.array(F.struct(F.col("first").alias("month"), F.lit(True).alias("comes")),
                       F.struct(_later("last").alias("month"), F.lit(False).alias("comes")))
        return df.select("emp_id", *keys, F.explode(both).alias("at")).select("emp_id", *keys, "at.*")

    outside = ends(careers).withColumn("outside", F.lit(True))
    moves = (ends(places, "department_nm").join(outside, ["emp_id", "month", "comes"], "left")
             .filter(F.col("month") <= F.lit(final).cast("date")))
    new, comes = F.col("outside").isNotNull(), F.col("comes")
    kinds = {"hired": comes & new, "moved_in": comes & ~new, "moved_out": ~comes & ~new, "departed": ~comes & new}
    return moves.groupBy("month", "department_nm").agg(*[F.count(F.when(kind, 1)).alias(name) for name, kind in kinds.items()])


# -- jobs over a source folder (spark, source_dir) -> DataFrame ------------------

def payroll_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees and yearly pay of each department on the first day of every month."""
    return payroll_by_month(read_staging(spark, source_dir))


def turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hires, moves and departures of each department and month."""
    return turnover_by_month(read_staging(spark, source_dir))
