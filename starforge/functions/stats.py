"""Statistics as single-pass aggregate expressions.

Everything here is built from Spark's merge-friendly moment aggregates
(``count``, ``avg``, ``var_pop``, ``covar_pop``), so each statistic is one
partial aggregation per task plus a tiny final merge, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def both_present(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull()


def pearson_parts(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates needed for a guarded Pearson correlation over pairs with both values."""
    keep = both_present(x, y)
    xs, ys = F.when(keep, x.cast("double")), F.when(keep, y.cast("double"))
    return [
        F.count(F.when(keep, F.lit(1))).alias(f"{prefix}_n"),
        F.covar_pop(xs, ys).alias(f"{prefix}_cov"),
        F.var_pop(xs).alias(f"{prefix}_vx"),
        F.var_pop(ys).alias(f"{prefix}_vy"),
    ]


def pearson_from_parts(prefix: str) -> Column:
    """Correlation, NULL when fewer than two pairs or either variance is 0."""
    n, cov = F.col(f"{prefix}_n"), F.col(f"{prefix}_cov")
    vx, vy = F.col(f"{prefix}_vx"), F.col(f"{prefix}_vy")
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, F.try_divide(cov, F.sqrt(vx * vy)))


def ols_fit(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and exactly three regressors.

    Rows with any NULL among ``y`` and ``xs`` are left out.  The fit solves
    the centred normal equations  S b = c  (S the covariance matrix of the
    regressors, c their covariances with y) by Cramer's rule, then sets the
    intercept to mean(y) - b . mean(x).  All of it is one aggregation and one
    projection.  When S is singular (relative determinant below 1e-12, or
    fewer than four rows) the fit is not unique and every coefficient is NULL.

    Returns rows (term, coefficient, n) with terms 'intercept' and ``xs``.
    """
    if len(xs) != 3:
        raise ValueError("ols_fit takes exactly three regressors")
    keep = F.lit(True)
    for c in [y, *xs]:
        keep = keep & F.col(c).isNotNull()
    rows = df.where(keep).select(*[F.col(c).cast("double").alias(c) for c in [y, *xs]])
    names = ["x0", "x1", "x2"]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    for i, xi in enumerate(xs):
        aggs.append(F.avg(xi).alias(f"m{i}"))
        aggs.append(F.covar_pop(xi, y).alias(f"c{i}"))
        for j in range(i, 3):
            aggs.append(F.covar_pop(xi, xs[j]).alias(f"s{i}{j}"))
    moments = rows.agg(*aggs)

    def s(i: int, j: int) -> Column:
        a, b = min(i, j), max(i, j)
        return F.col(f"s{a}{b}")

    def det3(m: list[list[Column]]) -> Column:
        return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
                - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
                + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))

    base = [[s(i, j) for j in range(3)] for i in range(3)]
    det = det3(base)
    scale = F.col("s00") * F.col("s11") * F.col("s22")
    unique = (F.col("n") >= 4) & (scale > 0) & (F.abs(det) > F.lit(1e-12) * scale)
    coefs = []
    for k in range(3):
        replaced = [[F.col(f"c{i}") if j == k else base[i][j] for j in range(3)] for i in range(3)]
        coefs.append(F.when(unique, F.try_divide(det3(replaced), det)).alias(names[k]))
    solved = moments.select("n", "my", "m0", "m1", "m2", *coefs)
    intercept = F.col("my") - F.col("x0") * F.col("m0") - F.col("x1") * F.col("m1") - F.col("x2") * F.col("m2")
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), intercept.alias("coefficient")),
        *[F.struct(F.lit(name).alias("term"), F.col(names[k]).alias("coefficient"))
          for k, name in enumerate(xs)],
    )
    return (solved.select(F.explode(terms).alias("t"), F.col("n"))
            .select(F.col("t.term").alias("term"), F.col("t.coefficient").alias("coefficient"),
                    F.col("n").cast("bigint").alias("n")))
