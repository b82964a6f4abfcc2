"""Welch's unequal-variance t-test as column arithmetic over per-group moments.

The test never sees raw rows: a grouped aggregate produces count, mean and
sample variance of each sample, and these expressions finish the statistic.
The two-sided p-value is the regularized incomplete beta function
``I_x(dof/2, 1/2)`` with ``x = dof / (dof + t^2)``, evaluated by the Commons
Math library that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_sided_t_p(t: Column, dof: Column) -> Column:
    """Two-sided Student-t tail probability; null for null input.  A failed evaluation fails the job."""
    x = dof / (dof + t * t)
    tail = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & dof.isNotNull(), tail).cast("double")


def welch_columns(n_a: Column, mean_a: Column, var_a: Column,
                  n_b: Column, mean_b: Column, var_b: Column) -> dict[str, Column]:
    """``t`` (a minus b), Welch-Satterthwaite ``dof`` and ``se``.

    Null when either sample has fewer than two rows or the standard error is 0.
    """
    u_a = var_a / n_a
    u_b = var_b / n_b
    se2 = u_a + u_b
    ok = (n_a >= 2) & (n_b >= 2) & se2.isNotNull() & (se2 > 0)
    se = F.when(ok, F.sqrt(se2))
    t = F.when(ok, (mean_a - mean_b) / se)
    dof = F.when(ok, se2 * se2 / (u_a * u_a / (n_a - 1) + u_b * u_b / (n_b - 1)))
    return {"t": t, "dof": dof, "se": se}
