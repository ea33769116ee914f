"""Probabilities of test statistics, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Two-sided p-value of a t statistic: how likely Student's t lies at least as far from 0. NULL if either is NULL.

    It is the regularised incomplete beta function of dof / (dof + t^2), which Spark's own math library has.
    """
    tail = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                           dof / (dof + t * t), dof / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & dof.isNotNull(), tail.cast("double"))
