"""Tail probabilities of the normal distribution as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_two_sided(z: str | Column) -> Column:
    """The chance of a standard normal value at least |z| away from 0.

    Near 0 the distribution function's power series is used, further out Laplace's
    continued fraction, which stays precise for the smallest probabilities.
    """
    x = F.abs(F.col(z) if isinstance(z, str) else z).cast("double")
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    start = F.struct(x.alias("term"), x.alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * x * x / (2 * i + 1)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    within = F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, add, lambda s: s["sum"])
    beyond = F.aggregate(F.sequence(F.lit(120), F.lit(1)), x, lambda rest, i: x + i / rest)
    return F.when(x < 3, 1 - 2 * density * within).otherwise(2 * density / beyond)
