"""Binomial probabilities as Spark column expressions.

P(X = x) for X ~ Binomial(n, p) is evaluated in log space with the
saddle-point form of C. Loader, "Fast and Accurate Computation of Binomial
Probabilities" (2000):

    log P = stirlerr(n) - stirlerr(x) - stirlerr(n - x)
            - bd0(x, n p) - bd0(n - x, n q) + 0.5 log(n / (2 pi x (n - x)))

with bd0(x, m) = x log(x / m) + m - x written through ``log1p``.  It needs
no factorials, no window and no per-distribution task: every (n, x, p) row is
computed on its own, so supports of any size spread over any number of tasks,
and the result neither overflows nor underflows where the probability itself
is representable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# stirlerr(z) = log(z!) - (z + 1/2) log z + z - log(sqrt(2 pi)); small
# arguments use exact values, larger ones the asymptotic series.
_SMALL = 16
_STIRLERR_SMALL = [
    math.log(math.factorial(z)) - (z + 0.5) * math.log(z) + z - 0.5 * math.log(2 * math.pi)
    for z in range(1, _SMALL)
]


def _col(c: str | Column | float | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def stirlerr(z: Column) -> Column:
    """Error of Stirling's formula for log(z!), for whole z >= 1."""
    zd = z.cast("double")
    z2 = zd * zd
    series = (1.0 / 12 - (1.0 / 360 - (1.0 / 1260 - (1.0 / 1680 - (1.0 / 1188) / z2) / z2)
                          / z2) / z2) / zd
    table = F.array(*[F.lit(v) for v in _STIRLERR_SMALL])
    small = F.element_at(table, F.greatest(F.least(z.cast("int"), F.lit(_SMALL - 1)), F.lit(1)))
    return F.when(z < _SMALL, small).otherwise(series)


def bd0(x: Column, m: Column) -> Column:
    """x log(x / m) + m - x, the deviance term, for x > 0 and m > 0."""
    xd = x.cast("double")
    return xd * F.log1p((xd - m) / m) + m - xd


def binom_pmf(n: str | Column, x: str | Column, p: str | Column | float) -> Column:
    """P(X = x) for X ~ Binomial(n, p), as a double column.

    Handles p = 0 and p = 1 exactly and gives 0 outside 0..n.
    """
    n_c, x_c, p_c = _col(n), _col(x), _col(p).cast("double")
    nd, xd = n_c.cast("double"), x_c.cast("double")
    q_c = F.lit(1.0) - p_c
    general = F.exp(stirlerr(n_c) - stirlerr(x_c) - stirlerr(n_c - x_c)
                    - bd0(x_c, nd * p_c) - bd0(n_c - x_c, nd * q_c)
                    + 0.5 * F.log(nd / (F.lit(2 * math.pi) * xd * (nd - xd))))
    return (F.when((x_c < 0) | (x_c > n_c), F.lit(0.0))
            .when(p_c == 0.0, F.when(x_c == 0, 1.0).otherwise(0.0))
            .when(p_c == 1.0, F.when(x_c == n_c, 1.0).otherwise(0.0))
            .when(x_c == 0, F.exp(nd * F.log1p(-p_c)))
            .when(x_c == n_c, F.exp(nd * F.log(p_c)))
            .otherwise(general))


def explode_range(df: DataFrame, lo: str | Column, hi: str | Column, out: str = "x",
                  chunk: int = 4096, spread: bool = True) -> DataFrame:
    """One row per integer ``out`` in [lo, hi] for each input row (none if lo > hi).

    The range is first cut into chunks of ``chunk`` values; the chunk
    descriptors, which are tiny, are redistributed before they are expanded,
    so one very long range is spread over many tasks instead of being
    materialised as one array in one task.
    """
    lo_c, hi_c = _col(lo).cast("long"), _col(hi).cast("long")
    starts = (df.withColumn("_lo", lo_c).withColumn("_hi", hi_c)
              .where(F.col("_lo") <= F.col("_hi"))
              .withColumn("_start", F.explode(F.sequence(F.col("_lo"), F.col("_hi"),
                                                         F.lit(chunk).cast("long")))))
    if spread:
        starts = starts.repartition(F.xxhash64(*[F.col(c) for c in starts.columns]))
    stop = F.least(F.col("_start") + F.lit(chunk - 1), F.col("_hi"))
    return (starts.withColumn(out, F.explode(F.sequence(F.col("_start"), stop)))
            .drop("_lo", "_hi", "_start"))


def binom_at_least(n: str | Column, k: str | Column, p: str | Column | float) -> Column:
    """P(X >= k) for X ~ Binomial(n, p), as a double column.

    The smaller tail is added up from its largest term on, each term from the one
    before.  Ten standard deviations and a hundred terms on, what is left is beyond
    double precision, so the number of terms grows with the root of n only.
    """
    n_c, k_c, p_c = _col(n).cast("long"), _col(k).cast("long"), _col(p).cast("double")
    q_c = F.lit(1.0) - p_c
    below = k_c <= n_c * p_c  # then 1 - P(n - X >= n - k + 1) is the precise way
    first = F.when(below, n_c - k_c + 1).otherwise(k_c)
    chance = F.when(below, q_c).otherwise(p_c)
    odds = chance / (F.lit(1.0) - chance)
    terms = F.least(n_c - first, F.ceil(10 * F.sqrt(n_c * p_c * q_c)) + 100)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * odds * (n_c - first - i + 1) / (first + i)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    total = binom_pmf(n_c, first, chance) * F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(terms, F.lit(1))), start, add, lambda s: s["sum"])
    return (F.when(k_c <= 0, F.lit(1.0))
            .when((k_c > n_c) | (p_c <= 0), F.lit(0.0))
            .when(p_c >= 1, F.lit(1.0))
            .otherwise(F.least(F.when(below, F.lit(1.0) - total).otherwise(total), F.lit(1.0))))
