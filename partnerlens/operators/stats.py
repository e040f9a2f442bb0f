"""Grouped descriptive statistics and exact binomial tests over many groups.

Descriptive statistics are algebraic aggregates (count, mean, sample
variance), so Spark combines them map-side and a group of any size costs one
partial row per task.  Binomial tests first reduce trials to (k, n) per
experiment, compute each distinct (n, k, p) once over its exploded support
with the closed-form pmf, and join the p-values back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.binomial import binom_pmf, explode_range
from partnerlens.session import checkpoint_root

# Relative slack when comparing probabilities for the two-sided test, so that
# rounding never drops the mirror outcome of the observed count.
TWO_SIDED_SLACK = 1e-7


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _clean_value(value: str) -> F.Column:
    """The measure as a double, with NaN treated as missing."""
    v = F.col(value).cast("double")
    return F.when(F.isnan(v), F.lit(None)).otherwise(v)


def grouped_describe(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per group: n (non-missing values), mean, sample variance and deviation."""
    v = _clean_value(value)
    return (df.groupBy(*_keys(keys))
            .agg(F.count(v).alias("n"), F.avg(v).alias("mu"),
                 F.var_samp(v).alias("var"), F.stddev_samp(v).alias("sd")))


def _cv(sd: str = "sd", mu: str = "mu") -> F.Column:
    """100 x sd / mu, keeping mu's sign; NULL when mu is 0 or sd is missing."""
    return F.when(F.col(mu) != 0, F.lit(100.0) * F.col(sd) / F.col(mu))


def coefficient_of_variation(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per group, 100 times the sample deviation over the mean."""
    k = _keys(keys)
    return grouped_describe(df, k, value).select(*k, _cv().alias("cv_pct"))


def noisy_metric_flag(df: DataFrame, keys: str | Sequence[str], value: str,
                      threshold: float = 30.0) -> DataFrame:
    """Flags groups whose coefficient of variation exceeds ``threshold`` percent."""
    k = _keys(keys)
    return (coefficient_of_variation(df, k, value)
            .withColumn("is_noisy", F.col("cv_pct") > F.lit(float(threshold))))


def describe_with_variation(df: DataFrame, keys: str | Sequence[str], value: str,
                            threshold: float = 30.0) -> DataFrame:
    """Descriptive statistics, coefficient of variation and noise flag together."""
    k = _keys(keys)
    return (grouped_describe(df, k, value)
            .withColumn("cv_pct", _cv())
            .withColumn("is_noisy", F.col("cv_pct") > F.lit(float(threshold))))


def outliers(df: DataFrame, keys: str | Sequence[str], value: str,
             z_limit: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``z_limit`` sample deviations from their
    group's mean, with the group's mean, deviation and the row's z-score.

    Statistics are aggregated per group and joined back on the key, so a large
    group is never held by one task; adaptive execution splits it in the join.
    """
    k = _keys(keys)
    stats = (grouped_describe(df, k, value).select(*k, "mu", "sd")
             .where(F.col("sd").isNotNull() & (F.col("sd") > 0)))
    v = _clean_value(value)
    return (df.where(v.isNotNull()).join(stats, k, "inner")
            .withColumn("z", (v - F.col("mu")) / F.col("sd"))
            .where(F.abs(v - F.col("mu")) > F.lit(float(z_limit)) * F.col("sd")))


# ---------------------------------------------------------------------------
# binomial tests
# ---------------------------------------------------------------------------

def bernoulli_counts(trials: DataFrame, keys: str | Sequence[str] = "experiment_id",
                     outcome: str = "outcome") -> DataFrame:
    """Successes k and trials n per experiment; missing outcomes are not trials."""
    o = F.col(outcome)
    return (trials.groupBy(*_keys(keys))
            .agg(F.count(F.when(o == 1, 1)).alias("k"), F.count(o).alias("n")))


def binomial_pmf(counts: DataFrame, keys: str | Sequence[str] = "experiment_id",
                 p: float = 0.5) -> DataFrame:
    """P(X = x) for x in 0..n per experiment, X ~ Binomial(n, p)."""
    k = _keys(keys)
    support = explode_range(counts.select(*k, "n"), F.lit(0), "n", out="x")
    return support.select(*k, F.col("x").cast("int").alias("x"),
                          binom_pmf("n", "x", F.lit(float(p))).alias("pmf"))


def binomial_tail_region(counts: DataFrame, keys: str | Sequence[str] = "experiment_id",
                         p: float = 0.5) -> DataFrame:
    """The support of each experiment with its pmf and whether each outcome is at
    least as extreme as the observed k, one-sided (x >= k) and two-sided."""
    k = _keys(keys)
    pl = F.lit(float(p))
    support = explode_range(counts.select(*k, "k", "n"), F.lit(0), "n", out="x")
    pmf = binom_pmf("n", "x", pl)
    return support.select(
        *k, F.col("x").cast("int").alias("x"), pmf.alias("pmf"),
        (F.col("x") >= F.col("k")).alias("in_tail_greater"),
        (pmf <= binom_pmf("n", "k", pl) * F.lit(1 + TWO_SIDED_SLACK)).alias("in_tail_two_sided"))


def binomial_p_values(cases: DataFrame) -> DataFrame:
    """Exact p-values per distinct (n, k, p) row of ``cases``.

    ``p_greater`` = P(X >= k); ``p_two_sided`` sums P(X = x) over outcomes no
    more likely than k (with a relative slack of 1e-7), capped at 1.  Invalid
    cases (n < 1, k outside 0..n, p outside [0, 1]) give NULL.
    """
    distinct = (cases.select("n", "k", F.col("p").cast("double").alias("p")).distinct()
                .where((F.col("n") >= 1) & F.col("k").between(0, F.col("n"))
                       & F.col("p").between(0.0, 1.0)))
    support = explode_range(distinct, F.lit(0), "n", out="x")
    pmf = binom_pmf("n", "x", "p")
    threshold = binom_pmf("n", "k", "p") * F.lit(1 + TWO_SIDED_SLACK)
    sums = (support.groupBy("n", "k", "p")
            .agg(F.sum(F.when(F.col("x") >= F.col("k"), pmf)).alias("greater"),
                 F.sum(F.when(pmf <= threshold, pmf)).alias("two_sided")))
    return sums.select(
        "n", "k", "p",
        F.when(F.col("k") <= 0, F.lit(1.0))
        .otherwise(F.least(F.coalesce("greater", F.lit(0.0)), F.lit(1.0))).alias("p_greater"),
        F.least(F.coalesce("two_sided", F.lit(0.0)), F.lit(1.0)).alias("p_two_sided"))


def binomial_tests(counts: DataFrame, p: float | str = 0.5) -> DataFrame:
    """Attach exact one- and two-sided p-values to per-experiment (k, n) counts.

    ``p`` is the null proportion, a number or the name of a column.  The
    counts are checkpointed once to the shared checkpoint folder: p-values are
    computed over their distinct (n, k, p) and joined back, and without the
    cut both sides would aggregate the raw trials again.
    """
    p_col = F.col(p) if isinstance(p, str) else F.lit(float(p))
    checkpoint_root(counts.sparkSession)
    with_p = counts.withColumn("_p", p_col.cast("double")).checkpoint()
    pv = binomial_p_values(with_p.select("n", "k", F.col("_p").alias("p")))
    joined = with_p.join(pv.withColumnRenamed("p", "_p"), ["n", "k", "_p"], "left")
    return joined.drop("_p")


def _p_bucket(p: F.Column, per_octave: int = 16, floor_exp: int = 1100) -> F.Column:
    """Order-preserving bucket of a probability on a fixed logarithmic grid.

    Bucket 0 holds p = 0 (and anything below 2^-floor_exp); higher buckets hold
    larger p-values.  The grid does not depend on the data, so the number of
    buckets is bounded whatever the number of tests.
    """
    scaled = F.floor(F.log2(p) * F.lit(per_octave)) + F.lit(floor_exp * per_octave + 1)
    return F.when(p <= 0, F.lit(0)).otherwise(F.greatest(scaled, F.lit(0))).cast("long")


def benjamini_hochberg(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Benjamini-Hochberg q-values: q_(i) = min over j >= i of p_(j) m / j, capped at 1.

    Tests are first counted per distinct p-value (p-values depend only on
    (n, k), so there are far fewer of them than tests).  Ranks and the
    running minimum are then computed without a global sort: distinct
    p-values fall into buckets of a fixed logarithmic grid, per-bucket totals
    (a table bounded by the grid) give each bucket its offset and its
    minimum, and the windows run within buckets in parallel.  Equal p-values
    get equal q-values.

    ``tests`` is checkpointed to the shared checkpoint folder first: the
    ranking reads it from several branches, and without the cut each branch
    would recompute the tests from the raw trials.
    """
    checkpoint_root(tests.sparkSession)
    tests = tests.checkpoint()
    blocks = (tests.where(F.col(p_value).isNotNull())
              .groupBy(p_value).agg(F.count(F.lit(1)).alias("_cnt"))
              .withColumn("_bucket", _p_bucket(F.col(p_value))))
    # rank of the last test with each p-value = tests in lower buckets + running count
    per_bucket = blocks.groupBy("_bucket").agg(F.sum("_cnt").alias("_bucket_cnt"))
    below = (Window.orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = (per_bucket
               .withColumn("_offset", F.sum("_bucket_cnt").over(below) - F.col("_bucket_cnt"))
               .withColumn("_m", F.sum("_bucket_cnt").over(Window.partitionBy())))
    within = (Window.partitionBy("_bucket").orderBy(p_value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (blocks.join(F.broadcast(offsets.select("_bucket", "_offset", "_m")), "_bucket")
              .withColumn("_rank", F.col("_offset") + F.sum("_cnt").over(within))
              .withColumn("_bh", F.col(p_value) * F.col("_m") / F.col("_rank")))
    # running minimum from the largest p-value down: within the bucket, then
    # the minimum over all higher buckets
    bucket_min = ranked.groupBy("_bucket").agg(F.min("_bh").alias("_bmin"))
    above = (Window.orderBy(F.desc("_bucket"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (bucket_min.withColumn("_carry", F.min("_bmin").over(above.rowsBetween(
        Window.unboundedPreceding, -1))).select("_bucket", "_carry"))
    down = (Window.partitionBy("_bucket").orderBy(F.desc(p_value))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    q = (ranked.join(F.broadcast(carried), "_bucket")
         .select(p_value, F.least(F.min("_bh").over(down),
                                  F.coalesce("_carry", F.lit(float("inf"))),
                                  F.lit(1.0)).alias("q_value")))
    return tests.join(q, p_value, "left")
