"""Descriptive statistics and exact binomial tests against known values and
brute-force computations in exact arithmetic."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from partnerlens.operators import stats
from partnerlens.plans import reports
from tests.conftest import data_dir


def test_menu_prices_worked_example(spark):
    # the two bars of the descriptive-statistics notebook
    prices = [(1, 300, "first"), (2, 300, "first"), (3, 330, "first"), (4, 370, "first"),
              (1, 100, "second"), (2, 300, "second"), (3, 400, "second"), (4, 500, "second"),
              (5, None, "second"), (1, None, "empty")]
    df = spark.createDataFrame(prices, "menu_position long, menu_price long, bar string")
    got = {r.bar: r for r in stats.describe_with_variation(df, "bar", "menu_price").collect()}
    assert got["first"].n == 4 and got["first"].mu == pytest.approx(325)
    assert got["first"].var == pytest.approx(1100)
    assert got["first"].sd == pytest.approx(33.166248, rel=1e-7)
    assert got["first"].cv_pct == pytest.approx(10.204999, rel=1e-7)
    assert got["first"].is_noisy is False
    assert got["second"].var == pytest.approx(29166.666667, rel=1e-9)
    assert got["second"].cv_pct == pytest.approx(52.548465, rel=1e-7)
    assert got["second"].is_noisy is True
    assert got["empty"].n == 0 and got["empty"].mu is None and got["empty"].cv_pct is None
    assert got["empty"].is_noisy is None


def test_zero_mean_and_single_value_give_null_variation(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", -1.0), ("b", 1.0)], "g string, v double")
    got = {r.g: r for r in stats.describe_with_variation(df, "g", "v").collect()}
    assert got["a"].sd is None and got["a"].cv_pct is None
    assert got["b"].mu == 0 and got["b"].cv_pct is None


def exact_tests(k, n, p):
    p = Fraction(p).limit_denominator(10**6)
    pmf = [math.comb(n, x) * p**x * (1 - p)**(n - x) for x in range(n + 1)]
    greater = sum(pmf[k:])
    two = min(Fraction(1), sum(v for v in pmf if v <= pmf[k] * (1 + Fraction(1, 10**7))))
    return float(greater), float(two)


CASES = [(12, 16, 0.5), (11, 16, 0.5), (13, 16, 0.5), (0, 10, 0.2), (2, 10, 0.2),
         (4, 10, 0.2), (1050, 2000, 0.5), (0, 1, 0.5), (1, 1, 0.5), (7, 7, 0.3),
         (3, 40, 0.01), (200, 300, 0.7)]


def test_binomial_p_values_match_exact_arithmetic(spark):
    counts = spark.createDataFrame([(i, k, n, p) for i, (k, n, p) in enumerate(CASES)],
                                   "experiment_id long, k long, n long, p double")
    got = {r.experiment_id: r for r in stats.binomial_tests(counts, "p").collect()}
    for i, (k, n, p) in enumerate(CASES):
        greater, two = exact_tests(k, n, p)
        assert got[i].p_greater == pytest.approx(greater, rel=1e-11, abs=1e-300)
        assert got[i].p_two_sided == pytest.approx(two, rel=1e-11, abs=1e-300)


def test_published_checks(spark):
    counts = spark.createDataFrame([(1, 12, 16), (2, 11, 16), (3, 13, 16), (4, 1050, 2000)],
                                   "experiment_id long, k long, n long")
    got = {r.experiment_id: r for r in stats.binomial_tests(counts, 0.5).collect()}
    assert got[1].p_greater == pytest.approx(0.0384063720703125, rel=1e-13)
    assert got[1].p_two_sided == pytest.approx(0.076812744140625, rel=1e-13)
    assert got[2].p_greater == pytest.approx(0.1050567626953125, rel=1e-13)
    assert got[3].p_two_sided == pytest.approx(0.021270751953125, rel=1e-13)
    assert got[4].p_greater == pytest.approx(0.013412073120, rel=1e-10)
    assert got[4].p_two_sided == pytest.approx(0.026824146240, rel=1e-10)


def test_pmf_sums_to_one_and_is_symmetric(spark):
    counts = spark.createDataFrame([(1, 3, 16), (2, 0, 0), (3, 100, 5000)],
                                   "experiment_id long, k long, n long")
    pmf = stats.binomial_pmf(counts, "experiment_id", 0.5)
    totals = {r.experiment_id: r.t for r in
              pmf.groupBy("experiment_id").agg(F.sum("pmf").alias("t")).collect()}
    assert all(t == pytest.approx(1.0, abs=1e-12) for t in totals.values())
    sixteen = {r.x: r.pmf for r in pmf.where("experiment_id = 1").collect()}
    assert all(sixteen[x] == pytest.approx(sixteen[16 - x], rel=1e-14) for x in range(17))


def test_tail_region_marks_the_worked_case(spark):
    counts = spark.createDataFrame([(1, 12, 16), (2, 0, 0)], "experiment_id long, k long, n long")
    got = {(r.experiment_id, r.x): r for r in
           stats.binomial_tail_region(counts, "experiment_id", 0.5).collect()}
    assert [x for x in range(17) if got[(1, x)].in_tail_greater] == list(range(12, 17))
    assert [x for x in range(17) if got[(1, x)].in_tail_two_sided] == \
        list(range(0, 5)) + list(range(12, 17))
    assert got[(2, 0)].pmf == 1.0 and got[(2, 0)].in_tail_greater and got[(2, 0)].in_tail_two_sided


def test_benjamini_hochberg_matches_brute_force(spark):
    pvals = [0.01, 0.04, 0.03, 0.04, 0.2, 0.5, 0.001, 0.9, 0.04]
    df = spark.createDataFrame(list(enumerate(pvals)), "experiment_id long, p_value double")
    got = {r.experiment_id: r.q_value for r in stats.benjamini_hochberg(df).collect()}
    m = len(pvals)
    order = sorted(range(m), key=lambda i: pvals[i])
    for i in range(m):
        # tied p-values share the q of the last of them
        last = max(j for j in range(m) if pvals[order[j]] == pvals[i])
        brute = min(min(pvals[order[j]] * m / (j + 1) for j in range(last, m)), 1.0)
        assert got[i] == pytest.approx(brute, rel=1e-12)


def test_counts_over_whole_table(spark):
    tables = data_dir("sf0.001")
    counts = reports.bernoulli_counts(spark, tables)
    trials = spark.read.parquet(f"{tables}/taste_trials.parquet")
    assert counts.agg(F.sum("n")).first()[0] == trials.where("outcome IS NOT NULL").count()


def test_benjamini_hochberg_many_values_with_ties(spark):
    import random
    rng = random.Random(7)
    pool = [0.0, 1.0, 1e-300, 0.05] + [rng.random() ** 3 for _ in range(150)]
    pvals = [rng.choice(pool) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(pvals)), "experiment_id long, p_value double")
    got = {r.experiment_id: r.q_value for r in stats.benjamini_hochberg(df).collect()}
    m = len(pvals)
    ordered = sorted(pvals)
    last_rank = {p: max(i + 1 for i, v in enumerate(ordered) if v == p) for p in set(pvals)}
    suffix = [0.0] * m
    best = float("inf")
    for j in range(m - 1, -1, -1):
        best = min(best, ordered[j] * m / (j + 1))
        suffix[j] = best
    for i, p in enumerate(pvals):
        assert got[i] == pytest.approx(min(suffix[last_rank[p] - 1], 1.0), rel=1e-12, abs=1e-300)
