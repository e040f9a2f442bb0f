"""Held-out accuracy of the 24-month revenue forecast: made two years before
the end of the data, its cohort totals must beat revenue-to-date as a guess."""

from pyspark.sql import functions as F
from partnerlens.operators.referrals import affiliate_dimension
from partnerlens.plans import reports
from partnerlens.sources import Tables
from tests.conftest import data_dir


def test_forecast_covers_every_young_affiliate(spark):
    tables = data_dir("sf0.001")
    out = reports.affiliate_ltv_forecast(spark, tables)
    t = Tables(spark, tables)
    dim = affiliate_dimension(t.users, t.affiliate_infos, "2014-01-01")
    # registered within the 23 months before the last month of data
    young = dim.where((F.col("child_reg_month") > "2018-12-01")
                      & (F.col("child_reg_month") <= "2020-11-01"))
    assert out.count() == young.count()
    assert out.where(F.col("predicted_revenue").isNull()).count() == 0


def test_accuracy_of_held_out_cohorts(spark):
    rows = reports.cohort_ltv_forecast_accuracy(spark, data_dir("sf0.01")).collect()
    assert [r.child_reg_month.year for r in rows] == [2018] * 12
    assert all(r.abs_error >= abs(r.forecast_revenue - float(r.actual_revenue)) - 1e-6 for r in rows)
    ltv = reports.cohort_ltv(spark, data_dir("sf0.01"), max_age=24).groupBy("child_reg_month").agg(F.sum("profit"))
    assert {r.child_reg_month: r.actual_revenue for r in rows}.items() <= dict(ltv.collect()).items()
    if sum(r.affiliates for r in rows) >= 1000:
        assert sum(r.abs_error for r in rows) < sum(float(r.baseline_error) for r in rows)
