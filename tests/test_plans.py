"""Physical plans: filters reach the scan, fact tables are scanned once, no
Python runs in any report, and results do not depend on partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from partnerlens.operators.referrals import affiliate_dimension, monthly_earnings
from partnerlens.plans import reports
from partnerlens.sources import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
SKIP = {"referral_tree", "referral_subtree_revenue", "legacy_referral_tree"}  # run jobs while planning


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def report_names():
    return [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
            and getattr(reports, n).__module__ == reports.__name__ and n not in SKIP]


@pytest.mark.parametrize("name", report_names())
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_booking_date_filter_reaches_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(reports.monthly_earnings(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in text.splitlines() if "actions.parquet" in line or
             "FileScan parquet" in line and "booked_at" in line]
    assert any("GreaterThanOrEqual(booked_at" in line for line in scans)
    assert any("EqualTo(action_state,paid)" in line for line in scans)


@pytest.mark.parametrize("name,table", [("active_affiliates", "actions"),
                                        ("order_timeline", "action_log"),
                                        ("order_timeline_network", "action_log"),
                                        ("state_path_counts", "action_log"),
                                        ("state_transition_durations", "action_log")])
def test_fact_table_scanned_once(spark, name, table):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert text.count(f"{table}.parquet") == 1


def test_order_log_is_shuffled_once(spark):
    text = plan_text(reports.order_state_conflicts(spark, data_dir("sf0.001")))
    log = text[:text.index("action_log.parquet")]
    assert log.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark):
    df = reports.grouped_describe(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<menu_price:bigint,bar:string>" in text


def test_result_independent_of_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    dim = affiliate_dimension(t.users, t.affiliate_infos)
    one = monthly_earnings(t.actions.coalesce(1), dim.coalesce(1))
    many = monthly_earnings(t.actions.repartition(13, "internal_id"), dim.repartition(7))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_approximate_active_affiliates_within_tolerance(spark):
    tables = data_dir("sf0.01")
    est = {r.report_month: r.active_markers_est
           for r in reports.active_affiliates_approx(spark, tables).collect()}
    a = Tables(spark, tables).actions
    exact = {r.m: r.n for r in
             a.where((F.col("type") == "action") & (F.col("action_type") == "booking")
                     & (F.col("action_state") == "paid") & F.col("campaign_id").isNotNull()
                     & (F.col("campaign_id") != 0))
             .groupBy(F.trunc("booked_at", "month").alias("m"))
             .agg(F.count_distinct("marker").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_lie_within_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    got = {r.campaign_id: r for r in reports.booking_value_quantiles_approx(spark, tables).collect()}
    a = Tables(spark, tables).actions
    values = (a.where((F.col("type") == "action") & (F.col("action_type") == "booking")
                      & (F.col("action_state") == "paid") & F.col("rate_usd").isNotNull())
              .dropDuplicates(["internal_id"])
              .select("campaign_id", (F.coalesce("action_profit", F.lit(0)).cast("decimal(20,0)")
                                      * F.col("rate_usd") / 100).cast("double").alias("v"))
              .collect())
    groups = {}
    for r in values:
        groups.setdefault(r.campaign_id, []).append(r.v)
    for key, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == pytest.approx(est, rel=1e-12)]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("name", ["binomial_test_two_sided", "binomial_tests_fdr"])
def test_binomial_tests_do_not_rescan_trials(spark, name):
    # the counts (and, for the FDR, the tests) are checkpointed once, so the
    # returned plan reads the checkpoint instead of aggregating the trials again
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "taste_trials.parquet" not in text
