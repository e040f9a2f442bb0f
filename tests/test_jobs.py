"""Jobs write tables that reruns replace, and incremental jobs end equal to
the full report."""

import datetime as dt
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from partnerlens.operators.lifecycle import order_current_state
from partnerlens.operators.referrals import affiliate_dimension, monthly_earnings
from partnerlens.plans import jobs, reports
from partnerlens.operators.history import delivered_rows
from partnerlens.plans.refresh import (
    earnings_rows, land_batch, landed_rows, merge_loads, refresh_monthly_earnings, replay_loads)
from partnerlens.plans.sinks import current_table
from partnerlens.sources import Tables
from tests.conftest import data_dir


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_rerun_replaces_report_table(spark):
    tables = data_dir("sf0.001")
    table = name("earnings")
    jobs.run_report(spark, "monthly_earnings", tables, table)
    jobs.run_report(spark, "monthly_earnings", tables, table)
    expected = reports.monthly_earnings(spark, tables)
    assert same_rows(current_table(spark, table).select(*expected.columns), expected)


def test_parameters_reach_the_report(spark):
    tables = data_dir("sf0.001")
    table = name("earnings")
    jobs.run_report(spark, "monthly_earnings", tables, table, since="2019-01-01",
                    excluded_campaigns=[0, 100])
    got = current_table(spark, table)
    assert got.where(F.col("report_month") < "2019-01-01").count() == 0
    assert got.where(F.col("campaign_id") == 100).count() == 0


def test_clean_ledger_partitioned_and_rerunnable(spark):
    tables = data_dir("odd")
    table = name("ledger")
    jobs.write_clean_ledger(spark, tables, table)
    jobs.write_clean_ledger(spark, tables, table)
    got = current_table(spark, table)
    actions = Tables(spark, tables).actions
    assert got.count() == actions.select("internal_id").distinct().count()
    assert "booking_month" in got.columns


def test_registry_split(spark):
    tables = data_dir("odd")
    quarantine, clean = name("quarantine"), name("registry")
    jobs.write_registry(spark, tables, quarantine, clean)
    flagged = reports.affiliate_registry_issues(spark, tables)
    affiliates = Tables(spark, tables).affiliate_infos
    assert 0 < flagged.count() < affiliates.count()
    assert same_rows(current_table(spark, quarantine), flagged)
    assert same_rows(current_table(spark, clean),
                     affiliates.join(flagged.select("affiliate_id"), "affiliate_id", "left_anti").select(*affiliates.columns))


def test_order_snapshot_merge_is_idempotent(spark):
    tables = data_dir("sf0.001")
    log = Tables(spark, tables).action_log
    years = [log.where(F.year("updated_at") == y) for y in range(2014, 2022)]
    table = name("orders")
    for batch_id in (*range(len(years)), 7, 2):  # the last and an older batch run again
        jobs.merge_order_snapshot_table(spark, table, years[batch_id], batch_id, merge_every=3)
    expected = order_current_state(log.where(F.year("updated_at").between(2014, 2021)))
    assert same_rows(jobs.order_snapshot_table(spark, table).select(*expected.columns), expected)


def test_refresh_equals_full_report(spark):
    tables = data_dir("odd")
    t = Tables(spark, tables)
    dim = affiliate_dimension(t.users, t.affiliate_infos)
    late = F.col("booked_at").between("2016-06-01", "2016-06-30 23:59:59")
    is_new = (F.col("booked_at") >= "2020-01-01") | late
    covered, batch = t.actions.where(~is_new), t.actions.where(is_new)
    stored = monthly_earnings(covered, dim)
    refreshed = refresh_monthly_earnings(stored, covered, batch, dim)
    assert same_rows(refreshed, monthly_earnings(t.actions, dim))


def test_refresh_table_rerun_leaves_it_unchanged(spark):
    tables = data_dir("sf0.001")
    t = Tables(spark, tables)
    is_new = F.col("booked_at") >= "2020-01-01"
    report, landed = name("earn"), name("landed")
    jobs.refresh_monthly_earnings_table(spark, tables, t.actions.where(~is_new), 1, report,
                                        landed)
    for _ in range(2):
        jobs.refresh_monthly_earnings_table(spark, tables, t.actions.where(is_new), 2, report,
                                            landed)
    expected = reports.monthly_earnings(spark, tables)
    assert same_rows(current_table(spark, report).select(*expected.columns), expected)


def test_merging_loads_again_or_together_changes_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    dim = affiliate_dimension(t.users, t.affiliate_infos)
    delivered = delivered_rows(earnings_rows(t.actions), t.action_loads)
    together, apart = name("history"), name("history")
    replay_loads(spark, delivered, together, f"{together}_landed", dim, loads_per_merge=1000)
    replay_loads(spark, delivered, apart, f"{apart}_landed", dim, loads_per_merge=40)
    expected = current_table(spark, together)
    assert expected.count() > 0 and same_rows(current_table(spark, apart).select(*expected.columns), expected)
    first = delivered.agg(F.min("loaded_at")).first()[0]
    rows = delivered.where(F.col("loaded_at") < F.lit(first.isoformat(" ")).cast("timestamp_ntz") + F.expr("INTERVAL 1000 DAYS"))
    merge_loads(spark, rows, 0, apart, f"{apart}_landed", dim)
    last = Window.partitionBy("campaign_id", "report_month").orderBy(F.desc("loaded_at"))
    final = (current_table(spark, together).withColumn("n", F.row_number().over(last)).where("n = 1"))
    batch = monthly_earnings(delivered, dim)
    assert sorted(map(tuple, final.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_refresh_reads_only_touched_months(spark):
    table = name("landed")
    land_batch(Tables(spark, data_dir("sf0.001")).actions, table, 1)
    months = lambda df: {f.split("report_month=")[1][:10] for f in df.inputFiles()}
    rows = landed_rows(spark, table, [dt.date(2019, 3, 1), dt.date(2020, 5, 1)])
    assert months(rows) == {"2019-03-01", "2020-05-01"} < months(current_table(spark, table))


def test_command_line_writes_report(spark):
    table = name("cli")
    jobs.main(["menu_price_variation", "--tables", data_dir("sf0.001"), "--table", table,
               "--param", "threshold=25"])
    got = current_table(spark, table)
    expected = reports.menu_price_variation(spark, data_dir("sf0.001"), threshold=25)
    assert same_rows(got.select(*expected.columns), expected)


def test_checked_ledger_split(spark):
    tables = data_dir("odd")
    quarantine, clean = name("quarantine"), name("ledger")
    jobs.write_checked_ledger(spark, tables, quarantine, clean)
    actions = Tables(spark, tables).actions.distinct()
    flagged = reports.ledger_issues(spark, tables).select("internal_id")
    assert 0 < flagged.count() < actions.count()
    assert same_rows(current_table(spark, quarantine).select("internal_id"), flagged)
    assert same_rows(current_table(spark, clean), actions.join(flagged, "internal_id", "left_anti").select(*actions.columns))
