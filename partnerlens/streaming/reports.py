"""Streaming reports run to completion over a folder of tables.

Each function streams one table of ``tables_dir`` through its streaming job
with an ``availableNow`` trigger (every file present is processed, in as many
micro-batches as ``max_files_per_trigger`` makes), then returns the report
table.  Checkpoints and tables go to a new folder under the cluster's shared
checkpoint root, so every run starts clean and survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from partnerlens.operators.audits import LEDGER_COLUMNS
from partnerlens.operators.referrals import affiliate_dimension
from partnerlens.plans.sinks import current_table
from partnerlens.session import fresh_checkpoint_path
from partnerlens.sources import Tables, read_stream
from partnerlens.streaming import jobs

EARNINGS_COLUMNS = (
    "campaign_id", "report_month", "children_affs", "non_children_affs", "affs_with_revenue",
    "parents_affs", "children_bookings", "non_children_bookings", "bookings",
    "children_profit", "non_children_profit", "profit", "children_commission",
    "non_children_commission", "commission")


def _run(spark: SparkSession, label: str) -> tuple[str, str]:
    return fresh_checkpoint_path(spark, label), f"{label}_{uuid.uuid4().hex[:12]}"


def streaming_bernoulli_counts(spark: SparkSession, tables_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    run, table = _run(spark, "bernoulli_counts")
    q = jobs.bernoulli_counts_stream(
        read_stream(spark, tables_dir, "taste_trials", max_files_per_trigger), table,
        f"{run}/checkpoint", available_now=True, location_root=f"{run}/tables")
    q.awaitTermination()
    return jobs.running_counts(spark, table)


def streaming_order_current_state(spark: SparkSession, tables_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    run, table = _run(spark, "order_state")
    q = jobs.order_state_stream(
        read_stream(spark, tables_dir, "action_log", max_files_per_trigger), table,
        f"{run}/checkpoint", available_now=True, location_root=f"{run}/tables")
    q.awaitTermination()
    return jobs.running_states(spark, table)


def streaming_ledger_dedup(spark: SparkSession, tables_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    run, table = _run(spark, "clean_ledger")
    q = jobs.ledger_dedup_stream(
        read_stream(spark, tables_dir, "actions", max_files_per_trigger), table,
        f"{run}/checkpoint", available_now=True, location_root=f"{run}/tables")
    q.awaitTermination()
    return current_table(spark, table).select(*LEDGER_COLUMNS)


def streaming_monthly_earnings(spark: SparkSession, tables_dir: str,
                               max_files_per_trigger: int | None = None,
                               static_dir: str | None = None) -> DataFrame:
    """``static_dir`` holds users and affiliate_infos when they are not beside the ledger."""
    run, table = _run(spark, "monthly_earnings")
    t = Tables(spark, static_dir or tables_dir)
    dim = affiliate_dimension(t.users, t.affiliate_infos)
    q = jobs.monthly_earnings_stream(
        read_stream(spark, tables_dir, "actions", max_files_per_trigger), dim, table,
        f"{table}_landed", f"{run}/checkpoint", available_now=True,
        location_root=f"{run}/tables")
    q.awaitTermination()
    return current_table(spark, table).select(*EARNINGS_COLUMNS)
