"""Streaming jobs end equal to their batch reports, whatever the batching,
and a query stopped and restarted from its checkpoint neither loses nor
double-counts rows."""

import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from partnerlens.operators.audits import ledger_replay_dedup
from partnerlens.operators.lifecycle import order_current_state
from partnerlens.operators.referrals import affiliate_dimension, monthly_earnings
from partnerlens.operators.stats import bernoulli_counts
from partnerlens.plans.sinks import current_table
from partnerlens.sources import SCHEMAS, Tables, read_stream
from partnerlens.streaming import jobs
from tests.conftest import data_dir


def split_into_files(spark, tables_dir, name, folder, pieces=4):
    """Write a table as several files in arrival order: rows are dealt out by a
    hash of the whole row, and the files are later read one per micro-batch."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(pieces))
    staging = tempfile.mkdtemp(prefix="partnerlens-staging-")
    for i in range(pieces):
        out = os.path.join(staging, f"{name}_part{i}")
        df.where(part == i).coalesce(1).write.parquet(out)
        produced = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, produced), os.path.join(folder, f"{name}-{i}.parquet"))
    return folder


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def stream_dir(spark):
    folder = tempfile.mkdtemp(prefix="partnerlens-stream-")
    tables = data_dir("sf0.001")
    for name in ("actions", "action_log", "taste_trials"):
        split_into_files(spark, tables, name, folder)
    return folder


def names():
    tag = uuid.uuid4().hex[:8]
    root = tempfile.mkdtemp(prefix="partnerlens-run-")
    return tag, root


def arrivals(stream_dir, name):
    """A new folder into which the files of a table arrive in two goes; each step of the
    loop stands for a run that stopped and was started again from its checkpoint."""
    folder = tempfile.mkdtemp(prefix="partnerlens-arrivals-")
    files = sorted(f for f in os.listdir(stream_dir) if f.startswith(f"{name}-"))
    for part in (files[:1], files[1:]):
        for file in part:
            shutil.copy(os.path.join(stream_dir, file), folder)
        yield folder


def test_bernoulli_counts_stream(spark, stream_dir):
    tag, root = names()
    seen = []
    for folder in arrivals(stream_dir, "taste_trials"):
        jobs.bernoulli_counts_stream(
            read_stream(spark, folder, "taste_trials", 1), f"bern_{tag}", f"{root}/ckpt",
            available_now=True, merge_every=2, location_root=f"{root}/tables").awaitTermination()
        seen.append(jobs.running_counts(spark, f"bern_{tag}").agg(F.sum("n")).first()[0])
    batch = bernoulli_counts(Tables(spark, data_dir("sf0.001")).taste_trials)
    assert same_rows(jobs.running_counts(spark, f"bern_{tag}"), batch)
    assert 0 < seen[0] < seen[1]


def test_order_state_stream(spark, stream_dir):
    tag, root = names()
    for folder in arrivals(stream_dir, "action_log"):
        jobs.order_state_stream(
            read_stream(spark, folder, "action_log", 1), f"orders_{tag}", f"{root}/ckpt",
            available_now=True, merge_every=3, location_root=f"{root}/tables").awaitTermination()
    batch = order_current_state(Tables(spark, data_dir("sf0.001")).action_log)
    assert same_rows(jobs.running_states(spark, f"orders_{tag}").select(*batch.columns), batch)


def test_ledger_dedup_stream_and_replayed_batch(spark, stream_dir):
    tag, root = names()
    table = f"ledger_{tag}"
    for folder in arrivals(stream_dir, "actions"):
        jobs.ledger_dedup_stream(read_stream(spark, folder, "actions", 1), table,
                                 f"{root}/ckpt", available_now=True,
                                 location_root=f"{root}/tables").awaitTermination()
    batch = ledger_replay_dedup(Tables(spark, data_dir("sf0.001")).actions)
    assert same_rows(current_table(spark, table).select(*batch.columns), batch)
    # a fresh query over the same files (as after losing the checkpoint) adds nothing
    q = jobs.ledger_dedup_stream(read_stream(spark, stream_dir, "actions", 2), table,
                                 f"{root}/ckpt2", available_now=True,
                                 location_root=f"{root}/tables")
    q.awaitTermination()
    assert current_table(spark, table).count() == batch.count()


def test_monthly_earnings_stream_with_restart(spark, stream_dir):
    tag, root = names()
    table = f"earn_{tag}"
    t = Tables(spark, data_dir("sf0.001"))
    dim = affiliate_dimension(t.users, t.affiliate_infos)
    for folder in arrivals(stream_dir, "actions"):
        jobs.monthly_earnings_stream(
            read_stream(spark, folder, "actions", 2), dim, table,
            f"{table}_landed", f"{root}/ckpt", available_now=True,
            location_root=f"{root}/tables").awaitTermination()
    batch = monthly_earnings(t.actions, dim)
    assert same_rows(current_table(spark, table).select(*batch.columns), batch)


def test_stream_reads_a_table_that_is_a_folder(spark):
    tag, root = names()
    trials = Tables(spark, data_dir("sf0.001")).taste_trials
    trials.repartition(3).write.parquet(f"{root}/taste_trials.parquet")
    jobs.bernoulli_counts_stream(
        read_stream(spark, root, "taste_trials"), f"folder_{tag}", f"{root}/ckpt",
        available_now=True, location_root=f"{root}/tables").awaitTermination()
    assert same_rows(jobs.running_counts(spark, f"folder_{tag}"), bernoulli_counts(trials))
