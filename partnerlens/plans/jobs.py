"""Jobs that read the tables, run a report and write it as a table.

Run one from the command line::

    python -m partnerlens.plans.jobs monthly_earnings --tables /data/programme \
        --table reports.monthly_earnings --param since=2014-01-01 --param excluded_campaigns=[0]

Every job reads its tables with their declared schemas, takes the report's
parameters (dates, campaigns, watchlists, thresholds) from the command line,
and writes so that a rerun after a stop replaces what an earlier attempt
wrote instead of adding to it.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.functions.ledger import DEFAULT_END, DEFAULT_SINCE, month_start
from partnerlens.operators import audits
from partnerlens.operators.lifecycle import combine_order_states, order_snapshot, order_state_partials
from partnerlens.operators.referrals import affiliate_dimension
from partnerlens.plans import reports
from partnerlens.plans.refresh import load_and_refresh
from partnerlens.plans.sinks import append_partials, current_partials, merge_partials, replace_table
from partnerlens.session import build_session, checkpoint_root
from partnerlens.sources import SCHEMAS, Tables

# Reports whose table is partitioned, and by what.
PARTITIONING = {
    "monthly_earnings": ["report_month"],
    "monthly_referral_payouts": ["report_month"],
    "cohort_ltv": ["child_reg_month"],
}


def run_report(spark: SparkSession, report: str, tables_dir: str, table: str,
               **params) -> None:
    """Compute a report of ``plans.reports`` and make it the content of ``table``."""
    df = getattr(reports, report)(spark, tables_dir, **params)
    replace_table(df, table, PARTITIONING.get(report))


def write_clean_ledger(spark: SparkSession, tables_dir: str, table: str,
                       files_per_month: int = 4) -> None:
    """The ledger without replayed rows, partitioned by booking month.

    Rows of a month are brought together in a few tasks, so that a month gets few files.
    """
    clean = audits.ledger_replay_dedup(Tables(spark, tables_dir).actions)
    share = F.pmod(F.xxhash64("internal_id"), F.lit(files_per_month))
    replace_table(clean.withColumn("booking_month", month_start("booked_at"))
                  .repartition("booking_month", share), table, ["booking_month"])


def write_checked_ledger(spark: SparkSession, tables_dir: str, quarantine_table: str,
                         clean_table: str) -> None:
    """Ledger units with a problem to a quarantine table with their flags, the others to a
    clean ledger, each unit once."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    flags = audits.ledger_flags(t.actions, t.users, t.affiliate_infos).checkpoint()
    replace_table(flags.where("flagged").drop("flagged"), quarantine_table)
    replace_table(flags.where("NOT flagged").select(*audits.LEDGER_COLUMNS), clean_table)


def write_registry(spark: SparkSession, tables_dir: str, quarantine_table: str,
                   clean_table: str, as_of: str = DEFAULT_END) -> None:
    """Flagged affiliates to a quarantine table, the others to a clean registry."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    flags = audits.registry_flags(t.users, t.affiliate_infos, as_of).checkpoint()
    replace_table(flags.where(F.col("flagged")).select(*audits.REGISTRY_ISSUE_COLUMNS),
                  quarantine_table)
    replace_table(flags.where(~F.col("flagged")).select(*t.affiliate_infos.columns),
                  clean_table)


def merge_order_snapshot_table(spark: SparkSession, snapshot_table: str, new_rows: DataFrame,
                               batch_id: int, merge_every: int = 50) -> None:
    """Fold a batch of new change-log rows into the stored order states.

    The batch adds one small partition with the states it saw; ``order_snapshot_table``
    combines them.  Batch ids rise from one batch to the next, and running a batch again,
    the last or an older one, changes nothing.
    """
    append_partials(order_state_partials(new_rows), snapshot_table, batch_id)
    if batch_id % merge_every == merge_every - 1:
        merge_partials(spark, snapshot_table, combine_order_states, batch_id)


def order_snapshot_table(spark: SparkSession, snapshot_table: str) -> DataFrame:
    """The current state of every order that the stored batches have seen."""
    return order_snapshot(current_partials(spark, snapshot_table))


def refresh_monthly_earnings_table(spark: SparkSession, tables_dir: str, new_rows: DataFrame,
                                   batch_id: int, report_table: str, landed_table: str,
                                   since: str = DEFAULT_SINCE,
                                   excluded_campaigns: Sequence[int] = (0,)) -> None:
    """Land a batch of ledger rows and recompute the report months it touches."""
    t = Tables(spark, tables_dir)
    dim = affiliate_dimension(t.users, t.affiliate_infos)
    load_and_refresh(spark, new_rows, batch_id, report_table, landed_table, dim, since,
                     excluded_campaigns)


def _parse_params(pairs: Sequence[str]) -> dict:
    params = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        try:
            params[key] = json.loads(raw)
        except json.JSONDecodeError:
            params[key] = raw
    return params


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("report", help="report name (e.g. monthly_earnings), or one of "
                        "ledger_replay_dedup, registry, checked_ledger, order_snapshot, "
                        "earnings_refresh")
    parser.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    parser.add_argument("--table", required=True, help="catalog table to write")
    parser.add_argument("--param", action="append", default=[],
                        help="report parameter as key=value (JSON values allowed)")
    parser.add_argument("--clean-table", help="registry, checked_ledger: table of what has no problem")
    parser.add_argument("--new-rows", help="order_snapshot, earnings_refresh: Parquet folder "
                        "of newly loaded rows")
    parser.add_argument("--batch-id", type=int, help="increasing id of the loaded batch")
    parser.add_argument("--landed-table", help="earnings_refresh: table of landed ledger rows")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    params = _parse_params(args.param)
    if args.report == "ledger_replay_dedup":
        write_clean_ledger(spark, args.tables, args.table)
    elif args.report == "registry":
        write_registry(spark, args.tables, args.table, args.clean_table, **params)
    elif args.report == "checked_ledger":
        write_checked_ledger(spark, args.tables, args.table, args.clean_table)
    elif args.report == "order_snapshot":
        rows = spark.read.schema(SCHEMAS["action_log"]).parquet(args.new_rows)
        merge_order_snapshot_table(spark, args.table, rows, args.batch_id, **params)
    elif args.report == "earnings_refresh":
        rows = spark.read.schema(SCHEMAS["actions"]).parquet(args.new_rows)
        refresh_monthly_earnings_table(spark, args.tables, rows, args.batch_id, args.table,
                                       args.landed_table, **params)
    else:
        run_report(spark, args.report, args.tables, args.table, **params)


if __name__ == "__main__":
    main()
