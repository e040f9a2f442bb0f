"""Incremental refresh of the monthly earnings report.

A batch of newly loaded ledger rows can only change the months it has rows
in.  Those months are recomputed from the whole ledger (old rows and new
together) and swapped in; every other month is left as stored.  Recomputing a
month, rather than adding the batch's deltas, keeps distinct booking counts
exact when a batch repeats units already stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.functions.ledger import (
    DEFAULT_SINCE, EXCLUDED_CAMPAIGNS, booked_from, is_paid_booking, month_start)
from partnerlens.operators.history import earnings_after_loads
from partnerlens.operators.referrals import monthly_earnings
from partnerlens.plans.sinks import current_table, overwrite_partitions, table_location
from partnerlens.session import checkpoint_root


def earnings_rows(actions: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                  excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    """The ledger rows that can affect the monthly earnings report."""
    rows = actions.where(is_paid_booking() & booked_from(since)
                         & F.col("campaign_id").isNotNull())
    if excluded_campaigns:
        rows = rows.where(~F.col("campaign_id").isin(list(excluded_campaigns)))
    return rows


def touched_months(new_rows: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                   excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    """Report months in which a batch has rows the report counts."""
    return (earnings_rows(new_rows, since, excluded_campaigns)
            .select(month_start("booked_at").alias("report_month")).distinct())


def month_list(months: DataFrame) -> list[dt.date]:
    """The months of a small table of report months, for use as literals.

    Their number is bounded by the calendar.  A filter on literal months lets Spark skip
    the other partitions of a table before it reads anything.
    """
    return sorted(r["report_month"] for r in months.select("report_month").distinct().collect())


def refresh_monthly_earnings(stored: DataFrame, ledger: DataFrame, new_rows: DataFrame,
                             dim: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                             excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS
                             ) -> DataFrame:
    """The stored report with the months touched by ``new_rows`` recomputed.

    ``ledger`` is the ledger the stored report already covers; ``new_rows``
    are rows loaded since.  Untouched months come from ``stored`` unchanged.
    """
    touched = touched_months(new_rows, since, excluded_campaigns)
    combined = (ledger.unionByName(new_rows)
                .withColumn("_m", month_start("booked_at"))
                .join(touched.withColumnRenamed("report_month", "_m"), "_m", "left_semi")
                .drop("_m"))
    recomputed = monthly_earnings(combined, dim, since, excluded_campaigns)
    kept = stored.join(touched, "report_month", "left_anti").select(*recomputed.columns)
    return kept.unionByName(recomputed)


LANDED_COLUMNS = ("id", "internal_id", "marker", "campaign_id", "type", "action_type",
                  "action_state", "booked_at", "action_profit", "affiliate_commission",
                  "rate_usd")


def land_batch(new_rows: DataFrame, landed_table: str, batch_id: int,
               since: str | dt.date = DEFAULT_SINCE,
               excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS,
               location: str | None = None, columns: Sequence[str] = LANDED_COLUMNS) -> None:
    """Store a batch's relevant rows under (report_month, batch_id).

    Partitions are keyed by the batch id, so landing the same batch again
    replaces its own rows instead of adding them twice.
    """
    rows = (earnings_rows(new_rows, since, excluded_campaigns).select(*columns)
            .withColumn("report_month", month_start("booked_at"))
            .withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
    overwrite_partitions(rows, landed_table, ["report_month", "batch_id"], location)


def landed_rows(spark: SparkSession, landed_table: str, months: Sequence[dt.date]) -> DataFrame:
    """The landed ledger rows of some report months; no other partition is read."""
    return current_table(spark, landed_table).where(F.col("report_month").isin(list(months)))


def refresh_report_table(spark: SparkSession, report_table: str, landed_table: str,
                         months: DataFrame, dim: DataFrame,
                         since: str | dt.date = DEFAULT_SINCE,
                         excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS,
                         location: str | None = None) -> None:
    """Recompute the given months from the landed ledger and swap them in.

    The report table is partitioned by month; only the recomputed months'
    partitions are replaced, so a rerun leaves the table unchanged.
    """
    landed = landed_rows(spark, landed_table, month_list(months))
    checkpoint_root(spark)
    report = monthly_earnings(landed.select(*LANDED_COLUMNS), dim, since, excluded_campaigns)
    overwrite_partitions(report.checkpoint(), report_table, ["report_month"], location)


def load_and_refresh(spark: SparkSession, new_rows: DataFrame, batch_id: int,
                     report_table: str, landed_table: str, dim: DataFrame,
                     since: str | dt.date = DEFAULT_SINCE,
                     excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS,
                     location_root: str | None = None) -> None:
    """Land a batch of ledger rows and refresh the months it touches."""
    checkpoint_root(spark)
    batch = new_rows.checkpoint()
    land_batch(batch, landed_table, batch_id, since, excluded_campaigns,
               table_location(location_root, landed_table))
    refresh_report_table(spark, report_table, landed_table,
                         touched_months(batch, since, excluded_campaigns), dim, since,
                         excluded_campaigns, table_location(location_root, report_table))


def merge_loads(spark: SparkSession, delivered: DataFrame, batch_id: int, history_table: str,
                landed_table: str, dim: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS,
                location_root: str | None = None) -> None:
    """Merge one load, or several in a row, into the stored history of the report.

    ``delivered`` are ledger rows with ``loaded_at``.  They are landed under ``batch_id``,
    and the history of the months they touch is worked out again from all landed rows of
    these months and swapped in; other months stay as they are.  Merging the same loads
    again replaces what they landed and gives the same history.
    """
    checkpoint_root(spark)
    batch = delivered.checkpoint()
    land_batch(batch, landed_table, batch_id, since, excluded_campaigns,
               table_location(location_root, landed_table), (*LANDED_COLUMNS, "loaded_at"))
    months = month_list(touched_months(batch, since, excluded_campaigns))
    if months:
        history = earnings_after_loads(landed_rows(spark, landed_table, months), dim)
        overwrite_partitions(history.checkpoint(), history_table, ["report_month"],
                             table_location(location_root, history_table))


def replay_loads(spark: SparkSession, delivered: DataFrame, history_table: str, landed_table: str,
                 dim: DataFrame, loads_per_merge: int = 1, location_root: str | None = None) -> None:
    """Merge all loads of ``delivered`` in order of arrival.

    ``loads_per_merge`` takes several loads at a time, which gives the same history with
    fewer passes over months that many loads touch.
    """
    checkpoint_root(spark)
    delivered = delivered.checkpoint()
    # one value per load, so bounded by the age of the programme
    times = sorted(r[0] for r in delivered.select("loaded_at").distinct().collect())
    for i in range(0, len(times), loads_per_merge):
        chosen = times[i:i + loads_per_merge]
        rows = delivered.where(F.col("loaded_at").between(
            *[F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (chosen[0], chosen[-1])]))
        merge_loads(spark, rows, i, history_table, landed_table, dim, location_root=location_root)
