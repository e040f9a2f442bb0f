"""Structured Streaming jobs that keep report tables current as data arrives.

Each job reads a table's files as a stream with the declared schema and
writes through ``foreachBatch`` into a Parquet table of the catalog.  Offsets
live in a checkpoint folder on shared storage, and every sink write is idempotent per micro-batch, so a restarted query neither
loses nor double-counts rows.

- ``bernoulli_counts_stream``: running (k, n) per taste test.
- ``order_state_stream``: current state of each order, from mergeable measures (max
  version key, count, min time).  Both store the partial aggregates of each micro-batch,
  which are combined when the table is read and merged now and then, so a micro-batch
  never rewrites what earlier ones stored.
- ``ledger_dedup_stream``: stores each ledger unit once; the stored table
  itself is the memory of what was seen, checked only in the booking months a
  micro-batch touches.
- ``monthly_earnings_stream``: lands each micro-batch's report rows keyed by
  (month, batch) and recomputes only the months the batch touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partnerlens.functions.ledger import DEFAULT_SINCE, EXCLUDED_CAMPAIGNS, month_start
from partnerlens.operators.audits import LEDGER_COLUMNS
from partnerlens.operators.lifecycle import combine_order_states, order_snapshot, order_state_partials
from partnerlens.operators.stats import bernoulli_counts
from partnerlens.plans.refresh import land_batch, month_list, refresh_report_table, touched_months
from partnerlens.plans.sinks import (
    append_partials, current_partials, current_table, merge_partials, overwrite_partitions, table_location)
from partnerlens.session import checkpoint_root


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.outputMode("append").foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _partials_stream(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                     combine: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                     available_now: bool, merge_every: int, location_root: str | None) -> StreamingQuery:
    """Store each micro-batch's partial aggregates, and merge them now and then."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_partials(partial(batch), table, batch_id, table_location(location_root, table))
        if batch_id % merge_every == merge_every - 1:
            merge_partials(batch.sparkSession, table, combine, batch_id)

    return _start(stream, sink, checkpoint, available_now)


def combine_counts(partials: DataFrame) -> DataFrame:
    """Successes and trials per experiment from those of any number of batches."""
    return partials.groupBy("experiment_id").agg(F.sum("k").alias("k"), F.sum("n").alias("n"))


def bernoulli_counts_stream(trials: DataFrame, table: str, checkpoint: str,
                            available_now: bool = False, merge_every: int = 50,
                            location_root: str | None = None) -> StreamingQuery:
    """Keep successes and trials per experiment in ``table``; read it with ``running_counts``."""
    return _partials_stream(trials, bernoulli_counts, combine_counts, table, checkpoint, available_now,
                            merge_every, location_root)


def running_counts(spark: SparkSession, table: str) -> DataFrame:
    return combine_counts(current_partials(spark, table))


def order_state_stream(action_log: DataFrame, table: str, checkpoint: str,
                       available_now: bool = False, merge_every: int = 50,
                       location_root: str | None = None) -> StreamingQuery:
    """Keep the current state of every order in ``table`` as versions arrive; read it with
    ``running_states``.

    Versions may arrive late, out of order or repeated: the greatest version key wins, so
    an older version never replaces a newer one.
    """
    return _partials_stream(action_log, order_state_partials, combine_order_states, table, checkpoint,
                            available_now, merge_every, location_root)


def running_states(spark: SparkSession, table: str) -> DataFrame:
    return order_snapshot(current_partials(spark, table))


def ledger_dedup_stream(actions: DataFrame, table: str, checkpoint: str,
                        available_now: bool = False,
                        location_root: str | None = None) -> StreamingQuery:
    """Append each new ledger unit once to ``table`` (partitioned by booking month).

    A replay carries the same booking time as its original, so only the
    months a micro-batch touches are checked.  Replaying a micro-batch after a
    failure finds its own rows already stored and appends nothing.
    """
    spark: SparkSession = actions.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        rows = (batch.select(*LEDGER_COLUMNS).dropDuplicates(["internal_id"])
                .withColumn("booking_month", month_start("booked_at")).checkpoint())
        if spark.catalog.tableExists(table):
            months = month_list(rows.select(F.col("booking_month").alias("report_month")))
            seen = (current_table(spark, table).where(F.col("booking_month").isin(months))
                    .select("internal_id"))
            rows = rows.join(seen, "internal_id", "left_anti")
            rows.select(*current_table(spark, table).columns).write.insertInto(table)
            spark.catalog.refreshTable(table)
        else:
            overwrite_partitions(rows, table, ["booking_month"], table_location(location_root, table))

    return _start(actions, sink, checkpoint, available_now)


def monthly_earnings_stream(actions: DataFrame, dim: DataFrame, report_table: str,
                            landed_table: str, checkpoint: str, available_now: bool = False,
                            since: str | dt.date = DEFAULT_SINCE,
                            excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS,
                            location_root: str | None = None) -> StreamingQuery:
    """Keep the monthly earnings report current as ledger rows stream in.

    Late rows for old months refresh those months; replayed rows add money
    again exactly as the batch report does.
    """
    spark: SparkSession = actions.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        rows = batch.checkpoint()
        land_batch(rows, landed_table, batch_id, since, excluded_campaigns,
                   table_location(location_root, landed_table))
        refresh_report_table(spark, report_table, landed_table,
                             touched_months(rows, since, excluded_campaigns), dim, since,
                             excluded_campaigns, table_location(location_root, report_table))

    return _start(actions, sink, checkpoint, available_now)
