"""Order lifecycles from the order-state change log (``action_log``).

Every report here is one filtered scan of the log and a conditional aggregate
per order (and marker); partial aggregation collapses repeated versions on the
map side, so even an order with very many versions reaches the shuffle as one
row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.ledger import (
    DEFAULT_END, DEFAULT_SINCE, USD_TYPE, as_date, booked_from, is_booking, month_start, ts_lit, usd)

# Parameters of the fraud review as it is usually run.
REVIEW_SINCE = "2020-01-01"
REVIEW_CAMPAIGN = 99
REVIEW_WATCHLIST = (100013, 107932, 115851)

# Order of states along a normal order's life; used to order versions logged
# at the same instant.
STATE_ORDER = ("processing", "paid", "cancelled")


def _state_rank(col: str = "action_state") -> F.Column:
    """1 for processing, 2 for paid, 3 for cancelled, 0 for anything else."""
    rank = F.lit(0)
    for i, state in reversed(list(enumerate(STATE_ORDER, start=1))):
        rank = F.when(F.col(col) == state, i).otherwise(rank)
    return rank


def watched_rows(action_log: DataFrame, since: str | dt.date | None = REVIEW_SINCE,
                 campaign: int | None = REVIEW_CAMPAIGN,
                 markers: Sequence[int] | None = REVIEW_WATCHLIST) -> DataFrame:
    """Booking versions from ``since`` of one campaign and (optionally) a watchlist."""
    cond = is_booking() & booked_from(since)
    if campaign is not None:
        cond = cond & (F.col("campaign_id") == campaign)
    if markers is not None:
        cond = cond & F.col("marker").isin(list(markers))
    return action_log.where(cond)


def first_state_times(action_log: DataFrame, since: str | dt.date = REVIEW_SINCE,
                      campaign: int = REVIEW_CAMPAIGN,
                      markers: Sequence[int] | None = REVIEW_WATCHLIST) -> DataFrame:
    """When each watched order first reached each state, and its versions there."""
    return (watched_rows(action_log, since, campaign, markers)
            .groupBy(F.col("id").alias("order_id"), "marker", "action_state")
            .agg(F.min("updated_at").alias("first_at"),
                 F.max("booked_at").alias("last_booked_at"),
                 F.count(F.lit(1)).alias("versions")))


def order_timeline(action_log: DataFrame, since: str | dt.date = REVIEW_SINCE,
                   campaign: int = REVIEW_CAMPAIGN,
                   markers: Sequence[int] | None = REVIEW_WATCHLIST) -> DataFrame:
    """Processing, paid and cancelled times of watched orders and the day gaps.

    An order appears per (order, marker) that logged a 'processing' version;
    its paid and cancelled times come from any watched marker of that order.
    One aggregate per (order, marker), then a window over the order's few
    markers spreads the order-wide paid and cancelled times.
    """
    rows = watched_rows(action_log, since, campaign, markers)
    state = F.col("action_state")
    per_marker = (rows.groupBy(F.col("id").alias("order_id"), "marker")
                  .agg(F.max(F.when(state == "processing", F.col("booked_at"))).alias("booking_dttm"),
                       F.min(F.when(state == "processing", F.col("updated_at"))).alias("processing_dttm"),
                       F.min(F.when(state == "paid", F.col("updated_at"))).alias("paid_at"),
                       F.min(F.when(state == "cancelled", F.col("updated_at"))).alias("cancelled_at")))
    by_order = Window.partitionBy("order_id")
    timeline = (per_marker
                .withColumn("paid_dttm", F.min("paid_at").over(by_order))
                .withColumn("cancelled_dttm", F.min("cancelled_at").over(by_order))
                .where(F.col("processing_dttm").isNotNull()))

    def days(later: str, earlier: str) -> F.Column:
        return F.datediff(F.to_date(later), F.to_date(earlier)).cast("int")

    return timeline.select(
        "order_id", "marker", "booking_dttm", "processing_dttm", "paid_dttm", "cancelled_dttm",
        days("paid_dttm", "processing_dttm").alias("days_between_processing_paid"),
        days("cancelled_dttm", "processing_dttm").alias("days_between_processing_cancelled"),
        days("cancelled_dttm", "paid_dttm").alias("days_between_paid_cancelled"))


def order_timeline_network(action_log: DataFrame, since: str | dt.date = REVIEW_SINCE,
                           campaign: int = REVIEW_CAMPAIGN) -> DataFrame:
    """The order timeline for every affiliate of one campaign, no watchlist."""
    return order_timeline(action_log, since, campaign, markers=None)


# ---------------------------------------------------------------------------
# current state
# ---------------------------------------------------------------------------

def _version_key() -> F.Column:
    """Ordering key of a version: the greatest is the current one.

    Latest update first; at the same instant the later state in an order's
    life wins, then the latest booking time, then the highest marker.
    """
    return F.struct(F.col("updated_at").alias("updated_at"),
                    _state_rank().alias("rank"),
                    F.col("booked_at").alias("booked_at"),
                    F.col("marker").alias("marker"),
                    F.col("campaign_id").alias("campaign_id"),
                    F.col("action_state").alias("action_state"))


def order_state_partials(rows: DataFrame) -> DataFrame:
    """Per order: greatest version key, versions and first update time.

    The three measures are mergeable (max, sum, min), which is what lets a
    stored snapshot be updated from new log rows alone.
    """
    return (rows.groupBy("id")
            .agg(F.max(_version_key()).alias("current"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("updated_at").alias("first_updated_at")))


def _snapshot_columns(partials: DataFrame) -> DataFrame:
    return partials.select(
        "id", F.col("current.marker").alias("marker"),
        F.col("current.campaign_id").alias("campaign_id"),
        F.col("current.action_state").alias("action_state"),
        F.col("current.booked_at").alias("booked_at"),
        F.col("current.updated_at").alias("updated_at"),
        "versions", "first_updated_at")


def order_current_state(action_log: DataFrame) -> DataFrame:
    """Current state of every order: its latest version, with version counts."""
    return _snapshot_columns(order_state_partials(action_log))


def combine_order_states(partials: DataFrame) -> DataFrame:
    """Partial states of the same orders, from any number of batches, as one per order.

    The later version wins, version counts add up, and the earliest first update stays,
    so a version that arrives late never replaces a newer one.
    """
    return (partials.groupBy("id")
            .agg(F.max("current").alias("current"),
                 F.sum("versions").cast("bigint").alias("versions"),
                 F.min("first_updated_at").alias("first_updated_at")))


def order_snapshot(partials: DataFrame) -> DataFrame:
    """The current state of every order from partial states."""
    return _snapshot_columns(combine_order_states(partials))


def order_backlog(actions: DataFrame, action_log: DataFrame, first: str | dt.date = DEFAULT_SINCE,
                  last: str | dt.date = DEFAULT_END) -> DataFrame:
    """Orders still in processing at every month end, per campaign, with their age and the
    commission pending on them.

    An order keeps the state of its last version of a month until the next month in which
    it has one, so it is reduced to one row per such month, and only open stretches are
    spread over the month ends they cover.
    """
    start, end = as_date(first).replace(day=1), as_date(last).replace(day=1)
    monthly = (action_log.groupBy("id", month_start("updated_at").alias("month"))
               .agg(F.max(_version_key()).alias("at")))
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    open_from, open_to = F.greatest("month", F.lit(start)), F.least(F.add_months("next", -1), F.lit(end))
    stretches = (monthly.select("id", "month", "at", following.alias("next"))
                 .where((F.col("at.action_state") == "processing") & (open_from <= open_to)))
    pending = (actions.where(is_booking()).select("id", "internal_id", usd("affiliate_commission").alias("usd"))
               .dropDuplicates(["id", "internal_id"]).groupBy("id").agg(F.sum("usd").alias("pending")))
    month_end = F.explode(F.transform(F.sequence(open_from, open_to, F.expr("INTERVAL 1 MONTH")), F.last_day))
    waited = F.datediff("month_end", F.to_date("booked_at"))
    return (stretches.join(pending, "id", "left")
            .select(month_end.alias("month_end"), "at.campaign_id", "at.booked_at", "pending")
            .groupBy("month_end", "campaign_id")
            .agg(F.count(F.lit(1)).alias("open_orders"), F.count(F.when(waited > 30, 1)).alias("over_30"),
                 F.count(F.when(waited > 90, 1)).alias("over_90"),
                 F.coalesce(F.sum("pending"), F.lit(0)).cast(USD_TYPE).alias("pending_usd")))


def order_state_conflicts(actions: DataFrame, action_log: DataFrame) -> DataFrame:
    """Orders whose latest logged state the money ledger doesn't show.

    The latest log row decides, at equal times 'cancelled' before 'paid' before
    'processing' before any other state.  Orders that only the ledger has are no conflict,
    because the log is partial.  ``paid_usd`` is the commission paid on the order.
    """
    # the smallest is the latest row; counting time and rank backwards lets the first state
    # of the alphabet win among equals
    state, time = F.col("action_state"), F.col("updated_at")
    order = F.struct(time.isNull(), ts_lit("1970-01-01") - time, -_state_rank(), state.isNull(), state.alias("state"))
    latest = (action_log.groupBy("id").agg(F.min(order).alias("last"), F.max(time).alias("log_updated_at"))
              .select("id", F.col("last.state").alias("log_state"), "log_updated_at"))
    own, paid = F.col("type") == "action", state == "paid"
    # unpaid payouts tell nothing about an order
    units = (actions.where(((F.col("type") == "referral") & paid | own) & (F.col("action_type") == "booking"))
             .select("id", "internal_id", F.when(own, state).alias("state"),
                     *[F.when(paid, F.col(c)).alias(c) for c in ("affiliate_commission", "rate_usd")])
             .dropDuplicates(["id", "internal_id"]))
    ledger = units.groupBy("id").agg(F.array_sort(F.collect_set("state")).alias("ledger_states"),
                                     F.sum(usd("affiliate_commission")).alias("paid_usd"))
    shown = F.coalesce("ledger_states", F.expr("CAST(array() AS array<string>)"))
    return (latest.join(ledger, "id", "left")
            .where(~F.array_contains(shown, F.col("log_state")))
            .select("id", "log_state", "log_updated_at", shown.alias("ledger_states"),
                    F.coalesce("paid_usd", F.lit(0)).cast(USD_TYPE).alias("paid_usd")))


# ---------------------------------------------------------------------------
# paths and durations
# ---------------------------------------------------------------------------

def _campaign_key() -> F.Column:
    """Ordering key of a version for its order's campaign: the smallest decides, which is
    that of the earliest version; ties go to the lowest campaign, NULL last."""
    return F.struct(F.col("updated_at").alias("updated_at"),
                    F.col("campaign_id").isNull().alias("null_last"),
                    F.col("campaign_id").alias("campaign_id"))


def state_path_counts(action_log: DataFrame) -> DataFrame:
    """How often each sequence of order states occurs, per campaign.

    Versions are ordered by update time (then by state order); consecutive
    repeats of a state collapse, so 'processing>paid>cancelled' is an order
    that was paid and then cancelled.  The log is read once; only the state
    changes of each order are gathered into its path.
    """
    steps = (action_log.where(is_booking())
             .groupBy("id", "updated_at", "action_state", _state_rank().alias("rank"))
             .agg(F.min(_campaign_key()).alias("campaign")))
    w = Window.partitionBy("id").orderBy("updated_at", "rank", "action_state")
    changed = ~F.lag("action_state").over(w).eqNullSafe(F.col("action_state"))
    step = F.struct("updated_at", "rank", "action_state")
    paths = (steps.select("id", "campaign", F.when(changed, step).alias("step"))
             .groupBy("id")
             .agg(F.array_sort(F.collect_list("step")).alias("steps"), F.min("campaign").alias("campaign"))
             .select("campaign.campaign_id", F.array_join(
                 F.transform("steps", lambda s: s["action_state"]), ">").alias("path")))
    return paths.groupBy("campaign_id", "path").agg(F.count(F.lit(1)).alias("orders"))


def marker_cancellation_rates(action_log: DataFrame) -> DataFrame:
    """Per affiliate: logged orders, paid orders and orders cancelled after payment."""
    state = F.col("action_state")
    per_order = (action_log.where(is_booking())
                 .groupBy("id", "marker")
                 .agg(F.min(F.when(state == "paid", F.col("updated_at"))).alias("first_paid"),
                      F.max(F.when(state == "cancelled", F.col("updated_at"))).alias("last_cancel")))
    paid = F.col("first_paid").isNotNull()
    cancelled_after = paid & (F.col("last_cancel") >= F.col("first_paid"))
    return (per_order.groupBy("marker")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(paid, 1)).alias("paid_orders"),
                 F.count(F.when(cancelled_after, 1)).alias("cancelled_after_paid"))
            .withColumn("cancel_rate",
                        F.when(F.col("paid_orders") > 0,
                               F.col("cancelled_after_paid") / F.col("paid_orders"))))


def state_transition_durations(action_log: DataFrame) -> DataFrame:
    """Per campaign: time from processing to paid and to cancelled, in days."""
    rows = action_log.where(is_booking())
    state = F.col("action_state")
    per_order = (rows.groupBy("id")
                 .agg(F.min(F.when(state == "processing", F.col("updated_at"))).alias("processing_at"),
                      F.min(F.when(state == "paid", F.col("updated_at"))).alias("paid_at"),
                      F.min(F.when(state == "cancelled", F.col("updated_at"))).alias("cancelled_at"),
                      F.min(_campaign_key())["campaign_id"].alias("campaign_id")))

    def second_of_day(c: str) -> F.Column:
        return (F.hour(c) * 3600 + F.minute(c) * 60).cast("double") + F.date_part(
            F.lit("SECOND"), F.col(c)).cast("double")

    def gap_days(later: str, earlier: str) -> F.Column:
        # from the wall-clock fields, so no zone's clock changes get in
        return (F.datediff(F.to_date(later), F.to_date(earlier))
                + (second_of_day(later) - second_of_day(earlier)) / 86_400.0)

    to_paid = gap_days("paid_at", "processing_at")
    to_cancel = gap_days("cancelled_at", "processing_at")
    return (per_order.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(to_paid).alias("paid_orders"),
                 F.avg(to_paid).alias("mean_days_to_paid"),
                 F.max(to_paid).alias("max_days_to_paid"),
                 F.count(F.when(to_paid < 0, 1)).alias("negative_paid_gaps"),
                 F.count(to_cancel).alias("cancelled_orders"),
                 F.avg(to_cancel).alias("mean_days_to_cancel")))
