"""Referral dimension, monthly earnings, payouts and their reconciliation.

Vocabulary: a *marker* is an affiliate's partner id.  A *child* was referred
by a *parent*.  A booking is a ledger row of type 'action', a payout one of
type 'referral'; a payout's ``referral_marker`` is the child whose order
caused it and its ``marker`` the parent being paid.

All functions are lazy.  The ledger is always reduced to the grain the report
needs (marker, campaign, month) before it meets the affiliate dimension, so
the large shuffle carries partial aggregates rather than ledger rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.ledger import (
    CORE_CAMPAIGNS, DEFAULT_SINCE, EXCLUDED_CAMPAIGNS, USD_TYPE, booked_from,
    as_date, booked_in_months, is_paid_booking, is_paid_payout, month_start, usd,
    usd_margin, usd_minus, usd_zero, zero_if_null)
from partnerlens.operators.economics import exact_rank_quantiles


# ---------------------------------------------------------------------------
# dimension
# ---------------------------------------------------------------------------

def affiliate_dimension(users: DataFrame, affiliates: DataFrame,
                        registered_since: str | dt.date | None = None) -> DataFrame:
    """External affiliates with their one-hop parent, with ``created_at`` kept.

    An affiliate is external when ``internal = 0``; it must also be a user.
    The parent is the external affiliate whose ``affiliate_id`` is the user's
    ``parent_id``; a missing, internal or non-affiliate parent leaves the
    affiliate a non-child.  Keys are taken as unique (one affiliate row per
    account, one marker per affiliate), so the joins do not multiply rows.
    """
    external = affiliates.where(F.col("internal") == 0)
    child = (external.select("affiliate_id", "marker", "created_at")
             .join(users.select(F.col("id").alias("affiliate_id"), "parent_id"),
                   "affiliate_id", "inner"))
    if registered_since is not None:
        child = child.where(booked_from(registered_since, "created_at"))
    parent = external.select(F.col("affiliate_id").alias("parent_id"),
                             F.col("marker").alias("parent_marker"),
                             F.col("created_at").alias("parent_created_at"))
    return (child.join(parent, "parent_id", "left")
            .select("marker", "parent_marker",
                    F.when(F.col("parent_marker").isNotNull(), 1).otherwise(0)
                    .cast("int").alias("flag_child"),
                    "created_at",
                    F.to_date("created_at").alias("child_reg_date"),
                    month_start("created_at").alias("child_reg_month"),
                    F.to_date("parent_created_at").alias("parent_reg_date")))


def referral_dimension(users: DataFrame, affiliates: DataFrame,
                       registered_since: str | dt.date | None = None) -> DataFrame:
    """One row per external affiliate: parent, child flag and registration dates."""
    return affiliate_dimension(users, affiliates, registered_since).select(
        "marker", "parent_marker", "flag_child", "child_reg_date",
        "child_reg_month", "parent_reg_date")


# ---------------------------------------------------------------------------
# monthly earnings
# ---------------------------------------------------------------------------

def affiliate_campaign_months(actions: DataFrame, dim: DataFrame,
                              since: str | dt.date = DEFAULT_SINCE,
                              excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS
                              ) -> DataFrame:
    """Paid bookings, USD revenue and commission per affiliate, campaign and month.

    Bookings count distinct ledger units, while money sums every row, so a
    replayed row adds money but not a booking.  A group whose rates are all
    NULL has NULL money.
    """
    rows = actions.where(is_paid_booking() & booked_from(since)
                         & F.col("campaign_id").isNotNull())
    if excluded_campaigns:
        rows = rows.where(~F.col("campaign_id").isin(list(excluded_campaigns)))
    per_month = (rows
                 .select("marker", "campaign_id", month_start("booked_at").alias("report_month"),
                         "internal_id", usd("action_profit").alias("revenue"),
                         usd("affiliate_commission").alias("commission"))
                 .groupBy("marker", "campaign_id", "report_month")
                 .agg(F.count_distinct("internal_id").alias("bookings"),
                      F.sum("revenue").cast(USD_TYPE).alias("revenue"),
                      F.sum("commission").cast(USD_TYPE).alias("commission")))
    return (per_month.join(dim.select("marker", "parent_marker", "flag_child"), "marker", "inner")
            .select("marker", "campaign_id", "report_month", "parent_marker", "flag_child",
                    "bookings", "revenue", "commission"))


def _split_sum(flag_value: int, col: str):
    return F.sum(F.when(F.col("flag_child") == flag_value, zero_if_null(col))
                 .otherwise(0))


def monthly_earnings_from_months(months: DataFrame) -> DataFrame:
    """Roll affiliate-campaign-months up to campaign and month, split by child flag."""
    money_zero = usd_zero()

    def money(flag_value: int | None, col: str):
        value = F.coalesce(F.col(col), money_zero)
        if flag_value is not None:
            value = F.when(F.col("flag_child") == flag_value, value).otherwise(money_zero)
        return F.sum(value).cast(USD_TYPE)

    return (months.groupBy("campaign_id", "report_month")
            .agg(F.sum(F.col("flag_child")).cast("bigint").alias("children_affs"),
                 F.sum(1 - F.col("flag_child")).cast("bigint").alias("non_children_affs"),
                 F.count(F.lit(1)).alias("affs_with_revenue"),
                 F.count_distinct("parent_marker").alias("parents_affs"),
                 _split_sum(1, "bookings").cast("bigint").alias("children_bookings"),
                 _split_sum(0, "bookings").cast("bigint").alias("non_children_bookings"),
                 F.sum(zero_if_null("bookings")).cast("bigint").alias("bookings"),
                 money(1, "revenue").alias("children_profit"),
                 money(0, "revenue").alias("non_children_profit"),
                 money(None, "revenue").alias("profit"),
                 money(1, "commission").alias("children_commission"),
                 money(0, "commission").alias("non_children_commission"),
                 money(None, "commission").alias("commission")))


def monthly_earnings(actions: DataFrame, dim: DataFrame,
                     since: str | dt.date = DEFAULT_SINCE,
                     excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    """Per campaign and month: affiliates, bookings, revenue and commission,
    for referred children, other affiliates and in total.

    The ``*_profit`` columns hold gross revenue, as the report always named it.
    """
    return monthly_earnings_from_months(
        affiliate_campaign_months(actions, dim, since, excluded_campaigns))


# ---------------------------------------------------------------------------
# referral payouts
# ---------------------------------------------------------------------------

def paid_booking_ids(actions: DataFrame, start: str | dt.date | None = DEFAULT_SINCE,
                     end_month: str | dt.date | None = None) -> DataFrame:
    """Distinct order ids that have a paid booking in the period."""
    return (actions.where(is_paid_booking() & booked_in_months(start, end_month))
            .select("id").distinct())


def backed_payouts(actions: DataFrame, dim: DataFrame,
                   start: str | dt.date = DEFAULT_SINCE,
                   end_month: str | dt.date | None = None) -> DataFrame:
    """Paid payout rows of referred children whose order has a paid booking
    in the same period.  Rows are returned unchanged, once per occurrence.

    Both membership tests are left-semi joins: a payout row is kept or
    dropped, never multiplied, and adaptive execution splits a hot order id.
    """
    children = dim.where(F.col("flag_child") == 1).select(
        F.col("marker").alias("referral_marker"))
    payouts = actions.where(is_paid_payout() & booked_in_months(start, end_month))
    return (payouts
            .join(children, "referral_marker", "left_semi")
            .join(paid_booking_ids(actions, start, end_month), "id", "left_semi")
            .select(*actions.columns))


def monthly_referral_payouts(actions: DataFrame, dim: DataFrame,
                             since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per campaign and month, backed paid payouts caused by referred children.

    Payout units are counted per child and then summed; there is no campaign
    filter, so a NULL campaign forms its own group.
    """
    per_child = (backed_payouts(actions, dim, since)
                 .select("campaign_id", month_start("booked_at").alias("report_month"),
                         "referral_marker", "internal_id",
                         usd("affiliate_commission").alias("commission"))
                 .groupBy("campaign_id", "report_month", "referral_marker")
                 .agg(F.count_distinct("internal_id").alias("payouts"),
                      F.sum("commission").alias("commission")))
    return (per_child.groupBy("campaign_id", "report_month")
            .agg(F.sum("payouts").cast("bigint").alias("referral_payouts"),
                 F.sum(F.coalesce("commission", usd_zero())).cast(USD_TYPE)
                 .alias("affiliate_commission_from_child")))


def parent_referral_income(actions: DataFrame,
                           since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per parent and month: children earned from, backed payout units, USD value."""
    payouts = (actions.where(is_paid_payout() & booked_from(since))
               .join(paid_booking_ids(actions, since), "id", "left_semi"))
    return (payouts
            .select("marker", month_start("booked_at").alias("report_month"),
                    "referral_marker", "internal_id",
                    usd("affiliate_commission").alias("commission"))
            .groupBy("marker", "report_month")
            .agg(F.count_distinct("referral_marker").alias("children"),
                 F.count_distinct("internal_id").alias("payouts"),
                 F.sum("commission").cast(USD_TYPE).alias("payout_usd")))


# ---------------------------------------------------------------------------
# reconciliation
# ---------------------------------------------------------------------------

def _reconciliation_sides(actions: DataFrame, dim: DataFrame,
                          core_campaigns: Sequence[int], period: F.Column):
    """Booking side per (month, marker) and payout side per (month, child).

    Both sides are aggregated per (month, marker) before the membership test
    against the dimension, so the semi joins see one row per key.
    """
    month = month_start("booked_at").alias("report_month")
    dim_markers = dim.select("marker")
    children = dim.where(F.col("flag_child") == 1).select("marker")
    bookings = (actions.where(is_paid_booking() & period
                              & F.col("campaign_id").isin(list(core_campaigns)))
                .select(month, "marker", "internal_id",
                        usd("action_profit").alias("revenue"),
                        usd("affiliate_commission").alias("commission"),
                        usd_margin().alias("margin"))
                .groupBy("report_month", "marker")
                .agg(F.count_distinct("internal_id").alias("bookings"),
                     F.sum("revenue").cast(USD_TYPE).alias("revenue"),
                     F.sum("commission").cast(USD_TYPE).alias("commission"),
                     F.sum("margin").cast(USD_TYPE).alias("profit"))
                .join(dim_markers, "marker", "left_semi"))
    booked_ids = (actions.where(is_paid_booking() & period)
                  .select(month, "id").distinct())
    payouts = (actions.where(is_paid_payout() & period)
               .select(month, "id", "referral_marker", "marker", "internal_id",
                       usd("affiliate_commission").alias("commission"))
               .join(booked_ids, ["report_month", "id"], "left_semi")
               .groupBy("report_month", F.col("referral_marker").alias("marker"))
               .agg(F.count_distinct("internal_id").alias("payouts_number"),
                    F.sum("commission").cast(USD_TYPE).alias("payouts_value"),
                    F.max("marker").alias("parent_marker"))
               .join(children, "marker", "left_semi"))
    return bookings, payouts


def _reconcile(bookings: DataFrame, payouts: DataFrame) -> DataFrame:
    # Only children with payouts are reported, so this is a right join in
    # effect: a left join from the payout side.
    return (payouts.join(bookings, ["report_month", "marker"], "left")
            .withColumn("abs_diff",
                        F.abs(F.coalesce("bookings", F.lit(0)) - F.col("payouts_number"))
                        .cast("bigint")))


def payout_reconciliation(actions: DataFrame, dim: DataFrame,
                          month: str | dt.date = "2019-04-01",
                          core_campaigns: Sequence[int] = CORE_CAMPAIGNS) -> DataFrame:
    """One month: each referred child's core paid bookings against the backed
    payouts its parent received, largest gap first (ties by marker).

    ``dim`` is the dimension of affiliates registered since the report start.
    """
    first = as_date(month).replace(day=1)
    bookings, payouts = _reconciliation_sides(
        actions, dim, core_campaigns, booked_in_months(first, first))
    return (_reconcile(bookings, payouts)
            .select("marker", "abs_diff", "bookings", "revenue", "commission", "profit",
                    "payouts_number", "payouts_value", "parent_marker")
            .orderBy(F.desc("abs_diff"), F.asc("marker")))


def payout_reconciliation_all_months(actions: DataFrame, dim: DataFrame,
                                     core_campaigns: Sequence[int] = CORE_CAMPAIGNS
                                     ) -> DataFrame:
    """The reconciliation for every month at once, keyed by month and child."""
    bookings, payouts = _reconciliation_sides(actions, dim, core_campaigns, F.lit(True))
    return (_reconcile(bookings, payouts)
            .select("report_month", "marker", "abs_diff", "bookings", "revenue",
                    "commission", "payouts_number", "payouts_value", "parent_marker"))


# ---------------------------------------------------------------------------
# programme structure
# ---------------------------------------------------------------------------

def referral_fanout(actions: DataFrame, dim: DataFrame) -> DataFrame:
    """Per parent: direct children, children that ever booked, their bookings."""
    per_marker = (actions.where(is_paid_booking())
                  .groupBy("marker")
                  .agg(F.count_distinct("internal_id").alias("bookings")))
    kids = (dim.where(F.col("parent_marker").isNotNull())
            .select("marker", "parent_marker")
            .join(per_marker, "marker", "left"))
    fan = (kids.groupBy("parent_marker")
           .agg(F.count(F.lit(1)).alias("children"),
                F.count("bookings").alias("active_children"),
                F.sum(zero_if_null("bookings")).cast("bigint").alias("children_bookings")))
    parent_flag = dim.select(F.col("marker").alias("parent_marker"),
                             F.col("flag_child").alias("parent_is_child"))
    return (fan.join(parent_flag, "parent_marker", "left")
            .select("parent_marker", "children", "active_children", "children_bookings",
                    F.coalesce("parent_is_child", F.lit(0)).cast("int").alias("parent_is_child")))


def referral_program_margin(actions: DataFrame, dim: DataFrame,
                            since: str | dt.date = DEFAULT_SINCE,
                            excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS
                            ) -> DataFrame:
    """Per month: margin on children's bookings against payouts to their parents.

    Money is first summed per (month, child), then kept for referred children
    only and rolled up to the month; decimal sums are exact, so the order of
    the two steps does not change the totals.
    """
    children = dim.where(F.col("flag_child") == 1).select("marker")
    margin = (actions.where(is_paid_booking() & booked_from(since)
                            & F.col("campaign_id").isNotNull()
                            & ~F.col("campaign_id").isin(list(excluded_campaigns)))
              .select(month_start("booked_at").alias("report_month"), "marker",
                      usd_margin().alias("margin"))
              .groupBy("report_month", "marker")
              .agg(F.sum("margin").alias("margin"))
              .join(children, "marker", "left_semi")
              .groupBy("report_month")
              .agg(F.sum("margin").cast(USD_TYPE).alias("child_margin")))
    paid = (actions.where(is_paid_payout() & booked_from(since))
            .join(paid_booking_ids(actions, since), "id", "left_semi")
            .select(month_start("booked_at").alias("report_month"),
                    F.col("referral_marker").alias("marker"),
                    usd("affiliate_commission").alias("payout"))
            .groupBy("report_month", "marker")
            .agg(F.sum("payout").alias("payout"))
            .join(children, "marker", "left_semi")
            .groupBy("report_month")
            .agg(F.sum("payout").cast(USD_TYPE).alias("payouts")))
    joined = margin.join(paid, "report_month", "full")
    payouts = F.coalesce("payouts", usd_zero())
    return joined.select("report_month", "child_margin",
                         payouts.cast(USD_TYPE).alias("payouts"),
                         usd_minus("child_margin", payouts).alias("net"))


def referral_payback(actions: DataFrame, dim: DataFrame,
                     since: str | dt.date = DEFAULT_SINCE,
                     excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    """Per referred child: the margin its own paid bookings earned, the backed
    payouts its parent received for it, and the month in which the child's
    cumulative margin first covered those payouts in full.

    Margin and payouts follow ``referral_program_margin``.  Only children with
    a booking margin or a payout appear.  ``payback_month`` is NULL when the
    child caused no payout (nothing to pay back) or never earned enough;
    ``months_to_payback`` counts from the registration month (0 = same month).
    Both sides are reduced to one row per (child, month) first, so the running
    sum is a window over one child's months, bounded by the calendar.
    """
    children = dim.where(F.col("flag_child") == 1).select(
        "marker", "parent_marker", "child_reg_month")
    month = month_start("booked_at").alias("report_month")
    margin = (actions.where(is_paid_booking() & booked_from(since)
                            & F.col("campaign_id").isNotNull()
                            & ~F.col("campaign_id").isin(list(excluded_campaigns)))
              .select("marker", month, usd_margin().alias("margin"))
              .groupBy("marker", "report_month")
              .agg(F.sum("margin").alias("margin")))
    paid = (actions.where(is_paid_payout() & booked_from(since))
            .join(paid_booking_ids(actions, since), "id", "left_semi")
            .select(F.col("referral_marker").alias("marker"), month,
                    usd("affiliate_commission").alias("payout"))
            .groupBy("marker", "report_month")
            .agg(F.sum("payout").alias("payout")))
    monthly = (margin.join(paid, ["marker", "report_month"], "full")
               .join(children, "marker", "inner"))
    zero = usd_zero()
    running = (Window.partitionBy("marker").orderBy("report_month")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("marker")
    steps = monthly.select(
        "marker", "parent_marker", "child_reg_month", "report_month",
        F.sum(F.coalesce("margin", zero)).over(running).alias("cum_margin"),
        F.sum(F.coalesce("margin", zero)).over(whole).alias("total_margin"),
        F.sum(F.coalesce("payout", zero)).over(whole).alias("total_payouts"))
    covered = (F.col("total_payouts") > 0) & (F.col("cum_margin") >= F.col("total_payouts"))
    per_child = (steps.groupBy("marker", "parent_marker", "child_reg_month")
                 .agg(F.max("total_margin").cast(USD_TYPE).alias("margin"),
                      F.max("total_payouts").cast(USD_TYPE).alias("payouts"),
                      F.min(F.when(covered, F.col("report_month"))).alias("payback_month")))
    return per_child.select(
        "marker", "parent_marker", "child_reg_month", "margin", "payouts",
        usd_minus("margin", "payouts").alias("net"),
        (F.col("margin") >= F.col("payouts")).alias("paid_back"),
        "payback_month",
        F.months_between("payback_month", "child_reg_month").cast("int")
        .alias("months_to_payback"))


def referral_payback_cohorts(actions: DataFrame, dim: DataFrame,
                             since: str | dt.date = DEFAULT_SINCE,
                             excluded_campaigns: Sequence[int] = EXCLUDED_CAMPAIGNS
                             ) -> DataFrame:
    """Per registration month of referred children that caused payouts: how
    many there are, how many earned their payouts back, their total margin and
    payouts, and the median months to payback of those that did.

    The median is the value at rank ceil(n / 2) among paid-back children,
    exact, from a histogram of whole months per cohort.
    """
    costly = (referral_payback(actions, dim, since, excluded_campaigns)
              .where(F.col("payouts") > 0))
    totals = (costly.groupBy("child_reg_month")
              .agg(F.count(F.lit(1)).alias("children"),
                   F.count("payback_month").alias("paid_back_children"),
                   F.sum("margin").cast(USD_TYPE).alias("margin"),
                   F.sum("payouts").cast(USD_TYPE).alias("payouts")))
    median = exact_rank_quantiles(costly, "child_reg_month", "months_to_payback",
                                  {"median_months_to_payback": 0.5})
    return (totals.join(median, "child_reg_month", "left")
            .select("child_reg_month", "children", "paid_back_children",
                    (F.col("paid_back_children") / F.col("children")).alias("paid_back_share"),
                    "margin", "payouts",
                    F.col("median_months_to_payback").cast("int")
                    .alias("median_months_to_payback")))
