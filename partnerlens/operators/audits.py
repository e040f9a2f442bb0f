"""Ledger hygiene, audits and ledger-wide summaries.

The ledger arrives dirty: replayed rows, payouts written twice under two
ledger units, payouts on orders without a paid booking, bookings before the
affiliate registered.  These jobs find or clean such rows without changing
the reports' own rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.ledger import (
    DEFAULT_END, DEFAULT_SINCE, EXCLUDED_CAMPAIGNS, USD_TYPE, as_date, booked_from, is_booking,
    is_paid_booking, is_paid_payout, month_start, usd, usd_minus)
from partnerlens.operators.stats import describe_with_variation

LEDGER_COLUMNS = ("id", "internal_id", "marker", "referral_marker", "campaign_id", "type",
                  "action_type", "action_state", "booked_at", "action_profit",
                  "affiliate_commission", "rate_usd")


def ledger_replay_dedup(actions: DataFrame) -> DataFrame:
    """Every distinct ledger row exactly once, all columns unchanged.

    Rows identical in every column collapse; rows differing in any column
    (such as one payout written under two ledger units) all stay.  The
    shuffle is on the full row, whose hash spreads even a replayed hot key.
    """
    return actions.select(*LEDGER_COLUMNS).distinct()


def ledger_usd_amounts(actions: DataFrame) -> DataFrame:
    """Each ledger row with revenue, commission and margin in USD at its own rate."""
    return actions.select(
        "internal_id", "id", "marker", "type", "action_state", "booked_at",
        month_start("booked_at").alias("report_month"),
        usd("action_profit").alias("revenue_usd"),
        usd("affiliate_commission").alias("commission_usd"),
        usd_minus(usd("action_profit"), usd("affiliate_commission")).alias("margin_usd"))


def unbacked_payouts(actions: DataFrame) -> DataFrame:
    """Paid payouts whose order id has no paid booking anywhere in the ledger.

    ``has_booking`` tells whether the order has a booking in another state.
    One row per ledger unit; replays collapse.
    """
    booked = (actions.where(is_booking()).groupBy("id")
              .agg(F.max(F.col("action_state") == "paid").alias("paid")))
    return (actions.where(is_paid_payout())
            .select("internal_id", "id", "marker", "referral_marker", "campaign_id", "booked_at",
                    usd("affiliate_commission").alias("commission_usd"))
            .dropDuplicates(["internal_id"])
            .join(booked, "id", "left")
            .where(~F.coalesce("paid", F.lit(False)))
            .select("internal_id", "id", "marker", "referral_marker", "campaign_id", "booked_at",
                    "commission_usd", F.col("paid").isNotNull().alias("has_booking")))


def doubled_payouts(actions: DataFrame) -> DataFrame:
    """Orders on which one child caused more than one paid payout unit."""
    units = (actions.where(is_paid_payout() & F.col("referral_marker").isNotNull())
             .select("id", "referral_marker", "internal_id", "marker", "booked_at",
                     usd("affiliate_commission").alias("commission"))
             .dropDuplicates(["internal_id"]))
    return (units.groupBy("id", "referral_marker")
            .agg(F.count(F.lit(1)).alias("payouts"),
                 F.count_distinct("marker").alias("parents"),
                 F.sum("commission").cast(USD_TYPE).alias("commission_usd"),
                 F.min("booked_at").alias("first_booked_at"),
                 F.max("booked_at").alias("last_booked_at"))
            .where(F.col("payouts") > 1))


def bookings_before_registration(actions: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Per affiliate, paid bookings dated before its registration month.

    A booking is before the registration month exactly when its own month is, so the
    ledger is first reduced to one row per affiliate and month, and only that meets the
    registry.
    """
    reg = (affiliates.where(F.col("created_at").isNotNull())
           .select("marker", month_start("created_at").alias("reg_month")))
    monthly = (actions.where(is_paid_booking() & F.col("booked_at").isNotNull())
               .groupBy("marker", month_start("booked_at").alias("m"))
               .agg(F.count_distinct("internal_id").alias("bookings"),
                    F.min("booked_at").alias("first_at"), F.max("booked_at").alias("last_at")))
    return (monthly.join(reg, "marker", "inner")
            .where(F.col("m") < F.col("reg_month"))
            .groupBy("marker", "reg_month")
            .agg(F.sum("bookings").alias("bookings"),
                 F.min("first_at").alias("first_booked_at"),
                 F.max("last_at").alias("last_booked_at")))


def registry_flags(users: DataFrame, affiliates: DataFrame,
                   as_of: str | dt.date = DEFAULT_END,
                   earliest: str | dt.date = "2000-01-01") -> DataFrame:
    """Every affiliate row with one boolean per registry problem and ``flagged``."""
    u = users.select(F.col("id").alias("affiliate_id"), "parent_id",
                     F.lit(True).alias("_is_user"))
    parent_users = users.select(F.col("id").alias("parent_id"),
                                F.lit(True).alias("_parent_is_user"))
    parent_aff = affiliates.select(F.col("affiliate_id").alias("parent_id"),
                                   F.col("internal").alias("_parent_internal"),
                                   F.lit(True).alias("_parent_is_aff"))
    day = F.to_date("created_at")
    rows = (affiliates.join(u, "affiliate_id", "left")
            .join(parent_users, "parent_id", "left")
            .join(parent_aff, "parent_id", "left"))
    has_parent = F.col("_is_user").isNotNull() & F.col("parent_id").isNotNull()
    flags = rows.select(
        "affiliate_id", "marker", "internal", "created_at",
        F.col("_is_user").isNull().alias("no_user"),
        F.col("created_at").isNull().alias("no_created"),
        F.coalesce((day < F.lit(as_date(earliest))) | (day > F.lit(as_date(as_of))),
                   F.lit(False)).alias("created_out_of_range"),
        (F.col("internal").isNull() | ~F.col("internal").isin(0, 1)).alias("internal_unknown"),
        (has_parent & F.col("_parent_is_user").isNull()).alias("parent_missing"),
        (has_parent & (F.col("parent_id") == F.col("affiliate_id"))).alias("parent_self"),
        (has_parent & F.col("_parent_is_user").isNotNull()
         & F.col("_parent_is_aff").isNull()).alias("parent_not_affiliate"),
        (has_parent & F.coalesce(F.col("_parent_internal") == 1, F.lit(False)))
        .alias("parent_internal"))
    names = ["no_user", "no_created", "created_out_of_range", "internal_unknown",
             "parent_missing", "parent_self", "parent_not_affiliate", "parent_internal"]
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.col(n)
    return flags.withColumn("flagged", any_flag)


REGISTRY_ISSUE_COLUMNS = ("affiliate_id", "marker", "no_user", "no_created",
                          "created_out_of_range", "internal_unknown", "parent_missing",
                          "parent_self", "parent_not_affiliate", "parent_internal")


def affiliate_registry_issues(users: DataFrame, affiliates: DataFrame,
                              as_of: str | dt.date = DEFAULT_END) -> DataFrame:
    """Affiliates with at least one registry problem, one flag per problem."""
    return (registry_flags(users, affiliates, as_of).where(F.col("flagged"))
            .select(*REGISTRY_ISSUE_COLUMNS))


def clean_registry(users: DataFrame, affiliates: DataFrame,
                   as_of: str | dt.date = DEFAULT_END) -> DataFrame:
    """Affiliate rows with no registry problem, in the affiliate table's columns."""
    return (registry_flags(users, affiliates, as_of).where(~F.col("flagged"))
            .select(*affiliates.columns))


def campaign_month_states(actions: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per campaign, month and state: bookings and their USD revenue and commission."""
    return (actions.where(is_booking() & booked_from(since))
            .select("campaign_id", month_start("booked_at").alias("report_month"),
                    "action_state", "internal_id",
                    usd("action_profit").alias("revenue"),
                    usd("affiliate_commission").alias("commission"))
            .groupBy("campaign_id", "report_month", "action_state")
            .agg(F.count_distinct("internal_id").alias("bookings"),
                 F.sum("revenue").cast(USD_TYPE).alias("revenue"),
                 F.sum("commission").cast(USD_TYPE).alias("commission")))


def active_affiliates_approx(actions: DataFrame, rsd: float = 0.01,
                             excluded_campaigns=EXCLUDED_CAMPAIGNS) -> DataFrame:
    """Per month, a HyperLogLog++ estimate of distinct affiliates with a paid booking.

    The sketch is merged map-side, so a month dominated by one affiliate costs
    no more than any other; ``rsd`` is the relative standard deviation.
    """
    return (actions.where(is_paid_booking() & F.col("campaign_id").isNotNull()
                          & ~F.col("campaign_id").isin(list(excluded_campaigns)))
            .groupBy(month_start("booked_at").alias("report_month"))
            .agg(F.approx_count_distinct("marker", rsd).alias("active_markers_est")))


def booking_value_quantiles(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of USD revenue per paid booking,
    per campaign, from a mergeable quantile sketch over distinct ledger units."""
    values = (actions.where(is_paid_booking() & F.col("rate_usd").isNotNull())
              .select("internal_id", "campaign_id",
                      usd("action_profit").cast("double").alias("v"))
              .dropDuplicates(["internal_id"]))
    return (values.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
            .select("campaign_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def monthly_revenue_variation(actions: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                              threshold: float = 30.0) -> DataFrame:
    """Per affiliate, variation of its monthly USD revenue over its active months."""
    monthly = (actions.where(is_booking() & F.col("action_state").isin("paid", "processing")
                             & booked_from(since) & F.col("rate_usd").isNotNull())
               .groupBy("marker", month_start("booked_at").alias("m"))
               .agg(F.sum(usd("action_profit")).alias("revenue")))
    stats = describe_with_variation(monthly, "marker", "revenue", threshold)
    return stats.select("marker", F.col("n").alias("n_months"), "mu", "sd", "cv_pct", "is_noisy")


def affiliate_statements(actions: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Monthly statement of every external affiliate: its own commission, its commission
    on referrals, and the balance to date.

    Each ledger unit pays once, however often it was replayed.  Units are reduced to one
    row per affiliate and month before they meet the registry; the balance runs over an
    affiliate's months.
    """
    own = F.col("type") == "action"
    units = (actions.where(F.col("type").isin("action", "referral") & (F.col("action_type") == "booking")
                           & (F.col("action_state") == "paid"))
             .select("internal_id", "marker", "type", month_start("booked_at").alias("statement_month"),
                     usd("affiliate_commission").alias("commission"))
             .dropDuplicates(["internal_id"]))

    def paid(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("commission"))), F.lit(0)).cast(USD_TYPE)

    monthly = (units.groupBy("marker", "statement_month")
               .agg(F.count(F.when(own, 1)).alias("own_units"), F.count(F.when(~own, 1)).alias("referral_units"),
                    F.count(F.when(F.col("commission").isNull(), 1)).alias("unpriced_units"),
                    paid(own).alias("own_commission"), paid(~own).alias("referral_commission"))
               .join(affiliates.where(F.col("internal") == 0).select("marker"), "marker", "left_semi"))
    to_date = (Window.partitionBy("marker").orderBy("statement_month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.col("own_commission").cast("decimal(37,10)") + F.col("referral_commission").cast("decimal(37,10)")
    return (monthly.withColumn("total", total.cast(USD_TYPE))
            .withColumn("balance", F.sum("total").over(to_date).cast(USD_TYPE))
            .select("marker", "statement_month", "own_units", "referral_units", "unpriced_units",
                    "own_commission", "referral_commission", "total", "balance"))


LEDGER_FLAGS = ("unknown_value", "unknown_marker", "no_campaign", "no_rate", "no_child", "own_child",
                "wrong_parent")


def ledger_flags(actions: DataFrame, users: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Every ledger unit once, with one boolean per problem and ``flagged``.

    A payout must name a registered child other than the payee, and the payee must be the
    affiliate that referred the child.
    """
    units = actions.select(*LEDGER_COLUMNS).dropDuplicates(["internal_id"])
    referred_by = users.select(F.col("id").alias("affiliate_id"), "parent_id")
    parents = affiliates.select(F.col("affiliate_id").alias("parent_id"), F.col("marker").alias("_parent"))
    children = (affiliates.select("affiliate_id", F.col("marker").alias("referral_marker"))
                .join(referred_by, "affiliate_id", "left").join(parents, "parent_id", "left")
                .select("referral_marker", "_parent", F.lit(True).alias("_known_child")))
    known = affiliates.select("marker", F.lit(True).alias("_known"))
    payout = F.col("type") == "referral"
    child = F.col("_known_child").isNotNull()
    flags = {
        "unknown_value": ~(F.col("type").isin("action", "referral") & F.col("action_type").isin("booking", "lead")
                           & F.col("action_state").isin("paid", "processing", "cancelled")),
        "unknown_marker": F.col("_known").isNull(),
        "no_campaign": F.col("campaign_id").isNull(),
        "no_rate": F.coalesce(F.col("rate_usd") <= 0, F.lit(True)),
        "no_child": payout & ~child,
        "own_child": payout & F.coalesce(F.col("referral_marker") == F.col("marker"), F.lit(False)),
        "wrong_parent": payout & child & ~F.col("marker").eqNullSafe(F.col("_parent"))}
    return (units.join(known, "marker", "left").join(children, "referral_marker", "left")
            .select(*LEDGER_COLUMNS, *[flags[f].alias(f) for f in LEDGER_FLAGS])
            .withColumn("flagged", F.greatest(*LEDGER_FLAGS)))


def ledger_issues(actions: DataFrame, users: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Ledger units that reports would silently drop or that pay the wrong affiliate."""
    return (ledger_flags(actions, users, affiliates).where("flagged")
            .select("internal_id", *LEDGER_FLAGS, usd("affiliate_commission").alias("commission_usd")))
