"""Lifetime unit economics per affiliate and per child flag.

Here ``profit`` is the affiliate's commission and ``free_cash`` is revenue
less commission (referral payouts are not subtracted), as the reports define
them.  Medians and quartiles are exact: lifetimes are whole months, so a
histogram per (flag, lifetime) is small, bounded by the span of months, and a
cumulative count over it finds the value at any rank without sorting the
affiliates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.ledger import (
    DEFAULT_SINCE, USD_TYPE, booked_from, is_paid_booking, is_paid_payout,
    month_start, usd, usd_margin, usd_zero, zero_if_null)


def lifetime_bookings(actions: DataFrame, dim: DataFrame,
                      since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per affiliate: first and last paid booking month, bookings and USD money.

    The ledger is aggregated per marker first and only then tested for
    membership in ``dim``, so the join sees one row per marker, not a hot
    marker's ledger rows.
    """
    return (actions.where(is_paid_booking() & booked_from(since))
            .select("marker", "internal_id", month_start("booked_at").alias("m"),
                    usd("action_profit").alias("revenue"),
                    usd("affiliate_commission").alias("commission"),
                    usd_margin().alias("margin"))
            .groupBy("marker")
            .agg(F.min("m").alias("bookings_month_min"),
                 F.max("m").alias("bookings_month_max"),
                 F.count_distinct("internal_id").alias("bookings"),
                 F.sum("revenue").cast(USD_TYPE).alias("revenue"),
                 F.sum("commission").cast(USD_TYPE).alias("commission"),
                 F.sum("margin").cast(USD_TYPE).alias("margin"))
            .join(dim.select("marker"), "marker", "left_semi"))


def lifetime_payouts(actions: DataFrame, dim: DataFrame,
                     since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per referred child: first and last month, count and USD value of the
    paid payouts it caused.  No backing booking is required here."""
    children = dim.where(F.col("flag_child") == 1).select("marker")
    return (actions.where(is_paid_payout() & booked_from(since))
            .select(F.col("referral_marker").alias("marker"), "internal_id",
                    month_start("booked_at").alias("m"),
                    usd("affiliate_commission").alias("commission"))
            .groupBy("marker")
            .agg(F.min("m").alias("payouts_month_min"),
                 F.max("m").alias("payouts_month_max"),
                 F.count_distinct("internal_id").alias("payouts_ref"),
                 F.sum("commission").cast(USD_TYPE).alias("payouts_profit"))
            .join(children, "marker", "left_semi"))


def affiliate_profile(actions: DataFrame, dim: DataFrame,
                      since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """One lifetime row per affiliate, idle ones included.

    ``dim`` is the dimension of affiliates registered since the report start.
    """
    books = lifetime_bookings(actions, dim, since)
    pays = lifetime_payouts(actions, dim, since)
    return (dim.select("marker", "child_reg_month", "flag_child")
            .join(books, "marker", "left")
            .join(pays, "marker", "left")
            .select("marker", "child_reg_month", "flag_child",
                    "bookings_month_min", "bookings_month_max", "bookings",
                    F.col("commission").alias("profit"), "revenue",
                    F.col("margin").alias("free_cash"),
                    "payouts_month_min", "payouts_month_max", "payouts_ref",
                    "payouts_profit"))


def _lifetime(profile: DataFrame) -> F.Column:
    return F.coalesce(
        F.months_between("bookings_month_max", "child_reg_month").cast("int"), F.lit(0))


def unit_economics(actions: DataFrame, dim: DataFrame, since: str | dt.date = DEFAULT_SINCE,
                   commission_over: float = 100, payouts_over: float = 50,
                   bookings_at_least: Sequence[int] = (1, 5)) -> DataFrame:
    """Lifetime unit economics per child flag.

    Lifetime is the last paid booking month less the registration month, 0
    for affiliates that never booked (they count in the mean, the median and
    the per-affiliate divisor).  The median is the lifetime at rank
    ceil(n / 2), found exactly from a histogram.
    """
    prof = affiliate_profile(actions, dim, since).withColumn("lifetime", _lifetime(None))
    low, high = bookings_at_least
    zero = usd_zero()
    counts = ("bookings", "payouts_ref", "markers", "markers_over100usd_com", "markers_over50usd_ref_com",
              "markers_over1book", "markers_over5book")
    money = ("profit", "payouts_profit", "free_cash", "revenue")
    # one row per flag and lifetime, which both the totals and the median come from
    by_lifetime = (prof.groupBy("flag_child", "lifetime")
                   .agg(F.sum(zero_if_null("bookings")).alias("bookings"),
                        F.sum(zero_if_null("payouts_ref")).alias("payouts_ref"),
                        F.count(F.lit(1)).alias("markers"),
                        F.count(F.when(F.coalesce("profit", zero) > commission_over, 1))
                        .alias("markers_over100usd_com"),
                        F.count(F.when(F.coalesce("payouts_profit", zero) > payouts_over, 1))
                        .alias("markers_over50usd_ref_com"),
                        F.count(F.when(zero_if_null("bookings") >= low, 1)).alias("markers_over1book"),
                        F.count(F.when(zero_if_null("bookings") >= high, 1)).alias("markers_over5book"),
                        *[F.sum(F.coalesce(c, zero)).alias(c) for c in money]))
    so_far = (Window.partitionBy("flag_child").orderBy("lifetime")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (by_lifetime.withColumn("rank", F.sum("markers").over(so_far))
              .withColumn("all", F.sum("markers").over(Window.partitionBy("flag_child"))))
    totals = ranked.groupBy("flag_child").agg(
        (F.sum(F.col("lifetime") * F.col("markers")) / F.sum("markers")).alias("avg_lifetime"),
        F.min(F.when(2 * F.col("rank") >= F.col("all"), F.col("lifetime"))).alias("med_lifetime"),
        *[F.sum(c).cast("bigint").alias(c) for c in counts], *[F.sum(c).cast(USD_TYPE).alias(c) for c in money])
    return totals.select(
        "flag_child", "avg_lifetime", "med_lifetime", "bookings", "profit", "payouts_ref", "payouts_profit",
        "free_cash", "revenue", "markers",
        (F.col("free_cash").cast("double") / F.col("markers")).alias("free_cash_per_aff"), *counts[3:])


def exact_rank_quantiles(df: DataFrame, group: str, value: str,
                         quantiles: dict[str, float]) -> DataFrame:
    """Value at rank ceil(q * n) of ``value`` per ``group``, for discrete values.

    The values are first counted per (group, value), so the window runs over a
    histogram whose size is the number of distinct values, not rows.  Use it
    for whole-number measures such as months; NULL values are ignored.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt")))
    w_cum = (Window.partitionBy(group).orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(group)
    ranked = hist.select(group, value,
                         F.sum("cnt").over(w_cum).alias("cum"),
                         F.sum("cnt").over(w_all).alias("n"))
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col(value)))
            .alias(name) for name, q in quantiles.items()]
    return ranked.groupBy(group).agg(F.max("n").alias("n"), *aggs)


def lifetime_quantiles(actions: DataFrame, dim: DataFrame,
                       since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Quartiles of affiliate lifetime per child flag (exact, well within any
    approximation tolerance)."""
    prof = affiliate_profile(actions, dim, since).withColumn("lifetime", _lifetime(None))
    q = exact_rank_quantiles(prof, "flag_child", "lifetime",
                             {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return q.select("flag_child", F.col("n").cast("bigint").alias("n"),
                    *[F.col(c).cast("int").alias(c) for c in ("q25", "q50", "q75")])
