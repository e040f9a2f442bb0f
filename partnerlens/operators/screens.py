"""Fraud screens that combine the order lifecycle with exact binomial tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.binomial import binom_at_least
from partnerlens.functions.ledger import is_booking, is_paid_booking, month_start
from partnerlens.operators.lifecycle import marker_cancellation_rates
from partnerlens.operators.stats import binomial_tests


def cancel_rate_binomial_screen(action_log: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Tests each affiliate's rate of cancellation after payment against the
    programme-wide rate with an exact one-sided binomial test.

    The programme-wide rate is a scalar subquery over the per-affiliate
    counts, evaluated once; the p-values are computed once per distinct
    (n, k) and joined back.
    """
    rates = (marker_cancellation_rates(action_log)
             .select("marker", F.col("cancelled_after_paid").alias("k"),
                     F.col("paid_orders").alias("n"))
             .where(F.col("n") >= 1))
    p0 = rates.select((F.sum("k") / F.sum("n")).alias("p0")).scalar()
    tested = binomial_tests(rates.withColumn("p0", p0), "p0")
    return tested.select("marker", "k", "n", "p0", F.col("p_greater").alias("p_value"),
                         (F.col("p_greater") < F.lit(float(alpha))).alias("flagged"))


def booking_spikes(actions: DataFrame, alpha: float = 0.001, days_before: int = 28) -> DataFrame:
    """Days on which an affiliate made far more bookings than in the weeks before.

    Bookings of a day are compared with those of the day and the ``days_before`` calendar
    days before it together: were all these days alike, each booking would fall on this
    one with the same chance.  Days whose exact one-sided binomial test gives less than
    ``alpha`` are reported.  The ledger is reduced to one row per affiliate and day first,
    so the moving window sees at most one row per calendar day.
    """
    units = (actions.where(is_booking())
             .groupBy("marker", F.to_date("booked_at").alias("day"), "internal_id")
             .agg(F.max((F.col("action_state") == "cancelled").cast("int")).alias("cancelled")))
    daily = units.groupBy("marker", "day").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("cancelled").cast("bigint").alias("cancelled"))
    window = (Window.partitionBy("marker").orderBy(F.unix_date("day"))
              .rangeBetween(-days_before, Window.currentRow))
    return (daily.withColumn("window_bookings", F.sum("bookings").over(window))
            .withColumn("p_value", binom_at_least("window_bookings", "bookings", 1 / (days_before + 1)))
            .where(F.col("p_value") < float(alpha))
            .select("marker", "day", "bookings", "window_bookings", "cancelled", "p_value"))


def self_referral_screen(actions: DataFrame, dim: DataFrame, first: str = "2014-07-01",
                         last: str = "2020-06-01", months: int = 6) -> DataFrame:
    """Parents whose own bookings drop when a child they referred starts to book.

    For each child, its parent's bookings in the ``months`` before the child's first booking
    are set against those from then on, with the exact chance of such a drop if both halves
    were alike.  Bookings are counted per affiliate and month once, for both sides.
    """
    monthly = (actions.where(is_paid_booking())
               .groupBy("marker", month_start("booked_at").alias("month"))
               .agg(F.count_distinct("internal_id").alias("bookings")))
    children = (dim.where((F.col("flag_child") == 1) & (F.col("marker") != F.col("parent_marker")))
                .select("marker", "parent_marker"))
    started = monthly.groupBy("marker").agg(F.min("month").alias("start_month"))
    children = (children.join(started, "marker")
                .where(F.col("start_month").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))

    def booked(who: str, spans: dict[str, tuple[int, int]]) -> DataFrame:
        """Bookings of ``who`` in spans of months around each child's start."""
        near = monthly.select(F.col("marker").alias("_who"), "month", "bookings")
        gap = F.months_between("month", "start_month")
        return (children.join(near, F.col(who) == F.col("_who"))
                .groupBy("marker")
                .agg(*[F.sum(F.when((gap >= a) & (gap < b), F.col("bookings"))).alias(name)
                       for name, (a, b) in spans.items()]))

    own = booked("marker", {"child_bookings": (0, months)})
    parents = booked("parent_marker", {"before": (-months, 0), "after": (0, months)})
    zero = F.lit(0).cast("bigint")
    counts = (children.join(own, "marker", "left").join(parents, "marker", "left")
              .fillna(0, ["before", "after", "child_bookings"]))
    moved = F.greatest(F.least(F.col("before") - F.col("after"), F.col("child_bookings")), zero)
    total = F.col("before") + F.col("after")
    # with even chances, at most ``after`` on one side is at least ``before`` on the other
    return counts.select("marker", "parent_marker", "start_month", "before", "after", "child_bookings",
                         moved.alias("moved"), binom_at_least(total, "before", 0.5).alias("p_value"))
