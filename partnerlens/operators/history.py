"""The monthly earnings report as it stood after every load of the ledger.

Money adds up over deliveries, but bookings and affiliates count once, when they were
first delivered.  Each load therefore adds a fixed amount to every column, and a running
sum over the loads of a campaign and month gives the report after each of them.  The load
journal also tells how complete a month's revenue is while late rows are still to come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.ledger import (
    DEFAULT_END, DEFAULT_SINCE, USD_TYPE, as_date, booked_in_months, is_paid_booking, month_start, usd)
from partnerlens.session import checkpoint_root

PAIR = ("campaign_id", "report_month")
COUNTS = ("children_affs", "non_children_affs", "affs_with_revenue", "parents_affs",
          "children_bookings", "non_children_bookings", "bookings")
MONEY = ("children_profit", "non_children_profit", "profit", "children_commission",
         "non_children_commission", "commission")


def delivered_rows(actions: DataFrame, loads: DataFrame) -> DataFrame:
    """One ledger row per delivered copy, with the time of its load as ``loaded_at``.

    Copies of a ledger unit are equal, so the journal decides how often it counts.
    """
    return actions.dropDuplicates(["internal_id"]).join(loads.select("internal_id", "loaded_at"), "internal_id")


def earnings_after_loads(delivered: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per load, campaign and month that the load touches.

    ``delivered`` holds the rows that the monthly earnings report counts, with
    ``loaded_at``.  They are reduced per affiliate before they meet the dimension.
    """
    rows = delivered.select(*PAIR[:1], month_start("booked_at").alias("report_month"), "marker", "internal_id",
                            "loaded_at", usd("action_profit").alias("revenue"),
                            usd("affiliate_commission").alias("commission"))
    zero, money_zero = F.lit(0).cast("bigint"), F.lit(0).cast(USD_TYPE)
    key = [*PAIR, "marker", "loaded_at"]
    money = rows.groupBy(*key).agg(
        F.coalesce(F.sum("revenue"), money_zero).cast(USD_TYPE).alias("revenue"),
        F.coalesce(F.sum("commission"), money_zero).cast(USD_TYPE).alias("commission"))
    new_units = (rows.groupBy(*PAIR, "marker", "internal_id").agg(F.min("loaded_at").alias("loaded_at"))
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("units")))
    first_load = F.min("loaded_at").over(Window.partitionBy(*PAIR, "marker"))
    steps = (money.join(new_units, key, "left")
             .withColumn("new_marker", (F.col("loaded_at") == first_load).cast("int"))
             .join(dim.select("marker", "parent_marker", "flag_child"), "marker"))
    child = F.col("flag_child") == 1

    def split(column: str, otherwise: F.Column, names: tuple[str, str, str]) -> list[F.Column]:
        value = F.coalesce(column, otherwise)
        return [F.sum(F.when(child, value).otherwise(otherwise)).alias(names[0]),
                F.sum(F.when(child, otherwise).otherwise(value)).alias(names[1]), F.sum(value).alias(names[2])]

    per_load = steps.groupBy(*PAIR, "loaded_at").agg(
        *split("new_marker", zero, COUNTS[:3]), *split("units", zero, COUNTS[4:]),
        *split("revenue", money_zero, MONEY[:3]), *split("commission", money_zero, MONEY[3:]))
    new_parents = (steps.where(F.col("parent_marker").isNotNull())
                   .groupBy(*PAIR, "parent_marker").agg(F.min("loaded_at").alias("loaded_at"))
                   .groupBy(*PAIR, "loaded_at").agg(F.count(F.lit(1)).alias("parents_affs")))
    so_far = (Window.partitionBy(*PAIR).orderBy("loaded_at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_load.join(new_parents, [*PAIR, "loaded_at"], "left").fillna(0, ["parents_affs"])
            .select("loaded_at", *PAIR, *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in COUNTS],
                    *[F.sum(c).over(so_far).cast(USD_TYPE).alias(c) for c in MONEY]))


def revenue_completeness(actions: DataFrame, loads: DataFrame, as_of: str | dt.date = "2020-12-01",
                         first: str | dt.date = DEFAULT_SINCE, last: str | dt.date = DEFAULT_END) -> DataFrame:
    """How much of each month's revenue had been loaded by a month, and what to expect.

    Revenue that is loaded late follows a pattern: from one month after booking to the next
    it grows by a factor that all older months show.  A month's expected revenue is what was
    delivered, times the factors of the months still to come.  Units are reduced to one row
    per booking month and delay first; all else works on that small table.
    """
    now = as_date(as_of).replace(day=1)
    loaded = loads.groupBy("internal_id").agg(F.min("loaded_at").alias("loaded_at"))
    zero = F.lit(0).cast(USD_TYPE)
    whole_months = lambda later, earlier: F.months_between(later, earlier).cast("int")
    delays = (actions.where(is_paid_booking() & booked_in_months(first, last))
              .select("internal_id", month_start("booked_at").alias("report_month"),
                      F.coalesce(usd("action_profit"), zero).alias("usd"))
              .dropDuplicates(["internal_id"]).join(loaded, "internal_id")
              .groupBy("report_month", whole_months(month_start("loaded_at"), F.col("report_month")).alias("delay"))
              .agg(F.sum("usd").alias("usd")))
    checkpoint_root(actions.sparkSession)
    delays = delays.checkpoint()
    ages = (delays.select("report_month").distinct()
            .withColumn("age", whole_months(F.lit(now), F.col("report_month")))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("age")))))
    known = (ages.join(delays, "report_month")
             .groupBy("report_month", "age", "j")
             .agg(F.coalesce(F.sum(F.when(F.col("delay") <= F.col("j"), F.col("usd"))), zero).alias("c")))
    following = F.lead("c").over(Window.partitionBy("report_month").orderBy("j"))
    factors = (known.withColumn("following", following).where("following IS NOT NULL AND j >= 1")
               .groupBy("j").agg(F.sum("c").cast("double").alias("c"), F.sum("following").cast("double").alias("following"))
               .select("j", F.when(F.col("c") != 0, F.col("following") / F.col("c")).otherwise(1.0).alias("factor")))
    to_come = factors.withColumnRenamed("j", "step")
    now_known = known.where(F.col("j") == F.col("age")).select("report_month", "age", F.col("c").cast(USD_TYPE).alias("delivered"))
    actual = delays.groupBy("report_month").agg(F.sum("usd").cast(USD_TYPE).alias("actual"))
    return (now_known.join(F.broadcast(to_come), F.col("step") >= F.col("age"), "left")
            .groupBy("report_month", "age", "delivered")
            .agg(F.coalesce(F.product("factor"), F.lit(1.0)).alias("factor"))
            .join(actual, "report_month")
            .select("report_month", "age", "delivered", "factor",
                    (F.col("delivered").cast("double") * F.col("factor")).alias("expected"), "actual"))
