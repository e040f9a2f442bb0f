"""The referral tree followed through any number of hops.

Roots and depths are found by pointer jumping: every unfinished account
holds a pointer to an ancestor and the hop count to it; each round replaces
the pointer by the pointer's own pointer, doubling the distance covered.  A
chain of depth d takes about log2(d) rounds, each one equi-join.

To keep most rounds small, one account in ``WAYPOINT_EVERY`` is a waypoint.  All
accounts jump only to the nearest waypoint or root above them, which takes few
rounds however long the chains are.  Then the waypoints alone jump on to their
roots, and every account takes over what its waypoint found.  A walk that takes
more steps from waypoint to waypoint than there are must have revisited one, so it
lies on or leads into a referral cycle.

Each round's result is written to the cluster's shared checkpoint folder and read
from there, which lets a lost executor recompute from the last round instead of from
the start.  Spark plans the next round by the size of those files; after a plain
checkpoint it would go on from an estimate that squares in every join, until planning
alone takes minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.functions.ledger import USD_TYPE, is_paid_booking, usd, usd_zero
from partnerlens.session import fresh_checkpoint_path

# Accounts per waypoint, and the steps after which a walk that met none goes on with the waypoints.
WAYPOINT_EVERY = 32
FURTHEST_WAYPOINT = 32 * WAYPOINT_EVERY


def parent_links(users: DataFrame) -> DataFrame:
    """(id, parent) with parent NULL for NULL, self or dangling parent_id."""
    ids = users.select(F.col("id").alias("parent_id"), F.lit(True).alias("_known"))
    return (users.select("id", "parent_id")
            .join(ids, "parent_id", "left")
            .select("id", F.when(F.col("_known") & (F.col("parent_id") != F.col("id")),
                                 F.col("parent_id")).alias("parent")))


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_checkpoint_path(df.sparkSession, "referral-tree")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _jumped(state: DataFrame, furthest: int) -> DataFrame:
    """``state`` (id, anc, dist, steps, done) after jumps from pointer to pointer.

    It ends when every pointer is done or has taken more than ``furthest`` steps.
    """
    active = ~F.col("done") & (F.col("steps") <= furthest)
    while state.where(active).limit(1).count():  # steps double, so this ends
        hop = state.select(F.col("id").alias("anc"), F.col("anc").alias("next_anc"),
                           F.col("dist").alias("next_dist"), F.col("steps").alias("next_steps"),
                           F.col("done").alias("next_done"))
        # only unfinished accounts jump; finished ones (many may point at the
        # same very large root) stay out of the join
        jumped = (state.where(active).join(hop, "anc")
                  .select("id", F.col("next_anc").alias("anc"),
                          (F.col("dist") + F.col("next_dist")).alias("dist"),
                          (F.col("steps") + F.col("next_steps")).alias("steps"),
                          F.col("next_done").alias("done")))
        state = _stored(state.where(~active).unionByName(jumped))
    return state


def referral_tree(users: DataFrame) -> DataFrame:
    """Per account: top referrer (root_id), depth and whether it is in a cycle.

    Roots have depth 0 and are their own root.  Accounts on or leading into a
    cycle get ``in_cycle`` true and NULL root and depth.
    """
    links = _stored(parent_links(users))
    roots = links.where(F.col("parent").isNull()).select(F.col("id").alias("anc"),
                                                        F.lit(True).alias("_anc_is_root"))

    def started(state: DataFrame, stops: Column) -> DataFrame:
        return _stored(state.join(roots, "anc", "left").select(
            "id", "anc", "dist", F.lit(1).cast("long").alias("steps"),
            (F.col("_anc_is_root").isNotNull() | stops).alias("done")))

    waypoint = F.pmod(F.xxhash64("anc"), F.lit(WAYPOINT_EVERY)) == 0
    near = _jumped(started(links.select(
        "id", F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist")), waypoint),
        FURTHEST_WAYPOINT)
    # the accounts that pointers name now; their own pointers name such accounts too
    named = near.select(F.col("anc").alias("id")).distinct()
    far = started(near.join(named, "id", "left_semi"), F.lit(False))
    far = _jumped(far, far.count())
    found = far.select(F.col("id").alias("anc"), F.col("anc").alias("root"),
                       F.col("dist").alias("further"), F.col("done").alias("ends"))
    return near.join(found, "anc").select(
        "id",
        F.when(F.col("ends"), F.col("root")).alias("root_id"),
        F.when(F.col("ends"), (F.col("dist") + F.col("further")).cast("int")).alias("depth"),
        (~F.col("ends")).alias("in_cycle"))


def referral_subtree_revenue(users: DataFrame, affiliates: DataFrame,
                             actions: DataFrame) -> DataFrame:
    """Per top-level referrer: accounts under it, affiliates among them and
    their paid bookings and USD revenue, at any depth.

    The ledger is reduced per marker before it meets the tree; bookings per
    root add up per-marker distinct counts, which is exact because a ledger
    unit belongs to one marker.
    """
    tree = referral_tree(users).where(F.col("depth") >= 1)
    per_marker = (actions.where(is_paid_booking())
                  .select("marker", "internal_id", usd("action_profit").alias("revenue"))
                  .groupBy("marker")
                  .agg(F.count_distinct("internal_id").alias("bookings"),
                       F.sum("revenue").alias("revenue")))
    aff = (affiliates.select(F.col("affiliate_id").alias("id"), "marker")
           .join(per_marker, "marker", "left"))
    under = tree.join(aff, "id", "left")
    return (under.groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.max("depth").alias("max_depth"),
                 F.count("marker").alias("affiliates"),
                 F.sum(F.coalesce("bookings", F.lit(0))).cast("bigint").alias("bookings"),
                 F.sum(F.coalesce("revenue", usd_zero())).cast(USD_TYPE).alias("revenue")))
