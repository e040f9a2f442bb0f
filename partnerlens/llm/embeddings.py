"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart, and their projections
on a random direction differ by a normal amount of that size.  Vectors are sorted by
many projections.  Around each query vector stands a window in every order, and a
vector that falls into at least ``needed`` windows is checked by its exact cosine.
``needed`` is set from the binomial distribution so that a pair right at the limit
is missed less often than ``miss``.

A label with many vectors is first cut by its sorted projections, one after the other:
each is cut in the middle, and a window's width beyond the cut both sides hold the same
vectors.  Near pairs so stay together on one side, while vectors that lie far apart end
up in different pieces and are never compared.  A pair right at the limit is missed at a
cut once in about two thousand times, a nearer one less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved, split_large_groups
from partnerlens.llm.components import connected_components, join_labels

MIN_COSINE = 0.98
PROJECTIONS = 24
# Half a window's width, in standard deviations of a pair right at the limit.
HALF_WINDOW = 2.5
MISS = 1e-6
# The windows at the cuts are wider, as a pair that is parted there is lost.
CUT_WINDOW = 3.5
# Vectors of a label in one part; a task compares two parts at most.
LARGEST_PART = 2000
SEED = 7


def needed_collisions(projections: int = PROJECTIONS, half_window: float = HALF_WINDOW,
                      miss: float = MISS) -> int:
    """The most windows of all that a near pair shares with probability 1 - miss."""
    p, below = erf(half_window / sqrt(2)), 0.0
    for n in range(projections + 1):
        below += comb(projections, n) * p ** n * (1 - p) ** (projections - n)
        if below > miss:
            return n
    return projections


def directions(size: int) -> np.ndarray:
    """Random unit vectors, one per column."""
    found = np.random.default_rng(SEED).standard_normal((size, PROJECTIONS))
    return found / np.linalg.norm(found, axis=0)


def pieces_of_labels(rows: DataFrame, min_cosine: float = MIN_COSINE, largest: int = LARGEST_PART) -> DataFrame:
    """``rows`` (vec_id, label, size, unit) with the piece of their label, ``path``.

    A vector within a window beyond a cut is in both pieces, and a guest in one of them:
    ``guest`` has a bit for each cut at which it is.  A pair of guests of the same cut is
    whole in the other piece too and counts there.
    """
    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            projections = [(v @ directions(len(v))).astype(np.float32) for v in batch.pop("unit")]
            yield batch.assign(projections=projections)

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label", "size")]
    sizes = saved(rows.groupBy("label", "size").count().where(F.col("count") > largest))
    if sizes.isEmpty():
        return rows.withColumn("path", F.lit(0).cast("long")).withColumn("guest", F.lit(0).cast("long"))
    large = saved(rows.join(sizes.select("label", "size"), ["label", "size"], "left_semi").select("vec_id", "label", "size", "unit")
                  .mapInPandas(projected, ", ".join([*kinds, "projections array<float>"])))
    # a piece has about 0.65 of the vectors of what it was cut from
    cuts = F.least(F.lit(PROJECTIONS), F.ceil(F.log(F.first("count") / largest) / -np.log(0.65))).cast("int")
    middles = saved(large.join(sizes, ["label", "size"]).groupBy("label", "size").agg(
        cuts.alias("cuts"), F.array(*[F.percentile_approx(F.col("projections")[i], 0.5, 1000)
                                      for i in range(PROJECTIONS)]).alias("middles")))
    window = CUT_WINDOW * sqrt(2 - 2 * min_cosine) / F.sqrt(F.col("size"))
    long = lambda x: F.lit(x).cast("long")
    whole = F.array(F.struct(long(0).alias("path"), long(0).alias("guest")))

    def cut(pieces: Column, i: Column) -> Column:
        value, middle = F.get("projections", i), F.get("middles", i)
        bit = F.when(value > middle, F.call_function("shiftleft", long(1), i)).otherwise(long(0))
        upper = F.transform(pieces, lambda p: F.struct((2 * p["path"] + 1).alias("path"), p["guest"].alias("guest")))
        lower = F.transform(pieces, lambda p: F.struct((2 * p["path"]).alias("path"), p["guest"].bitwiseOR(bit).alias("guest")))
        return F.when(value <= middle, lower).when(value <= middle + window, F.concat(upper, lower)).otherwise(upper)

    placed = large.join(middles, ["label", "size"]).select("vec_id", F.explode(F.aggregate(
        F.sequence(F.lit(0), F.col("cuts") - 1), whole, cut)).alias("piece"))
    zero = F.lit(0).cast("long")
    return rows.join(placed.select("vec_id", "piece.path", "piece.guest"), "vec_id", "left").select(
        *rows.columns, F.coalesce("path", zero).alias("path"), F.coalesce("guest", zero).alias("guest"))


def near_vectors(queries: np.ndarray, others: np.ndarray, min_cosine: float,
                 needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors that share enough windows and are near indeed."""
    size = queries.shape[1]
    half = HALF_WINDOW * sqrt(2 - 2 * min_cosine) / sqrt(size)
    a, b = ((v @ directions(size)).astype(np.float32) for v in (queries, others))
    order = np.argsort(b[:, 0], kind="stable")
    b = np.ascontiguousarray(b[order].T)
    found = []
    for at in range(0, len(a), 128):
        block = a[at:at + 128]
        hits = np.zeros((len(block), len(order)), dtype=np.int8)
        for i in range(PROJECTIONS):
            hits += np.abs(block[:, i, None] - b[i]) <= half
        q, o = np.nonzero(hits >= needed)
        q, o = q + at, order[o]
        for cut in range(0, len(q), 1 << 16):
            x, y = q[cut:cut + (1 << 16)], o[cut:cut + (1 << 16)]
            near = np.einsum("ij,ij->i", queries[x], others[y]) >= min_cosine
            found.append((x[near], y[near]))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(piece: pd.DataFrame, min_cosine: float, needed: int) -> pd.DataFrame:
    """For each vector of a piece: links found in it, and the smallest id they join."""
    ids, part = piece["vec_id"].to_numpy(), piece["part"].to_numpy()
    vectors = np.stack(piece["unit"].to_numpy()).astype(np.float64)
    first, second = piece["part_a"].iat[0], piece["part_b"].iat[0]
    one, two = np.flatnonzero(part == first), np.flatnonzero(part == second)
    a, b = near_vectors(vectors[one], vectors[two], min_cosine, needed)
    a, b = one[a], two[b]
    guest = piece["guest"].to_numpy()
    own = (ids[a] != ids[b]) & (guest[a] & guest[b] == 0)
    a, b = a[own], b[own]
    links = np.bincount(a, minlength=len(ids))
    if first != second:
        links += np.bincount(b, minlength=len(ids))
    order = np.argsort(ids, kind="stable")  # so that the least label is the least id
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    labels = join_labels(np.arange(len(ids)), place[a], place[b])
    return pd.DataFrame({"vec_id": ids, "links": links, "least": ids[order][labels[place]]})


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors of the same label link at ``min_cosine`` or more.  A vector that is NULL,
    zero or not finite throughout, or has no label, links with nothing.  Vectors of
    different lengths are never compared.  Repeated rows come back as often and count
    as one vector.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    sound = F.col("label").isNotNull() & (length > 0) & (length < float("inf"))
    rows = (vectors.select("vec_id", "label", "embedding", length.alias("length")).where(sound)
            .select("vec_id", "label", F.size("embedding").alias("size"),
                    F.transform("embedding", lambda x: x / F.col("length")).alias("unit"))
            .dropDuplicates(["vec_id"]))
    # what the cuts leave too large, such as very many equal vectors, is compared part by part
    pieces = split_large_groups(pieces_of_labels(saved(rows), min_cosine, LARGEST_PART), ["label", "size", "path"], "vec_id", LARGEST_PART)
    keys, needed = ["label", "size", "path", "part_a", "part_b"], needed_collisions()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = saved(pieces.repartition(*keys).groupBy(*keys).applyInPandas(
        lambda piece: _compare(piece, min_cosine, needed), f"vec_id {kind}, links long, least {kind}"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    component_id = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(links, "vec_id", "left")
            .join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept")))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
