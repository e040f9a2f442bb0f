"""The prefix tree of conversations: what their openings share, at every depth.

A node stands for the conversations that begin with the same turns.  Every turn gets a
128-bit id, equal conversations are counted together, and the different ones are
sorted in range shards.  A shard lays its turn ids out as a padded matrix, one row per
conversation: a lexical sort brings equal openings together, a column's changes from
row to row, joined with those of all columns before it, mark where the nodes of that
depth start, and a sum over each stretch gives the node's figures.  A shard also gets
the last row of the one before it, so that every figure can be added up over shards;
the few nodes that reach over the edge of a shard are put together at the end.

A conversation is read as a whole, so its turn ids have to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.llm.common import saved, with_lookup

# Turns that a shard holds, about.
SHARD_TURNS = 500_000
# Columns that are sorted at a time, and cells of the matrix that is laid out at once.
WIDTH, CELLS = 32, 2_000_000
NODES = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, ends string, key string, parent_key string")


def turn_ids(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with the turns' ids and text sizes in order.

    Turns are ordered by ``turn``, NULL first, then by role and text.  A NULL role or
    text counts as empty, repeated rows as further turns, and rows without ``conv_id``
    are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("text"),
                            F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
                            F.octet_length(text).cast("long").alias("bytes")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["bytes"])).alias("turns"))


def _different(sequences: DataFrame) -> DataFrame:
    """Each different conversation once, with its number, smallest id and the digest of
    all its ids in order.

    The ids are first joined in short runs, so that a conversation with very many copies
    reaches the task that digests it as few rows, and that reads them one by one.
    """
    runs = (sequences.select(
                "conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
                F.transform("turns", lambda t: t["bytes"]).alias("sizes"),
                F.shiftright("conv_id", 6).alias("run"))
            .groupBy("path", "run").agg(
                F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                            ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
        row = digest = None
        for batch in batches:
            done = []
            for new in batch.to_pylist():
                ids = new.pop("ids").encode()
                if row is not None and new["path"] == row["path"]:
                    row["n"] += new["n"]
                    digest.update(b"," + ids)
                    continue
                if row is not None:
                    done.append(row | {"ends": digest.hexdigest()})
                row, digest = new, hashlib.sha256(ids)
            yield pa.RecordBatch.from_pylist(done, schema)
        if row is not None:
            yield pa.RecordBatch.from_pylist([row | {"ends": digest.hexdigest()}], schema)

    return (runs.repartition("path").sortWithinPartitions("path", "run")
            .select("path", "sizes", "conv_id", "n", "ids")
            .mapInArrow(digested, "path array<long>, sizes array<long>, conv_id long, n long, ends string"))


def _padded(values: np.ndarray, first: np.ndarray, length: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """One row per sequence with its values at ``columns``, 0 beyond its end.

    The last of ``values`` is the 0 that pads.
    """
    return values[np.where(columns < length[:, None], first[:, None] + columns, -1)]


def _sorted(codes: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The order of the sequences.  Columns are sorted some at a time, the last first, so
    that one very long sequence does not widen the matrix for all."""
    rank = np.zeros(len(length), np.int64)
    for at in reversed(range(0, int(length.max()), WIDTH)):
        rows = np.flatnonzero(length > at)
        keys = np.column_stack((_padded(codes, first[rows], length[rows], at + np.arange(WIDTH)), rank[rows]))
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        rank[rows[order]] = 1 + np.cumsum(np.append(False, (keys[1:] != keys[:-1]).any(axis=1)))
    return np.argsort(rank, kind="stable")


def _prefix_keys(ids: np.ndarray) -> list[str]:
    """A name for each prefix of a sequence, from the empty one on."""
    digest, names = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *(row.tobytes() for row in ids)]:
        digest.update(turn)
        names.append(digest.hexdigest())
    return names


def _nodes(matrix: np.ndarray, sizes: np.ndarray, length: np.ndarray, n: np.ndarray, conv: np.ndarray,
           ends: np.ndarray, keys: tuple[list[str], list[str]]) -> Iterator[dict]:
    """The nodes of a stretch of sorted sequences, depth by depth.

    The first row is the sequence before the stretch and counts for nothing; its length
    is -1 if there is none.  ``keys`` names the prefixes of the stretch's first and last
    sequence: nodes on these may reach over its edges.
    """
    changed = matrix[1:] != matrix[:-1]
    fresh = np.logical_or.accumulate(changed, axis=1)
    before, length = length[:-1], length[1:]
    inside = np.arange(1, matrix.shape[1] + 1) <= length[:, None]
    # a text is saved by every conversation of a node but one
    spared = np.cumsum((sizes * (n[:, None] - fresh))[:, ::-1], axis=1)[:, ::-1]
    # a sequence that goes on where the one before it stops leaves that with a child
    goes_on = (~fresh).sum(axis=1) == before
    parents = None
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        new = fresh[rows, depth - 1] if depth else np.zeros(len(rows), bool)
        starts = np.flatnonzero(np.append(True, new[1:]))
        heads = rows[starts]
        total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        deeper = fresh[rows, depth] & inside[rows, depth] if depth < matrix.shape[1] else np.zeros(len(rows))
        later = max(depth, 1) - 1
        names = np.full(len(starts), None, object)
        if rows[-1] == len(length) - 1:
            names[-1] = keys[1][depth]
        if not new[0]:
            names[0] = keys[0][depth]
        conv_ids = np.minimum.reduceat(conv[rows], starts)
        found = {"depth": np.full(len(starts), depth), "conv_id": conv_ids, "n_convs": total(n[rows]),
                 "n_children": total(deeper), "n_leaves": total(1 - (goes_on & (before >= depth))[rows]),
                 "saved_bytes": total(spared[rows, later]) if matrix.shape[1] else np.zeros(len(starts), int),
                 "ends": np.where(length[heads] == depth, ends[heads], None), "key": names,
                 "parent_conv_id": np.full(len(starts), None, object), "parent_key": np.full(len(starts), None, object)}
        if parents is not None:
            above = np.searchsorted(parents[0], heads, side="right") - 1
            found["parent_key"] = parents[2][above]
            known = np.array([k is None for k in found["parent_key"]])
            found["parent_conv_id"] = np.where(known, parents[1][above], None)
        parents = heads, conv_ids, names
        yield found


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard; rows with ``n`` 0 hold the last sequence before it."""
    table = table.combine_chunks()
    path, sizes = (table.column(c).combine_chunks() for c in ("path", "sizes"))
    ids = path.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    length = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) // 2
    first = np.cumsum(length) - length
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    codes = np.zeros(len(ids) + 1, np.int64)
    codes[order] = 1 + np.cumsum(np.append(False, (ids[order][1:] != ids[order][:-1]).any(axis=1)))[:len(ids)]
    sizes = np.append(sizes.flatten().to_numpy(zero_copy_only=False), 0)
    n, conv = (table.column(c).to_numpy() for c in ("n", "conv_id"))
    ends = table.column("ends").to_numpy()
    order = _sorted(codes, first, length) if length.max() else np.arange(len(length))
    out, at = [], int(n[order[0]] == 0)
    while at < len(order):
        widest = np.maximum.accumulate(length[order[at:at + CELLS]])
        stop = at + max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), CELLS, side="right")))
        rows = order[at:stop]
        columns = np.arange(int(length[rows].max()))
        # without a sequence before it, the first row stands for one of length -1
        led = np.append(order[at - 1] if at else rows[0], rows)
        lengths = length[led]
        if not at:
            lengths[0] = -1
        keys = tuple(_prefix_keys(ids[first[r]:first[r] + length[r]]) for r in (rows[0], rows[-1]))
        out += _nodes(_padded(codes, first[led], lengths, columns), _padded(sizes, first[rows], length[rows], columns),
                      lengths, n[rows], conv[rows], ends[rows], keys)
        at = stop
    types = {"ends": pa.string(), "key": pa.string(), "parent_key": pa.string()}
    names = [c.split()[0] for c in NODES.split(", ")]
    return pa.table({c: pa.array(np.concatenate([o[c] for o in out]), types.get(c, pa.int64()), from_pandas=True)
                     for c in names})


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """One row per different opening of the conversations ``(conv_id, turns)``.

    A node of depth d stands for all conversations that start with the same d turns;
    the root, of depth 0, for all.  ``conv_id`` is its smallest conversation,
    ``n_convs`` their number, ``n_children`` that of the openings one turn longer and
    ``n_leaves`` that of the openings below it, itself included, that none goes on from.
    ``saved_bytes`` is what keeping each opening once saves from here on: the bytes of
    each node's last text for every conversation but one.  ``ends_sha256`` digests the
    ids of the conversations that end here.  No conversations give no rows.
    """
    spark = sequences.sparkSession
    different = saved(_different(sequences))
    turns = different.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS + 1)
    rows = saved(different.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()))
    # one row per shard, in order
    edges = (rows.groupBy("shard").agg(F.max(F.struct("path", "sizes")).alias("last"))
             .select(F.lead("shard").over(Window.orderBy("shard")).alias("shard"), "last").where("shard IS NOT NULL")
             .select("last.path", "last.sizes", F.lit(0).cast("long").alias("conv_id"),
                     F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("ends"), "shard"))
    nodes = saved(rows.unionByName(edges).groupBy("shard").applyInArrow(_shard_nodes, NODES))
    over = saved(nodes.where("key IS NOT NULL").groupBy("depth", "key", "parent_key").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]))
    every = nodes.where("key IS NULL").unionByName(over)
    above = over.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return with_lookup(every, above, "parent_key").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_bytes", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
