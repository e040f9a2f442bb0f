"""Near-duplicate texts by SimHash fingerprints and a Gray-order index.

A fingerprint is 64 bits, each the majority vote of the hashes of all word
shingles of a text.  Two fingerprints that differ in at most ``d`` of ``m`` bit
blocks' worth of bits agree wholly in at least ``m - d`` blocks.  The upper nodes
of the index are therefore the patterns under every mask of ``m - d`` blocks, each
shared by a group of fingerprints; Spark brings the members of a node together.
Below a node, fingerprints are sorted by Gray rank, where neighbours share long
runs of bits.  The bits that a run of fingerprints shares are factored out, and
two runs are compared bit by bit only if their shared bits alone do not already
differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved, split_large_groups
from partnerlens.llm.components import connected_components, join_labels

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# Bit blocks of the masks; more blocks make smaller nodes and more of them.
BLOCKS = 6
# Fingerprints that one task compares with each other at most.
LARGEST_NODE = 20_000
RUN = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words are joined by single spaces, and repeated shingles
    vote each time.  A text of fewer words than a shingle votes as a whole.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][:n]
    ends = ends[-n:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, bits) for every row."""
    vote = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle), na_action=None)
                        .astype("int64"), "long")
    return docs.select(F.col(id_column).alias("doc_id"), vote(docs[text]).alias("bits"))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the fingerprints that differ in at most ``max_bits`` bits.

    ``bits`` is in Gray order.  Runs of neighbours stand under a node that holds
    the bits they share; a run is searched only where those agree well enough.
    """
    starts = np.arange(0, len(bits), RUN)
    ones, zeros = np.bitwise_and.reduceat(bits, starts), np.bitwise_or.reduceat(bits, starts)
    shared = ~(ones ^ zeros)
    for i, start in enumerate(starts):
        apart = np.bitwise_count((ones[i] ^ ones[i:]) & shared[i] & shared[i:])
        runs = np.flatnonzero(apart <= max_bits) + i
        others = (starts[runs][:, None] + np.arange(RUN)).ravel()
        others = others[others < len(bits)]
        a, b = np.nonzero(np.bitwise_count(bits[start:start + RUN, None] ^ bits[others]) <= max_bits)
        a, b = a + start, others[b]
        yield a[a < b], b[a < b]


def _links_of_nodes(max_bits: int):
    """Spanning links of each node's fingerprints, for batches sorted by node."""
    keys = ["mask", "pattern", "part_a", "part_b"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        sizes = np.diff([*starts, len(rows)])
        values = rows["bits"].to_numpy()
        found = []
        two = starts[sizes == 2]  # most nodes with company are pairs
        near = np.bitwise_count((values[two] ^ values[two + 1]).view(np.uint64)) <= max_bits
        found.append((values[two][near], values[two + 1][near]))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = values[start:start + size].view(np.uint64)
            own = own[np.argsort(gray_rank(own))]
            labels = np.arange(size)
            for a, b in near_pairs(own, max_bits):
                labels = join_labels(labels, a, b)
            moved = np.flatnonzero(labels != np.arange(size))
            found.append((own[moved].view(np.int64), own[labels[moved]].view(np.int64)))
        return pd.DataFrame({"a": np.concatenate([x for x, _ in found]),
                             "b": np.concatenate([x for _, x in found])})

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(rows) - int(last[::-1].cumprod().sum())
            rest = rows.iloc[cut:].reset_index(drop=True)
            if cut:
                yield links(rows.iloc[:cut].reset_index(drop=True))
        if rest is not None and len(rest):
            yield links(rest)

    return each


def near_fingerprints(bits: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                      largest_node: int = LARGEST_NODE) -> DataFrame:
    """Links (a, b) that join all distinct ``bits`` within ``max_bits`` of each other.

    The links connect exactly the fingerprints that a chain of near ones connects;
    a pair already joined through others may have no link of its own.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    nodes = bits.select("bits", F.posexplode(F.array(*map(F.lit, masks))).alias("mask", "under")) \
        .select("bits", "mask", F.col("bits").bitwiseAND(F.col("under")).alias("pattern"))
    pieces = split_large_groups(nodes, ["mask", "pattern"], "bits", largest_node)
    keys = ["mask", "pattern", "part_a", "part_b"]
    return (pieces.repartition(*keys).sortWithinPartitions(*keys).select("bits", *keys)
            .mapInPandas(_links_of_nodes(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that a chain of near fingerprints reaches,
    the row's own included.  NULL and blank texts have fingerprint zero, which
    links like any other.  Rows that repeat an id come back as often; a NULL id
    keeps its row and does not stand for a group unless it is alone.
    """
    marked = saved(fingerprints(docs, id_column, text, shingle))
    groups = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    component = connected_components(near_fingerprints(groups.select("bits"), max_bits))
    joined = groups.join(component.withColumnRenamed("node", "bits"), "bits", "left") \
        .withColumn("component", F.coalesce("component", "bits"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
