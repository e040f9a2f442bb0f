"""Stupid-backoff language-model scores from the corpus's own counts.

The documents are split into folds, and a document is scored with the counts of the
other folds, so no text vouches for itself.  The score of a word after others is

    count(others word) / count(others)                  if that n-gram was seen, else
    0.4 * the score after one word less

down to the word's share of all words.  Each document's n-grams are hashed, to as many bits
as the size of the corpus asks for.
Batches of documents send each of their distinct n-grams once, with its count, to the
count table's shards, which are ranges of the hash.  A shard adds the counts up and
answers every batch, where the documents' scores are summed.  A word or n-gram that
fills the corpus is therefore one row a batch, and never gathers its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlens.llm.common import read_table, saved_by, words_of

BACKOFF = 0.4
FOLDS = 2
# Words in the longest n-gram.
ORDER = 3
# Words at which a batch of documents is closed; a longer document is a batch alone.
BATCH_WORDS = 1_000_000
# N-grams that a shard of the count table is sized for.
SHARD_GRAMS = 4_000_000
# Bits of an n-gram's hash beyond those that number all n-grams: one in four million n-grams
# that no other fold has is taken for another one.
SPARE_BITS = 22
ANSWERS = "batch long, shard long, seen binary"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Compressed integers, lowest bytes first, so that the high zeros lie together."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def grams(words: np.ndarray, sizes: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(first words' places, hashes) of the n-grams of each length up to ``order``.

    ``words`` holds the word hashes of texts one after another, ``sizes`` their lengths.
    """
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    found, keys = [(np.arange(len(words)), words)], words
    for n in range(2, order + 1):
        keys = keys[:max(0, len(words) - n + 1)]
        keys = (keys ^ (keys >> np.uint64(32))) * MULTIPLIER + words[n - 1:]
        inside = np.flatnonzero(left[:len(keys)] >= n)
        found.append((inside, keys[inside]))
    return found


def log_scores(sizes: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]], total: int) -> np.ndarray:
    """The log score of every word, from the places and counts of the n-grams of each length."""
    shorter = counts[0][1]
    scores = np.log(np.maximum(shorter, 1) / max(total, 1))
    for n, (places, seen) in enumerate(counts[1:], 2):
        last = places + n - 1
        with np.errstate(divide="ignore", invalid="ignore"):
            scores[last] = np.where(seen > 0, np.log(seen / shorter[places]), scores[last] + np.log(BACKOFF))
        shorter = np.zeros(len(scores), dtype=np.int64)
        shorter[places] = seen
    return scores


def batched(docs: DataFrame, fold: Column, folds: int, id_column: str, words: Column) -> DataFrame:
    """(batch, fold, ids, sizes, n, vocabulary, words): documents of one fold, their words numbered.

    Store the batches before they are used twice, as another run can number them anew.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    rows = docs.select(fold.cast("int").alias("fold"), docs[id_column].alias("id"), hashes.alias("words"))

    def row(fold: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        words = np.concatenate([p.column(2).flatten().to_numpy() for p in parts]).view(np.uint64)
        sizes = np.concatenate([np.diff(p.column(2).offsets.to_numpy()) for p in parts])
        ids = pa.concat_arrays([p.column(1) for p in parts])
        vocabulary, places, counts = np.unique(words, return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")  # hashes rise among words of equal count
        number = np.empty(len(counts), dtype=np.uint32)
        number[by_count] = np.arange(len(counts), dtype=np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array([fold], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([sizes.tolist()], pa.list_(pa.int32())), pa.array([len(words)], pa.int64()),
             pa.array([packed(np.diff(vocabulary[by_count], prepend=np.uint64(0)))], pa.binary()), pa.array([packed(number[places])], pa.binary())],
            names=["fold", "ids", "sizes", "n", "vocabulary", "words"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {i: ([], 0) for i in range(folds)}
        for batch in batches:
            for i in range(folds):
                part = batch.filter(pa.array(batch.column(0).to_numpy() == i))
                parts, n = waiting[i]
                start, ends = 0, np.cumsum(np.diff(part.column(2).offsets.to_numpy()))
                while start < len(ends):
                    before = ends[start - 1] if start else 0
                    stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_WORDS - n, side="right")))
                    parts, n = parts + [part.slice(start, stop - start)], n + int(ends[stop - 1] - before)
                    start = stop
                    if n >= BATCH_WORDS or start < len(ends):
                        yield row(i, parts)
                        parts, n = [], 0
                waiting[i] = parts, n
        for i, (parts, _) in waiting.items():
            if parts:
                yield row(i, parts)

    schema = T.StructType([
        T.StructField("fold", T.IntegerType()), T.StructField("ids", T.ArrayType(docs.schema[id_column].dataType)),
        T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("n", T.LongType()),
        T.StructField("vocabulary", T.BinaryType()), T.StructField("words", T.BinaryType())])
    return rows.mapInArrow(gather, schema).withColumn("batch", F.monotonically_increasing_id())


class Shards(NamedTuple):
    """How the count table is cut: n-grams of up to ``order`` words are hashed to ``bits`` bits,
    and ``starts`` has the first hash of every shard but the first."""

    order: int
    bits: int
    starts: np.ndarray

    def grams_of(self, row: object) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The sizes of a batch's texts, and ``grams`` of its words."""
        sizes = np.asarray(row.sizes, dtype=np.int64)
        vocabulary = np.cumsum(unpacked(row.vocabulary, np.uint64), dtype=np.uint64)
        found = grams(vocabulary[unpacked(row.words, np.uint32)], sizes, self.order)
        return sizes, [(at, keys >> np.uint64(64 - self.bits)) for at, keys in found]


def shards_for(words: int, at_once: int, order: int = ORDER, spare_bits: int = SPARE_BITS) -> Shards:
    """Shards for a corpus of so many words, of which ``at_once`` meet in the table at a time."""
    n = 1 + at_once * order // SHARD_GRAMS
    bits = min(64, (words * order).bit_length() + spare_bits)
    return Shards(order, bits, np.array([(i << bits) // n for i in range(1, n)], dtype=np.uint64))


def distinct_grams(batches: DataFrame, shards: Shards) -> DataFrame:
    """(shard, batch, fold, keys, counts): each batch's distinct n-grams in order, by shard."""

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                found = np.concatenate([k for _, k in shards.grams_of(row)[1]])
                keys, counts = np.unique(found, return_counts=True)
                cuts = [0, *np.searchsorted(keys, shards.starts), len(keys)]
                yield pd.DataFrame([
                    (i, row.batch, row.fold, packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                     packed(counts[a:b].astype(np.uint32))) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b],
                    columns=["shard", "batch", "fold", "keys", "counts"])

    return batches.select("batch", "fold", "sizes", "vocabulary", "words").mapInPandas(
        ask, "shard long, batch long, fold int, keys binary, counts binary")


def keys_of(data: bytes) -> np.ndarray:
    """The hashes of a row of ``distinct_grams``."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def added_up(asked: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """The n-grams of a shard in order, and the places among them of each row's."""
    keys = [keys_of(k) for k in asked["keys"]]
    known, places = np.unique(np.concatenate(keys), return_inverse=True)
    return known, np.split(places, np.cumsum([len(k) for k in keys])[:-1])


def with_counts(batches: DataFrame, answers: DataFrame, shards: Shards, score: Callable[..., pd.DataFrame],
                schema: T.StructType) -> DataFrame:
    """What ``score`` makes of every batch and the counts of its n-grams.

    ``answers`` (batch, shard, seen) has the counts for the rows of ``distinct_grams``.
    ``score`` gets the batch, the sizes of its texts, and for each length the n-grams' (first
    words' places, numbers, counts); equal n-grams have equal numbers.
    """

    def finish(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(batch.itertuples())
        sizes, found = shards.grams_of(row)
        numbers = np.unique(np.concatenate([k for _, k in found]), return_inverse=True)[1]
        # shards are ranges, so their answers in order are those of the sorted n-grams
        seen = [unpacked(s, np.int64) for s in answers.sort_values("shard")["seen"]]
        seen = np.concatenate(seen)[numbers] if seen else np.zeros(0, np.int64)
        cuts = np.cumsum([len(k) for _, k in found])[:-1]
        return score(row, sizes, list(zip([at for at, _ in found], np.split(numbers, cuts), np.split(seen, cuts))))

    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(finish, schema)


def scored(docs: DataFrame, folds: int = FOLDS, order: int = ORDER, id_column: str = "doc_id",
           text: str = "text") -> DataFrame:
    """(doc_id, n_words, score): the mean log score per word of every row of ``docs``.

    A word that no other fold has counts as seen once.  NULL and blank texts have no
    words and a NULL score.  Rows that repeat an id are scored one by one, with the counts
    of the folds that the id is not in.  An empty table gives no rows.
    """
    fold = F.pmod(F.xxhash64(docs[id_column], F.lit("fold")), F.lit(folds))
    batches = saved_by(batched(docs, fold, folds, id_column, words_of(docs[text])), "batch")
    totals = {r.fold: r.n for r in batches.groupBy("fold").agg(F.sum("n").alias("n")).collect()}
    shards = shards_for(sum(totals.values()), sum(totals.values()), order)

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        known, places = added_up(asked)
        seen = np.zeros((folds, len(known)), dtype=np.int64)
        for fold, at, counts in zip(asked["fold"], places, asked["counts"]):
            seen[fold, at] += unpacked(counts, np.uint32)
        others = seen.sum(axis=0) - seen
        return pd.DataFrame({"batch": asked["batch"], "shard": asked["shard"],
                             "seen": [packed(others[f, at]) for f, at in zip(asked["fold"], places)]})

    def score(row: object, sizes: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        others = sum(n for fold, n in totals.items() if fold != row.fold)
        words = log_scores(sizes, [(at, seen) for at, _, seen in found], others)
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), words, len(sizes))
        return pd.DataFrame({"doc_id": pd.Series(list(row.ids), dtype=object), "n_words": sizes, "sum": sums})

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("sum", T.DoubleType())])
    answers = distinct_grams(batches, shards).groupBy("shard").applyInPandas(answer, ANSWERS)
    sums = with_counts(batches, answers, shards, score, schema)
    return sums.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log score per word of every document."""
    return scored(read_table(spark, folder, "documents"))
