"""Finding benchmark passages in a corpus, word for word.

Items are cut into windows of a few words.  A document can only contain a window if it
contains the window's rarest shingle, so that one shingle is what windows are looked up
by, and how rare each is gets counted over all documents first.  A shingle found in a
document says where the window would have to start; places that would reach over the
ends of the text are dropped, and the rest is compared word by word.

Windows are handled in blocks of a bounded number, which the tasks hold in memory.  The
documents pass through one block after the other, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved

WINDOW = 10
SHINGLE = 3
# Windows that a task holds at a time.
BLOCK = 100_000
# Bytes of text, and places to compare, that are worked on at once.
PIECE, PLACES = 1 << 20, 200_000

# Word characters are digits, letters and all that is not ASCII.  The table maps bytes
# to lower case and all others to 0.
_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
LETTERS = np.where((_BYTES >= 128) | np.isin(_LOWER, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)),
                   _LOWER, 0).astype(np.uint8)
_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, 256 + 2, np.uint64) * np.uint64(2) + np.uint64(1)
BASE, STEP = _RANDOM[256:]
VALUES = np.where(np.arange(256) > 0, _RANDOM[:256], 0).astype(np.uint64)


def words_of(text: Column) -> Column:
    """The words of a text in lower case; an empty array for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


class Words:
    """The words of many texts: where they begin and end, a hash and the text of each."""

    def __init__(self, texts: pa.Array):
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b"\n")[0].as_buffer()
        self.letters = LETTERS[np.frombuffer(joined, np.uint8)]
        found = [self._piece(a, b) for a, b in self._pieces()]
        self.start, self.size, self.hash = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, kind)
                                            for i, kind in enumerate((np.int64, np.int64, np.uint64)))
        begins = np.cumsum(sizes + 1) - sizes - 1
        self.first = np.append(np.searchsorted(self.start, begins), len(self.start))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def _pieces(self) -> Iterator[tuple[int, int]]:
        """Stretches of about PIECE bytes that cut no word."""
        at, size = 0, len(self.letters)
        while at < size:
            end = min(size, at + PIECE)
            while end < size and self.letters[end]:
                end += 1
            yield at, end
            at = end

    def _piece(self, at: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letters = self.letters[at:end]
        inside = np.concatenate(([False], letters > 0, [False]))
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = turns[::2], turns[1::2]
        size, total = stop - start, np.zeros(len(start), np.uint64)
        # letter by letter over all words that are long enough
        rows, i = np.arange(len(start)), 0
        while len(rows):
            total[rows] = total[rows] * BASE + VALUES[letters[start[rows] + i]]
            i += 1
            rows = rows[size[rows] > i]
        return start + at, size, total

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of each run of ``n`` words within one text, and its hash."""
        count = max(0, len(self.start) - n + 1)
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total = total * STEP + self.hash[i:i + count]
        at = np.flatnonzero(self.text[:count] == self.text[n - 1:n - 1 + count])
        return at, total[at]

    def words(self, at: int, n: int) -> list[bytes]:
        return [self.letters[s:s + z].tobytes() for s, z in zip(self.start[at:at + n], self.size[at:at + n])]


def _texts(column: pa.Array) -> Iterator[pa.Array]:
    """A column of texts in stretches of about PIECE bytes; NULL becomes empty."""
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + PIECE)))
        yield column.slice(at, stop - at)
        at = stop


class Block:
    """A bounded number of windows, by their rarest shingle."""

    def __init__(self, windows: list[str], items: list[list[str]]):
        self.items = items
        words = Words(pa.array(windows, pa.string()))
        self.size = np.diff(words.first)
        self.words = [words.words(a, n) for a, n in zip(words.first, self.size)]
        # a window's word hashes, 0 beyond its end
        columns = np.arange(self.size.max(initial=0))
        inside = columns < self.size[:, None]
        self.hash = np.where(inside, np.append(words.hash, np.uint64(0))[np.where(inside, words.first[:-1, None] + columns, -1)], 0)
        self.shingles = {}
        for n in sorted(set(np.minimum(self.size, SHINGLE).tolist())):
            at, value = words.shingles(n)
            own = np.minimum(self.size, SHINGLE)[words.text[at]] == n
            at, value = at[own], value[own]
            self.shingles[n] = np.unique(value), words.text[at], at - words.first[words.text[at]], value
        self.tokens: dict[int, tuple] = {}

    def counted(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """How often the texts have each of the block's shingles."""
        for n, (known, *_) in self.shingles.items():
            yield n, np.bincount(self._known(known, words.shingles(n)[1])[1], minlength=len(known))

    @staticmethod
    def _known(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values are known, and their places."""
        place = np.minimum(np.searchsorted(known, values), len(known) - 1)
        rows = np.flatnonzero(known[place] == values)
        return rows, place[rows]

    def choose(self, counts: dict[int, np.ndarray]) -> None:
        """Keep the rarest shingle of every window, the first of equally rare ones."""
        for n, (known, window, offset, value) in self.shingles.items():
            rarity = counts[n][np.searchsorted(known, value)]
            order = np.lexsort((offset, value, rarity, window))
            order = order[np.append(True, window[order][1:] != window[order][:-1])]
            order = order[np.argsort(value[order], kind="stable")]
            tokens, start = np.unique(value[order], return_index=True)
            self.tokens[n] = tokens, np.append(start, len(order)), window[order], offset[order]
        self.shingles = {}

    def places(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word positions at which a window starts, and the windows."""
        for n, (tokens, start, window, offset) in self.tokens.items():
            at, value = words.shingles(n)
            rows, token = self._known(tokens, value)
            at, many = at[rows], np.diff(start)[token]
            ends = np.cumsum(many)
            a = 0
            while a < len(at):
                b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + PLACES)))
                row = np.repeat(np.arange(a, b), many[a:b])
                entry = start[token[row]] + np.arange(len(row)) - (ends[row] - many[row] - (ends[a] - many[a]))
                yield self._same(words, at[row] - offset[entry], window[entry], words.text[at[row]])
                a = b

    def _same(self, words: Words, at: np.ndarray, window: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places where a window really stands."""
        fits = (at >= words.first[text]) & (at + self.size[window] <= words.first[text + 1])
        at, window = at[fits], window[fits]
        for i in range(self.hash.shape[1]):
            same = (i >= self.size[window]) | (words.hash[np.minimum(at + i, len(words.hash) - 1)] == self.hash[window, i])
            at, window = at[same], window[same]
        same = np.array([words.words(a, self.size[w]) == self.words[w] for a, w in zip(at, window)], bool)
        return at[same], window[same]


def windows_of(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(window, items): each different run of ``size`` words with the items that have it.

    A shorter item is one window; items without words or id have none.
    """
    words = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (words.where(F.size("w") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, F.lit(size)), " "))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _block(docs: DataFrame, windows: DataFrame, text: str) -> Block | None:
    """A block of the given windows, their shingles' counts taken over all documents."""
    rows = windows.collect()
    if not rows:
        return None
    block = Block([r["window"] for r in rows], [r["items"] for r in rows])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {n: np.zeros(len(s[0]), np.int64) for n, s in block.shingles.items()}
        for batch in batches:
            for texts in _texts(batch.column(0)):
                for n, more in block.counted(Words(texts)):
                    total[n] += more
        for n, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), n)), pa.array(at), pa.array(counts[at])],
                                             names=["n", "at", "count"])

    counts = {n: np.zeros(len(s[0]), np.int64) for n, s in block.shingles.items()}
    for n, at, count in (docs.select(text).mapInArrow(counted, "n long, at long, count long")
                         .groupBy("n", "at").agg(F.sum("count")).collect()):
        counts[n][at] = count
    block.choose(counts)
    return block


def _searched(rows: DataFrame, block: Block | None, last: bool) -> DataFrame:
    """``rows`` with the block's finds added to those of the blocks before it.

    ``spans`` holds the first and last word of each stretch that was hit.  It and the
    text are only handed on if another block follows.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _texts(batch.column(1)):
                part = batch.slice(at, len(texts))
                at += len(texts)
                words = Words(texts)
                change = np.zeros(len(words.start) + 1, np.int64)
                earlier = part.column(3)
                spans = earlier.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2) + np.repeat(
                    words.first[:-1], earlier.value_lengths().to_numpy(zero_copy_only=False) // 2)[:, None]
                np.add.at(change, spans[:, 0], 1)
                np.add.at(change, spans[:, 1] + 1, -1)
                found = [set(i) for i in part.column(2).to_pylist()]
                for start, window in block.places(words) if block else ():
                    np.add.at(change, start, 1)
                    np.add.at(change, start + block.size[window], -1)
                    for doc, w in set(zip(words.text[start].tolist(), window.tolist())):
                        found[doc].update(block.items[w])
                hit = np.cumsum(change[:-1]) > 0
                total = np.append(0, np.cumsum(hit))
                spans = [[] if last or not found[i] else _stretches(hit[a:b])
                         for i, (a, b) in enumerate(zip(words.first, words.first[1:]))]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.nulls(len(part), pa.string()) if last else part.column(1),
                    pa.array(map(sorted, found), pa.list_(pa.string())), pa.array(spans, pa.list_(pa.int64())),
                    pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]))],
                    names=["doc_id", "text", "items", "spans", "n_words", "n_hit"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "items", "spans").mapInArrow(
        each, f"doc_id {kind}, text string, items array<string>, spans array<long>, n_words long, n_hit long")


def _stretches(hit: np.ndarray) -> list[int]:
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    turns[1::2] -= 1
    return turns.tolist()


def overlaps(docs: DataFrame, items: DataFrame, size: int = WINDOW, id_column: str = "doc_id",
             text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs``.

    ``n_hit`` counts the words that lie in a window of an item (``item_id``, ``text``),
    and ``items`` lists the items with such windows.  NULL and blank texts have no words.
    Repeated rows are treated alike, and items that share an id as one.  Without
    documents there are no rows, without items no hits.
    """
    windows = saved(windows_of(items, size))
    blocks = windows.count() // BLOCK + 1
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"),
                       F.expr("CAST(array() AS array<string>)").alias("items"),
                       F.expr("CAST(array() AS array<long>)").alias("spans"))
    for i in range(blocks):
        block = _block(docs, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i), text)
        last = i == blocks - 1
        # each block gets a stage of its own, so that a task holds one at a time
        rows = _searched(rows, block, last) if last else saved(_searched(rows, block, last))
    return rows.select("doc_id", "n_words", "n_hit", "items")


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
