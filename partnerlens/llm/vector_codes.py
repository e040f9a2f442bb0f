"""Compressing vectors to short codes with one small codebook per part.

A vector's components become whole numbers and are cut into parts.  Each part is
replaced by the number of its nearest codebook entry.  To find that, space is divided
into a coarse grid: for the cell that a part lies in, an entry whose smallest distance
to the cell exceeds another entry's largest one can never be nearest.  What is left of
the codebook is remembered per cell, and only that is compared exactly.

All arithmetic is on whole numbers, so every run gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved, with_lookup

ENTRIES, PARTS, ROUNDS, SCALE = 64, 16, 2, 256
# A cell is 2 ** CELL_BITS wide in every component.
CELL_BITS = 4
# Cells that a task remembers per part; beyond it starts afresh.
REMEMBERED = 100_000
HEX = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), np.uint8).reshape(-1, 2)


class Entries:
    """The codebook of one part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _possible(self, cell: np.ndarray) -> np.ndarray:
        """The entries that can be nearest to a point of the cell."""
        low = cell << CELL_BITS
        high = low + (1 << CELL_BITS) - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(abs(low - self.entries), abs(high - self.entries))
        return np.flatnonzero((least ** 2).sum(axis=1) <= (most ** 2).sum(axis=1).min())

    @staticmethod
    def _grouped(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order that brings equal cells together, and where in it a new cell begins."""
        low, high = cells.min(axis=0), cells.max(axis=0)
        if np.prod(high - low + 1.0) < 2 ** 62:
            keys = np.zeros(len(cells), np.int64)
            for column, a, b in zip(cells.T, low, high):
                keys = keys * (b - a + 1) + column - a
            order = np.argsort(keys, kind="stable")
            return order, np.append(True, keys[order][1:] != keys[order][:-1])
        order = np.lexsort(cells.T)
        return order, np.append(True, (cells[order][1:] != cells[order][:-1]).any(axis=1))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry, the first of equal ones."""
        if not parts.size:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        cells = np.ascontiguousarray(parts >> CELL_BITS)
        order, new = self._grouped(cells)
        if len(self.cells) > REMEMBERED:
            self.cells.clear()
        possible = []
        for cell in cells[order[new]]:
            name = cell.tobytes()
            if name not in self.cells:
                self.cells[name] = self._possible(cell)
            possible.append(self.cells[name])
        sizes = np.array([len(p) for p in possible])
        which = np.cumsum(new) - 1  # the cell of each row of ``order``
        count = sizes[which]
        starts = np.cumsum(count) - count
        row = np.repeat(np.arange(len(order)), count)
        entry = np.concatenate(possible)[(np.cumsum(sizes) - sizes)[which][row] + np.arange(len(row)) - starts[row]]
        far = np.zeros(len(row), np.int64)
        for part, own in zip(parts[order].T, self.entries.T):
            far += (part[row] - own[entry]) ** 2
        best = np.minimum.reduceat(far * len(self.entries) + entry, starts)
        number, distance = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        number[order], distance[order] = best % len(self.entries), best // len(self.entries)
        return number, distance


def _edges(size: int, parts: int) -> list[tuple[int, int]]:
    return [(i * size // parts, (i + 1) * size // parts) for i in range(parts)]


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 2048):
            yield batch.slice(at, 2048)


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither NULL nor holds NULL or non-finite components."""
    return rows.where(F.forall(vector, lambda x: F.abs(x) < float("inf")))


def fit_codebooks(rows: DataFrame, entries: int = ENTRIES, parts: int = PARTS, rounds: int = ROUNDS,
                  scale: int = SCALE, id_column: str = "vec_id", vector: str = "embedding") -> list[np.ndarray]:
    """One codebook per part, fitted on all rows; up to 256 entries each.

    Entries start as the parts of the vectors with the smallest ids.  Each round
    replaces an entry by the mean, rounded down, of the parts nearest to it; an entry
    that is nearest to none stays.  Of rows that repeat an id the smallest vector starts
    an entry.  Fewer ids than entries give fewer entries, none an empty list.
    """
    ids = [r[0] for r in rows.where(F.col(id_column).isNotNull()).select(id_column).distinct()
           .orderBy(id_column).limit(entries).collect()]
    first = (rows.where(F.col(id_column).isin(ids)).groupBy(id_column).agg(F.min(vector).alias("v"))
             .orderBy(id_column).select("v").toArrow()["v"].combine_chunks())
    if not len(first):
        return []
    size = len(first[0])
    first = _whole(first.filter(pa.array([len(v) == size for v in first])), scale)
    books = [first[:, a:b] for a, b in _edges(size, parts)]
    for _ in range(rounds):
        books = _moved(rows.where(F.size(vector) == size).select(vector), books, scale)
    return books


def _moved(vectors: DataFrame, books: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """The codebooks after one round.  A task hands on one row per entry."""
    edges = _edges(sum(b.shape[1] for b in books), len(books))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solvers = [Entries(b) for b in books]
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in _slices(batches):
            whole = _whole(batch.column(0), scale)
            for solver, total, (a, b) in zip(solvers, sums, edges):
                number, _ = solver.nearest(whole[:, a:b])
                np.add.at(total, number, np.column_stack((whole[:, a:b], np.ones(len(whole), np.int64))))
        flat = np.concatenate([s.ravel() for s in sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "sum"])

    total = dict(vectors.mapInArrow(summed, "at long, sum long").groupBy("at").agg(F.sum("sum")).collect())
    moved, at = [], 0
    for book in books:
        size = len(book) * (book.shape[1] + 1)
        sums = np.array([total.get(i, 0) for i in range(at, at + size)], np.int64).reshape(len(book), -1)
        used = sums[:, -1:]
        moved.append(np.where(used > 0, sums[:, :-1] // np.maximum(used, 1), book))
        at += size
    return moved


def encoded(rows: DataFrame, books: list[np.ndarray], keep: Sequence[str] = ("vec_id", "label"),
            scale: int = SCALE, vector: str = "embedding") -> DataFrame:
    """The columns ``keep`` of every row with its ``code``, two hexadecimal digits per part,
    and ``error``, the squared distances to the chosen entries.

    Vectors of another length than the codebooks' are left out.
    """
    edges = _edges(sum(b.shape[1] for b in books), len(books))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solvers = [Entries(b) for b in books]
        for batch in _slices(batches):
            whole = _whole(batch.column(len(keep)), scale)
            found = [solver.nearest(whole[:, a:b]) for solver, (a, b) in zip(solvers, edges)]
            digits = HEX[np.column_stack([f[0] for f in found])]
            ends = np.arange(len(whole) + 1, dtype=np.int32) * 2 * len(books)
            code = pa.StringArray.from_buffers(len(whole), pa.py_buffer(ends), pa.py_buffer(digits.tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], code, pa.array(sum(f[1] for f in found))],
                                             names=[*keep, "code", "error"])

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    size = sum(b.shape[1] for b in books)
    return (rows.where(F.size(vector) == (size or -2)).select(*keep, vector)
            .mapInArrow(each, f"{kinds}code string, error long"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable vector, with the error summed over its label and a
    digest of the codebooks."""
    rows = usable(read_table(spark, folder, "embeddings"))
    books = fit_codebooks(rows)
    codes = saved(encoded(rows, books))
    labels = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return with_lookup(codes, labels, "label").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
