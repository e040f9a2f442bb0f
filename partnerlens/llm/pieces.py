"""Encoding text to SentencePiece ids and back, with the N best segmentations.

The ids of a text come from the model's merge order: characters are joined to
pieces, the earliest merge first, as the SentencePiece library does it.

For alternatives, the pieces that fit a text form a lattice, and a segmentation is a
path through it whose score is the sum of its pieces' scores in the model file.  A
forward Viterbi pass gives the best score from the start to each position.  Those are
exact, so a backward A* search that uses them as its estimate meets complete paths
best first.  The scores are merge ranks, so the highest sum need not be what merging
gives.
"""

from __future__ import annotations

import gc
import heapq
import itertools
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from partnerlens.llm.common import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Parts of texts that a Python worker remembers before it starts afresh.
REMEMBERED = 400_000
# Best segmentations that are returned for every text.
N_BEST = 2
# What a byte costs; dearer than any piece.
BYTE_SCORE = -1e6
BASE = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """The pieces that fit a number of short texts, and the best way to each position."""

    def __init__(self, pieces: PieceLattice, parts: list[str]):
        self.pieces = pieces
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.array([len(p) for p in parts])
        ends = np.cumsum(sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        left = ends[part] - np.arange(len(codes))
        at, value, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for size, (known, ids) in enumerate(pieces.starts, start=1):
            at, value = at[left[at] >= size], value[left[at] >= size]
            value = value * BASE + codes[at + size - 1]
            place = np.minimum(np.searchsorted(known, value), len(known) - 1)
            here = known[place] == value
            if size == 1:  # a character that is no piece is written as bytes
                unknown = at[~here | (ids[place] < 0)]
                found.append((unknown, unknown + 1, np.full(len(unknown), -1)))
            at, value, piece = at[here], value[here], ids[place[here]]
            found.append((at[piece >= 0], at[piece >= 0] + size, piece[piece >= 0]))
        source, end, piece = (np.concatenate(f) for f in zip(*found))
        width = np.searchsorted([0x80, 0x800, 0x10000], codes[source], side="right") + 1
        score = np.where(piece < 0, BYTE_SCORE * width, pieces.score[piece])
        # every text has one position more than characters
        source, end, offset = source + part[source], end + part[source], end - (ends - sizes)[part[source]]
        self.first, self.last = ends - sizes + np.arange(len(parts)), ends + np.arange(len(parts))
        best = np.full(len(codes) + len(parts), -np.inf)
        best[self.first] = 0.0
        order = np.argsort(offset * len(best) + end, kind="stable")
        for edges in np.split(order, np.flatnonzero(np.diff(offset[order])) + 1) if len(order) else ():
            into = end[edges]
            starts = np.flatnonzero(np.append(True, into[1:] != into[:-1]))
            best[into[starts]] = np.maximum.reduceat(best[source[edges]] + score[edges], starts)
        order = np.argsort(end, kind="stable")
        self.into = np.searchsorted(end[order], np.arange(len(best) + 1))
        self.source, self.score, self.piece = source[order], score[order], piece[order]
        self.best, self.codes = best, codes

    def paths(self, i: int) -> Iterator[tuple[float, tuple[int, ...]]]:
        """Score and ids of every segmentation of a text, best first.

        A backward A* search; the best scores from the start are its exact estimates.
        """
        first, last = int(self.first[i]), int(self.last[i])
        order = itertools.count()  # tells equal entries apart, so that no paths are compared
        queue = [(-self.best[last], last, next(order), 0.0, None)]
        while queue:
            _, at, _, after, path = heapq.heappop(queue)
            if at == first:
                yield float(after), self._ids(i, path)
                continue
            for edge in range(self.into[at], self.into[at + 1]):
                start, score = self.source[edge], self.score[edge] + after
                heapq.heappush(queue, (-(self.best[start] + score), start, next(order), score, (edge, path)))

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the best segmentations of all texts the ids in a row and how many each has,
        and the scores of the second best ones, -inf where there is one only.

        This is ``paths`` for many texts at once, up to the first complete path.  With exact
        estimates the search goes straight back along the best path, and what it leaves in
        its queue has exact scores too; the highest of these is the second best.
        """
        second, after = np.full(len(self.last), -np.inf), np.zeros(len(self.last))
        going, at, edges, rows = np.arange(len(self.last)), self.last, [], []
        while len(going):
            count = self.into[at + 1] - self.into[at]
            starts = np.cumsum(count) - count
            edge = np.repeat(self.into[at] - starts, count) + np.arange(count.sum())
            total = self.best[self.source[edge]] + self.score[edge] + np.repeat(after[going], count)
            top = np.maximum.reduceat(total, starts)
            best = np.flatnonzero(total == np.repeat(top, count))
            best = best[np.searchsorted(best, starts)]
            total[best] = -np.inf
            second[going] = np.maximum(second[going], np.maximum.reduceat(total, starts))
            chosen = edge[best]
            edges.append(chosen)
            rows.append(going)
            after[going] += self.score[chosen]
            at = self.source[chosen]
            left = at != self.first[going]
            going, at = going[left], at[left]
        edges, rows = np.concatenate(edges), np.concatenate(rows)
        order = np.argsort(self.source[edges])
        edges, rows = edges[order], rows[order]
        ids, sizes = self.piece[edges], np.ones(len(edges), np.int64)
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [self.pieces.as_bytes(chr(c)) for c in self.codes[self.source[edges[unknown]] - rows[unknown]]]
            sizes[unknown] = [len(b) for b in spelled]
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = list(itertools.chain.from_iterable(spelled))
        return ids.astype(np.int32), np.bincount(rows, sizes, len(self.last)).astype(np.int64), second

    def _ids(self, i: int, path: tuple | None) -> tuple[int, ...]:
        ids = []
        while path is not None:
            edge, path = path
            piece = self.piece[edge]
            ids += [piece] if piece >= 0 else self.pieces.as_bytes(chr(self.codes[self.source[edge] - i]))
        return tuple(ids)


class Runs:
    """Many short runs of ids, held in one row."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes, self.starts = ids, sizes, np.cumsum(sizes) - sizes

    def plus(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.ids, other.ids]), np.concatenate([self.sizes, other.sizes]))

    def joined(self, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The chosen runs one after another, and the byte at which each starts and the last ends."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[chosen] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.ids[places].tobytes(), 4 * np.append(0, ends)


class PieceLattice:
    """Segments texts with the pieces of a merge-rank model that falls back to bytes."""

    def __init__(self, model: bytes):
        library = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self.names = names
        self.bytes = {i: bytes([int(n[3:5], 16)]) for i, n in enumerate(names) if library.is_byte(i)}
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i)
                                                or library.is_unknown(i) or library.is_unused(i))]
        self.score = np.array([BYTE_SCORE if i in self.bytes else library.get_score(i) for i in range(size)])
        self.width = np.array([len(n) for n in names])
        self.is_byte = np.array([i in self.bytes for i in range(size)])
        self.ids = {names[i]: i for i in plain}
        self.by_byte = {b[0]: i for i, b in self.bytes.items()}
        self.starts = self._starts()
        # no piece of several characters holds a line feed or goes on after a word
        # with a space, so a text can be cut there and its parts solved alone
        if any("\n" in n[1:] or n[:1] == "\n" != n or SPACE in n.lstrip(SPACE) for n in self.ids):
            self.parts = re.compile(r"(?s).+")
        else:
            self.parts = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.line_feed = len(library.encode("\n"))
        self._forget()

    def _starts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, hashes of all that pieces begin with, and the piece that it is
        or -1."""
        by_size: list[dict[int, int]] = [{} for _ in range(max(map(len, self.ids)))]
        for name, i in self.ids.items():
            value = 0
            for at, character in enumerate(name):
                value = (value * int(BASE) + ord(character)) % 2 ** 64
                known = by_size[at]
                known[value] = i if at == len(name) - 1 else known.get(value, -1)
        return [(np.array(sorted(k), np.uint64), np.array([k[v] for v in sorted(k)])) for k in by_size]

    def as_bytes(self, character: str) -> list[int]:
        """The ids of a character that is no piece."""
        return [self.by_byte[b] for b in character.encode("utf-8", "replace")]

    def merged(self, part: str) -> list[int]:
        """The ids that the merge order gives.

        Of all neighbours that form a piece together, those whose piece has the
        highest score are joined first, and the leftmost of equal ones.
        """
        ids, rank, size = self.ids, self.score, len(part)
        # where the piece that starts at a position ends, 0 once it is joined to the
        # one before, and where the piece that ends at a position starts
        end, start = list(range(1, size + 1)), list(range(-1, size))
        queue = []

        def offer(left: int, right: int) -> None:
            found = ids.get(part[left:end[right]])
            if found is not None:
                heapq.heappush(queue, (-rank[found], left, right, end[right]))

        for at in range(size - 1):
            offer(at, at + 1)
        while queue:
            _, left, right, stop = heapq.heappop(queue)
            if end[left] != right or end[right] != stop:
                continue  # one of the two has been joined to another since
            end[left], end[right], start[stop] = stop, 0, left
            if left:
                offer(start[left], left)
            if stop < size:
                offer(left, stop)
        found, at = [], 0
        while at < size:
            piece = ids.get(part[at:end[at]])
            found += self.as_bytes(part[at]) if piece is None else [piece]
            at = end[at]
        return found

    def _merged_all(self, parts: list[str]) -> list[list[int]]:
        """``merged`` for many parts.  The library does the common kinds: a word with the
        space before it, which it adds by itself, and one that begins a line, whose line
        feed is cut off again."""
        words = [p[1:] if p[0] == SPACE and p.count(SPACE) == 1 != len(p) else
                 "\n" + p if SPACE not in p and "\n" not in p else None for p in parts]
        done, skip = iter(self.library.encode([w for w in words if w is not None])), self.line_feed
        return [self.merged(p) if w is None else next(done)[skip if w[0] == "\n" else 0:] for p, w in zip(parts, words)]

    def nbest(self, part: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a text without plain spaces, best first."""
        return list(itertools.islice(Lattice(self, [part]).paths(0), n))

    def _forget(self) -> None:
        """Start with no known parts.  ``known`` numbers them, and the rest is held by number."""
        self.known: dict[str, int] = {}
        self.merges = self.tops = Runs(np.zeros(0, np.int32), np.zeros(0, np.int64))
        self.measures = np.zeros((5, 0))

    def _learn(self, parts: list[str]) -> None:
        """Keep for new parts the ids that merging gives and those of the best segmentation, and
        as measures the score, the gap to the best other segmentation, whether the ids give the
        part again, the best segmentation's score and the gap from there to the second best."""
        lattice, merged = Lattice(self, parts), self._merged_all(parts)
        flat = np.fromiter(itertools.chain.from_iterable(merged), np.int32)
        sizes = np.fromiter(map(len, merged), np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        scores = np.add.reduceat(self.score[flat], starts)
        best = lattice.best[lattice.last]
        top, top_sizes, second = lattice.search()
        # where merging gives the best segmentation, the second best is the other one
        gaps = scores - np.where(best <= scores, second, best)
        # the names of all pieces in a row, and where those of each part end in it
        names = "".join(map(self.names.__getitem__, flat.tolist()))
        stops = np.cumsum(self.width[flat])[ends - 1].tolist()
        as_bytes = np.logical_or.reduceat(self.is_byte[flat], starts).tolist()
        same = [self._joined(ids) == part if odd else names[start:stop] == part
                for part, ids, start, stop, odd in zip(parts, merged, [0, *stops], stops, as_bytes)]
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.merges, self.tops = self.merges.plus(Runs(flat, sizes)), self.tops.plus(Runs(top, top_sizes))
        self.measures = np.hstack([self.measures, [scores, gaps, same, best, best - second]])

    def _cut(self, texts: list[str]) -> list[tuple[list[str], np.ndarray]]:
        """The parts of every text, and their numbers."""
        cut = [self.parts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = list(set().union(*cut).difference(self.known))
        for at in range(0, len(new), 20_000):
            self._learn(new[at:at + 20_000])
        return [(parts, np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))) for parts in cut]

    def encode_all(self, texts: list[str]) -> list[tuple[bytes, float, float, bool]]:
        """For every text its ids as 32-bit numbers, their score, by how much the best
        other segmentation falls short of it (infinite if there is none, negative if that
        has the higher score), and whether the ids decode to the text again."""
        return [self._whole(numbers) for _, numbers in self._cut(texts)]

    def encode_with_best(self, texts: list[str], n: int) -> list[tuple[tuple, list[tuple[float, bytes]]]]:
        """What ``encode_all`` gives, and score and ids of the ``n`` best segmentations, best first.

        The n best ones of a text differ only in the n - 1 parts whose second best
        segmentation costs least, so the search for paths runs over those.
        """
        cut = self._cut(texts)
        places = [np.argsort(self.measures[4, numbers], kind="stable")[:n - 1].tolist() for _, numbers in cut]
        open_parts = list({parts[i] for (parts, _), chosen in zip(cut, places) for i in chosen})
        lattice = Lattice(self, open_parts) if open_parts else None
        found = {part: list(itertools.islice(lattice.paths(i), n)) for i, part in enumerate(open_parts)}
        return [(self._whole(numbers), self._best(numbers, {i: found[parts[i]] for i in chosen}, n))
                for (parts, numbers), chosen in zip(cut, places)]

    def _best(self, numbers: np.ndarray, options: dict[int, list], n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text, from the ``options`` of its parts that may change."""
        ways = [(0.0, ())]
        for i, choices in sorted(options.items()):
            ways = heapq.nsmallest(n, [(loss + choices[0][0] - score, (*changes, (i, ids))) for loss, changes in ways
                                       for score, ids in choices], key=lambda way: way[0])
        (ids, starts), score, best = self.tops.joined(numbers), float(self.measures[3, numbers].sum()), []
        for loss, changes in ways:
            row, at = [], 0
            for i, change in changes:
                row += [ids[at:starts[i]], np.array(change, np.int32).tobytes()]
                at = starts[i + 1]
            best.append((score - loss, b"".join([*row, ids[at:]])))
        return best

    def _whole(self, numbers: np.ndarray) -> tuple[bytes, float, float, bool]:
        if not len(numbers):
            return b"", 0.0, float("inf"), True
        scores, gaps, same = self.measures[:3, numbers]
        # the best other segmentation changes every part that gains by it, or else the
        # one that loses least
        gap = np.minimum(gaps, 0.0).sum() or gaps.min()
        return self.merges.joined(numbers)[0], float(scores.sum()), float(gap), bool(same.all())

    def encode(self, text: str) -> tuple[bytes, float, float, bool]:
        return self.encode_all([text])[0]

    def _joined(self, ids: Iterable[int]) -> str:
        names, as_bytes = self.names, self.bytes
        return b"".join(as_bytes[i] if i in as_bytes else names[i].encode() for i in ids).decode("utf-8", "replace")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids stand for."""
        return self._joined(ids).replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def lattice(path: str) -> PieceLattice:
    return PieceLattice(Path(path).read_bytes())


def _id_lists(ids: Iterable[bytes]) -> pa.ListArray:
    arrays = [np.frombuffer(i, dtype=np.int32) for i in ids]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays))


def encoded(docs: DataFrame, model: str, id_column: str = "doc_id", text: str = "text",
            n_best: int = N_BEST) -> DataFrame:
    """(doc_id, n_pieces, score, margin, round_trip, pieces, best) for every row.

    ``margin`` is by how much the best other segmentation falls short of ``score``,
    NULL if there is none and negative if it has the higher score.  ``round_trip``
    says whether the pieces decode to the text again.  ``best`` has the ``n_best``
    segmentations with the highest scores, best first, or all if there are fewer.
    NULL and empty texts have no pieces.  The model file goes to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = lattice(SparkFiles.get(name))
        gc.disable()  # nothing here forms cycles, and looking for them among all known parts takes long
        try:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    yield solved(solver, batch.slice(at, 256))
        finally:
            gc.enable()

    def solved(solver: PieceLattice, rows: pa.RecordBatch) -> pa.RecordBatch:
        whole, best = zip(*solver.encode_with_best([t or "" for t in rows.column(1).to_pylist()], n_best))
        ids, scores, margins, same = zip(*whole)
        pieces, ways = _id_lists(ids), [way for ways in best for way in ways]
        ends = np.cumsum([0, *map(len, best)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            rows.column(0), pa.array(np.diff(pieces.offsets).astype(np.int64)), pa.array(scores, pa.float64()),
            pa.array([m if m < float("inf") else None for m in margins], pa.float64()), pa.array(same), pieces,
            pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [pa.array([s for s, _ in ways], pa.float64()), _id_lists(i for _, i in ways)], names=["score", "pieces"]))],
            names=["doc_id", "n_pieces", "score", "margin", "round_trip", "pieces", "best"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(
        each, f"doc_id {kind}, n_pieces long, score double, margin double, round_trip boolean, pieces array<int>, "
              "best array<struct<score: double, pieces: array<int>>>")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids, score, margin and best segmentations of every document."""
    return encoded(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
