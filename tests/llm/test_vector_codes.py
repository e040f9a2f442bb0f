"""Vector codes against a search of the whole codebook."""

import hashlib

import numpy as np

from partnerlens.llm.vector_codes import Entries, encoded, fit_codebooks, usable, vector_codes
from tests.conftest import data_dir


def by_hand(rows, entries=64, parts=16, rounds=2):
    rows = sorted((i, label, np.floor(np.array(v, float) * 256).astype(int).reshape(parts, -1)) for i, label, v in rows)
    books = [[r[2][p] for r in rows[:entries]] for p in range(parts)]

    def nearest(part, p):
        far = [int(((part - e) ** 2).sum()) for e in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        near = [[nearest(r[2][p], p)[0] for r in rows] for p in range(parts)]
        books = [[np.sum(own, axis=0) // len(own) if (own := [r[2][p] for r, n in zip(rows, near[p]) if n == e]) else old
                  for e, old in enumerate(books[p])] for p in range(parts)]
    out = {i: [nearest(v[p], p) for p in range(parts)] for i, _, v in rows}
    numbers = ",".join(str(x) for b in books for e in b for x in e)
    labels = {}
    for i, label, _ in rows:
        labels[label] = labels.get(label, 0) + sum(f for _, f in out[i])
    return sorted((i, "".join(f"{n:02x}" for n, _ in out[i]), sum(f for _, f in out[i]), labels[label],
                   hashlib.sha256(numbers.encode()).hexdigest()) for i, label, _ in rows)


def test_given_tables(spark):
    folder = data_dir("odd")
    given = [(r["vec_id"], -1 if r["label"] is None else r["label"], r["embedding"])
             for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
             if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    assert sorted(map(tuple, vector_codes(spark, folder).collect())) == by_hand(given)


def test_cells_never_hide_the_nearest_entry():
    draw = np.random.default_rng(1)
    for width in (0, 1, 4, 7):
        entries, parts = draw.integers(-60, 60, (20, width)), draw.integers(-90, 90, (3000, width))
        number, distance = Entries(entries).nearest(parts)
        far = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(3, [0.5, -0.5]), (1, [0.25, 1.0]), (1, [0.25, 1.0]), (2, None), (4, [nan, 1.0]), (5, [inf, 1.0]),
               (6, [None, 1.0]), (None, [0.26, 1.0]), (7, [1.0]), (8, [])]
    rows = usable(spark.createDataFrame(vectors, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS code", "vec_id AS label"))
    books = fit_codebooks(rows, entries=2, parts=2, rounds=1)
    got = encoded(rows, books, keep=["vec_id"]).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "0000", 0), (1, "0000", 0), (3, "0101", 0), (None, "0000", 4)]
    empty = rows.limit(0)
    assert fit_codebooks(empty) == [] and encoded(rows, []).count() == 0
