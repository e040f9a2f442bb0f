"""Vector near-duplicates against brute force, and archives by their round trip."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from partnerlens.llm import embeddings, warc


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 64))
    near = base[:40] + rng.standard_normal((40, 64)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near]))]
    odd = [(200, None, 0), (201, [0.0] * 64, 0), (202, [float("nan")] * 64, 0), (203, base[0].tolist(), None)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([np.float32(v) for _, v, _ in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for *_, x in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    assert linked.any() and len(got) == len(rows) + 4
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(200, 204))


def test_large_labels_are_cut_between_far_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LARGEST_PART", 100)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((1500, 64))
    vectors = np.float32(np.concatenate([base, base[:500] + rng.standard_normal((500, 64)) * 0.12]))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1))
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
    assert len(got) == len(vectors) and len(near) > 200
    assert sum(r.n_links for r in got.values()) >= 2 * 0.99 * len(near)
    assert all(got[i].n_links <= n for i, n in enumerate(np.bincount(near.ravel(), minlength=len(vectors))))
    together = sum(got[a].component_id == got[b].component_id for a, b in near.tolist())
    assert together >= 0.99 * len(near)
    rows = spark.createDataFrame([(i, 0, 64, v.tolist()) for i, v in enumerate(unit)],
                                 "vec_id long, label int, size int, unit array<double>")
    pieces = [r["count"] for r in embeddings.pieces_of_labels(rows, largest=100).groupBy("path").count().collect()]
    # of all pairs only some share a piece
    assert sum(n * n for n in pieces) < 0.35 * len(vectors) ** 2


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a.example", big), (2, None, big), (3, "http://c.example", "small"), (4, "", "small"),
             (5, "http://e.example", None), (None, "http://f.example", "no id"), (7, "http://g.example", big)]
    path = f"file://{tmp_path}/archives"
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path,
                                   pages_per_shard=3).collect()
    assert sum(m.records for m in manifest) == len(pages) and len(manifest) > 1
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        again = page in (1, 2)
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 7) if again else ("response", None))
        assert again or got[page].html == (html or "")


PAGES = "page_id long, url string, html string"


def test_one_far_id_leaves_shards_even(spark, tmp_path):
    rows = spark.range(3000).selectExpr("if(id = 0, 1L << 60, id) AS page_id", "'u' AS url", "'short' AS html")
    odd = spark.range(900).selectExpr("CAST(NULL AS long) AS page_id", "'u' AS url", "concat('page ', id) AS html")
    path = f"file://{tmp_path}/archives"
    sizes = [m.records for m in warc.write_archives(rows.union(odd), path, pages_per_shard=100).collect()]
    assert sum(sizes) == 3900 and max(sizes) < 200 and sizes.count(100) >= 30
    assert warc.read_archives(spark, path).agg(F.count_distinct("page_id")).first()[0] == 3000


def test_missing_and_stray_archives(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    # repeated rows, a payload of just the shared size and one below it, and a column named as a result
    rows = [(1, "u", "x" * 1000), (2, "u", "x" * 1000), (2, "u", "x" * 1000), (3, "u", "y" * 999), (4, "u", "y" * 999)]
    frame = spark.createDataFrame([(*r, "z") for r in rows], f"{PAGES}, digest string")
    files = [m.file for m in warc.write_archives(frame, path, pages_per_shard=2).collect()]
    (tmp_path / "archives" / "pages-stray.warc.gz").write_bytes(b"left by a task that was lost")
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect())
    assert got == [(1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "response", None),
                   (4, "response", None)]
    with pytest.raises(FileExistsError):
        warc.write_archives(frame, path)
    (tmp_path / "archives" / files[0]).rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match=files[0]):
        warc.read_archives(spark, path).collect()


def test_no_pages_give_no_archives(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    assert warc.write_archives(spark.createDataFrame([], PAGES), path).count() == 0
    assert warc.read_archives(spark, path).count() == 0
