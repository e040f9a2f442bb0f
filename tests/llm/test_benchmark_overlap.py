"""Benchmark passages in documents against a search window by window."""

import re

from partnerlens.llm import benchmark_overlap
from partnerlens.llm.benchmark_overlap import document_overlaps, overlaps
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        if item is not None and w:
            for i in range(max(1, len(w) - size + 1)):
                windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    lengths, out = sorted({len(w) for w in windows}), []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


# The texts below are made up for the test.
PASSAGE = " ".join(f"w{i}" for i in range(25))
ITEMS = [(1, PASSAGE), (2, "Ein kurzer Satz"), (3, None), (4, "..."), (5, " ".join(f"w{i}" for i in range(8, 30))),
         (5, "the the the the the the the the the the the the"), (None, "no id at all"), (12, "one"), (13, "größer als")]
DOCS = [(1, PASSAGE.upper().replace(" ", "\n--")), (2, None), (3, ""), (4, "ein KURZER satz, ein kurzer"), (5, "the " * 40),
        (6, PASSAGE[:50]), (7, "x " * 5000 + PASSAGE + " y" * 5000), (7, "x " * 5000 + PASSAGE + " y" * 5000), (8, "w8 w9"),
        (9, "Größer als GRÖSSER als"), (None, "only one word"), (10, " ".join(f"w{i}" for i in range(3, 12))), (11, "ein kurzer"),
        (12, "satz"), (13, "z" * 300_000 + " one " + "é" * 3)]


def rows(df):
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in df.collect()), key=str)


def test_odd_texts(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'a' AS items", "1 AS n_hit")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = by_hand(DOCS, ITEMS)
    assert rows(overlaps(docs, items)) == expected
    monkeypatch.setattr(benchmark_overlap, "BLOCK", 10)
    monkeypatch.setattr(benchmark_overlap, "PIECE", 50)
    assert rows(overlaps(docs, items)) == expected
    assert rows(overlaps(docs.limit(0), items)) == []
    assert [r[2] for r in rows(overlaps(docs, items.limit(0)))] == [0] * len(DOCS)


def test_given_tables(spark):
    for scale in ("sf0.001", "odd"):
        docs, items = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("documents", "benchmark"))
        expected = by_hand(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
        assert rows(overlaps(docs, items)) == expected
        assert any(r[2] for r in expected)
        digests = document_overlaps(spark, data_dir(scale))
        assert digests.where("contaminated").count() == sum(r[2] > 0 for r in expected)
