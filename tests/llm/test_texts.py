"""Text operators against brute force on small made-up texts, odd rows included."""

import os
import re
import textwrap
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from partnerlens.llm import backoff, licences, mixing, pieces, quality_rules, simhash, token_counts

CLEAN = " ".join(f"word{i} and thing{i * 7 % 31}." for i in range(40))
# id, text; made up for the tests
TEXTS = [(1, CLEAN), (2, CLEAN), (3, CLEAN + " More."), (4, None), (5, ""), (6, " \t\n\x0b"),
         (7, "One two three."), (8, "ONE!! TWO!! THREE!! FOUR!!\n" * 20), (9, "same three words " * 60),
         (10, "Ünïcode  漢字\r\nend here."), (None, "No id."), (1, CLEAN)]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    # columns with the names of results must not get in the way
    return spark.createDataFrame([(*t, "en", "x", 0) for t in TEXTS],
                                 f"{SCHEMA}, lang string, kept string, n_words int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs):
    got = quality_rules.judged(docs).select("row.text", "n_words", "n_repeat_words", "n_dup_lines", "kept",
                                            "word_chars", "n_symbols", "base_failed").collect()
    assert len(got) == len(TEXTS)
    for text, n, repeated, lines, kept, chars, symbols, failed in got:
        w = words(text)
        seen = {}
        for i in range(len(w) - 2):
            seen.setdefault(tuple(w[i:i + 3]), []).append(i)
        under = {j for at in seen.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
        full = [x for x in (text or "").split("\n") if words(x)]
        assert (n, repeated, lines) == (len(w), len(under), len(full) - len(set(full)))
        assert (chars, symbols) == (sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert failed == (n < 50 or 100 * repeated > 50 * n)
        assert kept == (text is not None and text.startswith(CLEAN))


def test_repeats_in_a_very_long_text(spark):
    # four million different words, with six of them said twice in a row of windows
    count = 4_000_000
    long = spark.range(1).select(F.expr(
        f"concat(array_join(transform(sequence(1, {count}), i -> concat('w', i)), ' '), ' w1 w2 w3')").alias("text"))
    row = quality_rules.judged(long).select("n_words", "n_repeat_words", "n_dup_lines").first()
    assert tuple(row) == (count + 3, 6, 0)


def test_ordinary_sentences_stay(spark):
    # sentences made up for the test
    lines = ["She baked a cookie for her brother.", "JavaScript was new when he learned to write programs.",
             "We use cookies to make this site better.", "Wir haben alle Kekse gegessen."]
    kept = quality_rules.judged(spark.createDataFrame([(1, "\n".join(lines))], SCHEMA)).first().clean_text
    assert kept.split("\n") == [lines[0], lines[1], lines[3]]


def test_domains_of_equal_size_are_told_apart(spark):
    # every second text has a word of its own domain; made up for the test
    texts = [(i, f"the old house number {i % 13} " + ("vileword" if i % 2 else "garden")) for i in range(400)]
    docs = spark.createDataFrame(texts, SCHEMA)
    labels = docs.selectExpr("doc_id", "if(doc_id % 2 = 1, 'toxic', 'clean') AS domain")
    weights, priors = mixing.fit_domains(docs, labels, ["clean", "toxic"])
    p = {r.doc_id: r.p for r in mixing.posteriors(docs, weights, priors).collect()}
    assert all((p[i][1] > 0.9) == (i % 2 == 1) for i, _ in texts)


def test_mixing_reports_targets_out_of_reach(spark):
    soft = spark.createDataFrame([(100.0, [1.0, 0.0])] * 9 + [(100.0, [0.0, 1.0])], "tokens double, p array<double>")
    rate, shares = mixing.fit_rates(soft, [0.95, 0.05])
    kept = soft.select(F.sum(F.col("tokens") * rate * F.col("p")[1]) / F.sum(F.col("tokens") * rate)).first()[0]
    assert abs(shares[1] - 0.05) < 1e-3 and abs(kept - shares[1]) < 1e-9
    _, shares = mixing.fit_rates(soft, [0.5, 0.5])  # there is too little of the second
    assert abs(shares[1] - 0.1) < 1e-3


def test_scripts_without_capitals_are_kept(spark):
    # plain sentences made up for the test, in Hindi and Arabic; the last is all capitals
    hindi = "\n".join(f"यह बगीचे के पेड़ {i} की एक छोटी कहानी है।" for i in range(10))
    arabic = "\n".join(f"هل قرأت القصة رقم {i} عن الحديقة القديمة؟" for i in range(10))
    loud = "\n".join(f"THIS IS A SHORT TALE OF TREE {i}." for i in range(10))
    rows = spark.createDataFrame([(1, hindi), (2, arabic), (3, loud)], SCHEMA)
    got = {r.doc_id: (r.clean_text, r.kept) for r in quality_rules.judged(rows, max_repeated=100).select(
        "row.doc_id", "clean_text", "kept").collect()}
    assert got == {1: (hindi, True), 2: (arabic, True), 3: ("", False)}


def test_fingerprints_and_groups(spark, docs):
    def slow(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(TEXTS)
    print_of = {i: f"{slow(t):016x}" for i, t in TEXTS}
    assert all(r.fingerprint == print_of[r.doc_id] for r in got)
    group = {r.doc_id: r.component_id for r in got}
    assert group[1] == group[2] == 1 and group[4] == group[5] == group[6] == 4
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_finds_every_near_pair(spark):
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = bits[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)) ^ np.uint64(0b111)
    values = np.unique(np.concatenate([bits, near]))
    expected = {(a, b) for a, b in np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 4) if a < b}
    order = np.argsort(simhash.gray_rank(values))
    found = {tuple(sorted((order[a], order[b]))) for x in simhash.near_pairs(values[order], 4) for a, b in zip(*x)}
    assert found == expected
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    links = simhash.near_fingerprints(rows, largest_node=20).distinct().count()
    assert links >= 200


def test_piece_search_and_round_trip(docs):
    solver = pieces.lattice(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))

    def every(part):
        if not part:
            return [(0.0, ())]
        return [(solver.score[solver.ids[part[:i]]] + s, (solver.ids[part[:i]], *rest))
                for i in range(1, len(part) + 1) if part[:i] in solver.ids for s, rest in every(part[i:])]

    for part in ("▁hello", "▁there", "banana"):
        assert [s for s, _ in solver.nbest(part, 5)] == [s for s, _ in sorted(every(part), reverse=True)[:5]]
    got = pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)).collect()
    assert len(got) == len(TEXTS) and all(r.round_trip for r in got)
    assert sorted(solver.decode(r.pieces) for r in got) == sorted(t or "" for _, t in TEXTS)


def test_piece_ids_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    solver, library = pieces.lattice(path), sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["the fox jumps over the lazy dog", "  two  spaces \n\n and\ttabs ", "a" * 3000, "ababab " * 50,
           "Ünïcode 漢字 🦊 \x00 end", "▁ marks▁inside ▁", "x == y != z; 12345.67"]
    for text in odd:
        ids, score, margin, _ = solver.encode(text)
        assert np.frombuffer(ids, dtype=np.int32).tolist() == library.encode(text)
    # the sum of merge ranks prefers two pieces here, so the best other one scores higher
    ids, score, margin, _ = solver.encode("the")
    assert margin == score - solver.nbest("▁the", 1)[0][0] < 0
    got = pieces.encoded(docs, path).collect()
    assert sorted(r.pieces for r in got) == sorted(library.encode(t or "") for _, t in TEXTS)


def test_best_segmentations_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    solver = pieces.lattice(path)
    texts = ["the cat sat", "on\non on", "漢 🦊x", "a" * 2000, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for row in pieces.encoded(rows, path, n_best=4).collect():
        text = texts[row.doc_id] or ""
        # a search over the text as one piece of work, without cutting it into parts
        expected = solver.nbest(pieces.SPACE + text.replace(" ", pieces.SPACE), 4) if text else [(0.0, ())]
        assert [b.score for b in row.best] == [s for s, _ in expected]
        assert len({tuple(b.pieces) for b in row.best}) == len(expected)
        assert all(solver.decode(b.pieces) == text for b in row.best)


def test_spliced_token_counts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    loaded = token_counts.tokenizer(path)
    whole = lambda t: len(loaded.encode(t or "", add_special_tokens=False))
    for text in (CLEAN, "a" * 3000, "<|endoftext|>" * 300, " \n \n x " * 400, "é漢字" * 700,
                 "foo!!<|endoftext|>!!bar " * 100):
        assert token_counts.count_tokens(loaded, text, 200, 30) == whole(text)
    got = token_counts.counted(docs, path).collect()
    assert sorted(r.n_tokens for r in got) == sorted(whole(t) for _, t in TEXTS)


@pytest.mark.parametrize("file", [token_counts.TOKENIZER, "word_bpe_49k.json"])
def test_words_that_come_again_are_encoded_once(file):
    loaded = token_counts.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    # white space of all kinds between, before and after words; made up for the test
    gaps = [" ", "  ", "\n", " \n  ", "\t ", "\r\n", "\x1c", " \x1f ", "\x85 ", "\u00a0", " \u2003 ", "\u3000", "\u200b "]
    texts = [gap.join(["", "it's", "word", "1,5", "!?", "<|endoftext|>", "é漢字", "🦊", "'re", "word", ""]) for gap in gaps]
    texts = [*texts, "", " ", *texts, *[CLEAN] * 100]
    assert token_counts.count_all(loaded, texts) == [len(loaded.encode(t, add_special_tokens=False)) for t in texts]


def test_repeated_words_cost_no_encoding():
    class Counting:
        def __init__(self, loaded):
            self.loaded, self.characters = loaded, 0

        def __getattr__(self, name):
            return getattr(self.loaded, name)

        def encode_batch_fast(self, texts, **options):
            self.characters += sum(map(len, texts))
            return self.loaded.encode_batch_fast(texts, **options)

    loaded = Counting(token_counts.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)))
    token_counts.count_all(loaded, [CLEAN] * 1000)
    assert loaded.characters < 50 * len(CLEAN)


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"plain words here {'bad' if i % 4 == 0 else 'good'} tale") for i in range(400)] + [(None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    domains = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(200)],
                                    "doc_id long, domain string")
    got = mixing.mixed(docs, domains, {"good": 0.9, "bad": 0.1}).collect()
    bad = sum(r.tokens * r.rate * r.p[1] for r in got)
    assert len(got) == 401 and bad / sum(r.tokens * r.rate for r in got) == pytest.approx(0.1, abs=0.01)


def test_mix_ignores_a_domain_that_the_documents_no_longer_hold(spark):
    docs = spark.createDataFrame([(i, f"plain words here w{i % 37} tale") for i in range(200)], SCHEMA)
    domains = spark.createDataFrame([(i, "good" if i < 200 else "bad") for i in range(300)],
                                    "doc_id long, domain string")
    got = mixing.mixed(docs, domains, {"good": 0.9, "bad": 0.1}).collect()
    assert len(got) == 200 and all(r.kept and r.p[1] == 0 for r in got)


def test_backoff_scores_equal_brute_force(spark, docs, monkeypatch):
    rng = np.random.default_rng(8)
    # a few words, so that n-grams of all lengths repeat; a long text and small batches and shards
    texts = [(100 + i, " ".join(f"w{j}" for j in rng.integers(0, 12, n))) for i, n in enumerate([30] * 40 + [3000])]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(texts, SCHEMA))
    fold = {r.doc_id: r.fold for r in rows.selectExpr("doc_id", "pmod(xxhash64(doc_id, 'fold'), 2) AS fold").collect()}
    monkeypatch.setattr(backoff, "BATCH_WORDS", 200)
    monkeypatch.setattr(backoff, "SHARD_GRAMS", 1000)
    seen = [Counter(), Counter()]
    for i, text in TEXTS + texts:
        w = words(text)
        seen[1 - fold[i]].update(tuple(w[j:j + n]) for n in (1, 2, 3) for j in range(len(w) - n + 1))
        seen[1 - fold[i]][()] += len(w)

    def log_score(counts, gram):
        if len(gram) == 1:
            return np.log(max(counts[gram], 1) / counts[()])
        return np.log(counts[gram] / counts[gram[:-1]]) if counts[gram] else np.log(0.4) + log_score(counts, gram[1:])

    expected = []
    for i, text in TEXTS + texts:
        w = words(text)
        scores = [log_score(seen[fold[i]], tuple(w[max(0, j - 2):j + 1])) for j in range(len(w))]
        expected.append((str(i), len(w), pytest.approx(np.mean(scores)) if w else None))
    got = [(str(r.doc_id), r.n_words, r.score) for r in backoff.scored(rows).collect()]
    order = lambda r: r[:2]
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert backoff.scored(spark.createDataFrame([], SCHEMA)).count() == 0


def test_backoff_shuffles_only_questions_and_answers(docs):
    plan = backoff.scored(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_licences_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code " * 50), ("c/y.py", "code"),
        ("a/b/z.py", "code " * 50 + "\nLicensed under the Apache License, Version 2.0."), ("d", None)],
        "path string, text string")
    got = {r.path: (r.licence, r.found_in) for r in licences.licensed(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "file"), "a/b/x.py": ("MIT", "directory"), "c/y.py": (None, None),
                   "a/b/z.py": ("Apache-2.0", "file"), "d": (None, None)}


def test_full_licence_texts_and_notices_are_found(spark):
    texts = Path(licences.__file__).parent / "licence_texts"
    whole = {f.stem: f"Copyright (c) 2020 Some One\n\n{f.read_text()}" for f in texts.glob("*.txt")}
    notice = "\n".join(f" * {x}" for x in textwrap.wrap(licences.NOTICES["LGPL-3.0"], 70))
    rows = [(f"{name}/LICENSE", text) for name, text in whole.items()] + [(f"{name}/x.py", "code") for name in whole]
    rows += [("src/a.c", f"/*\n{notice}\n */\n" + "code " * 500), ("src/b.c", "code " * 50 + "\nLicensed under CC BY-NC 4.0."),
             ("src/c.c", "".join(f"# {x}\n" for x in whole["BSD-2-Clause"].split("\n")) + "code " * 500)]
    got = {r.path: r.licence for r in licences.licensed(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"{name}/{file}": name for name in whole for file in ("LICENSE", "x.py")} | {
        "src/a.c": "LGPL-3.0", "src/b.c": "CC-BY-NC-4.0", "src/c.c": "BSD-2-Clause"}


def test_only_licence_texts_speak_for_a_directory(spark):
    texts = Path(licences.__file__).parent / "licence_texts"
    mit, isc = (texts / "MIT.txt").read_text(), (texts / "ISC.txt").read_text()
    files = spark.createDataFrame([
        ("a/1", "Short.\nAll rights reserved."), ("a/2", "a tale"), ("b/1", mit), ("b/2", isc), ("b/3", "a tale"),
        ("b/c/1", isc), ("b/c/2", "a tale")], "path string, text string")
    got = {r.path: (r.licence, r.found_in, r.conflict) for r in licences.licensed(files).collect()}
    assert got == {"a/1": ("proprietary", "file", None), "a/2": (None, None, None), "b/1": ("MIT", "file", None),
                   "b/2": ("ISC", "file", None), "b/3": (None, "conflict", ["ISC", "MIT"]),
                   "b/c/1": ("ISC", "file", None), "b/c/2": ("ISC", "directory", None)}
