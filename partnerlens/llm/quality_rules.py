"""Line-first cleaning of web text.

Lines are judged one by one: a line goes if it does not end like a sentence, is
mostly marks or capitals, reads like a navigation bar or holds a stock phrase of
web pages.  A document is rejected if that takes away too much of it, or if it is
too short or repeats itself.  Everything is column expressions on one row, so the
work needs no shuffle and a document never leaves its task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, words_of

MIN_WORDS = 50
# Share of the words that may lie in repeated three-word windows, in percent.
MAX_REPEATED = 50
# Share of a document's characters that has to outlive the line rules.
MIN_LEFT = 0.5

SENTENCE_END = """.!?:;…。！？؟।)]"'”’»"""
# What separates the items of a navigation bar, and how many make one.
BARS = ("|", "»", "›", "•")
MIN_BARS = 3
# Runs of marks that spam hangs on its words.
MARK_RUNS = ("!!", "??", "**", "$$", "%%", "##", "&&", "==", "~~", "<<", ">>")
# Stock phrases of web pages, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "use cookies", "uses cookies", "accept cookies", "accept all cookies", "enable javascript",
    "javascript is disabled", "our newsletter", "click here", "skip to content", "lorem ipsum",
    "alle rechte vorbehalten", "datenschutzerklärung", "verwendet cookies", "cookies akzeptieren",
    "tous droits réservés", "politique de confidentialité", "utilise des cookies", "accepter les cookies",
    "todos los derechos reservados", "política de privacidad", "utiliza cookies", "aceptar cookies")


def _holds_any(text: Column, parts: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, (F.contains(text, F.lit(p)) for p in parts))


def _count(text: Column, parts: tuple[str, ...]) -> Column:
    """How often the parts occur in a text."""
    return reduce(Column.__add__, (
        (F.length(text) - F.length(F.replace(text, F.lit(p), F.lit("")))) / len(p) for p in parts))


def line_fails(line: Column) -> Column:
    """Whether one line, without the blanks around it, breaks a rule."""
    n_words = _count(line, (" ",)) + 1
    return (line != "") & (
        ~F.contains(F.lit(SENTENCE_END), F.right(line, F.lit(1)))
        | (_holds_any(line, BARS) & (_count(line, BARS) >= MIN_BARS))
        | (_holds_any(line, MARK_RUNS) & (3 * _count(line, MARK_RUNS) > n_words))
        # scripts without capitals equal their upper case, and their lower case too
        | ((line == F.upper(line)) & (line != F.lower(line)) & (n_words >= 4))
        | _holds_any(F.lower(line), BOILERPLATE))


def _windows(hashes: Column, n: Column) -> Column:
    """A hash for every window of three words, from the words' hashes."""
    joined = lambda a, b: F.xxhash64(a, b)
    pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), n), joined)
    return F.slice(F.zip_with(pairs, F.slice(hashes, F.lit(3), n), joined),
                   F.lit(1), F.greatest(n - 2, F.lit(0)))


def _words_under_twins(windows: Column) -> Column:
    """How many words lie under windows that occur twice or more.

    Sorting the windows' hashes with their positions puts equal ones side by side in
    n log n steps.
    """
    keys = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    # the sorted keys are named by a one-element array, so that they are worked out once
    pairs = F.transform(F.array(keys), lambda k: F.filter(k, lambda x, i: (
        F.coalesce(F.get(k, i - 1)["window"] == x["window"], F.lit(False))
        | F.coalesce(F.get(k, i + 1)["window"] == x["window"], F.lit(False)))))
    places = F.sort_array(F.transform(F.get(pairs, F.lit(0)), lambda x: x["at"].cast("long")))
    long = lambda x: F.lit(x).cast("long")
    start = F.struct(long(0).alias("n"), long(-3).alias("last"))
    return F.aggregate(places, start, lambda s, p: F.struct(
        (s["n"] + F.least(long(3), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])


def judged(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
           max_repeated: int = MAX_REPEATED, min_left: float = MIN_LEFT) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its measures and verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``base_failed``, ``clean_text`` (the lines left, without the blanks around them) and ``kept``.  NULL and
    blank texts count as no words and fail.  Repeated rows are judged alike, and
    columns of any name ride along inside ``row``.
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    step = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    step = step.select("row", words_of(body).alias("words"), F.split(body, "\n").alias("lines"))
    blanks = F.lit(" \t\x0b\f\r")
    left = F.filter(F.transform("lines", lambda x: F.btrim(x, blanks)), lambda x: ~line_fails(x))
    with_word = F.filter("lines", lambda x: F.btrim(x, blanks) != "")
    step = step.select(
        "row", F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        with_word.alias("with_word"), F.array_join(left, "\n").alias("clean_text"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    step = step.withColumn("windows", _windows(F.col("hashes"), F.col("n"))).drop("hashes")
    # most documents repeat no window at all, and are done here
    step = step.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), _words_under_twins(F.col("windows")))
        .otherwise(F.lit(0).cast("long"))).drop("windows")
    step = step.withColumn("base_failed", (F.col("n") < min_words)
                           | (100 * F.col("n_repeat_words") > max_repeated * F.col("n")))
    left_chars = F.length(F.replace("clean_text", F.lit(" "), F.lit("")))
    return step.select(
        "row", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("with_word") - F.size(F.array_distinct("with_word"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "base_failed", "clean_text",
        (~F.col("base_failed") & (left_chars >= min_left * F.col("word_chars"))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judged(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
