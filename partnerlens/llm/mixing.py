"""Mixing a corpus to target domain weights with soft domain membership.

A labelled table trains a naive Bayes classifier that gives each document a
probability per domain.  Documents then get rates between 0 and 1 such that the
expected tokens of each domain match the targets, by projected-gradient least
squares: each step sums the expected tokens per domain over all documents, and
lowers or raises a document's rate by what its domains have too much or too little
of.  A rate follows from the document's probabilities and the steps' few sums, so
nothing but those sums travels between steps.  All of it is DataFrame operations.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved, words_of

# Token shares to reach.
TARGETS = {"clean": 0.98, "low quality": 0.01, "toxic": 0.01}
# Labelled documents per domain that the classifier is fitted on.
LABELLED_PER_DOMAIN = 3000
# Features of fewer labelled documents are left out.  With the sample's size this bounds
# the classifier's table.
MIN_DOCUMENTS = 5
# As many documents like the average are added to those of each domain.
SHRINKAGE = 10.0
# A feature marks a domain that has it at least so many times as often as the others do,
# and so many standard deviations more often than chance would give.  Common words, which
# tell languages apart rather than domains, mark none.
MIN_RATIO = 4.0
MIN_DEVIATIONS = 5.0
# What stands for the log share of a domain that is never predicted.
NEVER = -1e6
TOLERANCE = 1e-4


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from the labels quality and toxic; unlabelled rows go."""
    return (labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic")
                          .when(F.col("quality") == 0, "low quality")
                          .when(F.col("quality") == 1, "clean").alias("domain"))
            .where(F.col("domain").isNotNull() & F.col("doc_id").isNotNull())
            .dropDuplicates(["doc_id"]))


def _with_features(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the number of words, ``tokens``, and the different words and
    two-character word ends, ``features``, in place of the text."""
    rows = rows.withColumn("words", words_of(F.col(text))).drop(text)
    rows = rows.select("*", F.size("words").alias("tokens"), F.array_distinct("words").alias("different"))
    ends = F.transform("different", lambda w: F.concat(F.lit(" "), F.right(w, F.lit(2))))
    return rows.withColumn("features", F.concat("different", F.array_distinct(ends))).drop("words", "different")


def fit_domains(docs: DataFrame, domains: DataFrame, names: list[str],
                per_domain: int = LABELLED_PER_DOMAIN) -> tuple[DataFrame, list[float]]:
    """(feature, weights): log odds of a feature in each domain, and each domain's log
    probability of a text without any of the features, times its share.

    Only labelled documents that are in ``docs`` count.  How often a domain has a
    feature is drawn towards how often all have it, so a domain with few documents or
    none claims no text for words that it was never seen with.
    """
    domains = saved(domains.join(docs.select("doc_id"), "doc_id", "left_semi"))
    size = domains.groupBy("domain").agg((F.lit(float(per_domain)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("domain")), F.lit(1 << 20)) / float(1 << 20)
    sample = domains.join(F.broadcast(size), "domain").where(draw < F.col("share")).select("doc_id", "domain")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = saved(_with_features(rows.select("domain", "text"), "text").select("domain", "features"))
    seen = {r["domain"]: r["count"] for r in found.groupBy("domain").count().collect()}
    all_seen = {r["domain"]: r["count"] for r in domains.groupBy("domain").count().collect()}
    per = [F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(names)]
    counts = found.select("domain", F.explode("features").alias("feature")).groupBy("feature") \
        .agg(*per, F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    usual = F.col("n") / max(1, sum(seen.values()))
    rate = [(F.col(f"n{i}") + SHRINKAGE * usual) / (seen.get(d, 0) + SHRINKAGE) for i, d in enumerate(names)]
    due = [seen.get(d, 0) * usual for d in names]
    # measured against the others, as a domain may hold half of the sample itself
    often = [F.col(f"n{i}") * (sum(seen.values()) - seen.get(d, 0))
             >= MIN_RATIO * (F.col("n") - F.col(f"n{i}")) * seen.get(d, 0) for i, d in enumerate(names)]
    deviations = F.greatest(*[
        F.when(often[i], (F.col(f"n{i}") - e) / F.sqrt(F.greatest(e, F.lit(1e-9)))) for i, e in enumerate(due)])
    table = saved(counts.select("feature", deviations.alias("deviations"),
                                F.array(*[F.log(r) - F.log(1 - r) for r in rate]).alias("weights"),
                                *[F.log(1 - r).alias(f"without{i}") for i, r in enumerate(rate)])
                  .where(F.col("deviations") >= MIN_DEVIATIONS))
    without = table.agg(*[F.coalesce(F.sum(f"without{i}"), F.lit(0.0)) for i in range(len(names))]).first()
    # a domain that no document is labelled with is never predicted
    return table.select("feature", "weights"), [
        w + (math.log(all_seen[d] / sum(all_seen.values())) if d in all_seen else NEVER)
        for d, w in zip(names, without)]


def posteriors(docs: DataFrame, weights: DataFrame, priors: list[float]) -> DataFrame:
    """(doc_id, tokens, p): the probability of each domain, in the order of ``priors``.

    Rows that repeat an id count as one text.  Texts without known features, NULL
    and blank ones included, all get the same, by ``priors`` alone.
    """
    k = range(len(priors))
    rows = _with_features(docs.select("doc_id", "text"), "text")
    rows = rows.select("doc_id", "tokens", F.posexplode(F.concat(F.array(F.lit("")), "features")).alias("at", "feature"))
    sums = (rows.join(F.broadcast(weights), "feature", "left").groupBy("doc_id")
            .agg(F.sum(F.when(F.col("at") == 0, F.col("tokens"))).alias("tokens"),
                 *[F.coalesce(F.sum(F.get("weights", F.lit(i))), F.lit(0.0)).alias(f"s{i}") for i in k]))
    top = F.greatest(*[F.col(f"s{i}") + priors[i] for i in k])
    raised = F.array(*[F.exp(F.col(f"s{i}") + priors[i] - top) for i in k])
    whole = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    return (sums.select("doc_id", "tokens", raised.alias("e")).withColumn("sum", whole(F.col("e")))
            .select("doc_id", "tokens", F.transform("e", lambda x: x / F.col("sum")).alias("p")))


def _rate(p: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the steps taken so far: from 1, held between 0 and 1."""
    if not steps:
        return F.lit(1.0)
    past = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    change = lambda s: sum(p[i] * s[i] for i in range(len(steps[0])))
    return F.aggregate(past, F.lit(1.0), lambda r, s: F.least(F.lit(1.0), F.greatest(F.lit(0.0), r - change(s))))


def fit_rates(soft: DataFrame, targets: list[float], tolerance: float = TOLERANCE) -> tuple[Column, list[float]]:
    """The rate of a document as an expression of its probabilities ``p``, and the share
    of the expected tokens that each domain then has.

    The total is set by the domain with the largest target, whose documents stay.  Steps
    go on until no domain is further from its goal than the tolerance, or until a step no
    longer brings the domains closer: then no rates between 0 and 1 meet the targets, and
    the shares tell by how much they are missed.
    """
    k, taken = len(targets), []
    main = max(range(k), key=lambda i: targets[i])
    expected = lambda weight: [F.sum(F.col("tokens") * weight * F.col("p")[i]) for i in range(k)]
    now = soft.agg(*expected(F.lit(1.0)), *[F.sum(F.col("tokens") * F.col("p")[i] ** 2) for i in range(k)]).first()
    if not now[main]:
        return _rate(F.col("p"), taken), [(n or 0.0) / (sum(x or 0.0 for x in now[:k]) or 1.0) for n in now[:k]]
    goal = [now[main] / targets[main] * t for t in targets]
    # each domain's step is scaled by the curvature of its own error
    scale = [max(now[k + i] or 0.0, 1e-9) for i in range(k)]
    now = list(now)[:k]
    distance = lambda tokens: math.dist(tokens, goal) / sum(goal)
    damping = 1.0
    while distance(now) > tolerance and damping <= 64:
        error = [a - b for a, b in zip(now, goal)]
        step = [max(-1.0, min(1.0, e / s / 2 ** (i == main) / damping)) for i, (e, s) in enumerate(zip(error, scale))]
        after = list(soft.agg(*expected(_rate(F.col("p"), [*taken, step]))).first())
        if distance(after) < 0.95 * distance(now):
            taken.append(step)
            now = after
        else:  # it may have gone too far
            damping *= 2
    return _rate(F.col("p"), taken), [n / (sum(now) or 1.0) for n in now]


def mixed(docs: DataFrame, domains: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, tokens, p, rate, kept) for every document id.

    ``domains`` (doc_id, domain) labels some documents.  ``kept`` draws each id with
    its rate, the same way each time.  A NULL id draws like any other.
    """
    targets = targets or TARGETS
    names = list(targets)
    weights, priors = fit_domains(docs, domains.where(F.col("domain").isin(names)), names)
    soft = saved(posteriors(docs, weights, priors))
    rate, shares = fit_rates(soft, list(targets.values()))
    if math.dist(shares, [t / sum(targets.values()) for t in targets.values()]) > 10 * TOLERANCE:
        reached = ", ".join(f"{n} {s:.4f}" for n, s in zip(names, shares))
        logging.getLogger(__name__).warning("the documents cannot meet the target shares; reached: %s", reached)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return soft.withColumn("rate", rate).withColumn("kept", draw < F.col("rate"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Domain probabilities, rate and draw of every document."""
    names = list(TARGETS)
    mix = mixed(read_table(spark, folder, "documents"), label_domains(read_table(spark, folder, "labels")))
    return mix.select("doc_id", "tokens", *[F.col("p")[i].alias(f"p_{n.replace(' ', '_')}")
                                            for i, n in enumerate(names)], "rate", "kept")
