"""A corpus from raw documents to piece ids, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns the documents it keeps with the columns they came
with; the last returns their pieces.  ``run`` writes each stage's result as Parquet
to the shared checkpoint folder and hands on what it reads back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm import mixing, perplexity, pieces, quality_rules, simhash
from partnerlens.llm.common import read_table, saved
from partnerlens.session import fresh_checkpoint_path


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is among the chosen ones; a NULL id matches NULL."""
    ids = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen"]), "left_semi")


def readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return _only(docs, perplexity.judged(docs, read_table(spark, folder, "labels")).where("kept"))


def cleaned(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop boilerplate lines, and documents that lose too much or are too poor."""
    # the partition number keeps Spark from moving the filter below the steps that
    # work out the verdict, where it would repeat all of them within each other
    judged = quality_rules.judged(docs).withColumn("partition", F.spark_partition_id())
    kept = judged.where(F.col("kept") & (F.col("partition") >= 0))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows are told apart by a key of their own, as ids can repeat or be NULL.  The keys
    are saved with the rows, so that reading them again cannot deal them out anew.
    """
    rows = saved(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                             F.monotonically_increasing_id().alias("place")))
    # rows without an id come last, and the place decides between equal ids
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "place")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), F.col("row.text").alias("text")), "key")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.place")
    return rows.join(first, "place", "left_semi").select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that the domains' shares of the tokens meet the targets."""
    domains = mixing.label_domains(read_table(spark, folder, "labels"))
    return _only(docs, mixing.mixed(docs, domains).where("kept"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [("quality classifier", readable), ("quality rules", cleaned),
          ("near duplicates", distinct), ("mixing", mixed), ("encoding", encoded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_checkpoint_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
