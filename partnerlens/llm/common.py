"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.session import checkpoint_root, fresh_checkpoint_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order, split at spaces, tabs, line feeds, vertical
    tabs, form feeds and carriage returns; an empty array for NULL or blank text.

    Splitting at a plain space is several times faster than at a pattern, so the
    other separators are turned into spaces first.
    """
    spaced = F.coalesce(text, F.lit(""))
    for mark in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the queries built in this block drop their shuffle files as soon as they have run.

    For steps that run one after another and save what they find, so that the disk holds the
    shuffles of one step at a time.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder in buckets of ``key``.

    Groups and joins by ``key`` read the buckets as they lie, without a shuffle of these rows.
    """
    spark = df.sparkSession
    name = f"saved_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", fresh_checkpoint_path(spark, "buckets")).saveAsTable(name))
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes; the files lie outside the warehouse
    return rows


def split_large_groups(rows: DataFrame, keys: list[str], id_column: str,
                       largest: int) -> DataFrame:
    """Give every row the pieces of its group that it has to be compared in.

    A group of up to ``largest`` rows is one piece.  A larger one is cut into
    parts of about that size, and every two parts (and each part with itself)
    form a piece, so each pair of rows still meets while no task ever holds more
    than two parts.  Adds the columns ``part``, ``part_a`` and ``part_b``.
    """
    sizes = (rows.groupBy(*keys).count().where(F.col("count") > largest)
             .select(*keys, F.ceil(F.col("count") / largest).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(sizes, keys, "left")
            .withColumn("part", F.pmod(F.xxhash64(id_column), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("part_a", F.least("part", "other"))
            .withColumn("part_b", F.greatest("part", "other"))
            .drop("parts", "other"))


def with_lookup(rows: DataFrame, table: DataFrame, key: str, largest: int = 200_000) -> DataFrame:
    """``rows`` with the columns of a saved ``table`` that has one row per ``key``.

    NULL keys match each other.  The table goes to every task if it has up to
    ``largest`` rows; a larger one is joined by a shuffle, which Spark splits where many
    rows share a key.
    """
    named = table.withColumnRenamed(key, "_key")
    named = F.broadcast(named) if table.count() <= largest else named
    return rows.join(named, rows[key].eqNullSafe(named["_key"]), "left").drop("_key")
