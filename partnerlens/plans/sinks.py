"""Writing report tables so that reruns are safe.

Reports are written as Parquet tables of the session catalog.  A full report
replaces its table (a rerun after a stop yields the same table); incremental
jobs overwrite only the partitions they recompute (dynamic partition
overwrite), which is how a Parquet table is upserted without rewriting it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.session import checkpoint_root


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table with fresh file listings.

    Writes made from another session (a streaming micro-batch runs in a
    clone of the session) do not invalidate this session's cached listing.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
                  location: str | None = None) -> None:
    """Make ``df`` the whole content of ``table``, creating it if needed.

    ``location`` places a new table's files (for example on shared storage);
    by default the catalog's warehouse decides.
    """
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str, partition_by: Sequence[str],
                         location: str | None = None) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for.

    Partitions ``df`` does not touch keep their rows.  Re-running with the same
    ``df`` leaves the table unchanged.  When ``df`` was derived from ``table``
    itself, pass a checkpointed ``df`` so the write does not read what it
    replaces.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        replace_table(df, table, partition_by, location)
        return
    columns = current_table(spark, table).columns
    # insertInto takes the overwrite mode from the session, not from writer
    # options; switch it to dynamic for this write only
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(table)


def append_partials(partials: DataFrame, table: str, batch_id: int,
                    location: str | None = None) -> None:
    """Store the partial aggregates of one batch in a table that is combined when read.

    A batch only writes its own partition, whatever keys it touches, and writing it again
    replaces that partition.  ``merged_to`` is -1 for single batches; see
    ``merge_partials``.
    """
    rows = partials.select("*", F.lit(-1).cast("long").alias("merged_to"),
                           F.lit(int(batch_id)).cast("long").alias("batch_id"))
    overwrite_partitions(rows, table, ["merged_to", "batch_id"], location)


def current_partials(spark: SparkSession, table: str) -> DataFrame:
    """The partial rows that make up a table's state: the last merged ones and those of
    later batches.  Which these are is known from the partitions' names alone."""
    parts = [dict(p.split("=") for p in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    merged = max(int(p["merged_to"]) for p in parts)
    rows = current_table(spark, table)
    later = (F.col("merged_to") == -1) & (F.col("batch_id") > merged)
    return rows.where(later | (F.col("merged_to") == merged) if merged >= 0 else later).drop("merged_to", "batch_id")


def merge_partials(spark: SparkSession, table: str, combine: Callable[[DataFrame], DataFrame],
                   batch_id: int) -> None:
    """Write the state up to ``batch_id`` as one combined part, which readers then start from.

    Partitions of the batches it covers are no longer read and can be dropped.  Call it now
    and then, so that a read combines few parts.
    """
    checkpoint_root(spark)
    rows = combine(current_partials(spark, table)).checkpoint().select(
        "*", F.lit(int(batch_id)).cast("long").alias("merged_to"), F.lit(int(batch_id)).cast("long").alias("batch_id"))
    overwrite_partitions(rows, table, ["merged_to", "batch_id"])


def table_location(root: str | None, table: str) -> str | None:
    """Folder for ``table`` under ``root``, or None to let the catalog decide."""
    return f"{root.rstrip('/')}/{table}" if root else None
