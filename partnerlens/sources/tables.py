"""Declared schemas of the programme's tables and the readers that use them.

Reading with a declared schema skips inference, fails loudly when a file does
not match, and keeps types stable across scales.  Timestamps carry no zone in
the source system, so they are ``timestamp_ntz``.  Money is in minor units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # one row per account; parent_id is the referring account
    "users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
    ]),
    # one row per affiliate account; marker is the partner id used by the ledger
    "affiliate_infos": T.StructType([
        T.StructField("affiliate_id", T.LongType()),
        T.StructField("marker", T.LongType()),
        T.StructField("internal", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    # accounts of an older partner network, with the account that referred each
    "legacy_accounts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
    ]),
    # load journal of the ledger, one row per delivered copy of a ledger unit
    "action_loads": T.StructType([
        T.StructField("internal_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    # money ledger: bookings (type 'action') and referral payouts (type 'referral')
    "actions": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("internal_id", T.LongType()),
        T.StructField("marker", T.LongType()),
        T.StructField("referral_marker", T.LongType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("action_state", T.StringType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("action_profit", T.LongType()),
        T.StructField("affiliate_commission", T.LongType()),
        T.StructField("rate_usd", T.DecimalType(14, 8)),
    ]),
    # order-state change log, one row per recorded version of an order
    "action_log": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("marker", T.LongType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("action_state", T.StringType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    # calendar, one row per day
    "all_dates": T.StructType([
        T.StructField("pdate", T.DateType()),
    ]),
    # menu positions and prices of bars
    "menu_prices": T.StructType([
        T.StructField("menu_position", T.LongType()),
        T.StructField("menu_price", T.LongType()),
        T.StructField("bar", T.StringType()),
    ]),
    # blind taste tests: one row per answered trial
    "taste_trials": T.StructType([
        T.StructField("experiment_id", T.LongType()),
        T.StructField("trial_no", T.IntegerType()),
        T.StructField("outcome", T.IntegerType()),
        T.StructField("answered_at", T.TimestampNTZType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` (``<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one table under ``source_dir`` as a stream.

    New files named ``<name>.parquet`` or ``<name>*.parquet``, and new part files in
    folders of such names, become new micro-batches.  The declared schema is required for
    streaming file sources.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{name}*.parquet")


class Tables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
