"""Batch readers for the raw input tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Tables are read
with their declared schema, so Catalyst prunes the scan to the columns an
analysis uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_actions(spark: SparkSession, base: str, table: str | None = None,
                 database: str | None = None) -> DataFrame:
    """The action log, from a Parquet folder or, with ``table``, from the catalog."""
    if table:
        return spark.table(f"{database}.{table}" if database else table)
    return read_table(spark, base, "user_visit_action")


def read_ads_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ads_log")


def read_ad_records(spark: SparkSession, path: str) -> DataFrame:
    """Click records already parsed and de-duplicated by the ingest stream.

    The ad operators take these directly, skipping the parse and the
    de-duplicating shuffle of the raw topic.
    """
    from clicklens.operators.ads import RECORD_COLUMNS

    return spark.read.parquet(path).select(*RECORD_COLUMNS)
