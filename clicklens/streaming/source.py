"""Streaming sources of raw ad-topic rows and parsed click records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators.ads import parse_ad_lines, records_from_parsed

# By default the state remembers every record taken, so none is dropped for
# arriving late. A delay such as "10 minutes" bounds the state instead, and drops
# records that arrive further behind the newest one.
DEFAULT_DEDUPE_DELAY = None


def read_ad_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Raw topic rows ``arrival_time, kafka_partition, kafka_offset, line`` as a stream.

    ``fmt="parquet"`` reads a Parquet table: a folder of files, or a single
    ``.parquet`` file (streamed from its folder with a file-name filter).
    ``fmt="kafka"`` subscribes to a topic (``kafka.bootstrap.servers`` and
    ``subscribe`` in ``options``), from the latest offsets unless
    ``startingOffsets`` says otherwise, and maps the record metadata onto the
    same columns.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "latest").options(**options)
        return reader.load().select(
            F.col("timestamp").alias("arrival_time"), F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"), F.col("value").cast("string").alias("line"))
    reader = spark.readStream.schema(schemas.ADS_LOG).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        path = os.path.dirname(local)
    return reader.format(fmt).load(path)


def dedupe_stream(raw: DataFrame, delay: str | None = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """Drop redelivered rows: one row per (kafka_partition, kafka_offset), or per such pair within ``delay``."""
    record = ["kafka_partition", "kafka_offset"]
    if delay is None:
        return raw.dropDuplicates(record)
    return raw.withWatermark("arrival_time", delay).dropDuplicatesWithinWatermark(record)


def parsed_stream(raw: DataFrame, delay: str | None = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """De-duplicated rows with ``_fields``, ``_ms`` and ``reason`` (null when parsable)."""
    return parse_ad_lines(dedupe_stream(raw, delay))


def record_stream(raw: DataFrame, delay: str | None = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """Parsed click records, once each; malformed lines are dropped."""
    return records_from_parsed(parsed_stream(raw, delay))
