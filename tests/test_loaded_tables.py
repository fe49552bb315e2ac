"""Catalog tables that jobs load, replace and analyse again."""

import datetime

import pytest
from pyspark.sql import functions as F

from clicklens.functions.ids import id_tokens
from clicklens.operators import ads
from clicklens.sources.catalog import save_table
from clicklens.streaming.source import read_ad_stream, record_stream


def test_id_lists_as_text_and_as_arrays_have_the_same_tokens(spark):
    rows = spark.createDataFrame([("3,,7", ["3", "7"]), ("", []), (None, None), ("5,5,", ["5", "5"])],
                                 "text string, list array<string>")
    for r in rows.select(id_tokens("text").alias("a"), id_tokens("list").alias("b")).collect():
        assert r.a == r.b


def test_a_table_can_replace_itself_and_survives_a_failed_write(spark):
    save_table(spark.range(10), "kept_numbers")
    save_table(spark.table("kept_numbers").filter("id < 4"), "kept_numbers")
    assert spark.table("kept_numbers").count() == 4
    with pytest.raises(Exception):
        save_table(spark.table("kept_numbers").select(F.raise_error(F.lit("stop")).cast("int").alias("id")), "kept_numbers")
    assert spark.table("kept_numbers").count() == 4
    spark.sql("DROP TABLE kept_numbers")


TOPIC = "arrival_time timestamp, kafka_partition int, kafka_offset long, line string"


def test_a_time_beyond_the_timestamp_range_is_set_aside(spark):
    # Made-up lines; the first time is in nanoseconds.
    now = datetime.datetime(2025, 6, 1)
    log = spark.createDataFrame([(now, 0, 1, "1748736000000000000 a b 1 2"), (now, 0, 2, "1748736000000 a b 1 2")], TOPIC)
    assert [r.kafka_offset for r in ads.ad_records(log).collect()] == [2]
    assert [r.reason for r in ads.ad_line_quarantine(log).collect()] == ["bad_time"]


def test_a_stream_keeps_records_that_arrive_hours_late(spark, tmp_path):
    source = str(tmp_path / "topic")
    for i, hour in enumerate([12, 12, 3, 4, 12]):
        arrival = datetime.datetime(2025, 6, 1, hour)
        rows = [(arrival, 0, i * 10 + k, f"1748736000000 a b {k} 2") for k in range(5)] + [
            (datetime.datetime(2025, 6, 1, 12), 0, 0, "1748736000000 a b 0 2")]
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(source)
    raw = read_ad_stream(spark, source, max_files_per_trigger=1)
    query = (record_stream(raw).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 25
