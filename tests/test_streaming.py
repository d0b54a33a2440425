"""Streams over stored tables: same rows as the batch jobs, and restarts add no duplicates."""

import datetime as dt
import json
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentimill.plans import message_jobs, page_jobs, result_jobs
from sentimill.streaming import jobs, trend
from tests.helpers import assert_rows_equal


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_stream_equals_batch(spark, sf001):
    cols = ["partition", "offset", "asin", "reviewText", "prediction"]
    streamed = jobs.score_review_stream(spark, sf001, console=False)
    assert_rows_equal(_rows(streamed, cols), _rows(message_jobs.scored_messages(spark, sf001), cols))
    assert streamed.select("processingTime").distinct().count() >= 1


@pytest.fixture()
def split_archive(spark, sf001, tmp_path):
    """The data folder with its messages in five files, newest first."""
    for entry in Path(sf001).iterdir():
        if entry.name != "review_messages.parquet":
            (tmp_path / entry.name).symlink_to(entry)
    rows = pq.read_table(f"{sf001}/review_messages.parquet").sort_by([("timestamp", "descending")])
    (tmp_path / "review_messages.parquet").mkdir()
    size = -(-rows.num_rows // 5)
    for k in range(5):
        path = tmp_path / "review_messages.parquet" / f"part-{k}.parquet"
        pq.write_table(rows.slice(k * size, size), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return str(tmp_path)


def test_published_messages_can_be_streamed(spark, sf001, tmp_path):
    message_jobs.key_messages_by_product(spark, sf001, path=str(tmp_path / "review_messages.parquet"))
    sent = message_jobs.key_messages_by_product(spark, sf001, path=str(tmp_path / "review_messages.parquet")).count()
    assert jobs.read_review_topic(spark, str(tmp_path)).count() == 2 * sent


def test_page_stream_equals_batch(spark, sf001, tmp_path):
    cols = ["page_id", "review_index", "key", "asin", "reviewText"]
    topic = str(tmp_path / "topic")
    published = _rows(page_jobs.publish_page_reviews(spark, sf001), cols)
    assert_rows_equal(_rows(jobs.stream_page_reviews(spark, sf001, topic_path=topic), cols), published)
    messages = [(bytes(r["key"]).decode(), json.loads(bytes(r["value"]))) for r in spark.read.parquet(topic).collect()]
    assert sorted(messages, key=str) == sorted(((key, {"asin": asin, "reviewText": text}) for _, _, key, asin, text in published), key=str)


def test_upsert_stream_is_idempotent(spark, sf001):
    folder = tempfile.mkdtemp(prefix="upsert-test-")
    cols = ["asin", "review_text", "prediction", "processing_time", "versions"]
    first = jobs.stream_upsert_results(spark, sf001, store_path=f"{folder}/t", checkpoint=f"{folder}/c1")
    expected = _rows(result_jobs.upsert_scored_results(spark, sf001), cols)
    assert_rows_equal(_rows(first, cols), expected)
    # Replaying every document through a fresh checkpoint leaves the table unchanged.
    again = jobs.stream_upsert_results(spark, sf001, store_path=f"{folder}/t", checkpoint=f"{folder}/c2")
    assert_rows_equal(_rows(again, cols), expected)


def test_latest_start_reads_what_is_sent_later_whatever_its_time(spark, split_archive, tmp_path):
    place = {"starting": "latest", "store_path": str(tmp_path / "store"), "checkpoint": str(tmp_path / "ckpt")}
    assert jobs.read_review_topic(spark, split_archive, **place).count() == 0
    archive = spark.read.parquet(f"{split_archive}/review_messages.parquet")
    last = archive.where("partition = 0").orderBy(F.desc("offset")).limit(1)
    # Sent after the start, but created long before it; and a copy of an old message.
    late = last.withColumn("offset", F.col("offset") + 5).withColumn("timestamp", F.lit("2001-01-01").cast("timestamp"))
    late.unionByName(last).unionByName(late).write.mode("append").parquet(f"{split_archive}/review_messages.parquet")
    found = jobs.read_review_topic(spark, split_archive, **place).collect()
    assert [row["offset"] for row in found] == [last.first()["offset"] + 5]


def test_console_shows_every_micro_batch(spark, sf001, capsys):
    jobs.fan_out_scored_stream(spark, sf001)
    shown = capsys.readouterr().out
    assert "Batch: 0" in shown and "processingTime" in shown and "only showing top 20 rows" in shown


def test_months_are_those_of_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = spark.createDataFrame([(1_735_689_600,), (1_735_689_599,), (-1,)], "s long")
        found = seconds.select(trend.utc_month(F.timestamp_seconds("s")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [row["m"] for row in found] == [dt.date(2025, 1, 1), dt.date(2024, 12, 1), dt.date(1969, 12, 1)]
