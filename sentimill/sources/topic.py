"""The review topic: reading it (live or from its archive) and publishing to it.

Messages keep the topic source's own layout: key, value, topic, partition,
offset, timestamp, timestampType. A message is identified by
(topic, partition, offset); archived copies of one offset are the same message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, scratch_path

TOPIC = "product-reviews"
MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replayed copies count once."""
    return messages.dropDuplicates(MESSAGE_KEY)


def read_topic_stream(spark: SparkSession, servers: str, topic: str = TOPIC,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a live topic; lost offsets do not fail the stream.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _key_and_value(messages: DataFrame, *others: str) -> DataFrame:
    key = F.col("key") if "key" in messages.columns else F.lit(None)
    return messages.select(key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *others)


def publish(messages: DataFrame, topic: str = TOPIC, servers: str | None = None,
            path: str | None = None, options: dict[str, str] | None = None) -> str | None:
    """Publish rows of (key, value) and return the archive they went to, if any.

    With ``servers`` they go to the live topic: all replicas acknowledge and
    batches are snappy-compressed. Otherwise they are appended to the archive
    at ``path`` in the topic's own layout, behind the offsets already there; by
    default to a new archive below the checkpoint folder. One writer at a time
    may append to an archive.
    """
    spark = messages.sparkSession
    rows = _key_and_value(messages)
    if servers:
        (rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
         .option("kafka.acks", "all").option("kafka.compression.type", "snappy").options(**(options or {})).save())
        return None
    path = path or scratch_path(spark, "topic")
    append_messages(rows.withColumn("offset", F.monotonically_increasing_id() + next_offset(spark, path)), path, topic)
    return path


def next_offset(spark: SparkSession, path: str) -> int:
    """The first offset behind those of an archive."""
    last = spark.read.schema(MESSAGE_SCHEMA).parquet(path).agg(F.max("offset")).first()[0] if path_exists(spark, path) else None
    return 0 if last is None else last + 1


def append_messages(messages: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Append rows of (value, offset), and maybe key, to an archive in the topic's own layout."""
    _key_and_value(messages, "offset").select("key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset",
                    F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).write.mode("append").parquet(path)
