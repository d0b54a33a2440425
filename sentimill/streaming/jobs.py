"""Streaming jobs over the review topic, product pages and result documents.

Each job reads its source as a stream with a checkpoint, handles every
micro-batch exactly once through idempotent sinks, and (for batch callers)
returns the sink's content once the available input is consumed. The same
code runs continuously with ``trigger="1 second"``.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryException

from ..functions.messages import encode_json
from ..operators.model_io import SentimentModel, load_saved_model
from ..operators.results import merge_table_rows, result_table_view, to_table_rows
from ..operators.scoring import with_prediction
from ..plans.message_jobs import decode, valid
from ..plans.page_jobs import parsed_pages, review_messages_of
from ..session import is_folder, path_exists, scratch_path
from ..sources.tables import read_table, table_path
from ..sources.topic import MESSAGE_SCHEMA
from .copies import each_message_once
from .sinks import BatchStore, TopicSender, fan_out, print_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SCORED_SCHEMA = ("partition int, offset bigint, asin string, reviewText string, "
                 "prediction string, processingTime timestamp")
PAGE_MESSAGE_SCHEMA = "page_id bigint, review_index int, key string, asin string, reviewText string"
PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"
TABLE_ROWS_SCHEMA = ("asin string, review_text string, prediction string, processing_time timestamp, "
                     "_id string, ids array<string>")
RESULT_DOCS_SCHEMA = "_id string, asin string, reviewText string, prediction string, processingTime timestamp"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table's files as a stream: one file, or a folder that files are added to."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    # File streams watch folders; a table in one file is picked out of its own.
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(data_dir)


def score_messages(messages: DataFrame, model: SentimentModel) -> DataFrame:
    """Decode, validate and score messages; processingTime is the micro-batch clock."""
    rows = valid(decode(messages)).select("partition", "offset", "asin", "reviewText")
    return with_prediction(rows, model).withColumn("processingTime", F.current_timestamp())


def topic_ends(spark: SparkSession, archive: DataFrame, checkpoint: str) -> dict[tuple[str, int], int]:
    """The last offset of each topic partition when the stream of a checkpoint first started.

    Remembered beside the checkpoint, so that a restart also reads what was sent
    while the stream was down.
    """
    path = f"{checkpoint.rstrip('/')}-first-start"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        archive.groupBy("topic", "partition").agg(F.max("offset").alias("last")).write.mode("overwrite").parquet(path)
    ends = spark.read.schema("topic string, partition int, last bigint").parquet(path).collect()
    return {(row["topic"], row["partition"]): row["last"] for row in ends}


def sent_after(ends: dict[tuple[str, int], int]) -> Column:
    """Whether a message lies behind the given ends; partitions without one are read whole."""
    old = [(F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") <= last)
           for (topic, partition), last in ends.items()]
    return ~functools.reduce(operator.or_, old, F.lit(False))


def scoring_handler(model: SentimentModel, store: BatchStore, console: bool) -> Callable[[DataFrame, int], None]:
    """Scores a micro-batch once and hands it to the store, and to the console if wanted."""
    deliver = fan_out(store.write, *([print_batch] if console else []))
    return lambda batch, batch_id: deliver(score_messages(batch, model), batch_id)


def start_query(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; ``trigger=None`` consumes what is available and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    # Keyed state needs this store; a query keeps the one that it was started with.
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def run_until_consumed(start: Callable[[], StreamingQuery], max_restarts: int = 3) -> None:
    """Run an available-now query to the end, restarting it on its checkpoint after a failure."""
    for attempt in range(max_restarts + 1):
        query = start()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if attempt == max_restarts:
                raise


def score_review_stream(spark: SparkSession, data_dir: str, store_path: str | None = None,
                        checkpoint: str | None = None, console: bool = True,
                        trigger: str | None = None, messages: DataFrame | None = None,
                        store: BatchStore | None = None, max_files_per_trigger: int | None = None,
                        model: SentimentModel | None = None) -> DataFrame:
    """Score the review topic as a stream into the result store; returns the store's content.

    The source is the topic's archive, or a live topic given as ``messages``
    (see ``read_topic_stream``). With ``trigger`` the stream goes on until it is
    stopped; otherwise it ends when all there is has been read. ``model``
    defaults to the saved one of the data folder. ``console`` also shows the
    first rows of every micro-batch.
    """
    store = store or BatchStore(store_path or scratch_path(spark, "scored-reviews"))
    ckpt = checkpoint or scratch_path(spark, "scored-reviews-checkpoint")
    handle = scoring_handler(model or load_saved_model(spark, data_dir), store, console)

    def start() -> StreamingQuery:
        # A live topic delivers each offset once; only archives hold copies.
        source = messages if messages is not None else each_message_once(table_stream(
            spark, data_dir, "review_messages", MESSAGE_SCHEMA, max_files_per_trigger))
        return start_query(source, handle, ckpt, trigger)

    run_until_consumed(start)
    return store.read(spark, SCORED_SCHEMA)


def resume_review_stream(spark: SparkSession, data_dir: str, store_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Start or restart the scoring stream on its checkpoint until the archive is consumed.

    Offsets come from the checkpoint; a micro-batch replayed after a failure
    overwrites its own store partition, so every kept message is stored once.
    """
    return score_review_stream(spark, data_dir, store_path, checkpoint, console=False)


def fan_out_scored_stream(spark: SparkSession, data_dir: str, store_path: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Score each micro-batch once; print it untruncated and append it to the store."""
    return score_review_stream(spark, data_dir, store_path, checkpoint, console=True)


def read_review_topic(spark: SparkSession, data_dir: str, starting: str = "earliest",
                      store_path: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream in its own layout, every message once.

    ``starting="latest"`` reads what lies behind the offsets that were there when
    the stream first started, whatever time it bears; a restart on the same
    checkpoint keeps what was sent while it was down.
    """
    store = BatchStore(store_path or scratch_path(spark, "topic-messages"))
    ckpt = checkpoint or scratch_path(spark, "topic-messages-checkpoint")
    ends = topic_ends(spark, read_table(spark, data_dir, "review_messages"), ckpt) if starting == "latest" else {}

    def start() -> StreamingQuery:
        stream = table_stream(spark, data_dir, "review_messages", MESSAGE_SCHEMA, max_files_per_trigger)
        return start_query(each_message_once(stream.where(sent_after(ends))), store.write, ckpt)

    run_until_consumed(start)
    return store.read(spark, MESSAGE_SCHEMA)


def stream_page_reviews(spark: SparkSession, data_dir: str, store_path: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                        topic_path: str | None = None) -> DataFrame:
    """Extract reviews of pages as they arrive and publish them; each page handled once.

    Every review becomes a message keyed by product in the topic archive at
    ``topic_path``, by default a new one below the checkpoint folder. Returns
    what was published, from the store that also fixes each message's offset.
    """
    store = store_path or scratch_path(spark, "page-messages")
    ckpt = checkpoint or scratch_path(spark, "page-messages-checkpoint")
    sender = TopicSender(topic_path or scratch_path(spark, "topic"), store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reviews = review_messages_of(parsed_pages(batch))
        sender.write(reviews.withColumn("value", encode_json("asin", "reviewText")), batch_id)

    def start() -> StreamingQuery:
        stream = table_stream(spark, data_dir, "review_pages", PAGES_SCHEMA, max_files_per_trigger)
        return start_query(stream, handle, ckpt)

    run_until_consumed(start)
    return BatchStore(store).read(spark, PAGE_MESSAGE_SCHEMA)


def stream_upsert_results(spark: SparkSession, data_dir: str, store_path: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the keyed result table current from a stream of result documents.

    Each micro-batch is merged by key and appended; reading the table merges
    the batches. Both merges keep the latest document per key whatever the
    order, so replayed batches and documents change nothing, and a batch that
    fails halfway leaves what was stored before as it is.
    """
    store = BatchStore(store_path or scratch_path(spark, "result-table"))
    ckpt = checkpoint or scratch_path(spark, "result-table-checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(merge_table_rows(to_table_rows(batch)), batch_id)

    run_until_consumed(lambda: start_query(
        table_stream(spark, data_dir, "result_docs", RESULT_DOCS_SCHEMA, max_files_per_trigger), handle, ckpt))
    return result_table_view(merge_table_rows(store.read(spark, TABLE_ROWS_SCHEMA)))
