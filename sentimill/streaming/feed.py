"""The whole application: publish replay files, score their messages live, store the results.

Two streams run side by side. The sender reads replay files as they arrive and
appends one message per element to the topic's archive; the scorer reads the
archive from where it ended at the first start. What ties them together is the
sender's ledger, which holds the file and position of every message and the
offset that it has in the topic, also when it is sent again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.model_io import SentimentModel, load_saved_model
from ..plans.training_jobs import train_from_json_dump
from ..session import path_exists, scratch_path
from ..sources.json_docs import replay_messages, unreadable_replay_files
from ..sources.topic import MESSAGE_SCHEMA, TOPIC
from .copies import each_message_once
from .jobs import SCORED_SCHEMA, run_until_consumed, score_review_stream, scoring_handler, sent_after, start_query, table_stream, topic_ends
from .sinks import BatchStore, TopicSender

REPLAY_SCHEMA = "file_name string, body string"


def replay_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay files in a folder, and those that are added to it, each as one row."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def feed_and_score_reviews(spark: SparkSession, data_dir: str, files: str | None = None, topic_path: str | None = None,
                           store: BatchStore | None = None, checkpoint: str | None = None, trigger: str = "1 second",
                           max_files_per_trigger: int | None = None, sender: TopicSender | None = None) -> DataFrame:
    """Send replay files through the topic and score them live; returns the store's content.

    Replay files come from the stored table, or from the folder ``files``. The
    scorer starts first and reads only what is sent after its first start. It
    ends once all files are sent and scored. Files that are not a JSON array or
    object send nothing; they are listed, with the reason, in the table
    ``unreadable`` below ``checkpoint``.

    ``store`` is any document store that ``BatchStore`` can write. With the same
    ``topic_path``, ``store`` and ``checkpoint`` a stopped run goes on where it
    was, whichever side failed, and no document is lost or repeated.
    """
    ckpt = (checkpoint or scratch_path(spark, "feed-checkpoint")).rstrip("/")
    topic_path = topic_path or scratch_path(spark, "topic")
    store = store or BatchStore(scratch_path(spark, "scored-reviews"))
    sender = sender or TopicSender(topic_path, f"{ckpt}/ledger")
    unreadable = BatchStore(f"{ckpt}/unreadable")
    if not path_exists(spark, topic_path):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(topic_path)

    ends = topic_ends(spark, spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path), f"{ckpt}/scorer")
    handle = scoring_handler(load_saved_model(spark, data_dir), store, console=False)

    def score(until_stopped: bool) -> StreamingQuery:
        topic = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic_path).where(F.col("topic") == TOPIC)
        return start_query(each_message_once(topic.where(sent_after(ends))), handle, f"{ckpt}/scorer", trigger if until_stopped else None)

    def publish(batch: DataFrame, batch_id: int) -> None:
        unreadable.write(unreadable_replay_files(batch), batch_id)
        sender.write(replay_messages(batch), batch_id)

    def send() -> StreamingQuery:
        table = (replay_file_stream(spark, files, max_files_per_trigger) if files
                 else table_stream(spark, data_dir, "replay_files", REPLAY_SCHEMA, max_files_per_trigger))
        return start_query(table, publish, f"{ckpt}/sender")

    live = score(until_stopped=True)
    try:
        run_until_consumed(send)
    finally:
        live.stop()
    # Scores what the live query had not come to, also if it failed on the way.
    run_until_consumed(lambda: score(until_stopped=False))
    return store.read(spark, SCORED_SCHEMA).select("asin", "reviewText", "prediction", "processingTime")


def train_and_serve_reviews(spark: SparkSession, data_dir: str, files: str | None = None, model_path: str | None = None,
                            store: BatchStore | None = None, checkpoint: str | None = None) -> DataFrame:
    """Train a model from review dumps, save it, and score the topic with it; returns the store's content.

    Dumps come from the stored table, or from disk at ``files``. The hold-out
    report is shown. The stream runs in a new session that loads the model, and
    stops if it can't. To go on later, call ``score_review_stream`` with the
    saved model and the same store and checkpoint.
    """
    model_path = model_path or scratch_path(spark, "served-model")
    train_from_json_dump(spark, data_dir, model_path, files).show(truncate=False)
    serving = spark.newSession()
    return score_review_stream(serving, data_dir, store=store, checkpoint=checkpoint, model=SentimentModel.load(serving, model_path))
