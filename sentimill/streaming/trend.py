"""Monthly sentiment of every product, kept by a stream.

Each micro-batch adds its counts per product and month to a store. The trend is
the sum of what is stored, so it is current after every batch, and neither the
order of arrival nor how messages fall into batches matters: a late message
counts in the month it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.model_io import SentimentModel, load_saved_model
from ..operators.scoring import with_prediction
from ..plans.message_jobs import decode, valid
from ..session import scratch_path
from ..sources.topic import MESSAGE_SCHEMA
from .copies import each_message_once
from .jobs import run_until_consumed, start_query, table_stream
from .sinks import BatchStore

COUNTS_SCHEMA = "asin string, month date, messages bigint, positive bigint, negative bigint"


def utc_month(timestamp: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(timestamp) / F.lit(86_400)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def monthly_counts(messages: DataFrame, model: SentimentModel) -> DataFrame:
    """Valid messages per product and month: all, and those predicted Positive and Negative."""
    rows = valid(decode(messages, "timestamp")).select("asin", "reviewText", utc_month(F.col("timestamp")).alias("month"))
    return with_prediction(rows, model).groupBy("asin", "month").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == "Positive").alias("positive"),
        F.count_if(F.col("prediction") == "Negative").alias("negative"))


def read_trend(spark: SparkSession, store: BatchStore) -> DataFrame:
    """The trend as of the last micro-batch; may be called while the stream runs.

    ``change`` is the positive share minus that of the product's latest earlier
    month with a message, null in its first month.
    """
    totals = store.read(spark, COUNTS_SCHEMA).groupBy("asin", "month").agg(
        *(F.sum(name).alias(name) for name in ("messages", "positive", "negative")))
    shares = totals.select("asin", "month", "messages", (F.col("positive") / F.col("messages")).alias("positive_share"),
                           (F.col("negative") / F.col("messages")).alias("negative_share"))
    before = F.lag("positive_share").over(Window.partitionBy("asin").orderBy("month"))
    return shares.withColumn("change", F.col("positive_share") - before)


def product_sentiment_trend(spark: SparkSession, data_dir: str, store_path: str | None = None, checkpoint: str | None = None,
                            trigger: str | None = None, max_files_per_trigger: int | None = None,
                            store: BatchStore | None = None) -> DataFrame:
    """Follow the topic and keep each product's message count and sentiment shares by month.

    With ``trigger`` the stream goes on until it is stopped; otherwise it ends
    when all there is has been read. The same folders continue a stopped run.
    """
    store = store or BatchStore(store_path or scratch_path(spark, "sentiment-by-month"))
    ckpt = checkpoint or scratch_path(spark, "sentiment-by-month-checkpoint")
    model = load_saved_model(spark, data_dir)

    def start() -> StreamingQuery:
        messages = each_message_once(table_stream(spark, data_dir, "review_messages", MESSAGE_SCHEMA, max_files_per_trigger))
        return start_query(messages, lambda batch, batch_id: store.write(monthly_counts(batch, model), batch_id), ckpt, trigger)

    run_until_consumed(start)
    return read_trend(spark, store)
