"""Jobs over the topic archive: decoding, validation, rejects and per-product summaries.

The archive may hold replayed copies of a message; every job counts one row per
(topic, partition, offset). The dedup is one shuffle on the message key with
map-side combining; everything else is per-row and stays in the scan's stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import decode_message, encode_json, product_key
from ..functions.labels import LABELS
from ..operators.custom_model import TextModel, TokenModel, add_labels
from ..operators.model_io import load_saved_model
from ..operators.scoring import with_guarded_prediction, with_prediction
from ..sources.tables import read_table
from ..sources.topic import distinct_messages, publish

REJECT_REASONS = ("null_value", "not_object", "no_asin", "no_text")
DEFAULT_CLOCK = dt.datetime(2026, 6, 30, 12, 0, 0, tzinfo=dt.timezone.utc)


def decode(messages: DataFrame, *keep: str) -> DataFrame:
    """(partition, offset, asin, reviewText) of each message plus the decode flags, and the columns to keep."""
    d = decode_message("value")
    return messages.select("topic", "partition", "offset", *keep,
                           F.col("value").isNull().alias("_null_value"),
                           d["is_object"].alias("_is_object"),
                           d["asin"].alias("asin"), d["reviewText"].alias("reviewText"))


def valid(decoded: DataFrame) -> DataFrame:
    """Messages with a product id and a text; nothing is trimmed."""
    return decoded.where((F.col("asin") != F.lit("")) & (F.col("reviewText") != F.lit("")))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(distinct_messages(read_table(spark, data_dir, "review_messages")))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's asin and reviewText; unreadable or missing values are ''."""
    return _decoded(spark, data_dir).select("partition", "offset", "asin", "reviewText")


def filter_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages that have both a non-empty product id and a non-empty text."""
    return valid(_decoded(spark, data_dir)).select("partition", "offset", "asin", "reviewText")


def message_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the validation drops, counted by the first failing rule; all reasons listed."""
    reason = (F.when(F.col("_null_value"), F.lit("null_value"))
               .when(~F.col("_is_object"), F.lit("not_object"))
               .when(F.col("asin") == F.lit(""), F.lit("no_asin"))
               .when(F.col("reviewText") == F.lit(""), F.lit("no_text")))
    counts = (_decoded(spark, data_dir).select(reason.alias("reason"))
              .where(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))
    grid = spark.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
    return grid.join(F.broadcast(counts), "reason", "left") \
               .select("reason", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def stamp_processing_time(spark: SparkSession, data_dir: str,
                          clock: dt.datetime | None = DEFAULT_CLOCK) -> DataFrame:
    """Valid messages with the micro-batch clock; a given clock makes runs reproducible.

    With ``clock=None`` the column is the query's own current timestamp, one
    value per micro-batch.
    """
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return (valid(_decoded(spark, data_dir))
            .select("partition", "offset", "asin", "reviewText", stamp.alias("processingTime")))


def guarded_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded message with a prediction; empty text gets the empty prediction."""
    model = load_saved_model(spark, data_dir)
    return with_guarded_prediction(decode_messages(spark, data_dir), model)


def scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages with the saved model's prediction (the stream's rows, batch form)."""
    model = load_saved_model(spark, data_dir)
    return with_prediction(filter_valid_messages(spark, data_dir), model)


def sentiment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages per product: total and per-label counts, positive share.

    A hot product is pre-aggregated in every task before the shuffle.
    """
    scored = scored_messages(spark, data_dir)
    counts = [F.count(F.when(F.col("prediction") == F.lit(l), F.lit(1))).alias(l.lower()) for l in LABELS]
    agg = scored.groupBy("asin").agg(F.count(F.lit(1)).alias("messages"), *counts)
    return agg.select("asin", "messages", "negative", "neutral", "positive",
                      (F.col("positive") / F.col("messages")).alias("positive_share"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training review as UTF-8 JSON bytes with every field, nulls written as null."""
    reviews = read_table(spark, data_dir, "product_reviews")
    return reviews.select("review_id", encode_json(*reviews.columns).alias("value"))


def key_messages_by_product(spark: SparkSession, data_dir: str,
                            servers: str | None = None, path: str | None = None) -> DataFrame:
    """Keyed topic messages from training reviews: key the product id, value {asin, reviewText}.

    With ``servers`` or ``path`` the messages are also published.
    """
    reviews = read_table(spark, data_dir, "product_reviews")
    out = reviews.select("review_id", product_key("asin").alias("key"),
                         encode_json("asin", "reviewText").alias("value"))
    publish(out, servers=servers, path=path)
    return out


def score_with_custom_model(spark: SparkSession, data_dir: str, model: TextModel | None = None,
                            blank_on_error: bool = False) -> DataFrame:
    """Valid messages labelled by a caller's own model object, one batch of rows at a time.

    Without ``model``, the saved model takes its place as a Python object; it
    reads the tokens that the native cleaner makes of each text. With
    ``blank_on_error`` a batch that the model fails on gets empty labels.
    """
    rows = valid(_decoded(spark, data_dir)).select("partition", "offset", "asin", "reviewText", F.col("reviewText").alias("_input"))
    if model is None:
        saved = load_saved_model(spark, data_dir)
        rows, model = rows.withColumn("_input", F.array_join(saved.tokens(F.col("reviewText")), " ")), TokenModel(saved)
    blanked = spark.sparkContext.accumulator(0) if blank_on_error else None
    return add_labels(spark, rows, "_input", model, blanked).drop("_input")
