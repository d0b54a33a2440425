"""Scoring review text with a linear sentiment model.

score(class) = intercept(class) + sum over terms of weight(term) * coef(class, term),
where the weights are the text's unit-length TF-IDF vector over the model's
vocabulary. A model within the broadcast bound is sent to the executors once and
scores each Arrow batch in place: no shuffle, text never moves. A larger one
stays a table that the terms of each distinct text are joined with. Both ways
serve tables and micro-batches alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import review_terms
from .model_io import SentimentModel, coef_column


def with_scores(df: DataFrame, model: SentimentModel, text_col: str = "reviewText") -> DataFrame:
    """Append class ``scores`` and the label ``prediction`` of a text column (null text = empty)."""
    return score_tokens(df, model.tokens(F.coalesce(F.col(text_col), F.lit(""))), model)


def with_prediction(df: DataFrame, model: SentimentModel, text_col: str = "reviewText") -> DataFrame:
    """Append the label ``prediction`` of a text column."""
    return with_scores(df, model, text_col).drop("scores")


def with_guarded_prediction(df: DataFrame, model: SentimentModel, text_col: str = "reviewText") -> DataFrame:
    """As ``with_prediction``, but empty text gets the empty prediction."""
    return with_prediction(df, model, text_col).withColumn(
        "prediction", F.when(F.col(text_col) != F.lit(""), F.col("prediction")).otherwise(F.lit("")))


def score_tokens(df: DataFrame, tokens: Column, model: SentimentModel) -> DataFrame:
    """Append ``scores`` and ``prediction`` for rows whose tokens are already there."""
    if model.fits_broadcast:
        scored = df.withColumn("scores", model.vectorizer(df.sparkSession).scores(tokens))
    else:
        scored = _scores_by_join(df, tokens, model)
    return scored.withColumn("prediction", model.prediction_of(F.col("scores")))


def _scores_by_join(df: DataFrame, tokens: Column, model: SentimentModel) -> DataFrame:
    """Scores from a model that stays a table.

    Rows of equal tokens share a digest, so they are scored once and need no key
    of their own. Adaptive execution splits frequent terms and texts.
    """
    keyed = df.withColumn("_tokens", tokens).withColumn("_digest", F.sha2(F.array_join("_tokens", " "), 256))
    texts = keyed.groupBy("_digest").agg(F.first("_tokens").alias("_tokens"))
    found = review_terms(texts, "_digest", "_tokens").join(model.terms, "term").withColumn("_raw", F.col("n") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")))
    sums = found.groupBy("_digest").agg(F.array(*[F.sum(F.col("_raw") * F.col(coef_column(label))) / length
                                                  for label in model.labels]).alias("_sums"))
    scores = [F.lit(b) + F.coalesce(F.get("_sums", k), F.lit(0.0)) for k, b in enumerate(model.intercepts)]
    return keyed.join(sums, "_digest", "left").withColumn("scores", F.array(*scores)).drop("_digest", "_tokens", "_sums")
