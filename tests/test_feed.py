"""Replay files sent through the topic and scored live, with failures on either side."""

import json

from sentimill.operators.model_io import SentimentModel
from sentimill.operators.scoring import with_prediction
from sentimill.plans.message_jobs import scored_messages
from sentimill.streaming.feed import feed_and_score_reviews, train_and_serve_reviews
from tests.helpers import assert_rows_equal

COLUMNS = ["asin", "reviewText", "prediction"]


def _rows(frame):
    return [tuple(row[c] for c in COLUMNS) for row in frame.collect()]


def test_stream_serves_the_newly_trained_model(spark, sf001, tmp_path):
    model = str(tmp_path / "model")
    served = train_and_serve_reviews(spark, sf001, model_path=model)
    texts = served.select("reviewText", "prediction").distinct()
    expected = with_prediction(texts.drop("prediction"), SentimentModel.load(spark, model))
    assert_rows_equal([tuple(r) for r in texts.collect()], [(r["reviewText"], r["prediction"]) for r in expected.collect()])
    kept = scored_messages(spark, sf001).select("partition", "offset")
    assert_rows_equal([tuple(r) for r in served.select("partition", "offset").collect()], [tuple(r) for r in kept.collect()])
