"""Classifier stages in Spark ML pipelines: worked examples, saving, own stages and streams."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from sentimill.operators.stages import LogisticClassifier, TextCleaner, TfIdf, named_stages
from sentimill.plans import message_jobs, training_jobs


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [("good cable", "Positive"), ("good pedal", "Positive"), ("bad cable", "Negative"), ("fair pedal", "Neutral")]
    return spark.createDataFrame(rows, "reviewText string, label string")


@pytest.fixture(scope="module")
def chain(reviews):
    return Pipeline(stages=[TextCleaner(), TfIdf(), LogisticClassifier()]).fit(reviews)


# Probabilities of Negative, Neutral and Positive at the optimum.
EXPECTED = {"bad cable": (0.421545, 0.198802, 0.379653), "lamp": (0.262719, 0.262719, 0.474561)}


def _check(frame):
    found = {row["reviewText"]: row for row in frame.collect()}
    for text, shares in EXPECTED.items():
        assert found[text]["probability"] == pytest.approx(shares, abs=1e-4)
    assert (found["bad cable"]["prediction"], found["lamp"]["prediction"]) == ("Negative", "Positive")


def test_saved_chain_predicts_tables_and_streams(spark, chain, tmp_path):
    texts = spark.createDataFrame([(text,) for text in [*EXPECTED, None, ""]], "reviewText string")
    path = str(tmp_path / "chain")
    chain.write().overwrite().save(path)
    chain.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    _check(loaded.transform(texts))
    texts.write.parquet(str(tmp_path / "in"))
    stream = loaded.transform(spark.readStream.schema(texts.schema).parquet(str(tmp_path / "in")))
    (stream.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ckpt"))
     .trigger(availableNow=True).start().awaitTermination())
    _check(spark.read.parquet(str(tmp_path / "out")))


def test_stages_can_be_reused_and_replaced(spark, reviews, chain):
    fitted = named_stages(chain)
    own = SQLTransformer(statement="SELECT *, lower(reviewText) AS cleaned FROM __THIS__")
    again = PipelineModel([own, fitted["TfIdfModel"], fitted["LogisticClassifierModel"]])
    _check(again.transform(spark.createDataFrame([(text.upper(), text) for text in EXPECTED], "shout string, reviewText string")))
    vectors = fitted["TfIdfModel"].transform(TextCleaner().transform(reviews)).collect()
    assert all(sum(w * w for w in row["features"]["weights"]) == pytest.approx(1) for row in vectors)


def test_every_valid_message_gets_probabilities(spark, small):
    rows = training_jobs.chain_model_stages(spark, small).collect()
    assert len(rows) == message_jobs.filter_valid_messages(spark, small).count()
    for row in rows:
        shares = {"Negative": row["p_negative"], "Neutral": row["p_neutral"], "Positive": row["p_positive"]}
        assert sum(shares.values()) == pytest.approx(1) and shares[row["prediction"]] == max(shares.values())
