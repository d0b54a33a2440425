"""Saved models: replaced as a whole, and refused when any part was damaged."""

import pytest
from pyspark.sql import functions as F

from sentimill.operators.model_io import SentimentModel, load_saved_model


@pytest.fixture()
def saved(spark, small, tmp_path):
    load_saved_model(spark, small).save(spark, str(tmp_path))
    return str(tmp_path)


def _contents(model):
    return model.labels, model.intercepts, sorted(model.stop_words), sorted(map(tuple, model.terms.collect()))


def test_a_loaded_model_can_be_saved_over_itself(spark, small, saved):
    loaded = SentimentModel.load(spark, saved)
    loaded.intercepts = [b + 1 for b in loaded.intercepts]
    loaded.save(spark, saved)
    original = load_saved_model(spark, small)
    original.intercepts = [b + 1 for b in original.intercepts]
    assert _contents(SentimentModel.load(spark, saved)) == _contents(original)


@pytest.mark.parametrize("table, change", [
    ("terms", lambda t: t.withColumn("idf", F.col("idf") * 2)),
    ("classes", lambda t: t.withColumn("intercept", F.lit(99.0))),
    ("stop_words", lambda t: t.limit(0)),
])
def test_damage_to_any_table_stops_the_job(spark, saved, tmp_path, table, change):
    folder = next(tmp_path.glob("version-*")) / table
    rows = spark.read.parquet(str(folder))
    changed = spark.createDataFrame(change(rows).toArrow(), rows.schema)
    changed.write.mode("overwrite").parquet(str(folder))
    with pytest.raises(RuntimeError, match=table):
        SentimentModel.load(spark, saved)


def test_a_missing_model_stops_the_job(spark, tmp_path):
    with pytest.raises(RuntimeError, match="cannot load"):
        SentimentModel.load(spark, str(tmp_path / "none"))
