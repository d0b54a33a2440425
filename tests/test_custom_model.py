"""A caller's Python model applied per batch agrees with native scoring; errors blank or fail."""

import pytest

from sentimill.plans import message_jobs


class Broken:
    """A model object that always fails (made up for the test)."""

    def predict(self, texts):
        raise ValueError("broken model")


def test_python_copy_agrees_with_native(spark, sf001):
    native = {(r.partition, r.offset): r.prediction for r in message_jobs.scored_messages(spark, sf001).collect()}
    custom = {(r.partition, r.offset): r.prediction
              for r in message_jobs.score_with_custom_model(spark, sf001).collect()}
    assert custom == native


def test_model_errors(spark, sf001):
    blank = message_jobs.score_with_custom_model(spark, sf001, Broken(), blank_on_error=True)
    assert {r.prediction for r in blank.collect()} == {""}
    with pytest.raises(Exception):
        message_jobs.score_with_custom_model(spark, sf001, Broken()).collect()


class Short:
    """Gives one label too few (made up for the test)."""

    def predict(self, texts):
        return ["Positive"] * (len(texts) - 1)


def test_missing_labels_are_an_error(spark, sf001):
    with pytest.raises(Exception, match="labels for"):
        message_jobs.score_with_custom_model(spark, sf001, Short()).collect()
