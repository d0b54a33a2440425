"""Sentiment labels derived from star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels in their natural (alphabetical) order; index = position.
LABELS = ("Negative", "Neutral", "Positive")


def label_sentiment(overall: Column | str = "overall") -> Column:
    """Below 3 is Negative, exactly 3 Neutral, anything else Positive.

    Spark orders NaN above every number and a null rating fails both tests, so
    3.5, NaN and missing ratings all land in Positive, as the rule demands.
    """
    r = F.col(overall) if isinstance(overall, str) else overall
    return (F.when(r < 3, F.lit("Negative"))
             .when(r == 3, F.lit("Neutral"))
             .otherwise(F.lit("Positive")))
