"""Labels from a caller's own Python model.

A model is any object with ``predict(texts) -> labels``, where ``texts`` is a
list of strings. It is loaded once per task and gets one Arrow batch of rows at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from .model_io import SentimentModel


class TextModel(Protocol):
    def predict(self, texts: list[str]) -> Sequence[str]: ...


def checked_labels(model: TextModel, texts: list[str]) -> pa.Array:
    """The model's labels as strings; a model must give one for each text."""
    labels = pa.array([str(label) for label in model.predict(texts)], pa.string())
    if len(labels) != len(texts):
        raise ValueError(f"the model gave {len(labels)} labels for {len(texts)} texts")
    return labels


def add_labels(spark: SparkSession, rows: DataFrame, text: str, model: TextModel,
               blanked: Accumulator | None = None) -> DataFrame:
    """Append the column ``prediction``.

    A model error stops the job. If ``blanked`` is given, the rows of a failed
    batch get empty labels instead and are counted there.
    """
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or "" for value in batch.column(text).to_pylist()]
            try:
                labels = checked_labels(shared.value, texts)
            except Exception:
                if blanked is None:
                    raise
                blanked.add(len(texts))
                labels = pa.array([""] * len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, labels], names=[*batch.schema.names, "prediction"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(label, f"{schema}, prediction string")


class TokenModel:
    """The saved linear model as a Python object, for texts that are tokens joined by spaces."""

    def __init__(self, model: SentimentModel):
        table = model.term_table()
        order = np.argsort(np.array(model.labels))  # of equal scores, the first label by name wins
        self.labels = np.array(model.labels)[order]
        self.intercepts = np.asarray(model.intercepts, np.float64)[order]
        self.weights = np.asarray(table.coef, np.float64)[:, order]
        self.idf = np.asarray(table.idf, np.float64)
        self.places = {term: place for place, term in enumerate(table.terms)}

    def predict(self, texts: list[str]) -> Sequence[str]:
        known = [[self.places[t] for t in text.split(" ") if t in self.places] for text in texts]
        row = np.repeat(np.arange(len(texts)), [len(k) for k in known])
        pairs, counts = np.unique(np.stack([row, np.fromiter((p for k in known for p in k), np.int64, len(row))]), axis=1, return_counts=True)
        row, term = pairs
        weight = counts * self.idf[term]
        norm = np.sqrt(np.bincount(row, weight ** 2, len(texts)))
        scores = np.stack([np.bincount(row, weight / norm[row] * self.weights[term, k], len(texts))
                           for k in range(len(self.labels))], axis=1)
        return self.labels[(scores + self.intercepts).argmax(axis=1)].tolist()
