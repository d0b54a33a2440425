"""The sentiment model as stored tables, and saving / loading it.

A model is the cleaner's stop list, the vocabulary with idf weights, one
coefficient per class and term, and one intercept per class. Each time a model
is saved, its three Parquet tables go to a new folder ``version-...`` below the
model's own, where they can be inspected with SQL:

* ``terms``      -- term, idf, w_<label> for every class
* ``classes``    -- label, class_index, intercept
* ``stop_words`` -- word

The table ``versions`` then gets a row with their checksums, and the last row
names the model to load. A save that fails leaves the model before it in place,
and a model may be saved over the one that it was loaded from. Earlier versions
stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import feature_tokens, load_stop_words
from ..session import path_exists
from .features import TermTable, TermVectorizer, collect_term_table, fits_broadcast

TERMS, CLASSES, STOP_WORDS = "terms", "classes", "stop_words"
VERSIONS = "versions"
VERSION_SCHEMA = "number long, version string, checksums map<string, string>"


def coef_column(label: str) -> str:
    return f"w_{label.lower()}"


@dataclass
class SentimentModel:
    """Cleaner, stop list, vocabulary with idf, class coefficients and intercepts."""

    labels: list[str]
    intercepts: list[float]
    stop_words: list[str]
    terms: DataFrame  # term, idf, w_<label>...
    _sent: TermVectorizer | None = field(default=None, init=False, repr=False, compare=False)

    @classmethod
    def from_tables(cls, model_terms: DataFrame, model_classes: DataFrame,
                    stop_words: DataFrame) -> "SentimentModel":
        classes = model_classes.select("label", "class_index", "intercept").collect()
        if not classes:
            raise ValueError("model has no classes")
        classes.sort(key=lambda r: r["class_index"])
        labels = [r["label"] for r in classes]
        missing = [coef_column(l) for l in labels if coef_column(l) not in model_terms.columns]
        if missing or "term" not in model_terms.columns or "idf" not in model_terms.columns:
            raise ValueError(f"model terms lack columns {missing or ['term', 'idf']}")
        return cls(labels, [float(r["intercept"]) for r in classes],
                   load_stop_words(stop_words),
                   model_terms.select("term", "idf", *[coef_column(l) for l in labels]))

    # -- scoring -------------------------------------------------------
    def tokens(self, text: Column | str) -> Column:
        return feature_tokens(text, self.stop_words)

    def term_table(self) -> TermTable:
        table = collect_term_table(self.terms, [coef_column(l) for l in self.labels])
        table.intercepts = np.array(self.intercepts, dtype=np.float64)
        return table

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the model may be sent to every executor."""
        return fits_broadcast(self.terms)

    def vectorizer(self, spark: SparkSession) -> TermVectorizer:
        """The broadcast model; sent once, however many micro-batches it scores."""
        if self._sent is None:
            self._sent = TermVectorizer(spark, self.term_table())
        return self._sent

    def prediction_of(self, scores: Column) -> Column:
        """Label with the highest score; ties go to the alphabetically first label."""
        order = sorted(range(len(self.labels)), key=lambda k: self.labels[k])
        best = F.array_max(scores)
        pick = None
        for k in order:
            cond = F.get(scores, k) == best
            pick = F.when(cond, F.lit(self.labels[k])) if pick is None else pick.when(cond, F.lit(self.labels[k]))
        return pick

    # -- persistence ---------------------------------------------------
    def _tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        classes = [(l, i, float(b)) for i, (l, b) in enumerate(zip(self.labels, self.intercepts))]
        return {TERMS: self.terms,
                CLASSES: spark.createDataFrame(classes, "label string, class_index int, intercept double").coalesce(1),
                STOP_WORDS: spark.createDataFrame([(w,) for w in self.stop_words], "word string").coalesce(1)}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path``, where it takes the place of any model saved before."""
        base, version = path.rstrip("/"), f"version-{uuid.uuid4().hex}"
        for name, table in self._tables(spark).items():
            table.write.parquet(f"{base}/{version}/{name}")
        checksums = {name: _checksum(spark.read.parquet(f"{base}/{version}/{name}")) for name in (TERMS, CLASSES, STOP_WORDS)}
        before = spark.read.schema(VERSION_SCHEMA).parquet(f"{base}/{VERSIONS}").agg(F.max("number")).first()[0] \
            if path_exists(spark, f"{base}/{VERSIONS}") else None
        spark.createDataFrame([((before or 0) + 1, version, checksums)], VERSION_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{base}/{VERSIONS}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Read the model saved last; a missing or damaged one raises instead of scoring."""
        base = path.rstrip("/")
        try:
            last = spark.read.schema(VERSION_SCHEMA).parquet(f"{base}/{VERSIONS}").orderBy(F.desc("number")).first()
            tables = {name: spark.read.parquet(f"{base}/{last['version']}/{name}") for name in (TERMS, CLASSES, STOP_WORDS)}
            damaged = [name for name, table in tables.items() if _checksum(table) != last["checksums"][name]]
            model = cls.from_tables(*tables.values())
        except Exception as err:  # the job must stop, not score with a broken model
            raise RuntimeError(f"cannot load sentiment model from {path}: {err}") from err
        if damaged:
            raise RuntimeError(f"damaged sentiment model at {path}: {', '.join(damaged)} are not as they were saved")
        return model


def _checksum(table: DataFrame) -> str:
    """A checksum over all rows, whatever their order, and their number."""
    row = table.agg(F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)")).cast("string"), F.count(F.lit(1))).first()
    return f"{row[0]} over {row[1]} rows"


def load_saved_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """The stored model tables (model_terms, model_classes, stop_words) of a data folder."""
    from ..sources.tables import read_table
    return SentimentModel.from_tables(read_table(spark, data_dir, "model_terms"),
                                      read_table(spark, data_dir, "model_classes"),
                                      read_table(spark, data_dir, "stop_words"))
