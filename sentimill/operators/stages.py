"""Text classification as stages of a Spark ML pipeline.

``TextCleaner``, ``TfIdf`` and ``LogisticClassifier`` can be chained with
``pyspark.ml.Pipeline``, used alone, or mixed with a caller's own stages. A
fitted chain is saved and loaded as one, and transforms tables and streams.

Features are a struct of ``terms`` and ``weights``, two arrays of equal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, remove_stop_words, tokenize
from .features import MAX_BROADCAST_TERMS, TermVectorizer, collect_term_table, fit_idf
from .linear_models import fit_logistic


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model


class _TableModel(Model, MLReadable, MLWritable):
    """A fitted stage whose weights are a table."""

    def __init__(self, table: DataFrame | None = None):
        super().__init__()
        self.table = table

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-cases text and removes ASCII punctuation, digits and repeated white space; null stays null."""

    def __init__(self, inputCol: str = "reviewText", outputCol: str = "cleaned"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), clean_text(self.getInputCol()))


class _TfIdfParams(HasInputCol, HasOutputCol):
    stopWords = Param(Params._dummy(), "stopWords", "words that are no terms", typeConverter=TypeConverters.toListString)

    def terms_of(self, dataset: DataFrame) -> F.Column:
        return remove_stop_words(tokenize(dataset[self.getInputCol()]), self.getOrDefault("stopWords"))


class TfIdf(Estimator, _TfIdfParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the terms of cleaned texts and how rare they are."""

    def __init__(self, inputCol: str = "cleaned", outputCol: str = "features", stopWords: list[str] | None = None):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, stopWords=stopWords or [])

    def _fit(self, dataset: DataFrame) -> TfIdfModel:
        table = fit_idf(dataset.select(self.terms_of(dataset).alias("tokens"))).select("term", "idf")
        return self._copyValues(TfIdfModel(table))


class TfIdfModel(_TableModel, _TfIdfParams):
    """Turns cleaned texts into unit-length vectors; unknown terms are ignored. Its table has term and idf."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectorizer = TermVectorizer(dataset.sparkSession, collect_term_table(self.table))
        return dataset.withColumn(self.getOutputCol(), vectorizer.vectors(self.terms_of(dataset)))


class _ClassifierParams(HasFeaturesCol, HasLabelCol, HasProbabilityCol, HasPredictionCol):
    labels = Param(Params._dummy(), "labels", "the labels, in the order of the probabilities", typeConverter=TypeConverters.toListString)


class LogisticClassifier(Estimator, _ClassifierParams, DefaultParamsReadable, DefaultParamsWritable):
    """Multinomial logistic regression with an L2 penalty, fitted to its optimum; larger ``c`` penalises less."""

    c = Param(Params._dummy(), "c", "weight of the loss against the penalty", typeConverter=TypeConverters.toFloat)

    def __init__(self, featuresCol: str = "features", labelCol: str = "label", probabilityCol: str = "probability",
                 predictionCol: str = "prediction", c: float = 1.0):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol, probabilityCol=probabilityCol, predictionCol=predictionCol, c=c)

    def _fit(self, dataset: DataFrame) -> LogisticClassifierModel:
        spark, label = dataset.sparkSession, F.col(self.getLabelCol())
        rows = dataset.select(label.alias("label"), f"{self.getFeaturesCol()}.terms", f"{self.getFeaturesCol()}.weights").where("label IS NOT NULL").persist()
        try:
            labels = sorted(row["label"] for row in rows.select("label").distinct().collect())
            found = rows.select(F.explode("terms").alias("term")).distinct().limit(MAX_BROADCAST_TERMS + 1).collect()
            if len(found) > MAX_BROADCAST_TERMS:
                raise ValueError(f"more than {MAX_BROADCAST_TERMS} terms to fit")
            terms = sorted(row["term"] for row in found)
            numbered = rows.withColumn("y", F.array_position(F.lit(labels), F.col("label")) - 1)
            weights, intercepts, report = fit_logistic(spark, numbered, terms, len(labels), self.getOrDefault("c"))
        finally:
            rows.unpersist()
        print(f"logistic regression: converged={report.converged} iterations={report.iterations}", flush=True)
        weights = np.column_stack([weights, intercepts]).T
        table = spark.createDataFrame(pa.table({"term": [*terms, None], "weights": pa.array(weights.tolist(), pa.list_(pa.float64()))}))
        model = LogisticClassifierModel(table)
        model._set(labels=labels)
        return self._copyValues(model)


class LogisticClassifierModel(_TableModel, _ClassifierParams):
    """Adds the probability of each label and the likeliest one, of equals the first by name.

    Its table has a weight per label for each term, and for null the intercepts.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = sorted(self.table.collect(), key=lambda row: (row["term"] is None, row["term"]))
        terms, weights = [row["term"] for row in rows[:-1]], np.array([row["weights"] for row in rows])
        shared = dataset.sparkSession.sparkContext.broadcast((pa.array(terms, pa.string()), weights))

        @F.arrow_udf("array<double>")
        def probabilities(features: pa.Array) -> pa.Array:
            known, by_term = shared.value
            held = features.field("terms")
            at = pc.index_in(pc.list_flatten(held), value_set=known)
            found = at.is_valid().to_numpy(zero_copy_only=False)
            row = pc.list_parent_indices(held).to_numpy(zero_copy_only=False)[found]
            share = pc.list_flatten(features.field("weights")).to_numpy(zero_copy_only=False)[found]
            scores = np.tile(by_term[-1], (len(features), 1))
            np.add.at(scores, row, share[:, None] * by_term[at.drop_null().to_numpy(zero_copy_only=False)])
            odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
            return pa.array((odds / odds.sum(axis=1, keepdims=True)).tolist(), pa.list_(pa.float64()))

        probability = F.col(self.getProbabilityCol())
        likeliest = F.array_position(probability, F.array_max(probability)).cast("int")
        return (dataset.withColumn(self.getProbabilityCol(), probabilities(self.getFeaturesCol()))
                .withColumn(self.getPredictionCol(), F.element_at(F.lit(self.getOrDefault("labels")), likeliest)))


def named_stages(chain: PipelineModel) -> dict[str, Transformer]:
    """The fitted stages of a chain by class name, to pick some for a new one."""
    return {type(stage).__name__: stage for stage in chain.stages}
