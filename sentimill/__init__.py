"""Distributed review-sentiment engine on Spark.

Reads product reviews from JSON dumps, topic archives and stored product
pages; cleans and labels them; builds TF-IDF features; splits and rebalances
training data; trains and evaluates linear classifiers; and scores reviews in
batch or as a Structured Streaming job into idempotent sinks.

Sub-packages:

* ``functions`` -- Column expressions (text cleaning, labels, message codecs).
* ``sources``   -- table, JSON-lines, JSON-array, topic and page readers.
* ``operators`` -- DataFrame -> DataFrame building blocks (features, split,
  neighbours, SMOTE, scoring, metrics, result tables, model fitting).
* ``plans``     -- end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming jobs and idempotent sinks.
"""

__version__ = "0.1.0"
