"""Term features: per-review term counts, vocabulary, IDF and unit-length TF-IDF.

Counting happens inside each row (sort the tokens, measure the runs), so the
long-form counts need no shuffle. Fitting a vocabulary is one global
aggregation by term with map-side combining, which absorbs hot terms.

Weighting against a fitted vocabulary has two plans. When the vocabulary is
within ``MAX_BROADCAST_TERMS`` it is broadcast once and an Arrow UDF looks up
every token of a batch with a hash index (``pyarrow.compute.index_in``) and
normalises each row's vector in NumPy: no shuffle, rows never leave their
partition. Beyond that bound the plan falls back to a relational one: explode,
shuffle-join on term (adaptive execution splits hot terms), and a window by
review to normalise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ordering import with_global_index

# Largest vocabulary shipped to executors as a broadcast (terms + weights).
MAX_BROADCAST_TERMS = 2_000_000


def with_term_counts(df: DataFrame, tokens_col: str, out: str, keep: list[str]) -> DataFrame:
    """Add ``out`` = array<struct<term, n>>: the distinct terms of a token array in
    code-point order with their counts, computed inside the row.

    Sorting puts equal tokens next to each other; each run start marks a term
    and the distance to the next start is its count. The sorted array and the
    run starts are separate projections so each is computed once per row.
    """
    sorted_df = df.select(*keep, F.sort_array(F.col(tokens_col)).alias("_sorted"))
    s = F.col("_sorted")
    with_starts = sorted_df.select(
        *keep, "_sorted",
        F.filter(F.transform(s, lambda x, i: F.when((i == 0) | (x != F.get(s, i - 1)), i)
                                               .otherwise(F.lit(-1))),
                 lambda i: i >= 0).alias("_starts"))
    st = F.col("_starts")
    return with_starts.select(
        *keep,
        F.transform(st, lambda b, j: F.struct(
            F.get(s, b).alias("term"),
            (F.coalesce(F.get(st, j + 1), F.size(s)) - b).cast("long").alias("n"))).alias(out))


def review_terms(docs: DataFrame, id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """Long form (id, term, n): one row per document and distinct term, no shuffle."""
    counted = with_term_counts(docs, tokens_col, "_tc", [id_col])
    # explode_outer + filter: a plain explode makes the optimiser infer a size()
    # filter that re-inlines the sorted array into every lambda call.
    return (counted.select(id_col, F.explode_outer("_tc").alias("_t"))
                   .where(F.col("_t").isNotNull())
                   .select(id_col, F.col("_t.term").alias("term"), F.col("_t.n").alias("n")))


def document_frequencies(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, doc_freq): number of documents whose tokens contain the term."""
    return (docs.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))


def fit_vocabulary(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Sorted vocabulary (term, term_index, doc_freq), no cut-off; empty is an error."""
    df = document_frequencies(docs, tokens_col)
    indexed = with_global_index(df, ["term"], "term_index")
    if indexed.limit(1).count() == 0:
        raise ValueError("empty vocabulary: no training row has a token")
    return indexed.select("term", F.col("term_index").cast("int").alias("term_index"), "doc_freq")


def idf_expr(n_docs: int, doc_freq: Column | str = "doc_freq") -> Column:
    """Smoothed inverse document frequency ln((1 + n) / (1 + df)) + 1."""
    d = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.log((F.lit(1.0 + n_docs)) / (d + F.lit(1.0))) + F.lit(1.0)


def fit_idf(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, doc_freq, idf) over all rows of ``docs``, rows without tokens counted in n."""
    n = docs.count()
    df = document_frequencies(docs, tokens_col)
    return df.select("term", "doc_freq", idf_expr(n).alias("idf"))


@dataclass
class TermTable:
    """A vocabulary on the driver: code-point sorted terms, idf and class coefficients.

    Only model-sized data lives here; ``collect_term_table`` refuses vocabularies
    above the broadcast bound.
    """

    terms: list[str]
    idf: np.ndarray
    coef: np.ndarray | None = None        # (terms, classes)
    intercepts: np.ndarray | None = None  # (classes,)

    def __len__(self) -> int:
        return len(self.terms)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table of terms is small enough to be sent to every executor."""
    return table.limit(MAX_BROADCAST_TERMS + 1).count() <= MAX_BROADCAST_TERMS


def collect_term_table(table: DataFrame, coef_cols: list[str] | None = None) -> TermTable:
    """Pull (term, idf[, coefficients]) to the driver, bounded by ``MAX_BROADCAST_TERMS`` rows."""
    limit = MAX_BROADCAST_TERMS
    cols = ["term", "idf"] + list(coef_cols or [])
    rows = table.select(*cols).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"vocabulary larger than {limit} terms; use the shuffle plan")
    rows.sort(key=lambda r: r[0])
    terms = [r[0] for r in rows]
    idf = np.array([r[1] for r in rows], dtype=np.float64)
    coef = None
    if coef_cols:
        coef = np.array([[r[2 + k] for k in range(len(coef_cols))] for r in rows],
                        dtype=np.float64).reshape(len(rows), len(coef_cols))
    return TermTable(terms, idf, coef)


_VECTOR_TYPE = "struct<terms: array<string>, weights: array<double>>"


def _unit_vectors(tokens: pa.Array, vocab: pa.Array, idf: np.ndarray):
    """Per row of a token batch: sorted in-vocabulary term ids and unit TF-IDF weights."""
    n_rows = len(tokens)
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    flat = pc.list_flatten(tokens)
    parents = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False)
    idx = pc.index_in(flat, value_set=vocab)
    valid = idx.is_valid().to_numpy(zero_copy_only=False)
    rows = parents[valid].astype(np.int64)
    cols = idx.filter(idx.is_valid()).to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(len(vocab), 1)
    keys, counts = np.unique(rows * width + cols, return_counts=True)
    rows, cols = keys // width, keys % width
    raw = counts * idf[cols]
    norm = np.sqrt(np.bincount(rows, weights=raw * raw, minlength=n_rows))
    weights = raw / np.where(norm[rows] > 0, norm[rows], 1.0)
    per_row = np.bincount(rows, minlength=n_rows)
    offsets = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
    return rows, cols, weights, offsets


class TermVectorizer:
    """Maps token arrays to unit-length TF-IDF vectors over a fixed vocabulary.

    The vocabulary is broadcast once; every Arrow batch is vectorised in bulk.
    """

    def __init__(self, spark: SparkSession, table: TermTable):
        self.table = table
        self._bc = spark.sparkContext.broadcast(
            (table.terms, table.idf, table.coef, table.intercepts))

    def vectors(self, tokens: Column | str) -> Column:
        """struct(terms, weights): sorted terms and their unit-length weights."""
        bc = self._bc

        @F.arrow_udf(_VECTOR_TYPE)
        def to_vectors(toks: pa.Array) -> pa.Array:
            terms, idf, _, _ = bc.value
            vocab = _vocab_array(bc)
            _, cols, weights, offsets = _unit_vectors(toks, vocab, idf)
            off = pa.array(offsets, pa.int32())
            t = pa.ListArray.from_arrays(off, vocab.take(pa.array(cols, pa.int64())))
            w = pa.ListArray.from_arrays(off, pa.array(weights, pa.float64()))
            return pa.StructArray.from_arrays([t, w], names=["terms", "weights"])

        col = F.col(tokens) if isinstance(tokens, str) else tokens
        return to_vectors(col)

    def scores(self, tokens: Column | str) -> Column:
        """array<double> of class scores: intercept + weights . coefficients."""
        if self.table.coef is None or self.table.intercepts is None:
            raise ValueError("vectorizer has no class coefficients")
        bc = self._bc

        @F.arrow_udf("array<double>")
        def to_scores(toks: pa.Array) -> pa.Array:
            _, idf, coef, intercepts = bc.value
            vocab = _vocab_array(bc)
            rows, cols, weights, _ = _unit_vectors(toks, vocab, idf)
            n_rows = len(toks)
            k = coef.shape[1]
            out = np.empty((n_rows, k), dtype=np.float64)
            for c in range(k):
                out[:, c] = intercepts[c] + np.bincount(
                    rows, weights=weights * coef[cols, c], minlength=n_rows)
            off = pa.array(np.arange(0, (n_rows + 1) * k, k, dtype=np.int32), pa.int32())
            return pa.ListArray.from_arrays(off, pa.array(out.reshape(-1), pa.float64()))

        col = F.col(tokens) if isinstance(tokens, str) else tokens
        return to_scores(col)


_VOCAB_CACHE: dict[int, tuple] = {}


def _vocab_array(bc) -> pa.Array:
    """The broadcast vocabulary as an Arrow string array, built once per worker."""
    value = bc.value
    hit = _VOCAB_CACHE.get(id(value))
    if hit is None or hit[0] is not value:
        _VOCAB_CACHE.clear()
        hit = (value, pa.array(value[0], pa.string()))
        _VOCAB_CACHE[id(value)] = hit
    return hit[1]


def vectors_long_form(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Explode struct(terms, weights) into (id, term, weight) rows."""
    return (df.select(F.col(id_col), F.arrays_zip(F.col(f"{vec_col}.terms").alias("term"),
                                                   F.col(f"{vec_col}.weights").alias("weight")).alias("_z"))
              .select(id_col, F.explode_outer("_z").alias("_p"))
              .where(F.col("_p").isNotNull())
              .select(id_col, F.col("_p.term").alias("term"), F.col("_p.weight").alias("weight")))


def tfidf_by_join(counts: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    """Relational TF-IDF for vocabularies too large to broadcast.

    (id, term, n) joins (term, idf) with a shuffle on term (adaptive execution
    splits hot terms), then a window by document normalises the weights.
    """
    raw = (counts.join(idf.select("term", "idf"), "term")
                 .select(id_col, "term", (F.col("n") * F.col("idf")).alias("_raw")))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_raw") / norm).alias("weight"))


def tfidf_long_form(spark: SparkSession, docs: DataFrame, id_col: str, idf: DataFrame,
                    tokens_col: str = "tokens") -> DataFrame:
    """(id, term, weight) unit TF-IDF rows, choosing the broadcast or shuffle plan by size."""
    if fits_broadcast(idf):
        vec = TermVectorizer(spark, collect_term_table(idf))
        with_vec = docs.select(F.col(id_col), vec.vectors(tokens_col).alias("_vec"))
        return vectors_long_form(with_vec, id_col, "_vec")
    return tfidf_by_join(review_terms(docs, id_col, tokens_col), idf, id_col)
