"""Benchmark decontamination by winnowed fingerprints.

The fingerprint of thirteen consecutive words is the least hash of the nine
five-word runs in them, so texts that share the thirteen words share it.
Windows of documents and benchmark items are joined on their fingerprint and,
to tell a true hit from a common phrase, on all their words. Neighbouring hits
add up to the whole span that the texts share.

A fixed-size bitmap of the benchmark's fingerprints goes to every task first.
It keeps nearly all of the documents' windows out of the join, and lets none
that could match be lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle, texts
from sentimill.llm.tokens import NOT_ALPHANUMERIC, Words, slices, sliding, windows

SPAN = 13
GRAM = 5
BITMAP_BITS = 1 << 23

KEY = ["size", "fingerprint", "hash"]
KEY_SCHEMA = "size int, fingerprint long, hash long"


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of ``size`` words begins, its fingerprint, and the hash of all its words.

    Runs below SPAN words stand for short items; their hash is their fingerprint.
    """
    hashes, whole = windows(words.hashes, words.first, size)
    least = hashes
    if size == SPAN:
        least = sliding(windows(words.hashes, words.first, GRAM)[0], SPAN - GRAM + 1, np.minimum)
    at = np.flatnonzero(whole)
    return at, least[at], hashes[at]


def _key_columns(size: np.ndarray, least: np.ndarray, hashes: np.ndarray) -> list[pa.Array]:
    return [pa.array(size.astype(np.int32)), pa.array(least.view(np.int64)), pa.array(hashes.view(np.int64))]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item: SPAN words, or the whole of an item of fewer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            for size in range(1, SPAN + 1):
                at, least, hashes = _windows(words, size)
                text = words.text_of_word[at]
                keep = (words.counts[text] == size) | (size == SPAN)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(text[keep])),
                     *_key_columns(np.full(keep.sum(), size), least[keep], hashes[keep])], names=["item_id", *KEY])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(run, f"item_id string, {KEY_SCHEMA}")


def _bitmap(items: DataFrame) -> np.ndarray:
    """One bit per fingerprint; BITMAP_BITS bits, however many fingerprints there are."""
    bit = F.pmod("fingerprint", F.lit(BITMAP_BITS))
    words = (items.groupBy(F.shiftright(bit, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(fingerprint, {BITMAP_BITS}) % 32 as int))")).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 32, np.uint32)
    for row in words:
        bitmap[row["word"]] = row["bits"]
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def document_windows(documents: DataFrame, bitmap: np.ndarray, sizes: list[int]) -> DataFrame:
    """Per document: its number of words, and the windows that may occur in the benchmark.

    ``sizes`` lists the window lengths that the benchmark has.
    """
    packed = np.packbits(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).astype(bool)
        for batch in slices(batches):
            words = Words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
            for size in sizes:
                at, least, hashes = _windows(words, size)
                keep = known[least & np.uint64(BITMAP_BITS - 1)]
                parts.append((at[keep], np.full(keep.sum(), size), least[keep], hashes[keep]))
            at, size, least, hashes = map(np.concatenate, zip(*parts))
            text = words.text_of_word[at]
            order = np.argsort(text, kind="stable")
            found = pa.StructArray.from_arrays(
                [pa.array((at - words.first[text])[order]), *_key_columns(size[order], least[order], hashes[order])], names=["at", *KEY])
            first = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(first), found)],
                names=["doc_id", "n_words", "windows"])

    return texts(documents).mapInArrow(run, f"doc_id long, n_words long, windows array<struct<at: long, {KEY_SCHEMA}>>")


def _covered(spans: str) -> F.Column:
    """How many words lie in any of the spans (begin, end)."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.sort_array(spans), start, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], seen["end"]))).alias("words"),
        F.greatest(span["end"], seen["end"]).alias("end")))["words"]


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Texts are lower-cased (A-Z) and read as words of letters, digits and
    characters outside ASCII. A word is hit if it lies in 13 consecutive words
    of an item, or in a whole item of fewer words. A document is contaminated if
    at least a twentieth of its words is hit.

    Returns doc_id, n_words, n_hit, n_items (items found), item_ids (sorted as
    strings) and contaminated, for every document with an id. Null texts have no
    words; repeated rows of a document share its result; an item without an id
    hits words but is not listed; an empty benchmark hits nothing.
    """
    items = settle(benchmark_windows(benchmark), "benchmark-windows")
    sizes = [row["size"] for row in items.select("size").distinct().collect()]
    found = settle(document_windows(documents, _bitmap(items), sizes), "document-windows")
    # One row per wording, so that a window meets its items once however many they are.
    wordings = items.groupBy(*KEY).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    hits = (found.select("doc_id", F.explode("windows").alias("window")).select("doc_id", "window.*").join(wordings, KEY)
            .groupBy("doc_id").agg(F.collect_set(F.struct(F.col("at").alias("begin"), (F.col("at") + F.col("size")).alias("end"))).alias("spans"),
                                   F.collect_set("items").alias("items")))
    hits = hits.select("doc_id", _covered("spans").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))
    return (found.select("doc_id", "n_words").join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))
