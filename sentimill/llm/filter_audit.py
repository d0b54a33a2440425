"""How a set of text filters interacts, whatever order they run in.

Every document has a mask: one bit for each filter it fails. What an order of
filters does with a document depends on its mask alone, so each mask stands for
one wide integer with a 64-bit field for every step of every order. A field is
1 if the document is removed at that step. Adding these integers up adds all
fields at once, and no field overflows below 2**64 documents.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle
from sentimill.llm.tokens import Words, byte_class, repeated, slices, sums

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in itertools.permutations(FILTERS)]
STEPS = len(FILTERS)
_FIELD_BYTES = 8
_COPY = 1 << FILTERS.index("E")
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = byte_class((ord("A"), ord("Z")))

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _removals(mask: int) -> int:
    """The wide integer of a mask, fields in the order of ORDERS and steps."""
    packed = 0
    for row, order in enumerate(ORDERS):
        failing = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        if failing:
            packed |= 1 << 8 * _FIELD_BYTES * (row * STEPS + failing[0])
    return packed


REMOVALS = [_removals(mask) for mask in range(1 << STEPS)]


def _unpack(packed: int) -> np.ndarray:
    """The fields of a wide integer, one row per order and one column per step."""
    return np.frombuffer(packed.to_bytes(_FIELD_BYTES * STEPS * len(ORDERS), "little"), "<i8").reshape(-1, STEPS)


def failed_filters(documents: DataFrame) -> DataFrame:
    """What each text fails on its own: doc_id, part, mask (all filters but E) and the text's digest."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = batch.column("text")
            words = Words(column)
            _, again = repeated(words.hashes, words.text_of_word)
            distinct = words.counts - sums(again, words.first)
            points = sums((words.data & 0xC0) != 0x80, words.offsets)
            fails = (words.counts < 50,
                     100 * distinct < 65 * words.counts,
                     100 * sums(_CAPITALS[words.data], words.offsets) > 5 * points,
                     sums(_SYMBOLS[words.data], words.offsets) > 0)
            raw, ends = words.data.tobytes(), words.offsets.tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"),
                pa.array(sum(failed.astype(np.int32) << bit for bit, failed in enumerate(fails)), pa.int32()),
                pa.array([hashlib.sha256(raw[a:b]).digest()[:16] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            ], names=["doc_id", "part", "mask", "digest"])

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                              F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")).filter("doc_id IS NOT NULL")
    return source.mapInArrow(judge, "doc_id long, part string, mask int, digest binary")


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the counts by mask of each part into one row per order and step."""
    names = pa.array([order for order in ORDERS for _ in range(STEPS)])
    steps = pa.array(list(range(1, STEPS + 1)) * len(ORDERS), pa.int32())
    filter_at = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    for batch in batches:
        for part, masks in zip(batch.column("part").to_pylist(), batch.column("masks").to_pylist()):
            removed, good, toxic = (_unpack(sum(m[count] * REMOVALS[m["mask"]] for m in masks))
                                    for count in ("documents", "good", "toxic"))
            kept = sum(m["documents"] for m in masks) - removed.cumsum(axis=1)
            by_filter = np.zeros((len(ORDERS), STEPS), np.int64)
            np.put_along_axis(by_filter, filter_at, removed, axis=1)
            # A filter that comes first removes all that fail it, one that comes last those that fail nothing else.
            fails, alone = by_filter.max(axis=0), by_filter.min(axis=0)
            columns = kept, removed, fails[filter_at] - removed, alone[filter_at], good, toxic, by_filter.sum(axis=0)[filter_at]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(names), pa.string()), names, steps, *(pa.array(c.ravel(), pa.int64()) for c in columns)],
                names=[field.split()[0] for field in AUDIT.split(", ")])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what five filters remove in each of their 120 orders, by source.

    A: fewer than 50 words. B: fewer than 65 % of the words distinct. C: more
    than 5 % capitals A-Z. D: one of the characters ``#$%&*|``. E: the text of
    a document with a smaller id, removed or not.

    ``documents`` has doc_id, text and source, ``labels`` doc_id, quality and
    toxic. Returns for each source (``part``; null counts as empty), order and
    step: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter but removed before), ``unique_fails`` (failing only its filter),
    ``good_lost`` and ``toxic_lost`` (removed with label quality or toxic 1), and
    ``shapley`` (removed by its filter, summed over all orders).

    A null text is empty. Of rows with the same id and text one counts as the
    original and the others as copies. Rows without an id are left out, and an
    empty table gives no rows. A document is good or toxic if any label says so.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    judged = failed_filters(documents).join(marks, "doc_id", "left").select(
        "digest", "doc_id", "part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))

    judged = settle(judged, "judged")
    # Every document counts as a copy; the least one of each text is then taken back.
    originals = judged.groupBy("digest", "mask").agg(F.min(F.struct("doc_id", "part", "good", "toxic")).alias("first"))
    columns = "part", "mask", "documents", "good", "toxic"
    copies = judged.select("part", F.col("mask").bitwiseOR(_COPY).alias("mask"), F.lit(1).cast("long").alias("documents"), "good", "toxic")
    changes = originals.select(F.explode(F.array(*(
        F.struct(F.col("first.part").alias("part"), mask.alias("mask"), F.lit(sign).cast("long").alias("documents"),
                 (sign * F.col("first.good")).alias("good"), (sign * F.col("first.toxic")).alias("toxic"))
        for mask, sign in ((F.col("mask"), 1), (F.col("mask").bitwiseOR(_COPY), -1))))).alias("change")).select("change.*")
    by_mask = copies.unionByName(changes).groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in columns[2:]))
    return (by_mask.groupBy("part").agg(F.collect_list(F.struct(*columns[1:])).alias("masks"))
            .mapInArrow(_expand, AUDIT))
