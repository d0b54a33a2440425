"""Near-duplicate documents by MinHash and sequential Bayesian verification.

1. Every text becomes a set of word shingles and a MinHash signature. Texts
   with equal sets are represented by one of them from here on.
2. Signatures are cut into bands; texts that agree on a whole band are
   candidates. Their signatures are compared a batch at a time, and a pair is
   given up once the posterior chance that it is similar enough falls below
   the chosen miss probability. What survives joins texts into families.
3. Within each family the full shingle sets are intersected, exactly, and only
   pairs that reach the threshold link.

Large buckets and families are cut into blocks that are compared two at a time
in separate tasks, and a task reports a spanning forest of what it found, not
every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.components import connected_components
from sentimill.llm.groups import group_numbers, whole_groups
from sentimill.llm.storage import settle, texts
from sentimill.llm.tokens import Words, mix, repeated, slices, sums, windows

BANDS, BAND_ROWS = 24, 4
SIGNATURE = 128
BATCH = 32
MISS_PROBABILITY = 1e-5
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 500_000

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text and the text of each; fewer words than ``size`` are one shingle."""
    words = Words(column, lower=True)
    runs, whole = windows(words.hashes, words.first, size)
    at = np.flatnonzero(whole)
    values, text = [runs[at]], [words.text_of_word[at]]
    for short in range(1, size):
        few = np.flatnonzero(words.counts == short)
        if len(few):
            values.append(windows(words.hashes, words.first, short)[0][words.first[few]])
            text.append(few)
    values, text = np.concatenate(values), np.concatenate(text)
    order = np.argsort(text, kind="stable")
    values, text = values[order], text[order]
    _, again = repeated(values, text)
    return values[~again], text[~again]


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, band keys and a signature of SIGNATURE bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, text = shingles(batch.column("text"), size)
            counts = np.bincount(text, minlength=batch.num_rows)
            first = np.concatenate([[0], np.cumsum(counts)])
            filled = np.flatnonzero(counts)
            least = np.zeros((SIGNATURE, batch.num_rows), np.uint64)
            for k in range(SIGNATURE if len(filled) else 0):
                least[k, filled] = np.minimum.reduceat(values * _FACTORS[k], first[filled])
            keys = np.zeros((batch.num_rows, BANDS), np.uint64)
            for band in range(BANDS):
                for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                    keys[:, band] = mix(keys[:, band] * np.uint64(3) + least[k] + np.uint64(band))
            marks = (mix(least) & np.uint64(255)).astype(np.uint8).T
            sets = [sums(mix(values ^ np.uint64(salt)).view(np.int64), first) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts), pa.array(sets[0]), pa.array(sets[1]),
                pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS),
                                         pa.array(keys.reshape(-1).view(np.int64))),
                pa.array([row.tobytes() for row in marks], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return texts(documents).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def least_matches(threshold: float, miss: float = MISS_PROBABILITY) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many matches to stay a candidate.

    With an even prior on the similarity, the fewest matches for which the
    posterior chance of reaching the threshold is still at least ``miss``.
    """
    similarity = np.linspace(0, 1, 4001)
    chance = similarity + (1 - similarity) / 256  # one-byte values also agree by accident
    limits = []
    for compared in range(BATCH, SIGNATURE + 1, BATCH):
        for matches in range(compared + 1):
            weight = np.zeros(len(chance))
            inner = (chance > 0) & (chance < 1)
            weight[inner] = np.exp(matches * np.log(chance[inner]) + (compared - matches) * np.log1p(-chance[inner])
                                   - matches * np.log(max(matches, 1) / compared)
                                   - (compared - matches) * np.log(max(compared - matches, 1) / compared))
            weight[-1] = float(matches == compared)
            if weight[similarity >= threshold].sum() >= miss * weight.sum():
                limits.append((compared, matches))
                break
    return limits


def _forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The least row that each of ``size`` rows is connected to."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def _paired_blocks(rows: DataFrame, group: str, blocks: str, row: str) -> DataFrame:
    """Repeat each row for every pair of blocks that its block is part of."""
    own = F.pmod(F.xxhash64(row), F.col(blocks)).cast("int")
    return (rows.withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def _compare_signatures(limits: list[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["bucket", "low", "high"]
        for table in whole_groups(batches, keys, 20_000):
            group = group_numbers(table, keys)
            block, across = table.column("block").to_numpy(), (table.column("low").to_numpy() != table.column("high").to_numpy())
            marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            pairs, apart = [], 1
            while len(left := np.flatnonzero(group[apart:] == group[:-apart])):
                left = left[~across[left] | (block[left] != block[left + apart])]
                matches, seen = np.zeros(len(left), np.int64), 0
                for compared, least in limits:
                    matches += (marks[left, seen:compared] == marks[left + apart, seen:compared]).sum(1)
                    left, matches, seen = left[matches >= least], matches[matches >= least], compared
                pairs.append((left, left + apart))
                apart += 1
            left, right = map(np.concatenate, zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
            yield _links(table, _forest(left, right, len(group)))

    return run


def _links(table: pa.Table, label: np.ndarray) -> pa.RecordBatch:
    doc, linked = table.column("doc_id").to_numpy(), np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[label[linked]])], names=["a", "b"])


def _intersect_sets(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the texts of each family whose sets overlap by at least ``percent``."""
    def similar(values: np.ndarray, text: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(text, minlength=rows)
        order = np.argsort(values, kind="stable")
        column = np.concatenate([[0], np.cumsum(np.diff(values[order]) != 0)])
        often = np.bincount(column)[column] > 1
        column, text = np.unique(column[often], return_inverse=True)[1], text[order][often]
        common = np.zeros((rows, rows), np.float32)
        width = max(1, (1 << 22) // rows)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            begin, end = np.searchsorted(column, [start, start + width])
            part = np.zeros((rows, min(width, int(column[-1]) + 1 - start)), np.float32)
            part[text[begin:end], column[begin:end] - start] = 1
            common += part @ part.T
        union = counts[:, None] + counts[None, :] - common
        return np.nonzero(np.triu(100 * common.astype(np.float64) >= percent * union, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["family", "low", "high"]
        for table in whole_groups(batches, keys, 256):
            group = group_numbers(table, keys)
            edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
            label = np.arange(len(group))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                column = table.column("text").slice(start, end - start).combine_chunks()
                column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
                left, right = similar(*shingles(column, size), end - start)
                label[start:end] = start + _forest(left, right, end - start)
            yield _links(table, label)

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``percent`` of their union.

    Letters A-Z are lower-cased; words are what white space separates. Returns
    doc_id, n_shingles, component_id (the least doc_id that links lead to, its
    own included) and kept (whether that is the document itself).

    A text of fewer words than a shingle is one shingle. Null texts and texts
    without words have no shingles and link with nothing. Repeated rows of a
    document are returned as often as they come. Two texts at the threshold are
    missed with a chance of about 3 in a million, farther above it less.
    """
    signed = settle(signatures(documents, shingle_words), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = signed.filter("n_shingles > 0")
    firsts = settle(filled.groupBy(*same_set).agg(F.min("doc_id").alias("first")), "set-representatives")

    # Candidates: representatives that share a bucket, that is, all values of a band.
    members = settle(signed.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
                     .dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands"), "representatives")
    buckets = members.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").count().filter("count > 1")
    candidates = (buckets.join(shared, "bucket").join(members.select("doc_id", "signature"), "doc_id")
                  .withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS)))
    limits = least_matches(percent / 100)
    likely = _paired_blocks(candidates, "bucket", "blocks", "doc_id").select(
        "bucket", "low", "high", "block", "doc_id", "signature").mapInArrow(_compare_signatures(limits), "a long, b long")
    families = settle(connected_components(likely), "families")

    # Exact verification on the full sets of each family.
    sizes = signed.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    blocks = (families.join(sizes, families["node"] == sizes["doc_id"]).groupBy("component")
              .agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")))
    placed = families.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks")
    full = _paired_blocks(texts(documents).join(placed, "doc_id"), "family", "blocks", "doc_id")
    verified = full.select("family", "low", "high", "doc_id", "text").mapInArrow(_intersect_sets(shingle_words, percent), "a long, b long")
    components = connected_components(verified)

    joined = firsts.join(components, firsts["first"] == components["node"], "left")
    named = joined.select(*same_set, F.coalesce("component", "first").alias("component"))
    return (signed.select("doc_id", *same_set).join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
