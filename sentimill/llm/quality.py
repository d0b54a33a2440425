"""Quality rules: plain counts and compression bands.

Ordinary prose compresses to a share of its size that depends mostly on its
length. Text that repeats itself compresses much further, and random or
encoded strings hardly at all. Both whole texts and chunks of fixed size are
compressed, so one repetitive or random stretch in a long text shows too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import texts
from sentimill.llm.tokens import Words, byte_class, hash_runs, repeated, slices, sums, windows

COUNTS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_bytes long, compressed_share double, least_chunk_share double, most_chunk_share double")

SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
CHUNK_BYTES = 4096
LEVEL = 3

# Size in bytes, and the least and greatest compressed share of clean prose of that
# size. Between two sizes the limits change evenly with the logarithm of the size.
# Fitted to labelled prose in four languages at LEVEL; other corpora may need their own.
BANDS = (
    (256, 0.500, 0.88),
    (512, 0.520, 0.82),
    (1_024, 0.485, 0.72),
    (2_048, 0.460, 0.66),
    (4_096, 0.440, 0.60),
    (8_192, 0.420, 0.56),
    (16_384, 0.402, 0.53),
    (32_768, 0.390, 0.52),
    (65_536, 0.378, 0.50),
    (131_072, 0.366, 0.50),
    (262_144, 0.354, 0.50),
    (524_288, 0.350, 0.50),
    (1_048_576, 0.347, 0.50),  # the compressor looks back 2 MB at most, so shares hardly fall from here on
)
# The same limits for every whole chunk of CHUNK_BYTES. A text of 10 MB has some
# 2500 chunks, all of which must pass, so the limits leave room for rare ones.
CHUNK_BAND = (0.425, 0.60)


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    data, offsets = words.data, words.offsets
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    breaks = data == 0x0A
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = breaks
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins[:-1])
    filled = np.add.reduceat(words.inside.astype(np.int64), starts) > 0
    text = np.searchsorted(offsets, starts, "right") - 1
    # A line's hash covers its bytes from the first on, so the break behind it can be left out.
    _, later = repeated(hash_runs(data, starts, breaks)[filled], text[filled])
    return np.bincount(text[filled][later], minlength=len(offsets) - 1)


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text inside a run of ``size`` words that the text holds twice or more."""
    runs, whole = windows(words.hashes, words.first, size)
    at = np.flatnonzero(whole)
    often, _ = repeated(runs[at], words.text_of_word[at])
    covered = np.zeros(len(words.hashes), bool)
    for k in range(size):
        covered[at[often] + k] = True
    return sums(covered, words.first)


def measure(documents: DataFrame) -> DataFrame:
    """Count words, symbols and repeats of every text and compress it.

    A text is compressed whole and in chunks of CHUNK_BYTES; a last chunk that
    is shorter is measured only as part of the whole. Shares are null where
    there is nothing to compress.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)

        def share(data: memoryview) -> float:
            return len(packer.compress(data)) / len(data)

        for batch in slices(batches):
            words = Words(batch.column("text"))
            letters = words.inside & ((words.data & 0xC0) != 0x80)
            raw, sizes = memoryview(words.data.tobytes()), np.diff(words.offsets)
            whole, least, most = [], [], []
            for start, size in zip(words.offsets[:-1].tolist(), sizes.tolist()):
                chunks = [share(raw[at:at + CHUNK_BYTES])
                          for at in range(start, start + size - CHUNK_BYTES + 1, CHUNK_BYTES)]
                whole.append(share(raw[start:start + size]) if size else None)
                least.append(min(chunks, default=None))
                most.append(max(chunks, default=None))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words.counts), pa.array(sums(letters, words.offsets)),
                pa.array(sums(SYMBOLS[words.data], words.offsets)), pa.array(_duplicate_lines(words)),
                pa.array(_repeated_words(words)), pa.array(sizes),
                pa.array(whole, pa.float64()), pa.array(least, pa.float64()), pa.array(most, pa.float64()),
            ], names=[part.split()[0] for part in COUNTS.split(", ")])

    return texts(documents).mapInArrow(run, COUNTS)


def _limit(points: Sequence[tuple[int, float]]) -> Column:
    """The limit for a text's size, read off the line through the given points."""
    size = F.log2(F.col("n_bytes").cast("double"))
    limit = F.lit(points[-1][1])
    for (low, at_low), (high, at_high) in reversed(list(zip(points, points[1:]))):
        low, high = math.log2(low), math.log2(high)
        limit = F.when(size < high, at_low + (size - low) * ((at_high - at_low) / (high - low))).otherwise(limit)
    return F.when(size <= math.log2(points[0][0]), F.lit(points[0][1])).otherwise(limit)


def judge(measured: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS,
          chunk_band: tuple[float, float] = CHUNK_BAND) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    A text fails the base rules with fewer than 50 words, or with more than half
    of its words in repeated three-word runs. One that passes is kept if its
    compressed share lies in the band for its size and all its chunks' shares
    lie in the chunk band.
    """
    within = F.col("compressed_share").between(_limit([(size, least) for size, least, _ in bands]),
                                               _limit([(size, greatest) for size, _, greatest in bands]))
    chunks = F.coalesce((F.col("least_chunk_share") >= chunk_band[0]) & (F.col("most_chunk_share") <= chunk_band[1]), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within & chunks)


def quality_rules(documents: DataFrame) -> DataFrame:
    """Counts, compressed shares and the verdict for every document that has an id.

    Null and empty texts have no words and fail. Rows that repeat are judged
    each by itself.
    """
    return judge(measure(documents))
