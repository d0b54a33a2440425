"""Vectorised word and byte hashing of whole text columns.

Texts arrive as Arrow string columns. Their UTF-8 bytes lie in one buffer, so
words are found and hashed for thousands of texts at once with NumPy, without
a Python object per word. Equal words have equal 64-bit hashes in every task
and run; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; a longer text is handled alone, and whole.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the bytes of the given inclusive spans."""
    mask = np.zeros(256, bool)
    for low, high in spans:
        mask[low:high + 1] = True
    return mask


# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
# Every ASCII character that is neither a digit nor a letter.
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_classes(rest: int, spans: dict[int, list[tuple[int, int]]]) -> np.ndarray:
    """A 256-entry table of class numbers; later spans override earlier ones."""
    table = np.full(256, rest, np.uint8)
    for number, parts in spans.items():
        for low, high in parts:
            table[low:high + 1] = number
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        size = max(size, SLICE_BYTES + 1)
        for_all = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
        for_all[0][0] = for_all[1][0] = 1
        _powers, _inverse_powers = np.cumprod(for_all[0]), np.cumprod(for_all[1])
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """One hash for the bytes from each start to the next, leaving out those marked in ``skip``."""
    powers, inverse = _tables(len(data))
    values = _BYTE_VALUES[data]
    values *= powers[:len(data)]
    values[skip] = 0
    return mix(np.add.reduceat(values, starts) * inverse[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about SLICE_BYTES of text, never within a row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(start, end - start)


class Words:
    """The words of a column of texts.

    ``hashes`` holds one value per word, ``starts`` the byte where each word
    begins, and the words of text i are those from ``first[i]`` to
    ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False):
        self.data, self.offsets = text_bytes(column)
        data = lower_ascii(self.data) if lower else self.data
        inside = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        self.inside = inside
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = hash_runs(data, self.starts, ~inside) if len(self.starts) else np.zeros(0, np.uint64)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words that lies within one text.

    Returns the hashes, one for each word but the last ``size - 1`` of the
    column, and a mask of those whose run does not cross into the next text.
    """
    count = max(0, len(hashes) - size + 1)
    total, factor = np.zeros(count, np.uint64), 1
    for k in range(size):
        total += hashes[k:k + count] * np.uint64(factor)
        factor = factor * _STEP % (1 << 64)
    last = np.repeat(first[1:], np.diff(first))[:count]
    return mix(total), np.arange(count) + size <= last


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which are not the first there."""
    own = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    often, later = np.zeros(len(own), bool), np.zeros(len(own), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    later[order[1:][same]] = True
    return often, later


def byte_grams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes from each byte on."""
    powers, inverse = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=total[1:])
    count = max(0, len(data) - size + 1)
    return mix((total[size:size + count] - total[:count]) * inverse[:count])
