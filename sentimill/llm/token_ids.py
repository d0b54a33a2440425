"""Token ids of whole texts, each distinct piece of text encoded once per worker."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sentimill.llm.tokens import WHITE_SPACE, byte_classes, hash_runs, lower_ascii, text_bytes

# Character classes: white space, letter, digit, other ASCII character, apostrophe, not ASCII.
_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _OTHER = range(6)
_CLASSES = byte_classes(_OTHER, {
    _MARK: [(0x00, 0x7F)], _SPACE: [(0x20, 0x20), (0x09, 0x0D)], _DIGIT: [(0x30, 0x39)],
    _LETTER: [(0x41, 0x5A), (0x61, 0x7A)], _APOSTROPHE: [(0x27, 0x27)]})
# The tokenizer always splits between these neighbours, so encoding the two sides
# apart gives the same ids. An apostrophe may join letters ("'s"), and characters
# outside ASCII are left to the tokenizer.
_SPLITS = np.zeros((6, 6), bool)
_SPLITS[_LETTER, _MARK] = _SPLITS[_MARK, _LETTER] = True
_SPLITS[_DIGIT, :_OTHER] = _SPLITS[:_OTHER, _DIGIT] = True

# Distinct pieces that a worker remembers before it starts afresh.
MAX_REMEMBERED = 1_500_000


class PieceEncoder:
    """Encodes texts with a lower-casing word tokenizer, remembering pieces seen before.

    The tokenizer must drop white space, lower-case, and split letters, single
    digits and other characters from one another, as ``word_bpe_49k.json`` does.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.markers = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.rows = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int32)
        self.known = 0
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1; open addressing over NumPy arrays."""
        mask, found = np.uint64(len(self.keys) - 1), np.full(len(hashes), -1, np.int32)
        slots, left = hashes & mask, np.arange(len(hashes))
        while len(left):
            keys = self.keys[slots]
            hit = keys == hashes[left]
            found[left[hit]] = self.rows[slots[hit]]
            on = ~hit & (keys != 0)
            left, slots = left[on], (slots[on] + np.uint64(1)) & mask
        return found

    def _place(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        mask = np.uint64(len(self.keys) - 1)
        slots = hashes & mask
        while len(hashes):
            free = self.keys[slots] == 0
            self.keys[slots[free]], self.rows[slots[free]] = hashes[free], rows[free]
            on = self.keys[slots] != hashes
            hashes, rows, slots = hashes[on], rows[on], (slots[on] + np.uint64(1)) & mask

    def _tokenise(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = self._tokenise(pieces)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))])
        rows = np.arange(self.known, self.known + len(hashes), dtype=np.int32)
        self.known += len(hashes)
        if 2 * self.known > len(self.keys):
            old = self.keys != 0
            keys, values = self.keys[old], self.rows[old]
            size = 1 << int(4 * self.known - 1).bit_length()
            self.keys, self.rows = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._place(keys, values)
        self._place(hashes, rows)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids start.

        The tokenizer looks for its added tokens, such as an end-of-text marker,
        before it splits a text, so texts that hold one are encoded whole.
        """
        marked = np.zeros(len(column), bool)
        for marker in self.markers:
            marked |= pc.fill_null(pc.match_substring(column, marker, ignore_case=True), False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_pieces(column)
        ids, starts = self._encode_pieces(pc.if_else(pa.array(marked), pa.scalar(None, column.type), column))
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
        for row in np.flatnonzero(marked).tolist():
            parts[row] = np.array(self.tokenizer.encode(column[row].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])

    def _cut(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, where each text starts, where pieces begin, and which bytes carry no ids."""
        data, offsets = text_bytes(column)
        data = lower_ascii(data)
        kinds = _CLASSES[data]
        begins = kinds != _SPACE
        begins[1:] &= _SPLITS[kinds[:-1], kinds[1:]] | (kinds[:-1] == _SPACE)
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = kinds[edges] != _SPACE
        return data, offsets, begins, kinds == _SPACE

    def _encode_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets, begins, silent = self._cut(column)
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        hashes = hash_runs(data, starts, silent)
        if self.known > MAX_REMEMBERED:
            self._forget()
        rows = self._find(hashes)
        if (new := np.flatnonzero(rows < 0)).size:
            unseen, at = np.unique(hashes[new], return_index=True)
            at = new[at]
            ends = np.append(starts, len(data))[at + 1]
            # A piece runs to the next one or to its text's end; the white space behind it carries no ids.
            ends = np.minimum(ends, offsets[np.searchsorted(offsets, starts[at], "right")])
            raw = data.tobytes()
            self._learn(unseen, [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at], ends)])
            rows[new] = self._find(hashes[new])
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[rows] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]


class BytePieceEncoder(PieceEncoder):
    """Encodes texts with a byte-level tokenizer, remembering words seen before.

    The tokenizer must never join a character to white space behind it, as
    ``byte_bpe_50k.json`` does: a piece is a run of white space and the word
    that follows it. Its ids must number the merges in the order in which they
    apply; single pieces then go through tiktoken, which gives the same ids
    several times faster.
    """

    # The usual split pattern of byte-level tokenizers with 50,257 ids.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        super().__init__(path)
        import tiktoken

        # Bytes that are not printable Latin-1 characters stand in the vocabulary as characters from U+0100 on.
        printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
        shown = {chr(b): b for b in printable}
        shown |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        ranks = {bytes(shown[c] for c in token): rank
                 for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.markers}
        self.pieces = tiktoken.Encoding("pieces", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _tokenise(self, pieces: list[str]) -> list[list[int]]:
        return list(map(self.pieces.encode_ordinary, pieces))

    def _cut(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        space = WHITE_SPACE[data]
        begins = space.copy()
        # Three-byte characters and those that start with C2 may be white space themselves.
        solid = (data[:-1] < 0x80) & ~space[:-1]
        solid[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        begins[1:] &= solid
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        return data, offsets, begins, np.zeros(len(data), bool)


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a lower-casing word tokenizer."""
    return PieceEncoder(path)


@functools.cache
def byte_encoder(path: str) -> BytePieceEncoder:
    """The worker's encoder for a byte-level tokenizer."""
    return BytePieceEncoder(path)
