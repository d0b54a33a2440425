"""Groups of rows inside sorted partitions, as Arrow tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Number the groups of equal ``keys`` in a sorted table from 0."""
    columns = [table.column(k).to_numpy() for k in keys]
    return np.concatenate([[0], np.cumsum(np.any([c[1:] != c[:-1] for c in columns], axis=0))])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most_rows: int) -> Iterator[pa.Table]:
    """Cut rows sorted by ``keys`` into tables of whole groups, as many groups at once as fit."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        columns = [table.column(k).to_numpy() for k in keys]
        return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= most_rows:
            table = pa.Table.from_batches(held).combine_chunks()
            last = int(starts(table)[-1])
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()
