"""Streams of Arrow batches inside a task: whole groups at a time, bounded in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut rows that arrive sorted by ``keys`` into tables that hold whole groups only.

    Each table comes with the offsets of its groups. At most one Arrow batch and
    one group are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and not _same(held[-1], held[-1].num_rows - 1, batch, 0, keys):
            yield _with_offsets(held, keys)
            held = []
        starts = _group_starts(batch, keys)
        if len(starts) > 1:
            last = int(starts[-1])
            yield _with_offsets([*held, batch.slice(0, last)], keys)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield _with_offsets(held, keys)


def _same(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int, keys: list[str]) -> bool:
    return all(a.column(k)[i].as_py() == b.column(k)[j].as_py() for k in keys)


def _group_starts(rows, keys: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        column = rows.column(k)
        differs = pc.fill_null(pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)), True)
        new[1:] |= np.asarray(differs)
    return np.flatnonzero(new)


def _with_offsets(held: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    return table, np.append(_group_starts(table, keys), table.num_rows)


def column(table, name: str) -> pa.Array:
    """A column as one array."""
    values = table.column(name)
    if isinstance(values, pa.ChunkedArray):
        return values.combine_chunks() if values.num_chunks != 1 else values.chunk(0)
    return values
