"""Small helpers for the Arrow tasks of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def binaries(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal neighbours in a non-empty array."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.r_[0, cuts], np.r_[cuts, len(keys)]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``key`` so that no group is divided between two tables.

    A group that outgrows ``limit`` rows is handed on in parts of about that size,
    so a task never holds more than one batch and one such part.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[-1].column(key)[-1] == last and keys[0] == last:
            held.append(batch)
            if sum(part.num_rows for part in held) > limit:
                yield pa.Table.from_batches(held)
                held = []
            continue
        starts, _ = runs(keys.to_numpy(zero_copy_only=False))
        cut = int(starts[-1])
        whole = [*held, batch.slice(0, cut)] if cut else held
        if whole:
            yield pa.Table.from_batches(whole)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
