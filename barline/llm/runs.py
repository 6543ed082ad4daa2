"""Groups of rows as one task meets them in sorted order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def equal_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal whole-number keys, whichever batches they came in."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        bounds = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for lo, hi in zip(bounds, bounds[1:]):
            own = tuple(key[lo].tolist())
            if held and own != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = own
    if held:
        yield pa.Table.from_batches(held)
