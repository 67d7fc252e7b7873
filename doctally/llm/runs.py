"""Groups of adjacent rows in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Batches cut anew so that no run of equal, non-null keys is split, with the place of each run."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.concat_batches([held, batch]) if held else batch
        columns = [batch.column(k) for k in keys]
        changes = [pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False) for c in columns]
        ends = np.flatnonzero(np.logical_or.reduce(changes)) + 1
        if len(ends):
            yield batch.slice(0, ends[-1]), [slice(a, b) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            batch = batch.slice(ends[-1])
        held = batch
    if held:
        yield held, [slice(0, len(held))]
