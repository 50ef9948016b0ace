"""Reading sorted partitions run by run, without holding a partition in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``keys`` so that no run is cut.

    Every table yielded holds all rows of each key it shows; memory is bounded by a
    batch plus the longest run.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(run_starts(batch, keys))
        first = [batch.column(k)[0].as_py() for k in keys]
        if held and first != [held[-1].column(k)[-1].as_py() for k in keys]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(starts[-1])
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def run_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """True where a row's keys differ from those of the row before, and at the first row."""
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(
            rows, pa.RecordBatch
        ) else rows.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new
