"""Small pieces of Arrow batches, for Python code that turns them into Python values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows that exist as Python values at a time.
SLICE_ROWS = 128


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS
              ) -> Iterator[pa.RecordBatch]:
    """All rows of `batches` in order, at most `rows` at a time, without copying them.

    Python values take several times the memory of Arrow's, so a task should hold those of a
    few rows only. An empty batch gives nothing.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
