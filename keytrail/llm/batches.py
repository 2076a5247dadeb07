"""Read texts in tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import compute

BLOCK_BYTES = 1 << 20


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose `text` column has about `most` bytes.

    A text longer than that makes a run of its own.
    """
    for batch in batches:
        sizes = compute.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
