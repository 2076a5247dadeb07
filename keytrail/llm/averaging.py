"""Improve a model by all rows of a table: tasks learn side by side and their changes are averaged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Parameters that are averaged together.
SLICE = 1 << 14


def improved(rows: DataFrame, start: np.ndarray, learn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """`start`, changed by what every task learns from its part of `rows`.

    `learn` takes the parameters and a task's rows, and gives new parameters. Each one moves by the
    mean change over the tasks that changed it. The driver gets one set of parameters, whatever the number of rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = learn(shared.value.copy(), batches) - shared.value
        for first in range(0, len(change), SLICE):
            part = change[first : first + SLICE]
            if part.any():
                yield pa.RecordBatch.from_pydict({"first": [first], "change": [part.astype(np.float32).tobytes()]})

    def mean(table: pa.Table) -> pa.Table:
        total, tasks = 0.0, 0
        for value in table.column("change"):
            change = np.frombuffer(value.as_buffer(), dtype=np.float32)
            total, tasks = total + change.astype(float), tasks + (change != 0)
        return pa.table({"first": table.column("first").slice(0, 1), "change": [(total / np.maximum(tasks, 1)).tobytes()]})

    schema, out = "first long, change binary", start.copy()
    for first, change in rows.mapInArrow(changes, schema).groupBy("first").applyInArrow(mean, schema).collect():
        found = np.frombuffer(change)
        out[first : first + len(found)] += found.astype(out.dtype)
    return out
