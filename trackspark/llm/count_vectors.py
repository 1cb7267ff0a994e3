"""Corpus-wide count vectors of a fixed length, summed in two steps.

Each task emits its own vector in slices. A first exchange spreads the vectors over the tasks, which
add them up as they stream in; a second one brings the few sums of each slice together. No task holds
more than one vector, and the driver receives one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 16
SCHEMA = "slice int, counts binary"


def as_batch(vector: np.ndarray) -> pa.RecordBatch:
    """One task's int64 vector as rows of ``SCHEMA``; its length is a multiple of ``SLICES``."""
    return pa.RecordBatch.from_pydict(
        {"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array([x.tobytes() for x in np.split(vector, SLICES)], pa.binary())}
    )


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, blob in zip(batch["slice"].to_pylist(), batch["counts"]):
            counts = np.frombuffer(blob.as_buffer(), np.int64)
            sums[k] = sums[k] + counts if k in sums else counts
    yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})


def summed(vectors: DataFrame, length: int) -> np.ndarray:
    """The sum of all tasks' vectors; zeros if there are none."""
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = vectors.repartition(tasks).mapInArrow(_add, SCHEMA)
    out = np.zeros((SLICES, length // SLICES), np.int64)
    for row in spread.repartition(SLICES, "slice").mapInArrow(_add, SCHEMA).collect():
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)
