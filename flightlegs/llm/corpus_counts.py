"""Count tables of fixed size, filled by all tasks and added up."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 64
FORM = "part int, counts binary"


def _packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()),
         pa.array([zlib.compress(p.astype(np.int64, copy=False).tobytes(), 1) for p in parts.values()], pa.binary())], ["part", "counts"])


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), np.int64)


def sum_over_tasks(rows: DataFrame, size: int, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of what ``count`` makes of each task's rows: arrays of ``size`` whole numbers.

    A task sends its table, packed, in parts. Each part is added up as it
    arrives, in a task of its own, so that the driver gets one table however
    many tasks there were. ``size`` is a multiple of 64.
    """
    def send(batches):
        yield _packed(dict(enumerate(np.split(count(batches), PARTS))))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + _unpacked(counts)
        yield _packed(sums)

    sent = rows.mapInArrow(send, FORM).repartition(PARTS, "part").mapInArrow(add, FORM).collect()
    total = np.zeros((PARTS, size // PARTS), np.int64)
    for row in sent:
        total[row.part] = _unpacked(row.counts)
    return total.ravel()
