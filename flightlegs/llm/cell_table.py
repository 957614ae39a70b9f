"""Sets of hashes as bit tables that are small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a table as a power of two (8 MB of bits).
CELL_BITS = 26


class CellTable:
    """Which hashes may belong to a set: a table of bits, of the same size for any set.

    ``hashes`` has one column of 64-bit numbers.
    """

    def __init__(self, hashes: DataFrame):
        rows = (hashes.toDF("hash").selectExpr(f"shiftright(hash & {(1 << CELL_BITS) - 1}, 6) AS word",
                                               "shiftleft(1L, int(hash & 63)) AS bit")
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.words = np.zeros(1 << CELL_BITS - 6, np.uint64)
        self.words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[(hashes & np.uint64((1 << CELL_BITS) - 1)) >> np.uint64(6)]
        return (words >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
