"""Intermediate results written as Parquet tables in the shared folder.

Iterative jobs cut their lineage every round by writing the round's result
and reading it back: the plan of the next round starts from a file scan, a
lost executor never recomputes earlier rounds, and (unlike an RDD checkpoint,
which runs the plan a second time to save it) each round is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlegs.session import remove_folder_we_made, run_folder


class StagedTables:
    """Numbered Parquet tables below one fresh folder of the shared folder."""

    def __init__(self, spark: SparkSession, name: str, keep_last: int = 3):
        self.spark = spark
        self.base = run_folder(spark, name)
        self.keep_last = keep_last
        self.count = 0
        self.rounds: list[str] = []

    def write(self, df: DataFrame, rolling: bool = False) -> DataFrame:
        """Write ``df`` and return it read back.

        ``rolling`` tables are per-round results: only the last
        ``keep_last`` of them are kept, older ones are removed.
        """
        path = f"{self.base}/{self.count:05d}"
        df.write.mode("overwrite").parquet(path)
        self.count += 1
        if rolling:
            self.rounds.append(path)
            while len(self.rounds) > self.keep_last:
                remove_folder_we_made(self.spark, self.rounds.pop(0))
        return self.spark.read.parquet(path)
