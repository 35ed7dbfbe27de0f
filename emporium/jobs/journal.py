"""A journal of finished steps, so that a stopped run continues where it was.

Each finished step leaves one small record in the run's folder: the step's name
and what it returned, usually the path of a table. A step without a record runs
(again), so it must come to the same end when it was stopped half-way or
finished without being recorded.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from emporium.sources.tables import is_complete


class RunJournal:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def step(self, name: str, action: Callable[[], object]):
        """Return what the step returned when it finished, running it only if it has not finished yet.

        Results are kept as JSON.
        """
        path = f"{self.folder}/{name}"
        if is_complete(self.spark, path):
            return json.loads(self.spark.read.parquet(path).first().result)
        result = action()
        self.record(path, result)
        return result

    def record(self, path: str, result: object) -> None:
        row = self.spark.createDataFrame([(json.dumps(result),)], "result string")
        row.coalesce(1).write.mode("overwrite").parquet(path)
