"""Commits: small states that put newly written folders in force all at once.

A folder of tables has one writer at a time.  Folders that no commit names any more are
left for their owner to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass
class Commits:
    """Numbered commits under ``root``: each a small JSON state, in force once complete."""

    root: str

    def last(self, spark: SparkSession, number: int | None = None) -> tuple[int, dict]:
        """Number and state of the commit in force, or of an earlier one; (-1, {}) before the first."""
        if number == -1:
            return -1, {}
        entries = "*" if number is None else f"{number:010d}-*"
        fs, pattern = file_system(spark, f"{self.root.rstrip('/')}/_commits/{entries}/_SUCCESS")
        done = [s.getPath().getParent() for s in fs.globStatus(pattern) or []]
        if not done:
            return -1, {}
        last = max(done, key=lambda p: p.getName())
        return int(last.getName().split("-")[0]), json.loads(spark.read.text(last.toString()).first()[0])

    def add(self, spark: SparkSession, number: int, state: dict) -> None:
        entry = spark.range(1).select(F.lit(json.dumps(state)).alias("state")).coalesce(1)
        entry.write.text(f"{self.root.rstrip('/')}/_commits/{number:010d}-{uuid.uuid4().hex}")

    def folder(self) -> str:
        """A new folder for tables that a commit will name."""
        return f"{self.root.rstrip('/')}/data/{uuid.uuid4().hex}"
