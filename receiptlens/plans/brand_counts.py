"""Brand interactions kept up to date by changes instead of recounting.

After a batch of files, only the ids that it names can count differently.  Their opens and
receipts are looked up as they were before and as they are now; what they
contributed is subtracted, what they contribute is added.  The work beyond reading the tables
thus follows the size of the batch.  A batch that brings a good part of all lines, as a
backlog does, would move the tables several times that way; then the counts are made anew.

A log of changes (receipt id, opens gained or lost) tells how many opens a
receipt has when it moves to another brand.  A commit names the counts, the log and the
versions of the two tables that they reflect, so a batch applied again after a
failure starts from the same tables and is never counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.operators.matching import OPEN_KEY, RECEIPT_KEY
from receiptlens.plans.merging import MergedTables, no_rows
from receiptlens.sources.commits import Commits

#: Name of the table of counts.
COUNTS = "brand_interactions"
#: Parts of the log that are added up into one, to bound their number.
MAX_LOGS = 32
#: Share of new lines in either table above which the counts are made anew.
RECOUNT_SHARE = 0.1


@dataclass
class BrandCounts:
    """Opens per brand of the current tables ``receipts`` and ``opens``, stored under ``root``."""

    root: str
    receipts: MergedTables
    opens: MergedTables

    def read(self, spark: SparkSession) -> DataFrame | None:
        """``brand_id`` and ``interactions``; None before the first update."""
        _, state = Commits(self.root).last(spark)
        return spark.read.parquet(f"{state['folder']}/{COUNTS}") if state else None

    def update(self, spark: SparkSession, receipt_ids: DataFrame, open_ids: DataFrame) -> None:
        """Bring the counts to the tables' last commits.

        The ids (one column each, repeats allowed) must name every receipt and open in the files
        merged since the last update.  More ids do no harm.
        """
        commits = Commits(self.root)
        number, state = commits.last(spark)
        before = {"receipts": -1, "opens": -1, "logs": [], **state}
        now = {"receipts": self.receipts.latest(spark), "opens": self.opens.latest(spark)}
        if number >= 0 and all(before[table] == now[table] for table in now):
            return
        folder = commits.folder()

        anew = self._mostly_new(spark, before)
        if anew:
            sides = [self._opens(spark, now["opens"], None, 1)]
        else:
            ids = open_ids.distinct()
            sides = [self._opens(spark, before["opens"], ids, -1), self._opens(spark, now["opens"], ids, 1)]
        _summed(_union(sides), OPEN_KEY).write.parquet(f"{folder}/log")
        gained = _log(spark, [f"{folder}/log"])

        if anew:
            changes = [self._by_brand(spark, now["receipts"], None, gained, 1)]
        else:
            moved = receipt_ids.toDF(OPEN_KEY).unionByName(gained.select(OPEN_KEY))
            moved = moved.where(F.col(OPEN_KEY).isNotNull()).distinct()
            had = _log(spark, before["logs"]).join(moved, OPEN_KEY, "left_semi")
            changes = [
                self._by_brand(spark, before["receipts"], moved, had, -1),
                self._by_brand(spark, now["receipts"], moved, had.unionByName(gained), 1),
            ]
            if state:
                changes.append(self.read(spark).withColumnRenamed("interactions", "n"))
        counts = _summed(_union(changes), "brand_id").withColumnRenamed("n", "interactions")
        counts.write.parquet(f"{folder}/{COUNTS}")

        logs = [*([] if anew else before["logs"]), f"{folder}/log"]
        if len(logs) > MAX_LOGS:
            _summed(_log(spark, logs), OPEN_KEY).write.parquet(f"{folder}/whole_log")
            logs = [f"{folder}/whole_log"]
        commits.add(spark, number + 1, {"folder": folder, "logs": logs, **now})

    def _mostly_new(self, spark: SparkSession, before: dict) -> bool:
        """Whether much of either table came after the commits that the counts reflect."""
        for tables, at in ((self.receipts, before["receipts"]), (self.opens, before["opens"])):
            lines = tables.lines(spark)
            if lines - tables.lines(spark, at) > RECOUNT_SHARE * lines:
                return True
        return False

    def _opens(self, spark: SparkSession, at: int, ids: DataFrame | None, sign: int) -> DataFrame:
        """Receipts that the opens ``ids`` (None: all) name in the opens of commit ``at``."""
        opens = self.opens.current(spark, at, ids, [OPEN_KEY])
        return opens.where(F.col(OPEN_KEY).isNotNull()).select(OPEN_KEY, F.lit(sign).alias("n"))

    def _by_brand(self, spark: SparkSession, at: int, ids: DataFrame | None, log: DataFrame, sign: int) -> DataFrame:
        """What the receipts ``ids`` (None: all) contribute to their brands in the receipts of commit ``at``."""
        receipts = self.receipts.current(spark, at, ids, ["brand_id"])
        brands = receipts.select(F.col(RECEIPT_KEY).alias(OPEN_KEY), "brand_id")
        return _summed(log, OPEN_KEY).join(brands, OPEN_KEY).select("brand_id", (sign * F.col("n")).alias("n"))


def _log(spark: SparkSession, paths: list[str]) -> DataFrame:
    schema = f"{OPEN_KEY} string, n long"
    return spark.read.schema(schema).parquet(*paths) if paths else no_rows(spark, schema)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _summed(changes: DataFrame, key: str) -> DataFrame:
    """Changes added up per key, those that cancel out left out."""
    return changes.groupBy(key).agg(F.sum("n").cast("long").alias("n")).where("n <> 0")
