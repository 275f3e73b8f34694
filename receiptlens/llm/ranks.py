"""Ranks within groups of any size, without one task holding a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group's rows are dealt to.
PARTS = 256


def rank_within(
    df: DataFrame, group: str, order: list[str], rank: str, parts: int = PARTS
) -> DataFrame:
    """Number each group's rows from 0 in column ``rank``.

    Rows are dealt to ``parts`` parts of their group by a hash of the ``order``
    columns and numbered there; each part starts after the rows of earlier
    parts.  The order inside a group is therefore by hash, then by ``order``,
    and repeats of one row may trade places.
    """
    part: Column = F.pmod(F.xxhash64(*order), F.lit(parts))
    dealt = df.withColumn("_part", part)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_start",
            F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows"),
        )
        .drop("_rows")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        dealt.join(starts, [group, "_part"])
        .withColumn(rank, F.col("_start") + inside)
        .drop("_part", "_start")
    )
