"""Exact and approximate percentiles of amounts, per group or overall.

``exact_percentile`` computes the continuous percentile (``PERCENTILE_CONT``)
in two passes, so no task ever holds more than one bucket of distinct values:

1. Values are scaled to integers and counted per coarse bucket (the high bits
   of the value).  Partial aggregation makes this a tiny shuffle, and running
   totals over the buckets locate the one or two buckets holding the target
   ranks.
2. Only rows of those buckets are counted per distinct value, and running
   totals inside the bucket give the values at the target ranks, which are
   interpolated.

A group holding a third of all rows costs the same as any other: its rows
never gather in one task.  Spark's ``percentile``/``median`` would instead
merge every distinct value of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Low bits of the scaled value that stay inside one bucket.
BUCKET_BITS = 16


def mean(col: str):
    """Mean of a decimal column as double, summed exactly first."""
    return F.sum(F.col(col)).cast("double") / F.count(F.col(col))


def exact_percentile(
    df: DataFrame,
    value: str,
    q: float = 0.5,
    group_by: Sequence[str] = (),
    scale: int = 2,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Per group: ``n`` non-NULL values, their ``mean`` and continuous ``q`` percentile.

    ``value`` must have at most ``scale`` decimal places (amounts have 2).
    Groups without a non-NULL value are absent.  The mean is summed exactly in
    the first pass, so it costs no extra scan.
    """
    groups = list(group_by)
    unit = 10**scale
    v = df.where(F.col(value).isNotNull()).select(
        *groups, (F.col(value) * unit).cast("long").alias("_u")
    )
    v = v.withColumn("_b", F.shiftright("_u", bucket_bits))

    hist = v.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"), F.sum("_u").alias("_s"))
    per_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    running = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        hist.withColumn("_before", F.coalesce(F.sum("_c").over(running), F.lit(0)))
        .withColumn("_n", F.sum("_c").over(per_group))
        .withColumn("_sum", F.sum("_s").over(per_group))
    )
    # 0-based ranks around the percentile position h = q * (n - 1).
    h = F.lit(q) * (F.col("_n") - 1)
    hist = hist.withColumn("_lo", F.floor(h).cast("long")).withColumn(
        "_hi", F.ceil(h).cast("long")
    ).withColumn("_h", h)

    def holds(rank: str):
        return (F.col(rank) >= F.col("_before")) & (F.col(rank) < F.col("_before") + F.col("_c"))

    targets = hist.where(holds("_lo") | holds("_hi")).select(
        *groups, "_b", "_before", "_n", "_sum", "_lo", "_hi", "_h"
    )

    keys = [*groups, "_b"]
    picked = v.join(
        targets.select(*keys), [v[k].eqNullSafe(targets[k]) for k in keys], "left_semi"
    )
    values = picked.groupBy(*groups, "_b", "_u").agg(F.count(F.lit(1)).alias("_k"))
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_u").rowsBetween(
        Window.unboundedPreceding, -1
    )
    values = values.withColumn("_kb", F.coalesce(F.sum("_k").over(in_bucket), F.lit(0)))
    t = targets.alias("t")
    x = values.alias("x")
    cond = [F.col(f"x.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    ranked = x.join(t, cond).select(
        *[F.col(f"t.{g}").alias(g) for g in groups],
        F.col("x._u").alias("_u"),
        (F.col("t._before") + F.col("x._kb")).alias("_from"),
        F.col("x._k").alias("_k"),
        F.col("t._n").alias("_n"),
        F.col("t._sum").alias("_sum"),
        F.col("t._lo").alias("_lo"),
        F.col("t._hi").alias("_hi"),
        F.col("t._h").alias("_h"),
    )

    def at(rank: str):
        inside = (F.col(rank) >= F.col("_from")) & (F.col(rank) < F.col("_from") + F.col("_k"))
        return F.max(F.when(inside, F.col("_u")))

    picked_vals = ranked.groupBy(*groups).agg(
        F.first("_n").alias("n"),
        F.first("_sum").alias("_sum"),
        at("_lo").alias("_xlo"),
        at("_hi").alias("_xhi"),
        F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"),
    )
    frac = F.col("_h") - F.col("_lo")
    result = (F.col("_xlo") + frac * (F.col("_xhi") - F.col("_xlo"))) / F.lit(float(unit))
    mean_value = F.col("_sum").cast("double") / F.col("n") / F.lit(float(unit))
    return picked_vals.select(
        *groups,
        F.col("n").cast("long").alias("n"),
        mean_value.alias("mean"),
        result.alias("percentile"),
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    group_by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact ``n`` and approximate percentiles (rank error 1/accuracy).

    Each percentile is one of the group's values, at a rank within
    ``n / accuracy`` of ``ceil(q * n)`` (ranks are whole numbers, so that is
    the rank a percentile targets).  Spark's quantile sketch merges partial
    sketches, so memory per group is bounded by ``accuracy``.
    """
    groups = list(group_by)
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy).alias("_p"),
    )
    return agg.select(*groups, "n", *[F.col("_p")[i].alias(f"p{i}") for i in range(len(qs))])
