"""Mixing sources to target weights, cut at each source's word budget.

Every document gets a hash-random key.  A source's documents in order of key are
a random order of it, whose prefix sums say where its budget ends: sums per key
range find the range that holds the cut, and only that range is sorted.  A
budget above the source's size repeats it in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import stored
from receiptlens.llm.words import word_count

#: Weights of the sources in order of name, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Times a document may be used.
MAX_EPOCHS = 2
SEED = 11
#: Key ranges per source, as a power of two.
RANGE_BITS = 12
#: Plans of up to so many sources are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: dict[str | None, int],
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of name (code points, null last) weigh ``weights``, repeating.
    No target exceeds ``max_epochs`` times its source; what is above goes to
    the others by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        each = left / sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and each * weight[s] > max_epochs * sizes[s]]
        if not full:
            return targets | {s: each * weight[s] for s in open_}
        for s in full:
            targets[s] = float(max_epochs * sizes[s])
            left -= targets[s]
            open_.discard(s)
    return targets


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def _range(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - RANGE_BITS)


def plan_mix(sized: DataFrame, **mix) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``epochs`` and where its last epoch ends.

    ``sized`` has ``source``, ``size`` and ``mix_key`` per document and should be a
    stored table.  The last epoch takes the documents whose range of keys comes
    before ``cut_range``, or is it and whose key is at most ``cut_key``.  The driver
    holds one row per source, as the weights do.
    """
    spark = sized.sparkSession
    ranges = sized.groupBy("source", _range("mix_key").alias("range")).agg(F.sum("size").alias("size"))
    ranges = stored(ranges, "ranges")
    sizes = {r[0]: r[1] for r in ranges.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, **mix)
    rows = []
    for source, size in sizes.items():
        epochs = int(targets[source] // size) if size else 0
        rows.append((source, size, float(targets[source]), epochs, targets[source] - epochs * size))
    schema = "source string, source_size long, target double, epochs int, rest double"
    plan = spark.createDataFrame(rows, schema)

    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    cuts = (
        ranges.withColumn("before", upto - F.col("size"))
        .alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where("rest > 0 and before <= rest and rest < before + size")
        .select("r.source", F.col("range").alias("cut_range"), F.col("rest") - F.col("before"))
        .toDF("source", "cut_range", "room")
    )
    # Whole documents are taken while more than half of the next one fits.
    inside = sized.alias("d").join(
        cuts.alias("c"),
        F.col("d.source").eqNullSafe(F.col("c.source")) & (_range("d.mix_key") == F.col("c.cut_range")),
    )
    order = Window.partitionBy("d.source").orderBy("d.mix_key")
    ends = (
        inside.withColumn("half", F.sum("d.size").over(order) - F.col("d.size") / 2)
        .groupBy("c.source", "cut_range")
        .agg(F.max(F.when(F.col("half") <= F.col("room"), F.col("d.mix_key"))).alias("cut_key"))
    )
    found = {r["source"]: (r["cut_range"], r["cut_key"]) for r in ends.collect()}
    whole = spark.createDataFrame(
        [(*row[:4], *found.get(row[0], (None, None))) for row in rows],
        "source string, source_size long, target double, epochs int, cut_range long, cut_key long",
    )
    return F.broadcast(whole) if len(rows) <= BROADCAST_SOURCES else whole


def _copies(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """``docs`` (``d``) with its source's plan (``p``) and the ``copies`` to take."""
    key_range = _range("d.mix_key")
    last = (key_range < F.col("p.cut_range")) | (
        (key_range == F.col("p.cut_range")) & (F.col("d.mix_key") <= F.col("p.cut_key"))
    )
    copies = F.col("p.epochs") + F.coalesce(last, F.lit(False)).cast("int")
    joined = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.withColumn("copies", copies)


def size_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``mix_key`` of every document, stored."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("mix_key"))
    return stored(sized, "sizes")


def mix_report(docs: DataFrame, seed: int = SEED, **mix) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken of it.

    Rows that agree in ``doc_id`` and text share a key and are taken alike.  Null and
    empty texts have size 0.  The same input and seed give the same mix.
    """
    sized = size_documents(docs, seed)
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return _copies(plan_mix(sized, **mix), sized).select(
        "doc_id", "d.source", "size", "source_size", "target", taken
    )


def mix(docs: DataFrame, seed: int = SEED, **mix) -> DataFrame:
    """The mixed documents, all columns kept, each as often as the mix uses it."""
    plan = plan_mix(size_documents(docs, seed), **mix)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", _key(seed).alias("mix_key"))
    return (
        _copies(plan, rows)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
