"""Toxicity scores by gradient-boosted trees over dense text features.

A lexicon of insulting words and word beginnings is learnt from labelled
documents.  Every text is then described by a few densities: lexicon words,
lexicon words near a second-person pronoun, capitals, punctuation and words
spelt to hide what they say.  Boosted trees turn these into a score, which
isotonic regression calibrates on labelled documents the trees have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.labels import labelled_sample
from receiptlens.llm.lexicon import Weights, describe, plain, terms
from receiptlens.llm.tables import stored, text_bytes

#: Labelled documents of either class to learn from, at most.
PER_CLASS = 4000
#: Longest lexicon; it is sent to every worker.
LEXICON_TERMS = 2000
#: Log odds of toxic documents that a lexicon term needs, as such and in standard errors.
LEAST_ODDS, LEAST_SURETY = 3.0, 2.5
#: Rejected from this score on.
TOXIC_FROM = 0.5


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_TERMS) -> dict[str, float]:
    """Terms that toxic documents use far more often than others, with their log odds.

    Counts are of documents.  A term needs three toxic documents, and log odds above
    ``LEAST_ODDS`` and above ``LEAST_SURETY`` standard errors; the ``size`` surest stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                words = {plain(w) for w in text.decode("utf-8", "replace").split()}
                counts[label].update({t for w in words if len(w) > 2 for t in terms(w)})
            found = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict(
                {"term": found, "clean": [counts[0][t] for t in found], "toxic": [counts[1][t] for t in found]}
            )

    seen = labelled.select("label", text_bytes().alias("text")).mapInArrow(count, "term string, clean long, toxic long")
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(totals) < 2:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = (
        seen.groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3")
        .select("term", odds.alias("odds"), (odds / error).alias("surety"))
        .where((F.col("surety") > LEAST_SURETY) & (F.col("odds") > LEAST_ODDS))
        .orderBy(F.desc("surety"), "term")
        .limit(size)
    )
    return {r["term"]: r["odds"] for r in best.collect()}


def features(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """``docs`` with the columns ``keep`` and an array ``features`` of the whole text."""

    @F.arrow_udf("array<double>")
    def described(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = Weights(lexicon)
        for batch in texts:
            rows = [describe(t.as_py().decode("utf-8", "replace"), weights) for t in batch]
            yield pa.array(rows, pa.list_(pa.float64()))

    return docs.select(*keep, described(text_bytes()).alias("features"))


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees over text features and their calibration.

    Without labelled documents of both classes there are no trees and every text
    scores ``base``, the share of toxic ones among the labelled.
    """

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a ``toxicity`` from 0 to 1; empty and null texts are scored too."""
        row = F.struct(*docs.columns).alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(self.base).alias("toxicity"))
        described = features(docs.select(row, "text"), self.lexicon, ["row"])
        raw = _raw_scores(self.trees, described)
        return self.calibration.transform(raw).select(
            "row", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("toxicity")
        )


def _raw_scores(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    vectors = described.withColumn("features", array_to_vector("features"))
    return trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])


def learn(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of either class.

    Three in four train the lexicon and trees, the rest calibrate.  Held-out
    documents are never read; labels that are null say nothing.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", per_class), "labelled")
    calibrates = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(4)) == 0
    train = sample.where(~calibrates)
    lexicon = learn_lexicon(train)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    base = counts.get(1, 0) / max(1, sum(counts.values()))
    described = stored(
        features(sample.withColumn("calibrates", calibrates), lexicon, ["label", "calibrates"]), "described"
    )
    if described.groupBy("calibrates", "label").count().count() < 4:
        return ToxicityModel(lexicon, None, None, base)
    gbt = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=5)
    trees = gbt.fit(described.where("not calibrates").withColumn("features", array_to_vector("features")))
    raw = _raw_scores(trees, described.where("calibrates")).select("raw", F.col("label").cast("double"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, base)
