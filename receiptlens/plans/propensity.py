"""Open propensity: the chance that a receipt is opened, learned from history.

Features per current receipt: brand, recipient domain (folded), amount (log
scale, with a missing flag) and the UTC hour and weekday it was sent.  The
categorical values are hashed into a fixed-width sparse vector, so no
vocabulary is gathered on the driver however many brands and domains there
are; logistic regression then trains with distributed gradient aggregation.

Receipts are split deterministically by a hash of their id: about a fifth is
held out, and ``held_out_auc`` measures ranking quality there.  Every current
receipt is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import email_domain, fold_domain
from receiptlens.operators.matching import receipts_with_tally

HASH_FEATURES = 1 << 18
HOLD_OUT_BUCKETS = 2  # of 10


@dataclass
class PropensityModel:
    model: PipelineModel
    scored: DataFrame

    def held_out_auc(self) -> float:
        held = self.scored.where(F.col("split") == "held_out")
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_raw", labelCol="label", metricName="areaUnderROC"
        )
        return evaluator.evaluate(held)


def receipt_features(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """One row per current receipt: label (opened), features and split."""
    per = receipts_with_tally(receipts, opens)
    amount = F.col("trans_amt").cast("double")
    hours = F.floor(F.unix_micros("date") / 3_600_000_000)  # since 1970 in UTC
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("id"), F.lit(""))), F.lit(10))
    return per.select(
        "id",
        F.coalesce(F.col("brand_id"), F.lit("<null>")).alias("brand"),
        F.coalesce(fold_domain(email_domain("email_address")), F.lit("<null>")).alias("domain"),
        F.coalesce(F.log1p(amount), F.lit(0.0)).alias("log_amount"),
        F.col("trans_amt").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.pmod(hours, F.lit(24)).cast("string"), F.lit("<null>")).alias("hour"),
        F.coalesce(F.pmod(F.floor(hours / 24), F.lit(7)).cast("string"), F.lit("<null>")).alias("weekday"),
        (F.col("opens") > 0).cast("double").alias("label"),
        F.when(bucket < HOLD_OUT_BUCKETS, F.lit("held_out")).otherwise(F.lit("train")).alias("split"),
    )


def train_propensity(receipts: DataFrame, opens: DataFrame, reg: float = 0.01) -> PropensityModel:
    data = receipt_features(receipts, opens)
    hasher = FeatureHasher(
        inputCols=["brand", "domain", "hour", "weekday", "log_amount", "amount_missing"],
        outputCol="features",
        numFeatures=HASH_FEATURES,
        categoricalCols=["hour", "weekday"],
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=30, regParam=reg,
        rawPredictionCol="_raw", probabilityCol="_prob", predictionCol="_pred",
    )
    model = Pipeline(stages=[hasher, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn(
        "open_probability", vector_to_array("_prob")[1]
    )
    return PropensityModel(model, scored)


def score_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Every current receipt with its opened flag and learned open probability."""
    fitted = train_propensity(receipts, opens)
    return fitted.scored.select(
        "id", "brand", "domain", (F.col("label") == 1).alias("opened"), "open_probability", "split"
    )
