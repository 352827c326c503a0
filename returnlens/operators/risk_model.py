"""A model of which returns end with a low CSAT score.

A Spark ML pipeline one-hot encodes reason, category, region, tier and
resolution type, adds resolution days (missing days imputed by the training
median) and fits a logistic regression. Training and evaluation are
distributed Spark jobs; the fitted model scores any returns DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("return_reason", "category", "region", "customer_tier", "resolution_type")
NUMERIC = ("resolution_days",)
LOW_CSAT_AT_MOST = 2


def model_input(returns: DataFrame) -> DataFrame:
    """Returns with the model's input columns: missing categories become a
    value of their own and days are cast to double for imputation."""
    return returns.withColumn("resolution_days_f", F.col("resolution_days").cast("double")).fillna(
        "(missing)", list(CATEGORICAL)
    )


def labelled(returns: DataFrame, low_at_most: int = LOW_CSAT_AT_MOST) -> DataFrame:
    """Returns with a known CSAT, labelled 1.0 when the score is at most ``low_at_most``."""
    return model_input(returns.where(F.col("customer_satisfaction").isNotNull())).withColumn(
        "label", (F.col("customer_satisfaction") <= low_at_most).cast("double")
    )


def build_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            Imputer(inputCols=["resolution_days_f"], outputCols=["resolution_days_imp"], strategy="median"),
            VectorAssembler(inputCols=encoded + ["resolution_days_imp"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )


def fit_csat_risk(returns: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the low-CSAT model on all labelled returns."""
    return build_pipeline(reg_param).fit(labelled(returns))


def score_csat_risk(model: PipelineModel, returns: DataFrame) -> DataFrame:
    """``return_id, low_csat_probability`` for every return row."""
    scored = model.transform(model_input(returns))
    return scored.select("return_id", vector_to_array("probability")[1].alias("low_csat_probability"))


def csat_risk_model(returns: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit on a hashed training split and report held-out quality, as one row.

    Columns: train_rows, test_rows, low_csat_rate (share of low scores in the
    test rows), auc (area under the ROC curve), accuracy at a 0.5 threshold,
    and the accuracy of always predicting the majority class, for comparison.
    The labelled input is pruned to the model's columns, spread over at least
    as many partitions as there are cores (every optimiser iteration is a
    pass over it), and persisted once, since every pipeline stage and each
    iteration reads it.
    """
    columns = ["return_id", *CATEGORICAL, "resolution_days_f", "label"]
    data = labelled(returns).select(*columns)
    cores = returns.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() < cores:
        data = data.repartition(cores)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Split by return, so that repeats of one return never stand on both sides.
        held_out = F.pmod(F.xxhash64("return_id", F.lit(seed)), F.lit(1000)) < round(test_fraction * 1000)
        train, test = data.where(~held_out), data.where(held_out)
        model = build_pipeline().fit(train)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
        stats = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg("label").alias("low_csat_rate"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).collect()[0]
        train_rows = train.count()
    finally:
        data.unpersist()
    rate = stats["low_csat_rate"]
    row = (train_rows, stats["test_rows"], rate, float(auc), stats["accuracy"],
           None if rate is None else max(rate, 1 - rate))
    schema = ("train_rows long, test_rows long, low_csat_rate double, auc double, accuracy double, "
              "majority_accuracy double")
    return returns.sparkSession.createDataFrame([row], schema)
