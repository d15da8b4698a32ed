"""Negotiated-rate prediction from code, canonical payer, hospital file and setting.

A Spark ML pipeline: the four categorical inputs are hashed into one sparse vector
(``FeatureHasher``, no driver-side vocabulary), and a linear model is fit on the log of the
rate with distributed L-BFGS. Rows are split into training and held-out sets by a hash of
their content, so the split does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.text import decimal_text

FEATURES = ["code", "payer_match", "source_file", "setting"]
HELD_OUT_PERCENT = 20


def rate_rows(standardized: DataFrame) -> DataFrame:
    """(code, payer_match, source_file, setting, rate, split) for CPT rows with a numeric
    negotiated dollar rate; ``split`` is 'train' or 'test'. A missing input is an empty text."""
    rows = standardized.select(
        *[F.lower(F.col(c)).alias(c) if c == "setting" else F.col(c) for c in FEATURES],
        F.expr(decimal_text("standard_charge_negotiated_dollar")).alias("rate"),
        "code_type",
    ).filter((F.col("code_type") == "CPT") & F.col("rate").isNotNull() & F.col("code").isNotNull()).drop("code_type")
    rows = rows.fillna("", subset=FEATURES)
    bucket = F.pmod(F.xxhash64(*FEATURES, "rate"), F.lit(100))
    return rows.withColumn("split", F.when(bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train")))


def fit_rate_model(rows: DataFrame, num_features: int = 1 << 18, reg: float = 0.01):
    """Fit the pipeline on the training rows; returns the fitted model."""
    train = rows.filter(F.col("split") == "train").withColumn("label", F.log1p("rate"))
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features,
                           categoricalCols=FEATURES)
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                          maxIter=50, standardization=False)
    return Pipeline(stages=[hasher, lr]).fit(train)


def predict_rates(model, rows: DataFrame) -> DataFrame:
    """Every row with its predicted rate (training and held-out rows alike)."""
    scored = model.transform(rows)
    return scored.select(*FEATURES, "rate", "split", F.expm1("prediction").alias("predicted_rate"))


def price_prediction(standardized: DataFrame) -> DataFrame:
    rows = rate_rows(standardized)
    return predict_rates(fit_rate_model(rows), rows)


def held_out_error(scored: DataFrame) -> DataFrame:
    """(rows, model_error, mean_error) over the held-out rows: the mean absolute error of the
    log rate as predicted, and as guessed by the training rows' mean."""
    held_out, log_rate = F.col("split") == "test", F.log1p("rate")
    mean = scored.agg(F.avg(F.when(~held_out, log_rate))).first()[0]
    return scored.where(held_out).agg(
        F.count("*").alias("rows"), F.avg(F.abs(log_rate - F.log1p("predicted_rate"))).alias("model_error"),
        F.avg(F.abs(log_rate - F.lit(mean))).alias("mean_error"))
