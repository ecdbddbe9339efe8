"""Uplift modelling: which units gain most from treatment.

A two-model ("T-learner") estimate with Spark ML: one regression of the outcome on unit
features is fitted on control units and one on treatment units; a unit's expected
uplift is the treatment model's prediction minus the control model's. Fitting and
scoring are distributed Spark ML jobs; features are built with built-in expressions.

Features: logins in the 28 days before exposure, tenure at exposure in days (with an
indicator for a missing activation), and one-hot encodings of account language and of
the device and country recorded at first exposure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["language", "device", "location"]
NUMERIC = ["pre_logins", "tenure_days", "never_activated"]


def unit_features(units: DataFrame) -> DataFrame:
    """Numeric feature columns from the unit's exposure, activation and pre-period activity."""
    tenure = F.timestamp_diff("MICROSECOND", F.col("activated_at"), F.col("treatment_start")) / F.lit(86_400e6)
    return (units.withColumn("tenure_days", F.coalesce(tenure, F.lit(0.0)))
            .withColumn("never_activated", F.col("activated_at").isNull().cast("double"))
            .withColumn("pre_logins", F.col("pre_logins").cast("double"))
            .fillna("unknown", CATEGORICAL))


def feature_pipeline(label: str, reg_param: float = 0.1) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=label, regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_uplift(units: DataFrame, label: str = "logins"):
    """Fit the control and treatment outcome models; returns ``(control_model, treatment_model)``."""
    feats = unit_features(units).withColumn(label, F.col(label).cast("double"))
    control = feature_pipeline(label).fit(feats.where(F.col("role") == "control"))
    treatment = feature_pipeline(label).fit(feats.where(F.col("role") == "treatment"))
    return control, treatment


def score_uplift(units: DataFrame, models, keys: list[str] = ("experiment_group", "user_id")) -> DataFrame:
    """Per unit: predicted outcome under control and under treatment, and their difference."""
    control, treatment = models
    # Both models score the same row in turn; each adds its own columns, which the next must not find.
    rows = unit_features(units)
    kept = rows.columns
    rows = control.transform(rows).select(*kept, F.col("prediction").alias("predicted_control"))
    rows = treatment.transform(rows).withColumnRenamed("prediction", "predicted_treatment")
    return rows.select(*keys, "predicted_control", "predicted_treatment",
                       (F.col("predicted_treatment") - F.col("predicted_control")).alias("uplift"))
