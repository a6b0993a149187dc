"""Learned models over the facts: yield regression, failure-step
classification and clustering of etch sensor profiles.

Features are built with one conditional aggregation per wafer run (no
pivot discovery pass) and models are Spark MLlib estimators, so training
is distributed like any other job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (Imputer, IndexToString, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.schemas import MAIN_SENSORS
from waferline.session import reliable_checkpoint

STEP_MEASURES = ([f"{s}_avg" for s in MAIN_SENSORS] + [f"{s}_max" for s in MAIN_SENSORS]
                 + ["duration_sec"])


def run_features(fact_yield: DataFrame, fact_measurements: DataFrame,
                 steps=None) -> tuple[DataFrame, list[str]]:
    """One row per wafer run with its final yield, failure reason and the
    statistics of each route step as columns ``s<k>_<measure>`` (repeated
    visits averaged, missing ones NULL).

    ``steps`` defaults to every step id of the measurements.  These are written
    out once, so that training does not repeat the joins behind them.
    """
    joined = reliable_checkpoint(
        fact_yield.join(fact_measurements.drop("batch_id"), ["dt", "wafer_id"]))
    if steps is None:
        ids = joined.select("step_id").where(F.col("step_id").isNotNull()).distinct()
        steps = sorted(row.step_id for row in ids.collect())
    cols, aggs = [], []
    for k in steps:
        for m in STEP_MEASURES:
            name = f"s{k}_{m}"
            cols.append(name)
            aggs.append(F.avg(F.when(F.col("step_id") == k, F.col(m).cast("double"))).alias(name))
    runs = joined.groupBy("dt", "wafer_id").agg(
        F.first("final_yield_percentage").alias("final_yield_percentage"),
        F.first("failure_reason_code").alias("failure_reason_code"), *aggs)
    return runs, cols


def _assembled(features: list[str]):
    imputed = [f"{c}__i" for c in features]
    return [Imputer(inputCols=features, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep")]


def _usable(df: DataFrame, features: list[str]) -> list[str]:
    """Feature columns with at least one value (the imputer cannot fill a
    column that is NULL throughout)."""
    counts = df.agg(*[F.count(c).alias(c) for c in features]).first().asDict()
    return [c for c in features if counts[c]]


def _split(runs: DataFrame, cutoff):
    cut = F.lit(_dt.date.fromisoformat(str(cutoff)))
    return runs.where(F.col("dt") <= cut), runs.where(F.col("dt") > cut)


def yield_regression(fact_yield: DataFrame, fact_measurements: DataFrame,
                     cutoff: str = "2025-03-23", seed: int = 7) -> DataFrame:
    """Predict final yield from step sensor statistics and durations.

    Trains a random forest on runs up to ``cutoff`` and predicts the later
    runs; returns ``dt, wafer_id, predicted_yield, actual_yield``.  Trees
    are grown level by level over the whole training set in parallel,
    which scales better than boosting's sequential rounds and, on this
    data, predicts better too (scrapped wafers make the error heavy-tailed).
    """
    runs, features = run_features(fact_yield, fact_measurements)
    runs = runs.where(F.col("final_yield_percentage").isNotNull())
    train, test = _split(runs, cutoff)
    features = _usable(train, features)
    model = Pipeline(stages=_assembled(features) + [
        RandomForestRegressor(featuresCol="features", labelCol="final_yield_percentage",
                              numTrees=80, maxDepth=8, seed=seed)]).fit(train)
    return (model.transform(test)
            .select("dt", "wafer_id", F.col("prediction").alias("predicted_yield"),
                    F.col("final_yield_percentage").alias("actual_yield")))


def failure_step_classifier(fact_yield: DataFrame, fact_measurements: DataFrame,
                            cutoff: str = "2025-03-23", seed: int = 7) -> DataFrame:
    """Predict which step, if any, caused a run's failure.

    A random forest on the step statistics, trained on runs up to
    ``cutoff``; predictions are always one of the training labels.
    """
    runs, features = run_features(fact_yield, fact_measurements)
    runs = runs.where(F.col("failure_reason_code").isNotNull())
    train, test = _split(runs, cutoff)
    features = _usable(train, features)
    indexer = StringIndexer(inputCol="failure_reason_code", outputCol="label",
                            handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                    maxDepth=8, seed=seed)
    model = Pipeline(stages=[indexer] + _assembled(features) + [forest]).fit(train)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_reason", labels=labels)
    return (to_text.transform(model.transform(test))
            .select("dt", "wafer_id", "predicted_reason",
                    F.col("failure_reason_code").alias("actual_reason")))


def sensor_profile_clusters(fact_measurements: DataFrame, step_name: str = "Etch",
                            k: int = 4, seed: int = 7) -> DataFrame:
    """Group ``step_name`` steps by their standardised sensor profile
    (mean, peak and spread of each main sensor, and duration) with k-means.

    Returns each step with its cluster and its distance to the cluster
    centre, to find tools or periods that behave alike (or apart).
    """
    features = ([f"{s}_{m}" for s in MAIN_SENSORS for m in ("avg", "max", "stddev")]
                + ["duration_sec"])
    steps = reliable_checkpoint(
        fact_measurements.where(F.col("step_name") == F.lit(step_name))
        .select("dt", "wafer_id", "step_id", "equipment_id",
                *[F.col(c).cast("double").alias(c) for c in features]))
    features = _usable(steps, features)
    if not features:
        raise ValueError(f"no {step_name} steps with sensor statistics")
    scaled = Pipeline(stages=_assembled(features) + [
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", k=k, seed=seed, predictionCol="cluster")]).fit(steps)
    centres = scaled.stages[-1].clusterCenters()
    out = scaled.transform(steps)
    centre = F.array(*[F.lit([float(x) for x in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("scaled"), F.element_at(centre, F.col("cluster") + 1),
                   lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("dt", "wafer_id", "step_id", "equipment_id",
                      F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
