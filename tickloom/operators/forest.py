"""Random-forest direction classifier on MLlib.

MLlib draws bootstrap samples and feature subsets per partition, so the same
seed gives the same forest only for the same partitioning. Training rows are
therefore hash-partitioned by their key into a count fixed by the row count and
sorted within partitions before fitting: a rerun, or another job training on the
same rows, gets the same trees.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint_root

FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "seed": 42, "impurity": "gini",
                 "featureSubsetStrategy": "sqrt", "bootstrap": True, "subsamplingRate": 1.0}
# Execution settings, not model settings: split more nodes per pass over the
# data and keep each row's node ids cached between levels (checkpointed every
# 10 iterations to the session's checkpoint folder).
EXECUTION_PARAMS = {"maxMemoryInMB": 1024, "cacheNodeIds": True, "checkpointInterval": 10}
ROWS_PER_PARTITION = 200_000


def training_layout(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    parts = max(8, math.ceil(n_rows / ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, key: str, n_rows: int, features: str = "features",
               label: str = "label", **overrides) -> RandomForestClassificationModel:
    """Fit on rows with an array ``features`` column and an integer ``label``."""
    params = {**FOREST_PARAMS, **EXECUTION_PARAMS, **overrides}
    rows = training_layout(train.select(key, array_to_vector(features).alias("_features"),
                                        F.col(label).cast("double").alias("_label")), key, n_rows)
    checkpoint_root(train.sparkSession)
    rf = RandomForestClassifier(featuresCol="_features", labelCol="_label", **params)
    return rf.fit(rows)


def predict(model: RandomForestClassificationModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``probability`` (array of class shares averaged over trees) and
    ``prediction`` (the most probable class, ties to the smaller one)."""
    scored = model.transform(df.withColumn("_features", array_to_vector(features)))
    return scored.withColumn("probability", vector_to_array("probability")) \
        .withColumn("prediction", F.col("prediction").cast("int")) \
        .drop("_features", "rawPrediction")
