"""K-means clustering of locations by climate."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.values import is_finite, drop_missing, total
from skyledger.schemas import INT, DOUBLE, columns
from skyledger.session import materialize, create_local_df
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

FEATURES = ["avg_temp", "sd_temp", "avg_precip"]

# Arrays are in FEATURES order. Features are standardized as (value - shift) * factor; centroids use that scale.
MODEL = Table(
    "climate_groups",
    columns(
        climate_group=INT,
        centre=ArrayType(DOUBLE),
        shift=ArrayType(DOUBLE),
        factor=ArrayType(DOUBLE),
    ),
)

_CONSTANT_FEATURE_THRESHOLD = 1e-9


def build_climate_features(daily: DataFrame, min_days: int = 180) -> DataFrame:
    """Compute climate features for each location with data on at least ``min_days`` distinct dates."""
    return (
        drop_missing(daily, "location_name", "temp_mean", "precip_total")
        .groupBy("location_name")
        .agg(
            F.avg("temp_mean").alias("avg_temp"),
            F.stddev_pop("temp_mean").alias("sd_temp"),
            F.avg("precip_total").alias("avg_precip"),
            F.count_distinct("obs_date").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]


def fit(features_df: DataFrame, num_clusters: int = 6, seed: int = 1) -> DataFrame:
    """Fit the scaling parameters and up to ``num_clusters`` centroids. Empty input yields an empty model."""
    spark = features_df.sparkSession
    features_df = features_df.filter(is_finite(total(map(F.col, FEATURES))))
    means, stddevs = features_df.select(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    if None in means:
        return create_local_df(spark, [], MODEL.schema)
    scales = [
        1 / stddev if stddev > _CONSTANT_FEATURE_THRESHOLD else 0.0
        for stddev in stddevs
    ]
    vectors_df = features_df.select(
        array_to_vector(F.array(*_scale_features(means, scales))).alias("features")
    )
    # Unlike the default solver, the row solver handles having fewer distinct points than clusters.
    centroids = (
        KMeans(k=num_clusters, maxIter=300, tol=1e-3, seed=seed, solver="row")
        .fit(vectors_df)
        .clusterCenters()
    )
    # Number clusters from coldest to warmest so that their IDs stay comparable across refits.
    rows = [
        (cluster_id, centroid, means, scales)
        for cluster_id, centroid in enumerate(sorted(np.array(centroids).tolist()))
    ]
    return create_local_df(spark, rows, MODEL.schema).coalesce(1)


def predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each location to the ``climate_group`` with the nearest centroid."""
    candidates = [
        F.struct(
            total(
                (value - coord) ** 2
                for value, coord in zip(_scale_features(means, scales), centroid)
            ).alias("distance"),
            F.lit(cluster_id).alias("group"),
        )
        for cluster_id, centroid, means, scales in model.collect()
    ]
    nearest_cluster = (
        F.array_min(F.array(*candidates))["group"]
        if candidates
        else F.lit(None).cast("int")
    )
    return features_df.withColumn("climate_group", nearest_cluster)


def train(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Fit and save the model, and return each location's features and cluster assignment."""
    features_df = materialize(build_climate_features(daily))
    return predict(features_df, warehouse.replace(MODEL, fit(features_df)))
