"""Cluster municipalities by the disease mix of their residents' admissions."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.functions.aggregates import sum_where
from burdenmart.functions.codes import diagnosis_category
from burdenmart.functions.labels import disease_group
from burdenmart.operators.rows import drop_null_keys
from burdenmart.plans.records import filter_to_study, staged_admissions
from burdenmart.session import materialize, releases_scratch, run_concurrently
from burdenmart.study import SMOKING, Study

MIN_ROWS = 20
SEEDS = (1, 2, 3, 4)


@releases_scratch
def municipality_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 5, study: Study = SMOKING
) -> DataFrame:
    """Cluster municipalities with at least `MIN_ROWS` admissions by their disease group shares."""
    admissions = filter_to_study(staged_admissions(spark, data_dir), study)
    n_rows = F.sum("count")
    shares = (
        sum_where("count", F.col("disease") == disease) / n_rows
        for disease in study.diseases
    )
    profiles = materialize(
        drop_null_keys(admissions, ["munic_res", "diag_princ"])
        .groupBy("munic_res", diagnosis_category("diag_princ").alias("category"))
        .count()
        .withColumn("disease", disease_group("category", study.rules))
        .groupBy(F.col("munic_res").alias("cd_municipio"))
        .agg(n_rows.alias("n_rows"), F.array(*shares).alias("features"))
        .where(F.col("n_rows") >= MIN_ROWS)
        .sortWithinPartitions("cd_municipio")
    )
    return assign_clusters(profiles, n_clusters).drop("features")


def assign_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of several k-means runs on the `features` array.

    The number of clusters is capped at the number of distinct points, and none is left empty.
    """
    n_distinct = points.select("features").distinct().count()
    k = min(n_clusters, n_distinct)
    if k < 2:
        return points.withColumn("cluster_id", F.lit(0))
    vectors = points.withColumn("vector", array_to_vector("features"))
    column_params = {"featuresCol": "vector", "predictionCol": "cluster_id"}
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, **column_params) for seed in SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(vectors).drop("vector")
    non_empty_ids = {
        cluster_id
        for cluster_id, size in enumerate(best_model.summary.clusterSizes)
        if size
    }
    for empty_cluster_id in sorted(set(range(k)) - non_empty_ids):
        clustered = fill_empty_cluster(clustered, empty_cluster_id)
    return clustered


def fill_empty_cluster(clustered: DataFrame, empty_cluster_id: int) -> DataFrame:
    """Reassign an extreme point and its duplicates from a cluster with several distinct points."""
    (point_to_move,) = (
        clustered.groupBy("cluster_id")
        .agg(F.min("features").alias("first"), F.max("features").alias("last"))
        .where(F.col("first") != F.col("last"))
        .agg(F.max("last"))
        .first()
    )
    cluster_id = F.when(
        F.col("features") == F.lit(point_to_move), empty_cluster_id
    ).otherwise(F.col("cluster_id"))
    return clustered.withColumn("cluster_id", cluster_id)
