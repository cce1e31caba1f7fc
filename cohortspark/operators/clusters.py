"""Grouping patients by the set of conditions they have."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.patient import PATIENT_KEY
from ..sources.storage import save_parquet
from .pasc import definition_categories

STARTS = 12


def condition_clusters(onsets: DataFrame, path: str, k: int = 4, starts: int = STARTS) -> DataFrame:
    """Patients of ``onsets`` (one row per patient and ``ccsr_category``) in ``k`` clusters, the largest numbered 1.

    Columns: ``site, patid, syn_pt_id, categories, cluster``.  With fewer than ``k``
    different sets of conditions, each set is a cluster.

    k-means over vectors with a 1 for each condition a patient has.  Patients with
    equal sets count as one weighted vector, so the passes run over the different
    sets, saved under ``path``.  A single run of k-means can end in a poor grouping:
    the closest of ``starts`` runs is taken.
    """
    patients = save_parquet(
        onsets.groupBy(*PATIENT_KEY, "syn_pt_id").agg(F.array_sort(F.collect_set("ccsr_category")).alias("categories")),
        f"{path}/patients",
    )
    sets = save_parquet(patients.groupBy("categories").agg(F.count(F.lit(1)).alias("n")), f"{path}/sets")
    if sets.count() <= k:
        grouped = sets.withColumn("_group", F.row_number().over(Window.orderBy("categories")))
    else:
        names = definition_categories(onsets)
        has = [F.array_contains("categories", name).cast("double") for name in names]
        vectors = sets.withColumn("_vector", array_to_vector(F.array(*has))).persist()
        try:
            fits = [
                KMeans(k=k, featuresCol="_vector", predictionCol="_group", weightCol="n", seed=seed, maxIter=100, tol=1e-6)
                .fit(vectors) for seed in range(starts)
            ]
            full = [fit for fit in fits if min(fit.summary.clusterSizes) > 0 and len(fit.clusterCenters()) == k]
            grouped = save_parquet(
                min(full, key=lambda fit: fit.summary.trainingCost).transform(vectors).drop("_vector"), f"{path}/grouped"
            )
        finally:
            vectors.unpersist()
    by_size = Window.orderBy(F.desc("_size"), "_group")
    numbers = grouped.groupBy("_group").agg(F.sum("n").alias("_size")).withColumn("cluster", F.row_number().over(by_size))
    clusters = grouped.join(F.broadcast(numbers), "_group").select("categories", "cluster")
    return patients.join(clusters, "categories").select(*PATIENT_KEY, "syn_pt_id", "categories", "cluster")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Per cluster and category found in it: the cluster's patients, and the share of them with the category."""
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_patients"))
    held = clustered.select("cluster", F.explode("categories").alias("ccsr_category")).groupBy("cluster", "ccsr_category")
    return held.agg(F.count(F.lit(1)).alias("n_with_category")).join(F.broadcast(sizes), "cluster").select(
        "cluster", "n_patients", "ccsr_category", (F.col("n_with_category") / F.col("n_patients")).alias("share")
    )
