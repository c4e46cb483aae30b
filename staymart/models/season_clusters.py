"""Cluster listings by their seasonal demand profile with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.regression import varies
from staymart.plans.staging import dated
from staymart.sources.scratch import materialize

MONTHS = [f"m{month:02d}" for month in range(1, 13)]
_PROFILES_PER_PARTITION = 100_000


def season_profiles(monthly: DataFrame) -> DataFrame:
    """Return mean-centred average occupancy per month for listings with all twelve months."""
    monthly_means = [
        F.avg(F.when(F.col("month") == month, F.col("occupancy"))).alias(name)
        for month, name in enumerate(MONTHS, 1)
    ]
    valid_rows = dated(monthly).filter(F.col("occupancy").between(0, 1))
    complete_profiles = valid_rows.groupBy("listing_id").agg(*monthly_means).dropna()
    annual_mean = sum(map(F.col, MONTHS)) / len(MONTHS)
    return complete_profiles.withColumns(
        {name: F.col(name) - annual_mean for name in MONTHS}
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each profile a zero-based `cluster` ID."""
    materialized = materialize(profiles)
    profile_count, profiles_differ = materialized.agg(
        F.count("*"), F.greatest(*map(varies, MONTHS))
    ).first()
    if not profiles_differ:
        return materialized.withColumn("cluster", F.lit(0))
    features_df = materialized.withColumn("features", array_to_vector(F.array(*MONTHS)))
    # K-means initialisation samples by position, so partitioning and order must be deterministic.
    partitioned = features_df.repartition(
        profile_count // _PROFILES_PER_PARTITION + 1, "listing_id"
    )
    k_means = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, seed=1)
    model = k_means.fit(partitioned.sortWithinPartitions("listing_id"))
    return model.transform(features_df).drop("features")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's `listing_count` and centroid (mean profile)."""
    monthly_means = [F.avg(name).alias(name) for name in MONTHS]
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("listing_count"), *monthly_means
    )


def describe_members(clustered: DataFrame, cluster_means: DataFrame) -> DataFrame:
    """Return each listing's Euclidean `distance` to its centroid and its seasonal `amplitude`."""
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        cluster_means.select("cluster", F.struct(*MONTHS).alias("centre"))
    )
    squared_distance = sum(
        (F.col(name) - F.col("centre")[name]) ** 2 for name in MONTHS
    )
    return clustered.join(centroids, "cluster").select(
        "listing_id",
        "cluster",
        F.sqrt(squared_distance).alias("distance"),
        (F.greatest(*MONTHS) - F.least(*MONTHS)).alias("amplitude"),
    )
