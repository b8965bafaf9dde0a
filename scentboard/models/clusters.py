"""Cluster dogs by their performance in each search type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, lit, when

from scentboard.operators.selection import drop_null_measures, filter_named_dogs
from scentboard.sources.scratch import materialize
from scentboard.vocabulary import SEARCH_TYPES

PROFILE_COLUMNS = dict(zip(("behallare", "inomhus", "utomhus", "fordon"), SEARCH_TYPES))


def build_dog_profiles(searches: DataFrame, min_searches: int = 5) -> DataFrame:
    """Return mean points per search type for dogs with at least ``min_searches`` of each type."""

    def mean_points(search_type: str) -> Column:
        points = when(col("typ_av_sok") == search_type, col("poang"))
        return when(count(points) >= min_searches, avg(points))

    means = [
        mean_points(search_type).alias(name)
        for name, search_type in PROFILE_COLUMNS.items()
    ]
    single_searches = filter_named_dogs(searches).filter(
        col("typ_av_sok").isin(*SEARCH_TYPES)
    )
    return drop_null_measures(
        single_searches.groupBy("stamtavlenamn").agg(*means), *PROFILE_COLUMNS
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add ``cluster_no`` using k-means, numbering clusters by descending centroid score."""
    materialized = materialize(profiles, "profiles")
    # MLlib fails if k exceeds the number of distinct feature vectors.
    num_clusters = (
        materialized.select(*PROFILE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return materialized.withColumn("cluster_no", lit(0))

    features = materialized.withColumn(
        "features", array_to_vector(array(*PROFILE_COLUMNS))
    )
    model = KMeans(
        k=num_clusters, initSteps=num_clusters, seed=seed, maxIter=100, tol=1e-2
    ).fit(features)
    centroids = model.clusterCenters()
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda index: -centroids[index].sum()
    )
    cluster_no = array_position(lit(ranked_clusters), col("prediction")).cast("int") - 1
    return model.transform(features).select(
        *materialized.columns, cluster_no.alias("cluster_no")
    )
