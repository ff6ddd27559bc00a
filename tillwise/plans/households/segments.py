"""K-means clustering of households on their principal components, and cluster profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from tillwise.functions.numbers import percent
from tillwise.ml.clustering import Centres, assign, kmeans
from tillwise.ml.silhouette import cluster_silhouettes, overall_silhouettes
from tillwise.operators.distributions import (
    box_stats,
    density_curves,
    histogram,
    mean_interval,
)
from tillwise.operators.grouping import value_counts
from tillwise.operators.joins import join_group_stats
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.households.features import COMPONENTS
from tillwise.sources.workspace import materialize, create_small_dataframe

OVERALL_SEGMENT = "all"

CONTINUOUS_FEATURES = ("income", "recency", "mnt_all_prods", "num_all_purchases", "age")
PROFILE_FEATURES = (
    "income",
    "recency",
    "mnt_all_prods",
    "num_deals_purchases",
    "num_web_visits_month",
    "age",
)
DISCRETE_FEATURES = (
    "education",
    "marital_status",
    "complain",
    "response",
    "kids",
    "tot_member",
    "enrollment_age",
    "most_spent_on",
)

MIN_DENSITY = 1e-12

# Number of k-means initialisations for each value of k.
KMEANS_STARTS = 8


def cluster_centres(points: DataFrame, k: int, seed: int) -> Centres:
    """Return `k` cluster centres by ascending `pc1`, or the distinct points if there are fewer than `k`."""
    coordinates = materialize(points.select(*COMPONENTS))
    clusterings = kmeans(coordinates, COMPONENTS, {k: KMEANS_STARTS}, seed)
    return (
        clusterings[k].centres
        if clusterings
        else sorted(map(list, coordinates.distinct().limit(k).collect()))
    )


def with_cluster(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a `cluster` column with the zero-based index of the nearest centre from `cluster_centres`."""
    return assign(points, COMPONENTS, {k: cluster_centres(points, k, seed)}).drop(
        "k", "squared_distance"
    )


def elbow_sweep(points: DataFrame, max_k: int, seed: int) -> DataFrame:
    """Return the within-cluster sum of squares and mean silhouette score of the best clustering for each k."""
    clusterings = kmeans(
        points, COMPONENTS, dict.fromkeys(range(1, max_k + 1), KMEANS_STARTS), seed
    )
    assignments = assign(
        points,
        COMPONENTS,
        {k: clustering.centres for k, clustering in clusterings.items()},
    )
    silhouettes = overall_silhouettes(
        cluster_silhouettes(assignments, COMPONENTS)
    ).drop("points")
    wcss_rows = [
        (k, clustering.sum_of_squares) for k, clustering in clusterings.items()
    ]
    return create_small_dataframe(
        points.sparkSession, wcss_rows, "k int, wcss double"
    ).join(silhouettes, "k")


def segment_silhouettes(clustered: DataFrame) -> DataFrame:
    """Return the household count and mean silhouette score per cluster and overall."""
    silhouettes = cluster_silhouettes(clustered.withColumn("k", lit(0)), COMPONENTS)
    metric_columns = [col("points").alias("households"), "silhouette"]
    return silhouettes.select(
        col("cluster").cast("string").alias("segment"), *metric_columns
    ).unionByName(
        overall_silhouettes(silhouettes).select(
            lit(OVERALL_SEGMENT).alias("segment"), *metric_columns
        )
    )


def _with_overall_segment(clustered: DataFrame) -> DataFrame:
    """Explode each household into two rows: one for its cluster's `segment` and one for the overall segment."""
    return clustered.withColumn(
        "segment", explode(array(col("cluster").cast("string"), lit(OVERALL_SEGMENT)))
    )


def segment_profile(clustered: DataFrame) -> DataFrame:
    """Compute count, percentage, mean with 95% CI, and box-plot statistics per segment and numeric feature."""
    long_df = unpivot_columns(
        _with_overall_segment(clustered),
        PROFILE_FEATURES,
        "feature",
        "double",
        keep=["segment"],
    )
    group_keys = ["segment", "feature"]
    means = long_df.groupBy(*group_keys).agg(
        count("*").alias("households"),
        percent(count("*"), clustered.agg(count("*")).scalar()).alias("percent"),
        *mean_interval("value"),
    )
    return means.join(
        box_stats(long_df, "value", "households", group_keys).drop("households"),
        group_keys,
    )


def segment_mix(clustered: DataFrame) -> DataFrame:
    """Count households per segment for each value of the categorical and low-cardinality numeric features."""
    return value_counts(
        _with_overall_segment(clustered),
        DISCRETE_FEATURES,
        "households",
        by=["segment"],
    )


def segment_age_density(clustered: DataFrame) -> DataFrame:
    """Estimate each cluster's age density, weighted by its share of households so the curves can be summed."""
    share = count("*") / clustered.agg(count("*")).scalar()
    cluster_shares = clustered.groupBy("cluster").agg(share.alias("share"))
    return join_group_stats(
        density_curves(clustered, "age", ["cluster"]), cluster_shares, ["cluster"]
    ).select(
        col("cluster").cast("string").alias("segment"),
        "point_no",
        col("x").alias("age"),
        (col("density") * col("share")).alias("density"),
    )


def feature_densities(features: DataFrame) -> DataFrame:
    """Estimate density curves for the continuous features, setting densities below `MIN_DENSITY` to 0."""
    curves = density_curves(
        unpivot_columns(features, CONTINUOUS_FEATURES, "feature", "double"),
        "value",
        ["feature"],
    )
    return curves.withColumn(
        "density", when(col("density") < MIN_DENSITY, 0.0).otherwise(col("density"))
    )


def feature_histograms(features: DataFrame, bins: int | None = None) -> DataFrame:
    """Compute histograms for the same features as `feature_densities`."""
    long_df = unpivot_columns(features, CONTINUOUS_FEATURES, "feature", "double")
    return histogram(long_df, "value", bins, "households", by=["feature"])
