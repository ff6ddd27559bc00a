"""Job entry points for household segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from tillwise.concurrency import run_concurrently
from tillwise.operators.profiling import describe_numeric, profile_columns
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.households import features, segments
from tillwise.plans.households.features import COMPONENTS, ID, Plane, Scaling
from tillwise.plans.households.segmentation import Segmentation
from tillwise.sources.output import Output
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import materialize

HOUSEHOLDS = "households"

# Fixed reference year for ages, so results don't depend on the run date.
AS_OF_YEAR = 2023
NEW_SINCE_YEAR = 2014
CLUSTERS = 4
SEED = 42


def _load_features(
    spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    return features.household_features(
        read_table(spark, folder, HOUSEHOLDS), as_of_year
    )


def _load_pca_points(spark: SparkSession, folder: str) -> DataFrame:
    features_df = materialize(_load_features(spark, folder))
    return Plane.learn(features_df).project(features_df)


def _cluster_households(spark: SparkSession, folder: str, clusters: int) -> DataFrame:
    return segments.with_cluster(_load_pca_points(spark, folder), clusters, SEED)


def household_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every numeric column of the raw campaign table."""
    households = read_table(spark, folder, HOUSEHOLDS).drop(ID)
    return describe_numeric(
        households, [column for column, dtype in households.dtypes if dtype != "string"]
    )


def household_features(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Write each household's 16 features. Households with invalid enrolment dates go to `unreadable_dates`."""
    tables = {
        "household_features": _load_features(spark, folder, as_of_year),
        "unreadable_dates": features.unreadable_dates(
            read_table(spark, folder, HOUSEHOLDS)
        ),
    }
    return Output.at(spark, output_folder).write_all(tables)["household_features"]


def household_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded features scaled to [0, 1], with one row per household and feature."""
    features_df = materialize(_load_features(spark, folder))
    return unpivot_columns(
        features_df,
        Scaling.learn(features_df).columns(),
        "feature",
        "double",
        keep=[ID],
    )


def household_components(spark: SparkSession, folder: str) -> DataFrame:
    """Project each household onto the first two principal components."""
    return _load_pca_points(spark, folder).select(ID, *COMPONENTS)


def household_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate density curves for income, recency, spend, purchases and age."""
    return segments.feature_densities(_load_features(spark, folder))


def household_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Count households in equal-width bins of income, recency, spend, purchases and age."""
    return segments.feature_histograms(_load_features(spark, folder))


def household_elbow_sweep(
    spark: SparkSession, folder: str, max_k: int = 10
) -> DataFrame:
    """Compute the elbow and silhouette metrics used to choose the number of segments."""
    return segments.elbow_sweep(
        materialize(_load_pca_points(spark, folder).select(*COMPONENTS)), max_k, SEED
    )


def household_segments(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Write each household's features and cluster, along with the `source_profile` of the raw table."""
    output = Output.at(spark, output_folder)
    segments_df, _ = run_concurrently(
        spark,
        lambda: output.write(
            "household_segments", _cluster_households(spark, folder, clusters)
        ),
        lambda: output.write(
            "source_profile",
            profile_columns(read_table(spark, folder, HOUSEHOLDS).drop(ID)),
        ),
    )
    return segments_df.select(ID, *COMPONENTS, "cluster")


def household_segment_assign(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    model_folder: str | None = None,
    new_since_year: int = NEW_SINCE_YEAR,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Assign all households, including newly enrolled ones, to saved segments and write `household_assignments`.

    The model is loaded from `model_folder`. If none is given, a model is first fitted on the households that
    enrolled before `new_since_year` and saved to the output folder.
    """
    output = Output.at(spark, output_folder)
    households = read_table(spark, folder, HOUSEHOLDS)
    if model_folder is None:
        train_households = households.filter(
            year(features.enrolment_date()) < new_since_year
        )
        Segmentation.fit(train_households, AS_OF_YEAR, clusters, SEED).save(output)
    model = Segmentation.load(Output(spark, model_folder or output.folder))
    is_new = (model.as_of_year - col("enrollment_age") >= new_since_year).alias(
        "is_new"
    )
    assignments = model.place(households).select(
        ID, is_new, *COMPONENTS, "cluster", "distance"
    )
    return output.write("household_assignments", assignments)


def household_silhouette(
    spark: SparkSession, folder: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Compute the mean silhouette score per segment and overall."""
    return segments.segment_silhouettes(_cluster_households(spark, folder, clusters))


def household_segment_mix(
    spark: SparkSession, folder: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Break down each segment by education, family composition, campaign response and top product group."""
    return segments.segment_mix(_cluster_households(spark, folder, clusters))


def household_segment_profile(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Write the per-segment numeric profile, category distribution and age density tables."""
    clustered = _cluster_households(spark, folder, clusters)
    tables = {
        "household_segment_profile": segments.segment_profile(clustered),
        "household_segment_mix": segments.segment_mix(clustered),
        "household_segment_age_density": segments.segment_age_density(clustered),
    }
    return Output.at(spark, output_folder).write_all(tables)[
        "household_segment_profile"
    ]
