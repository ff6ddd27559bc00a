"""Tests for household PCA, clustering and segment profiles against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    export_csv,
    read_pandas,
    to_sorted_rows,
    session_settings,
    to_pandas,
    write_tables,
)
from tillwise.plans.households import jobs, segments
from tillwise.sources.tables import MULTILINE_SETTING

PCA_COLUMNS = ["pc1", "pc2"]


@pytest.fixture(scope="module")
def published(spark, odd_folder, tmp_path_factory):
    """Run the segmentation job on a TSV export and return its output folder."""
    input_folder = export_csv(
        spark,
        odd_folder,
        tmp_path_factory.mktemp("input"),
        ["households"],
        extension="tsv",
    )
    output_folder = tmp_path_factory.mktemp("output")
    # Multiline parsing is needed because one enrolment date in odd_folder has a trailing newline.
    with session_settings(spark, {MULTILINE_SETTING: "households"}):
        jobs.household_segments(spark, input_folder, str(output_folder))
    return output_folder


@pytest.fixture(scope="module")
def clustered(published) -> pd.DataFrame:
    return read_pandas(published, "household_segments")


def _segments(clustered: pd.DataFrame) -> list[tuple[str, pd.DataFrame]]:
    return [
        ("all", clustered),
        *[(str(cluster), members) for cluster, members in clustered.groupby("cluster")],
    ]


def test_households_with_invalid_dates_are_reported(spark, odd_folder, tmp_path):
    valid_ids = to_pandas(
        jobs.household_features(spark, odd_folder, str(tmp_path))
    ).household_id
    rejected_ids = read_pandas(tmp_path, "unreadable_dates").household_id
    assert len(rejected_ids) > 0 and sorted([*valid_ids, *rejected_ids]) == sorted(
        read_pandas(odd_folder, "households").household_id
    )


def test_principal_components_match_eigendecomposition(spark, odd_folder):
    scaled = (
        run_sql_definition(odd_folder, "household_scaled_features")
        .pivot(index="household_id", columns="feature")
        .value
    )
    eigenvectors = np.linalg.eigh(np.cov(scaled.T))[1][:, [-1, -2]]
    expected = (scaled - scaled.mean()) @ (
        eigenvectors * np.sign(eigenvectors[scaled.columns.get_loc("tot_member")])
    )
    actual = (
        to_pandas(jobs.household_components(spark, odd_folder))
        .set_index("household_id")
        .sort_index()
    )
    assert actual.values == pytest.approx(expected.values, abs=1e-9)


def test_clusters_are_near_optimal_and_ordered_by_centroid(clustered):
    points = clustered[PCA_COLUMNS].values
    labels = clustered.cluster.values
    centroids = brute_force.cluster_means(points, labels)
    assert sorted(set(labels)) == [0, 1, 2, 3] and centroids.tolist() == sorted(
        centroids.tolist()
    )
    assert (
        np.mean(
            brute_force.pairwise_distances(points, centroids).argmin(axis=1) == labels
        )
        >= 0.99
    )
    assert np.sum(
        (points - centroids[labels]) ** 2
    ) <= 1.05 * brute_force.best_kmeans_inertia(points, 4)


def test_source_profile_reports_nulls_constant_columns_and_duplicates_across_ids(
    published, odd_folder
):
    profile = read_pandas(published, "source_profile").set_index("column_name")
    raw_df = read_pandas(odd_folder, "households")
    assert profile.null_count["income"] == raw_df.income.isna().sum()
    assert set(profile.index[profile.is_constant]) == {
        "complain",
        "z_cost_contact",
        "z_revenue",
    }
    assert set(profile.repeated_rows) == {
        raw_df.drop(columns="household_id").duplicated().sum()
    }


def test_silhouette_scores_match_pairwise_reference(spark, odd_folder, clustered):
    expected = clustered.assign(
        silhouette=brute_force.silhouette_scores(
            clustered[PCA_COLUMNS].values, clustered.cluster.values
        )
    )
    actual = to_pandas(jobs.household_silhouette(spark, odd_folder)).set_index(
        "segment"
    )
    assert len(actual) == 5
    for segment, members in _segments(expected):
        assert tuple(actual.loc[segment]) == pytest.approx(
            (len(members), members.silhouette.mean()), abs=0.01
        )


def test_elbow_sweep_wcss_is_decreasing_and_near_optimal(spark, odd_folder, clustered):
    sweep = (
        to_pandas(jobs.household_elbow_sweep(spark, odd_folder, max_k=6))
        .set_index("k")
        .sort_index()
    )
    points = clustered[PCA_COLUMNS].values
    assert (
        list(sweep.index) == [1, 2, 3, 4, 5, 6] and sweep.wcss.is_monotonic_decreasing
    )
    assert sweep.wcss[1] == pytest.approx(np.sum(points**2)) and np.isnan(
        sweep.silhouette[1]
    )
    for k in range(2, 7):
        assert sweep.wcss[k] <= 1.1 * brute_force.best_kmeans_inertia(points, k)
    expected_silhouette = brute_force.silhouette_scores(
        points, clustered.cluster.values
    ).mean()
    assert sweep.silhouette[4] == pytest.approx(expected_silhouette, abs=0.01)


def test_segment_profile_matches_cluster_statistics(
    spark, odd_folder, clustered, tmp_path
):
    expected_stats, expected_frequencies = [], []
    for segment, members in _segments(clustered):
        n = len(members)
        for feature in segments.PROFILE_FEATURES:
            x = members[feature].astype(float)
            q1, median, q3 = np.percentile(x, [25, 50, 75])
            inliers = x[x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
            margin = 1.96 * x.std() / np.sqrt(n)
            boxplot_stats = (
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                n - len(inliers),
            )
            mean_with_ci = (x.mean(), x.mean() - margin, x.mean() + margin)
            expected_stats.append(
                (
                    segment,
                    feature,
                    n,
                    100 * n / len(clustered),
                    *mean_with_ci,
                    *boxplot_stats,
                )
            )
        for feature in segments.DISCRETE_FEATURES:
            counts = members[feature].value_counts()
            expected_frequencies += [
                (segment, feature, str(value), count, 100 * count / n)
                for value, count in counts.items()
            ]

    assert_rows_equal(
        jobs.household_segment_profile(spark, odd_folder, str(tmp_path)), expected_stats
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/household_segment_mix"), expected_frequencies
    )

    kde = read_pandas(tmp_path, "household_segment_age_density").query("segment == '0'")
    ages = clustered.age[clustered.cluster == 0]
    bandwidth = ages.std() * len(ages) ** -0.2
    kernels = np.exp(
        -((np.subtract.outer(kde.age.values, ages.values) / bandwidth) ** 2) / 2
    )
    assert len(kde) == 200
    assert kde.density.values == pytest.approx(
        kernels.sum(axis=1) / len(clustered) / bandwidth / np.sqrt(2 * np.pi)
    )


def test_new_households_are_assigned_to_saved_segments_without_changing_centroids(
    spark, odd_folder, tmp_path
):
    assignments = jobs.household_segment_assign(
        spark, odd_folder, str(tmp_path / "saved")
    )
    actual = to_pandas(assignments).set_index("household_id").sort_index()
    enrollment_years = (
        2023
        - run_sql_definition(odd_folder, "household_features")
        .set_index("household_id")
        .enrollment_age
    )
    assert (
        actual.is_new.to_dict() == (enrollment_years >= 2014).to_dict()
        and 0 < actual.is_new.mean() < 1
    )

    def write_subset(is_new: bool) -> str:
        rows = pq.read_table(f"{odd_folder}/households.parquet").to_pylist()
        (folder := tmp_path / str(is_new)).mkdir()
        subset = [
            row for row in rows if actual.is_new.get(row["household_id"]) == is_new
        ]
        return write_tables(folder, {"households": subset})

    existing = (
        to_pandas(jobs.household_segments(spark, write_subset(False)))
        .set_index("household_id")
        .sort_index()
    )
    assert actual.loc[existing.index, existing.columns].values == pytest.approx(
        existing.values, abs=1e-9
    )
    centroids = brute_force.cluster_means(
        existing[PCA_COLUMNS].values, existing.cluster.values
    )
    assert actual.distance.values == pytest.approx(
        brute_force.pairwise_distances(actual[PCA_COLUMNS].values, centroids).min(1),
        abs=0.01,
    )

    new_assignments = jobs.household_segment_assign(
        spark, write_subset(True), model_folder=str(tmp_path / "saved")
    )
    assert_rows_equal(new_assignments, to_sorted_rows(assignments.where("is_new")))


def test_segment_assignment_handles_empty_input(spark, empty_folder):
    assert jobs.household_segment_assign(spark, empty_folder).isEmpty()


def test_fewer_distinct_points_than_clusters(spark):
    points = spark.range(6).selectExpr("double(id % 2) AS pc1", "0D AS pc2")
    assert_rows_equal(
        segments.with_cluster(points, k=4, seed=0), [(0.0, 0.0, 0), (1.0, 0.0, 1)] * 3
    )
