"""Test operators against reference calculations, using multiple partitions to mimic a cluster."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_rows_equal, physical_plan, to_sorted_rows, to_pandas
from tillwise.operators import (
    association,
    distributions,
    grouping,
    joins,
    profiling,
    quantiles,
    ranking,
    running,
)
from tillwise.sources.workspace import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return skewed data with a hot key, a null group, a single-row group, tied values and extreme outliers."""
    rng = np.random.default_rng(0)
    groups = (
        ["hot"] * 600
        + [None] * 90
        + ["alone"]
        + [f"g{index % 30}" for index in range(209)]
    )
    return pd.DataFrame(
        {"id": range(900), "grp": groups, "x": np.floor(rng.standard_cauchy(900) * 20)}
    )


@pytest.fixture
def rows(spark, frame):
    return create_small_dataframe(
        spark, frame.values, "id bigint, grp string, x double"
    ).repartition(5)


def _groups(frame: pd.DataFrame):
    return [
        (None if pd.isna(key) else key, group)
        for key, group in frame.groupby("grp", dropna=False)
    ]


def test_running_totals_accumulate_across_partitions(rows, frame):
    expected = []
    for key, group in _groups(frame[::-1]):
        expected += [
            (row_id, key, x, running_total, group.x.sum())
            for row_id, x, running_total in zip(group.id, group.x, group.x.cumsum())
        ]
    assert_rows_equal(
        running.running_totals(rows, ["x"], [desc("id")], by=["grp"]), expected
    )


def test_row_number_without_grouping_keys(rows):
    assert_rows_equal(
        running.with_row_number(rows.select("id"), "place", ["id"]),
        [(row_id, row_id + 1) for row_id in range(900)],
    )


def test_box_stats_are_exact(rows, frame):
    expected = []
    for key, group in _groups(frame):
        q1, median, q3 = np.percentile(group.x, [25, 50, 75])
        inliers = group.x[group.x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        expected.append(
            (
                key,
                len(group),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(group) - len(inliers),
            )
        )
    assert_rows_equal(distributions.box_stats(rows, "x", "n", by=["grp"]), expected)


def test_exact_edges_are_order_statistics(rows, frame):
    expected = {
        column: [sorted(frame[column])[k * 899 // 5] for k in (1, 2, 3, 4)]
        for column in ("id", "x")
    }
    assert quantiles.exact_edges(rows, ["id", "x"], 5) == expected


def test_duplicate_edges_leave_bins_empty(spark):
    assert_rows_equal(
        spark.range(1, 4).select("id", quantiles.quantile_bin("id", [1, 1, 1, 2])),
        [(1, 1), (2, 4), (3, 5)],
    )


def test_density_curves_match_exact_gaussian_kde(rows, frame):
    expected = []
    for key, group in _groups(frame[frame.grp != "alone"]):
        bandwidth = group.x.std() * len(group) ** -0.2
        grid = np.linspace(group.x.min(), group.x.max(), 50)
        kernels = np.exp(
            -((np.subtract.outer(grid, group.x.values) / bandwidth) ** 2) / 2
        )
        expected += zip(
            [key] * 50,
            range(50),
            grid,
            kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi),
        )
    assert_rows_equal(
        distributions.density_curves(rows, "x", ["grp"], points=50), expected
    )


def test_histogram_includes_last_edge_and_pads_single_value_range(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1), ("a", 3), ("a", 4), ("a", None), ("b", 7)],
        "grp string, x int",
    )
    expected = [("a", 0, 1.0, 2.0, 1), ("a", 1, 2.0, 3.0, 0), ("a", 2, 3.0, 4.0, 2)]
    expected += [
        (
            "b",
            bin_index,
            6.5 + bin_index / 3,
            6.5 + (bin_index + 1) / 3,
            int(bin_index == 1),
        )
        for bin_index in range(3)
    ]
    assert_rows_equal(distributions.histogram(df, "x", 3, "n", by=["grp"]), expected)


def test_automatic_bins_match_numpy(spark):
    values = np.random.default_rng(0).normal(size=2_000)
    counts, edges = np.histogram(values, "auto")
    actual_df = distributions.histogram(
        create_small_dataframe(spark, zip(values), "x double"), "x", None, "n"
    )
    assert_rows_equal(actual_df, zip(range(len(counts)), edges, edges[1:], counts))


def test_group_modes_ignore_nulls_and_break_ties_by_lowest_value(spark):
    values = [
        (1, 12, "b"),
        (1, 1, "a"),
        (1, 12, None),
        (1, None, None),
        (2, None, None),
    ]
    df = create_small_dataframe(spark, values, "key int, month int, name string")
    actual_df = grouping.group_modes(
        df, ["key"], {"usual_month": "month", "usual_name": "name"}, {"names": "name"}
    )
    assert_rows_equal(actual_df, [(1, 12, "a", 2), (2, None, None, 0)])


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2, "late"), (1, 1, None), (1, 1, None)],
        "key int, turn int, note string",
    )
    assert_rows_equal(grouping.first_per_key(df, ["key"], ["turn"]), [(1, 1, None)])


def test_ties_are_kept_by_max_per_group_and_ranked_equally(spark):
    values = [(None, "a", 5), (None, "b", 5), (None, "c", 2), ("x", "d", 1)]
    counts_df = create_small_dataframe(spark, values, "grp string, v string, n int")
    assert_rows_equal(
        ranking.keep_max_per_group(counts_df, "n", ["grp"]).select("v"), "abd"
    )
    assert_rows_equal(
        ranking.rank_by_count(counts_df, "n", "rank", ["grp"]).select("v", "rank"),
        zip("abcd", (1, 1, 3, 1)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, rows, how):
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("g1", 3), ("absent", 4), (None, 5)],
        "grp string, found int",
    )
    salt_buckets = joins.hot_key_splits(rows, "grp", rows_per_split=20)
    assert salt_buckets == {"hot": 30}

    joined_df = joins.salted_join(rows, lookup_df, ["grp"], salt_buckets, how)
    assert_rows_equal(joined_df, to_sorted_rows(rows.join(lookup_df, "grp", how)))
    partition_ids = (
        to_pandas(joined_df.withColumn("task", spark_partition_id()))
        .query("grp == 'hot'")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


@pytest.mark.parametrize("max_rows, is_broadcast", [(33, True), (32, False)])
def test_group_stats_are_broadcast_only_within_row_limit(rows, max_rows, is_broadcast):
    joined_df = joins.join_group_stats(
        rows, joins.broadcast_if_small(rows.groupBy("grp").count(), max_rows), ["grp"]
    )
    assert (
        "BroadcastHashJoin" in physical_plan(joined_df)
    ) == is_broadcast and joined_df.count() == 900


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full join"):
        joins.salted_join(rows, rows, ["grp"], {"hot": 2}, "full")


def test_profile_distinguishes_null_from_empty_string_and_counts_signed_zeros_once(
    spark,
):
    df = create_small_dataframe(
        spark,
        [("", 0.0, None), (None, -0.0, None), (None, 0.0, None)],
        "a string, b double, c int",
    )
    expected = [
        ("a", 3, 2, 1, True, 1),
        ("b", 3, 0, 1, True, 1),
        ("c", 3, 3, 0, False, 1),
    ]
    assert_rows_equal(profiling.profile_columns(df), expected)


def _chi_square(spark, counts, **options):
    observations = [
        (row, column)
        for row, row_counts in enumerate(counts)
        for column, count in enumerate(row_counts)
        for _ in range(count)
    ]
    outcomes = {
        f"outcome_{column}": col("outcome") == column
        for column in range(len(counts[0]))
    }
    contingency_df = association.contingency_table(
        create_small_dataframe(spark, observations, "grp int, outcome int"),
        "grp",
        outcomes,
        "n",
    )
    return association.chi_square_test(contingency_df, list(outcomes), **options)


@pytest.mark.parametrize(
    "counts, yates, statistic, degrees, p_value",
    [
        ([[30, 20], [20, 30]], True, 3.24, 1, 0.071861),
        ([[30, 20], [20, 30]], False, 4.0, 1, 0.045500),
        ([[5, 5], [5, 6]], True, 0.0, 1, 1.0),
        ([[10, 0], [5, 5], [0, 10]], True, 20.0, 2, math.exp(-10)),
    ],
)
def test_chi_square_known_answers(spark, counts, yates, statistic, degrees, p_value):
    result = _chi_square(spark, counts, yates=yates)
    assert result.degrees_of_freedom == degrees
    assert (result.statistic, result.p_value) == pytest.approx(
        (statistic, p_value), rel=1e-5
    )


@pytest.mark.parametrize("counts", [[[3, 4], [0, 0]], [[3, 0], [4, 0]]])
def test_chi_square_requires_two_groups_and_both_outcomes(spark, counts):
    assert _chi_square(spark, counts) is None


@pytest.mark.parametrize(
    "degrees, critical_value", [(1, 3.8415), (2, 5.9915), (5, 11.0705), (100, 124.3421)]
)
def test_p_value_at_tabulated_critical_values(degrees, critical_value):
    assert association.ChiSquare(critical_value, degrees).p_value == pytest.approx(
        0.05, abs=1e-5
    )
    assert association.ChiSquare(5_000.0, degrees).p_value == 0


def test_weight_of_evidence_known_answers(spark):
    values = [("A", 0)] * 3 + [("A", 1), (None, 0)] + [(None, 1)] * 3
    df = create_small_dataframe(spark, values, "mixed string, bad_row int").withColumn(
        "pure", col("bad_row")
    )
    woe_df = association.weight_of_evidence(df, ["mixed", "pure"], "bad_row").select(
        "value", "woe"
    )
    assert_rows_equal(
        woe_df, [("A", math.log(3)), (None, -math.log(3)), ("0", 0.0), ("1", 0.0)]
    )
    information_value_df = association.information_value(
        df, ["mixed", "pure"], "bad_row"
    )
    assert_rows_equal(information_value_df, [("mixed", 1.098612), ("pure", 0.0)])
