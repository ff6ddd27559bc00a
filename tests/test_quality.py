"""Tests for data profiling and join key coverage of the raw sources."""

from tests.support import assert_rows_equal, read_pandas
from tillwise.plans.quality import jobs


def test_profile_matches_pandas(spark, odd_folder):
    expected = []
    for name in jobs.RAW_SOURCES:
        pdf = read_pandas(odd_folder, name)
        for column, n_distinct in pdf.nunique().items():
            n_nulls = pdf[column].isna().sum()
            expected.append(
                (
                    name,
                    column,
                    len(pdf),
                    n_nulls,
                    n_distinct,
                    n_distinct == 1,
                    pdf.duplicated().sum(),
                )
            )
    assert_rows_equal(jobs.profile_inputs(spark, odd_folder), expected)


def test_join_key_coverage_matches_set_operations(spark, odd_folder):
    expected = []
    for source, key, target in jobs.FOREIGN_KEYS:
        fk_values = read_pandas(odd_folder, source)[key].dropna()
        pk_set = set(read_pandas(odd_folder, target)[key])
        fk_set = set(fk_values)
        counts = (
            len(fk_set & pk_set),
            len(fk_set - pk_set),
            (~fk_values.isin(pk_set)).sum(),
            len(pk_set - fk_set),
        )
        expected.append((f"{source}.{key} -> {target}", *counts))
    assert_rows_equal(jobs.check_join_key_coverage(spark, odd_folder), expected)
