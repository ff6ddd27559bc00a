"""Data quality checks, per-arm conversion rates and significance testing for questionnaire responses."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tillwise.operators.association import chi_square_test, contingency_table
from tillwise.operators.profiling import run_quality_checks

ARMS = ("control", "exposed")


def in_known_arm() -> Column:
    """Return whether a row belongs to one of the two arms; a null arm evaluates to false rather than null."""
    return coalesce(col("experiment").isin(*ARMS), lit(False))


def _matches_response(yes: int, no: int) -> Column:
    return (col("said_yes") == yes) & (col("said_no") == no)


def outcomes() -> dict[str, Column]:
    """Return the conditions for the two valid outcomes. Rows matching neither do not count as responders."""
    return {
        "successes": _matches_response(yes=1, no=0),
        "failures": _matches_response(yes=0, no=1),
    }


def response_checks(responses: DataFrame) -> DataFrame:
    """Count non-responses and the raw rows that fail each data quality check."""
    any_null = reduce(
        operator.or_, [col(column).isNull() for column in responses.columns]
    )
    return run_quality_checks(
        responses,
        {
            "any_null": count_if(any_null),
            "both_answers": count_if(_matches_response(yes=1, no=1)),
            "no_response": count_if(_matches_response(yes=0, no=0)),
            "unknown_arm": count_if(~in_known_arm()),
            "repeated_id": count("*") - count_distinct("auction_id"),
        },
    )


def conversion_rates(responses: DataFrame) -> DataFrame:
    """Compute each arm's responders, outcome counts, success rate and expected counts under the null hypothesis."""
    outcome_conditions = outcomes()
    valid_df = responses.filter(
        in_known_arm() & reduce(operator.or_, outcome_conditions.values())
    )
    responders = valid_df.select(
        "auction_id", "experiment", "said_yes", "said_no"
    ).distinct()
    return contingency_table(
        responders, "experiment", outcome_conditions, "responders"
    ).select(
        "experiment",
        "responders",
        *outcome_conditions,
        (col("successes") / col("responders")).alias("success_rate"),
        *[f"expected_{outcome}" for outcome in outcome_conditions],
    )


def significance_test(rates_df: DataFrame, alpha: float) -> DataFrame:
    """Return one row with both arms' counts and the two-sided chi-square test of their `conversion_rates`."""
    result = chi_square_test(rates_df, list(outcomes()))
    count_exprs = [
        zeroifnull(F.sum(when(col("experiment") == arm, col(count_col)))).alias(
            f"{arm}_{count_col}"
        )
        for arm in ARMS
        for count_col in ("responders", "successes")
    ]
    return rates_df.agg(
        *count_exprs,
        lit(result.statistic if result else None).cast("double").alias("chi_square"),
        lit(1).alias("degrees_of_freedom"),
        lit(result.p_value if result else None).cast("double").alias("p_value"),
        lit(result is not None and result.p_value <= alpha).alias("reject_null"),
    )
