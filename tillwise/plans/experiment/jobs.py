"""Job entry points for the advertising experiment."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.profiling import null_counts
from tillwise.plans.experiment import responses
from tillwise.sources.output import Output
from tillwise.sources.tables import read_table

RESPONSES = "ad_responses"


def experiment_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run data quality checks on the raw responses before analysis."""
    return responses.response_checks(read_table(spark, folder, RESPONSES))


def experiment_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each arm's conversion rate, with observed and expected counts."""
    return responses.conversion_rates(read_table(spark, folder, RESPONSES))


def ab_test(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether conversion rates differ between arms; publish the result with supporting checks and counts."""
    output = Output.at(spark, output_folder)
    supporting_tables = output.write_all(
        {
            "source_counts": null_counts(
                {RESPONSES: read_table(spark, folder, RESPONSES)}
            ),
            "experiment_checks": experiment_checks(spark, folder),
            "experiment_conversion_rates": experiment_conversion_rates(spark, folder),
        }
    )
    return output.write(
        "ab_test",
        responses.significance_test(
            supporting_tables["experiment_conversion_rates"], alpha
        ),
    )
