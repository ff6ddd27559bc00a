"""Entry points for RFM segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.quantiles import exact_edges, approx_edges
from tillwise.plans.rfm import history, scoring
from tillwise.plans.rfm.scoring import MEASURES, QUINTILES
from tillwise.sources.output import Output
from tillwise.sources.tables import read_columnar, read_table
from tillwise.sources.workspace import materialize


def _load_measures(
    spark: SparkSession, folder: str, count_items: bool = False
) -> DataFrame:
    return materialize(
        scoring.compute_rfm_measures(
            read_table(spark, folder, "shop_transactions"), count_items
        )
    )


def rfm_scores(
    spark: SparkSession, folder: str, count_items: bool = False
) -> DataFrame:
    """Score each paying customer's recency, frequency and spend by exact quintiles."""
    measures = _load_measures(spark, folder, count_items)
    return scoring.with_scores(measures, exact_edges(measures, MEASURES, QUINTILES))


def compute_approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers by approximate quintiles to avoid sorting their measures."""
    measures = _load_measures(spark, folder)
    return scoring.with_scores(
        measures, approx_edges(measures, MEASURES, QUINTILES)
    ).drop("rfm_code")


def rfm_segments(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Assign each paying customer to one of eleven marketing segments and publish the result."""
    segments = scoring.with_segment(rfm_scores(spark, folder)).select(
        "customer_id", "rfm_code", "segment"
    )
    return Output.at(spark, output_folder).write("rfm_segments", segments)


def rfm_segment_migration(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Publish month-end customer segments as `rfm_segment_history` and their transitions as `rfm_segment_migration`."""
    output = Output.at(spark, output_folder)
    transactions = read_columnar(spark, folder, "shop_transactions")
    segment_history = output.write(
        "rfm_segment_history", history.build_segment_history(transactions)
    )
    return output.write(
        "rfm_segment_migration", history.compute_segment_transitions(segment_history)
    )


def build_rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each segment's size and summary statistics for the three RFM measures."""
    return scoring.summarize_segments(scoring.with_segment(rfm_scores(spark, folder)))
