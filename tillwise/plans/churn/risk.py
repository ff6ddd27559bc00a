"""Output formatting and risk reports for churn predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tillwise.operators.distributions import histogram
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.churn.features import KEYS
from tillwise.plans.churn.snapshots import LABEL
from tillwise.plans.churn.training import DEMOGRAPHIC_COLUMNS


def prediction_list(scored_df: DataFrame) -> DataFrame:
    """Select the keys, split, demographics, actual label (if known), prediction and both class probabilities."""
    return scored_df.select(
        *KEYS,
        "split",
        *DEMOGRAPHIC_COLUMNS,
        col(LABEL).alias("actual_churn"),
        col("predicted").alias("predicted_churn"),
        (1 - col("probability")).alias("churn_proba_0"),
        col("probability").alias("churn_proba_1"),
    )


def probability_histograms(predictions: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute churn probability histograms overall, by gender and by region, using the same bins."""
    dimensions = {
        "all": lit("all"),
        **{column: column for column in DEMOGRAPHIC_COLUMNS},
    }
    unpivoted_df = unpivot_columns(
        predictions, dimensions, "dimension", "string", keep=["churn_proba_1"]
    )
    return histogram(
        unpivoted_df,
        "churn_proba_1",
        num_bins,
        "customers",
        by=["dimension", "value"],
        bounds=(0, 1),
    )


def risk_by_segment(predictions: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Aggregate scored customers, historical spend, predicted churn and spend at risk per RFM segment."""
    probability = col("churn_proba_1")
    return (
        predictions.join(segments_df, "customer_id")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            F.sum("monetary").alias("total_monetary"),
            F.sum("predicted_churn").alias("predicted_churners"),
            avg(probability).alias("mean_probability"),
            F.sum(col("monetary") * probability).alias("monetary_at_risk"),
        )
    )
