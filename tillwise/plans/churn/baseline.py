"""Recency baseline for churn models: predict churn if a customer's last purchase was early in the month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, dayofmonth

from tillwise.functions.dates import elapsed_seconds
from tillwise.ml.metrics import classification_report, roc_curve
from tillwise.plans.churn.features import PERIOD
from tillwise.plans.churn.snapshots import LABEL


def rule_report(labels: DataFrame, cutoff_day: int) -> DataFrame:
    """Return the classification report for predicting churn when the last booking is on or before `cutoff_day`."""
    prediction = (dayofmonth("last_booking") <= cutoff_day).cast("int")
    return classification_report(
        labels.withColumn("predicted", prediction), LABEL, "predicted"
    )


def rule_roc(labels: DataFrame) -> DataFrame:
    """Return the ROC curve, using whole seconds from the last booking to month end as the churn score."""
    idle_seconds = elapsed_seconds(
        "last_booking", add_months(PERIOD, 1).cast("timestamp_ntz")
    )
    return roc_curve(
        labels.filter(col(LABEL).isNotNull()).withColumn("idle", idle_seconds),
        LABEL,
        "idle",
    )
