"""Evaluation metrics. They take plain columns, so they can evaluate both rules and models, for many groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lit,
    sqrt,
    stack,
    try_divide,
    var_pop,
    when,
)

from tillwise.functions.numbers import ratio_or_zero
from tillwise.ml.score_runs import pairwise_auc
from tillwise.operators.joins import join_group_stats
from tillwise.operators.running import running_totals

_CLASS_SCORES = ("class_precision", "class_recall", "class_f1")


def regression_metrics(label: str, prediction: str) -> dict[str, Column]:
    """Return aggregate expressions for `mae`, `mse`, `rmse` and `r2`. `r2` is null if the label is constant."""
    error = col(prediction) - col(label)
    mse = avg(error * error)
    r2 = when(F.min(label) < F.max(label), 1 - mse / var_pop(label))
    return {"mae": avg(F.abs(error)), "mse": mse, "rmse": sqrt(mse), "r2": r2}


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the true and false positives and negatives in each group."""
    cells = {
        "true_negatives": (0, 0),
        "false_positives": (0, 1),
        "false_negatives": (1, 0),
        "true_positives": (1, 1),
    }
    return df.groupBy(*by).agg(
        *[
            count_if((col(label) == actual) & (col(prediction) == predicted)).alias(
                name
            )
            for name, (actual, predicted) in cells.items()
        ]
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return the precision, recall and F1 of one class."""
    return [
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(tp * 2, tp * 2 + fp + fn),
    ]


def binary_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix with `accuracy` and class 1 `precision`, `recall` and `f1` (0 where undefined)."""
    matrix = confusion_matrix(df, label, prediction, by)
    tn, fp, fn, tp = map(col, matrix.columns[-4:])
    scores = dict(zip(("precision", "recall", "f1"), _class_scores(tp, fp, fn)))
    return matrix.withColumns(
        {"accuracy": ratio_or_zero(tn + tp, tn + fp + fn + tp), **scores}
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return counts, precision, recall and F1 for labels '0' and '1', plus their 'macro' and 'weighted' averages."""
    matrix = confusion_matrix(df, label, prediction, by)
    tn, fp, fn, tp = map(col, matrix.columns[-4:])
    total = tn + fp + fn + tp
    neg_scores = _class_scores(tn, fn, fp)
    pos_scores = _class_scores(tp, fp, fn)
    macro = [(neg + pos) / 2 for neg, pos in zip(neg_scores, pos_scores)]
    weighted = [
        ratio_or_zero(neg * (tn + fp) + pos * (fn + tp), total)
        for neg, pos in zip(neg_scores, pos_scores)
    ]
    report_rows = {
        "0": (tn, fp, neg_scores),
        "1": (fn, tp, pos_scores),
        "macro": (tn + fn, fp + tp, macro),
        "weighted": (tn + fn, fp + tp, weighted),
    }
    cells = []
    for name, (predicted_0, predicted_1, scores) in report_rows.items():
        cells += [
            lit(name),
            predicted_0 + predicted_1,
            predicted_0,
            predicted_1,
            *scores,
        ]
    return matrix.select(
        *by,
        stack(lit(len(report_rows)), *cells).alias(
            "label", "support", "predicted_0", "predicted_1", *_CLASS_SCORES
        ),
        ratio_or_zero(tn + tp, total).alias("accuracy"),
    )


def _roc_steps(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with its true and false positive rates and AUC contribution (`area`)."""
    counts = df.filter(col(score).isNotNull()).groupBy(
        *by, col(score).alias("threshold")
    )
    counts = counts.agg(
        count_if(col(label) == 1).alias("ones"),
        count_if(col(label) == 0).alias("zeros"),
    )
    midpoint_tpr = try_divide(col("ones_so_far") - col("ones") / 2, "ones_total")
    return running_totals(counts, ["ones", "zeros"], [desc("threshold")], by).select(
        *by,
        "threshold",
        try_divide("ones_so_far", "ones_total").alias("true_positive_rate"),
        try_divide("zeros_so_far", "zeros_total").alias("false_positive_rate"),
        (try_divide("zeros", "zeros_total") * midpoint_tpr).alias("area"),
    )


def _area(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    return steps.groupBy(*by).agg(F.sum("area").alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC `auc` per group. Ties count as half; the result is null if either class is absent."""
    return pairwise_auc(df, label, score, by, "auc")


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the true and false positive rates for scores at or above each `threshold`, with `auc` on every row."""
    steps = _roc_steps(df, label, score, by)
    return join_group_stats(steps.drop("area"), _area(steps, by), by)
