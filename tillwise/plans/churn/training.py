"""Build training and evaluation datasets for churn models from monthly snapshots."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, zeroifnull

from tillwise.functions.dates import add_months
from tillwise.functions.labels import group_label
from tillwise.ml.features import category_levels, ordinal_encode
from tillwise.ml.splits import with_stratified_fold
from tillwise.operators import association
from tillwise.operators.grouping import with_percent
from tillwise.operators.ranking import top_k
from tillwise.plans.churn.features import KEYS, PERIOD
from tillwise.plans.churn.snapshots import (
    LABEL,
    ShopHistory,
    monthly_labels,
    monthly_snapshots,
)
from tillwise.sources.workspace import materialize

# Feature months for each split, as offsets back from the scoring month.
MONTHS_BACK = {
    "predict": (0,),
    "train": (1, 2, 3, 4, 5, 7, 8),
    "test": (6, 9),
    "backtest": (10, 11, 12),
}

# Snapshot columns used as model features by default.
FEATURES = (
    "account_length",
    "tot_time_spent",
    "tot_add_to_cart",
    "tot_promo_page",
    "tot_add_promo",
    "tot_amount",
    "avg_amount",
    "std_amount",
    "avg_quantity",
    "num_promo_code_used",
    "num_0_shipment_fee",
    "recency",
    "fav_traffic_source",
)

# The only feature that requires the product catalog.
DISTINCT_PRODUCTS_FEATURE = "num_order_distinct_product"

# Pass-through columns for grouping predictions in reports.
DEMOGRAPHIC_COLUMNS = ("gender", "home_region")

FOLDS = 5


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(col("split").isin(*splits))


def _build_splits(
    build_fn: Callable[[tuple[date, date]], DataFrame],
    month: date,
    splits: Iterable[str],
) -> DataFrame:
    """Build the given splits with a `split` column; `build_fn` returns the rows for an inclusive month range.

    Unlabelled rows are dropped, except in the predict split.
    """
    months_by_split = {
        split: [add_months(month, -offset) for offset in MONTHS_BACK[split]]
        for split in splits
    }
    df = build_fn(
        (
            min(map(min, months_by_split.values())),
            max(map(max, months_by_split.values())),
        )
    )
    split_df = df.withColumn("split", group_label(PERIOD, months_by_split)).filter(
        col("split").isNotNull()
    )
    return split_df.filter(col(LABEL).isNotNull() | (col("split") == "predict"))


def split_snapshots(
    history: ShopHistory, month: date, splits: Iterable[str] = tuple(MONTHS_BACK)
) -> DataFrame:
    """Build snapshots for the given splits, dropping test rows with a null traffic source."""
    snapshots_df = _build_splits(partial(monthly_snapshots, history), month, splits)
    return snapshots_df.filter(
        col("fav_traffic_source").isNotNull() | (col("split") != "test")
    )


def train_labels(transactions: DataFrame, month: date) -> DataFrame:
    """Return the keys and labels of the train split, which depend only on the transactions."""
    return _build_splits(
        partial(monthly_labels, transactions), month, ["train"]
    ).select(*KEYS, "split", LABEL)


def model_rows(snapshots_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Prune the `split_snapshots` output to the columns needed for a model on `features`, and materialize it."""
    unknown_features = sorted(set(features) - set(_candidate_features(snapshots_df)))
    if unknown_features or not features:
        raise ValueError(
            f"a model needs at least one snapshot feature and nothing else, not {unknown_features}"
        )
    return materialize(
        snapshots_df.select(
            *dict.fromkeys([*KEYS, "split", *features, LABEL, *DEMOGRAPHIC_COLUMNS])
        )
    )


@dataclass(frozen=True)
class Encoding:
    """A model's ordered features and the levels of each categorical feature seen in the train split."""

    features: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> "Encoding":
        """Fit the encoding on the train split of `df`."""
        categorical_cols = [
            name for name in features if dict(df.dtypes)[name] == "string"
        ]
        return cls(
            list(features),
            category_levels(filter_splits(df, "train"), categorical_cols),
        )

    def columns(self) -> dict[str, Column]:
        """Return each feature as a double. Categories are ordinal-encoded; nulls and unseen categories become 0."""
        encoded_cols = {
            name: greatest(ordinal_encode(name, levels), lit(0))
            for name, levels in self.levels.items()
        }
        return {
            name: zeroifnull(encoded_cols.get(name, name)).cast("double")
            for name in self.features
        }


def training_set(history: ShopHistory, month: date) -> DataFrame:
    """Build all splits with `FEATURES` encoded as numeric columns."""
    df = model_rows(split_snapshots(history, month), FEATURES)
    return df.withColumns(Encoding.learn(df, FEATURES).columns()).drop(
        *DEMOGRAPHIC_COLUMNS
    )


def label_balance(df: DataFrame) -> DataFrame:
    """Return the count and percentage of each label in the train and test splits."""
    counts_df = (
        filter_splits(df, "train", "test")
        .groupBy("split", LABEL)
        .agg(count("*").alias("customers"))
    )
    return with_percent(counts_df, "customers", by=["split"])


def with_folds(df: DataFrame, seed: int = 0) -> DataFrame:
    """Return the train split with a cross-validation `fold` column, stratified by label."""
    return with_stratified_fold(filter_splits(df, "train"), LABEL, KEYS, FOLDS, seed)


def _candidate_features(snapshots_df: DataFrame) -> dict[str, str]:
    return dict(snapshots_df.drop(*KEYS, "split", LABEL).dtypes)


def woe_table(snapshots_df: DataFrame) -> DataFrame:
    """Compute the weight of evidence for each value of the string and integer features; nulls appear as 'NULL'."""
    discrete_features = [
        name
        for name, dtype in _candidate_features(snapshots_df).items()
        if dtype != "double"
    ]
    string_cols = {
        name: coalesce(col(name).cast("string"), lit("NULL"))
        for name in discrete_features
    }
    return association.weight_of_evidence(snapshots_df, string_cols, LABEL)


def information_values(snapshots_df: DataFrame) -> DataFrame:
    """Compute the information value of every feature."""
    return association.information_value(
        snapshots_df, list(_candidate_features(snapshots_df)), LABEL
    )


def select_features(train_df: DataFrame, num_features: int) -> DataFrame:
    """Return each feature's `information_value` and `value_rank`, flagging the top `num_features` as `chosen`."""
    order_by = [desc("information_value"), "feature"]
    ranked_df = top_k(
        information_values(train_df),
        len(_candidate_features(train_df)),
        order_by,
        "value_rank",
    )
    return ranked_df.withColumn("chosen", col("value_rank") <= num_features)
