"""Data cleaning and household feature engineering for the campaign table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from tillwise.functions.dates import parse_day_first
from tillwise.functions.labels import recode
from tillwise.functions.numbers import row_argmax, row_sum
from tillwise.ml.features import (
    Axis,
    category_levels,
    feature_ranges,
    min_max_scale,
    one_hot_encode,
    ordinal_encode,
    principal_axes,
)
from tillwise.operators.quantiles import median

ID = "household_id"
COMPONENTS = ("pc1", "pc2")

# Each category level and the raw values that map to it.
EDUCATION_LEVELS = {
    "Undergraduate": ("Basic",),
    "Graduate": ("Graduation", "2n Cycle"),
    "Postgraduate": ("Master", "PhD"),
}
MARITAL_LEVELS = {
    "Relationship": ("Together", "Married"),
    "Single": ("Divorced", "Widow", "Alone", "Absurd", "YOLO"),
}

# Product groups of the `mnt_` spend columns, in tie-breaking order.
PRODUCT_GROUPS = (
    "wines",
    "fruits",
    "meat_products",
    "fish_products",
    "sweet_products",
    "gold_prods",
)
CHANNELS = ("web", "catalog", "store")
CAMPAIGNS = range(1, 6)

NUMERIC_FEATURES = (
    "income",
    "recency",
    "num_deals_purchases",
    "num_web_visits_month",
    "complain",
    "response",
    "kids",
    "tot_member",
    "mnt_all_prods",
    "num_accepted_cmp",
    "num_all_purchases",
    "age",
    "enrollment_age",
)


def enrolment_date() -> Column:
    """Parse the enrolment date, returning null unless it is a valid dd-MM-yyyy date."""
    return parse_day_first("dt_customer")


def unreadable_dates(households: DataFrame) -> DataFrame:
    """Return households excluded from the features because their enrolment date is not a valid dd-MM-yyyy date."""
    return households.filter(enrolment_date().isNull()).select(ID, "dt_customer")


def household_features(households: DataFrame, as_of_year: int) -> DataFrame:
    """Build the 16 features for households with a valid enrolment date, imputing null income with the median."""
    return imputed_features(households, as_of_year, median(households, "income"))


def imputed_features(
    households: DataFrame, as_of_year: int, income_fill_value: float | None
) -> DataFrame:
    """Build `household_features` with a fixed fill value for null income, so rows are transformed independently."""
    spend = {group: col(f"mnt_{group}").cast("bigint") for group in PRODUCT_GROUPS}
    marital_status = recode("marital_status", MARITAL_LEVELS)
    num_kids = col("kidhome") + col("teenhome")
    enrolled_on = enrolment_date()
    return (
        households.withColumn(
            "income", coalesce("income", lit(income_fill_value).cast("double"))
        )
        .filter(enrolled_on.isNotNull())
        .select(
            ID,
            recode("education", EDUCATION_LEVELS).alias("education"),
            marital_status.alias("marital_status"),
            "income",
            "recency",
            "num_deals_purchases",
            "num_web_visits_month",
            "complain",
            "response",
            num_kids.alias("kids"),
            (num_kids + when(marital_status == "Single", 1).otherwise(2)).alias(
                "tot_member"
            ),
            row_sum(list(spend.values())).alias("mnt_all_prods"),
            row_sum([f"accepted_cmp{campaign}" for campaign in CAMPAIGNS]).alias(
                "num_accepted_cmp"
            ),
            row_sum([f"num_{channel}_purchases" for channel in CHANNELS]).alias(
                "num_all_purchases"
            ),
            (as_of_year - col("year_birth")).alias("age"),
            (as_of_year - year(enrolled_on)).alias("enrollment_age"),
            row_argmax(spend).alias("most_spent_on"),
        )
    )


@dataclass(frozen=True)
class Scaling:
    """Category levels and numeric ranges used to encode and min-max scale `household_features`."""

    levels: dict[str, list[str]]
    ranges: dict[str, list[float | None]]

    @classmethod
    def learn(cls, features: DataFrame) -> "Scaling":
        """Fit the category levels and ranges that scale the given features to [0, 1]."""
        levels = category_levels(
            features, ["education", "marital_status", "most_spent_on"]
        )
        return cls(levels, feature_ranges(features, _encode_features(levels)))

    def columns(self) -> dict[str, Column]:
        """Return the scaled features. Unseen levels are encoded as -1 (ordinal) or all zeros (one-hot)."""
        return min_max_scale(_encode_features(self.levels), self.ranges)


def _encode_features(levels: dict[str, list[str]]) -> dict[str, Column]:
    return {
        **one_hot_encode("most_spent_on", levels["most_spent_on"]),
        **{
            column: ordinal_encode(column, levels[column])
            for column in ("education", "marital_status")
        },
        **{column: col(column) for column in NUMERIC_FEATURES},
    }


@dataclass(frozen=True)
class Plane:
    """The first two principal components of the scaled features, both oriented to increase with household size."""

    scaling: Scaling
    axes: list[Axis]

    @classmethod
    def learn(cls, features: DataFrame) -> "Plane":
        """Fit the scaling and a two-component PCA on the given features."""
        scaling = Scaling.learn(features)
        return cls(
            scaling,
            principal_axes(
                features, scaling.columns(), len(COMPONENTS), anchor="tot_member"
            ),
        )

    def project(self, features: DataFrame) -> DataFrame:
        """Add the two principal component columns."""
        scaled = self.scaling.columns()
        return features.withColumns(
            {name: axis.coordinate(scaled) for name, axis in zip(COMPONENTS, self.axes)}
        )
