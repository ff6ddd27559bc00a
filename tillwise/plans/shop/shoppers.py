"""Customer attributes and demographic reports for the online shop."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, when, year

from tillwise.functions.dates import elapsed_average_months
from tillwise.functions.labels import first_match, group_label
from tillwise.operators.distributions import histogram
from tillwise.operators.grouping import value_counts

# The provinces of each sales region.
REGIONS = {
    "North": ("Norvath", "Eskmere", "Tarnholt"),
    "Coast": ("Selmara", "Portavel", "Quillbay"),
    "Highlands": ("Orrendal", "Kestrim"),
    "Isles": ("Ylvessa", "Little Ylvessa"),
}
OTHER_REGION = "Other"

# Inclusive bounds of the middle age band.
ADULT_MIN_AGE = 15
YOUNG_MAX_AGE = 35


def map_province_to_region(regions: Mapping[str, Sequence[str]] = REGIONS) -> Column:
    """Map a customer's province to its sales region. Province names must match exactly."""
    return group_label("home_location", regions, OTHER_REGION)


def derive_shopper_attributes(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Derive each customer's region, age in the latest booking year, age band, and tenure in months at `as_of`."""
    age = transactions.agg(year(F.max("created_at"))).scalar() - year("birthdate")
    age_bands = {
        f"< {ADULT_MIN_AGE}": col("age") < ADULT_MIN_AGE,
        f"{ADULT_MIN_AGE} - {YOUNG_MAX_AGE}": col("age") <= YOUNG_MAX_AGE,
        f"> {YOUNG_MAX_AGE}": col("age") > YOUNG_MAX_AGE,
    }
    return customers.withColumn("age", age).select(
        "customer_id",
        "gender",
        "device_type",
        "home_location",
        map_province_to_region().alias("home_region"),
        "age",
        first_match(age_bands).alias("age_range"),
        elapsed_average_months("first_join_date", lit(as_of)).alias("account_length"),
        year("first_join_date").alias("first_join_year"),
        month("first_join_date").alias("first_join_month"),
    )


def compute_shopper_distribution(shoppers: DataFrame, through_month: int) -> DataFrame:
    """Count customers by age, gender, location, device and sign-up year (up to and including `through_month`)."""
    dimensions = {
        name: col(name)
        for name in ("age", "age_range", "gender", "home_location", "device_type")
    }
    dimensions["first_join_year"] = when(
        col("first_join_month") <= through_month, col("first_join_year")
    )
    return value_counts(shoppers, dimensions, "customers")


def compute_age_histogram(shoppers: DataFrame, bins: int = 20) -> DataFrame:
    """Compute separate age histograms for female and male customers."""
    return histogram(
        shoppers.filter(col("gender").isin("F", "M")),
        "age",
        bins,
        "customers",
        by=["gender"],
    )
