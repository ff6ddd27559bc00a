"""Descriptive reports on fares. All rows are included; repeated offers are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, count, lit, percentile_approx

from tillwise.functions.numbers import percent
from tillwise.operators.distributions import box_stats, mean_interval
from tillwise.operators.grouping import with_group_total
from tillwise.operators.profiling import describe_categorical, repeated_rows
from tillwise.operators.quantiles import QUARTILES, SKETCH_ACCURACY
from tillwise.operators.ranking import sample_per_group
from tillwise.operators.reshaping import unpivot_columns

SLOTS_AND_CITIES = ("departure_time", "arrival_time", "source_city", "destination_city")


def category_summary(fares: DataFrame) -> DataFrame:
    """Return each string column's distinct count and mode, and the duplicate offer count ignoring `fare_id`."""
    summary = describe_categorical(
        fares, [column for column, dtype in fares.dtypes if dtype == "string"]
    )
    return summary.withColumn("repeated_offers", repeated_rows(fares.drop("fare_id")))


def booking_mix(fares: DataFrame) -> DataFrame:
    """Count fares by airline and seat class, with each class's percentage of all fares."""
    counts = fares.groupBy("airline", "seat_class").agg(count("*").alias("fares"))
    return with_group_total(counts, "fares", "class_fares", by=["seat_class"]).select(
        *counts.columns,
        percent("class_fares", counts.agg(F.sum("fares")).scalar()).alias(
            "class_percent"
        ),
    )


def price_box_stats(fares: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of price overall and by airline, class, airline/class, time slot and city."""
    dimensions = {
        "all": lit("all"),
        "airline_class": concat("airline", lit("/"), "seat_class"),
        **{column: column for column in ("airline", "seat_class", *SLOTS_AND_CITIES)},
    }
    unpivoted = unpivot_columns(
        fares, dimensions, "dimension", "string", keep=["price"]
    )
    return box_stats(unpivoted, "price", "fares", by=["dimension", "value"])


def numeric_box_stats(fares: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics, including outlier counts, for duration, days left and price."""
    unpivoted = unpivot_columns(
        fares, ["duration", "days_left", "price"], "column_name", "double"
    )
    return box_stats(unpivoted, "value", "fares", by=["column_name"])


def price_by_lead_time(fares: DataFrame) -> DataFrame:
    """Compute the mean price by number of days left before departure."""
    return fares.groupBy("days_left").agg(
        count("*").alias("fares"), avg("price").alias("mean_price")
    )


def price_by_stops(fares: DataFrame) -> DataFrame:
    """Compute the mean price and its 95% confidence interval by class, airline and number of stops."""
    return fares.groupBy("seat_class", "airline", "stops").agg(
        count("*").alias("fares"), *mean_interval("price", "mean_price")
    )


def price_sample(fares: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample fares reproducibly from each time slot and city, adding the full group's size and price range."""
    group_keys = ["dimension", "value"]
    unpivoted = unpivot_columns(
        fares, SLOTS_AND_CITIES, "dimension", "string", keep=["fare_id", "price"]
    )
    group_stats = unpivoted.groupBy(*group_keys).agg(
        count("*").alias("group_fares"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    sampled = sample_per_group(
        unpivoted, sample_size, "fare_id", "sample_no", group_keys, seed
    )
    return sampled.select(*group_keys, "sample_no", "fare_id", "price").join(
        group_stats, group_keys
    )


def approx_route_quartiles(fares: DataFrame) -> DataFrame:
    """Estimate price quartiles by route and class using fixed-size sketches. Count, min and max are exact."""
    approx_quartiles = percentile_approx(
        "price", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    return fares.groupBy("source_city", "destination_city", "seat_class").agg(
        count("*").alias("fares"),
        F.min("price").alias("min_price"),
        *[approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("price").alias("max_price"),
    )
