"""Bookings and their line items, parsed from the raw transactions export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from tillwise.functions.labels import first_match
from tillwise.functions.literals import extract_integer_field, is_integer_records

ITEM_FIELDS = ("product_id", "quantity", "item_price")


def is_successful() -> Column:
    """Return a predicate that matches bookings with a successful payment."""
    return col("payment_status") == "Success"


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Filter to paid transactions with a non-null `customer_id`, without deduplicating."""
    return transactions.filter(is_successful() & col("customer_id").isNotNull())


def deduplicate_bookings(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per booking, with `booking_id` and the given columns.

    Duplicates in the export are exact copies, so only the selected columns need to be shuffled to remove them.
    """
    return transactions.select("booking_id", *columns).distinct()


def parse_items(*fields: str) -> Column:
    """Parse the given item fields from `product_metadata` into an array of structs, or null if it is not a valid list."""
    field_arrays = [
        extract_integer_field("product_metadata", field).alias(field)
        for field in fields
    ]
    return when(
        is_integer_records("product_metadata", ITEM_FIELDS), arrays_zip(*field_arrays)
    )


def booking_items(transactions: DataFrame) -> DataFrame:
    """Explode bookings into one row per item, keeping all input columns except `product_metadata`.

    A booking with no parsable items yields one row with `item_no` 0 and the reason in `parse_status`.
    """
    passthrough_columns = [
        column
        for column in transactions.columns
        if column not in ("booking_id", "product_metadata")
    ]
    parsed = deduplicate_bookings(
        transactions, *passthrough_columns, "product_metadata"
    ).withColumn("items", parse_items(*ITEM_FIELDS))
    status_rules = {
        "missing": col("product_metadata").isNull(),
        "malformed": col("items").isNull(),
        "empty": size("items") == 0,
    }
    return (
        parsed.withColumn("parse_status", first_match(status_rules, "ok"))
        .select(
            "booking_id",
            *passthrough_columns,
            "parse_status",
            posexplode_outer("items").alias("position", "item")
        )
        .select(
            "booking_id",
            zeroifnull(col("position") + 1).alias("item_no"),
            *passthrough_columns,
            "item.*",
            "parse_status"
        )
    )
