"""The product catalog, parsed from a CSV export with unquoted product names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    nullif,
    size,
    split,
    substring_index,
    when,
)

from tillwise.functions.labels import first_match
from tillwise.operators.grouping import first_per_key, value_counts
from tillwise.sources.files import exists
from tillwise.sources.lines import read_numbered_lines
from tillwise.sources.tables import read_table

# CSV fields between the product id (first) and the product name (last).
ATTRIBUTES = (
    "product_gender",
    "master_category",
    "sub_category",
    "article_type",
    "base_colour",
    "season",
    "product_year",
    "product_usage",
)
EXPECTED_FIELD_COUNT = len(ATTRIBUTES) + 2

# Maximum extra fields allowed for unquoted commas in a product name; lines with more are treated as malformed.
MAX_EXTRA_FIELDS = 2


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered lines of the export `shop_catalog.csv` or, without one, the table `shop_catalog_lines`."""
    csv_path = f"{folder}/shop_catalog.csv"
    if exists(spark, csv_path):
        return read_numbered_lines(spark, csv_path)
    return read_table(spark, folder, "shop_catalog_lines")


def _classify_defect() -> Column:
    field_count = size(split("raw_line", ","))
    return first_match(
        {
            "blank": col("raw_line") == "",
            "header": col("raw_line").startswith("id,"),
            "too_few_fields": field_count < EXPECTED_FIELD_COUNT,
            "too_many_fields": field_count > EXPECTED_FIELD_COUNT + MAX_EXTRA_FIELDS,
            "bad_id": ~col("raw_line").rlike(r"\A[0-9]{1,18},"),
        }
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid product records, with the reason in `defect`."""
    return lines.withColumn("defect", _classify_defect()).filter(
        col("defect").isNotNull()
    )


def products(lines: DataFrame) -> DataFrame:
    """Parse the first valid line for each product id into a typed row. Commas in product names are dropped."""
    product_id = (
        substring_index("raw_line", ",", 1).try_cast("bigint").alias("product_id")
    )
    valid_lines = lines.filter(_classify_defect().isNull()).select(
        product_id, "line_no", "raw_line"
    )
    split_lines = first_per_key(valid_lines, ["product_id"], ["line_no"]).withColumn(
        "fields", split("raw_line", ",")
    )

    field_exprs = {
        name: get("fields", position)
        for position, name in enumerate(ATTRIBUTES, start=1)
    }
    field_exprs["product_name"] = array_join(
        F.slice("fields", EXPECTED_FIELD_COUNT, 1 + MAX_EXTRA_FIELDS), ""
    )
    parsed = split_lines.select(
        "product_id",
        *[nullif(expr, lit("")).alias(name) for name, expr in field_exprs.items()],
    )
    year = col("product_year")
    return parsed.withColumn(
        "product_year", when(year.rlike(r"\A[0-9]{4}\z"), year).cast("int")
    )


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the product catalog from an input folder."""
    return products(read_lines(spark, folder))


def compute_catalog_distribution(catalog: DataFrame) -> DataFrame:
    """Count products per value of each attribute."""
    return value_counts(catalog, ATTRIBUTES, "products")
