"""RFM measures, quintile scores and segment labels derived from bookings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    concat,
    count,
    greatest,
    lit,
    when,
)

from tillwise.functions.dates import elapsed_days
from tillwise.functions.labels import group_label
from tillwise.functions.numbers import rounded_percent
from tillwise.operators.quantiles import cumulative_counts, quantile, quantile_bin
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.shop.bookings import (
    parse_items,
    filter_purchases,
    deduplicate_bookings,
)

MEASURES = ("recency", "frequency", "monetary")
QUINTILES = 5

# All 125 RFM codes by segment. A code concatenates the recency, frequency and monetary scores, in that order.
SEGMENT_CODES = {
    "Champions": "445 454 455 544 545 554 555",
    "Loyal": "335 344 345 354 355 435 444 543",
    "Potential Loyalist": (
        "323 333 341 342 351 352 353 423 431 432 433 441 442 451 452 453 531 532 533 541 542 551 552 553"
    ),
    "New Customers": "311 411 412 421 422 511 512",
    "Promising": "313 314 315 413 414 415 424 425 513 514 515 521 522 523 524 525",
    "Need Attention": "324 325 334 343 434 443 534 535",
    "About To Sleep": "213 221 231 241 251 312 321 331",
    "At Risk": "124 125 133 134 135 142 143 145 152 153 224 225 234 235 242 243 244 245 252 253 254 255",
    "Can't Lose Them": "113 114 115 144 154 155 214 215",
    "Hibernating Customers": "122 123 132 211 212 222 223 232 233 322 332",
    "Lost Customers": "111 112 121 131 141 151",
}


def compute_rfm_measures(
    transactions: DataFrame, count_items: bool = False
) -> DataFrame:
    """Compute recency, frequency (paid booking count) and monetary value (total spend) per paying customer.

    Recency is the number of days from the customer's last purchase to the dataset's latest booking of any status.
    With `count_items`, a booking adds its number of item rows to the frequency instead of 1.
    """
    weight = (
        greatest(array_size(parse_items("product_id")), lit(1))
        if count_items
        else lit(1)
    )
    purchases = deduplicate_bookings(
        filter_purchases(transactions),
        "customer_id",
        "created_at",
        "total_amount",
        weight.alias("weight"),
    )
    reference_time = transactions.agg(F.max("created_at")).scalar()
    return purchases.groupBy("customer_id").agg(
        elapsed_days(F.max("created_at"), reference_time).alias("recency"),
        F.sum("weight").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def with_scores(
    measures: DataFrame, edges: Mapping[str, Sequence[int | Column]]
) -> DataFrame:
    """Score each measure from 1 to 5 by its quintile edges, 5 being best, and add the three-digit `rfm_code`."""
    recency_bin, frequency_bin, monetary_bin = (
        quantile_bin(measure, edges[measure]) for measure in MEASURES
    )
    scores = {
        "r_score": QUINTILES + 1 - recency_bin,
        "f_score": frequency_bin,
        "m_score": monetary_bin,
    }
    return measures.withColumns(scores).withColumn("rfm_code", concat(*scores))


def with_segment(scores: DataFrame) -> DataFrame:
    """Add the `segment` label for each `rfm_code`."""
    codes_by_segment = {
        segment: codes.split() for segment, codes in SEGMENT_CODES.items()
    }
    return scores.withColumn("segment", group_label("rfm_code", codes_by_segment))


def summarize_segments(customer_segments: DataFrame) -> DataFrame:
    """Compute each segment's customer count and percentage, and the mean, exact median, min and max of each measure."""
    unpivoted = unpivot_columns(
        customer_segments, MEASURES, "measure", "bigint", keep=["segment"]
    )
    keys = ["segment", "measure"]
    medians = (
        cumulative_counts(unpivoted, "value", keys)
        .groupBy(*keys)
        .agg(quantile(0.5).alias("median"))
    )
    medians = medians.groupBy("segment").agg(
        *[
            F.max(when(col("measure") == name, col("median"))).alias(f"{name}_median")
            for name in MEASURES
        ]
    )

    agg_funcs = {"mean": avg, "min": F.min, "max": F.max}
    segment_stats = customer_segments.groupBy("segment").agg(
        count("*").alias("customers"),
        *[
            agg_func(name).alias(f"{name}_{statistic}")
            for name in MEASURES
            for statistic, agg_func in agg_funcs.items()
        ],
    )
    return (
        segment_stats.join(medians, "segment")
        .withColumn("everyone", customer_segments.agg(count("*")).scalar())
        .select(
            "segment",
            "customers",
            rounded_percent("customers", "everyone", digits=3, half_even=True).alias(
                "percent"
            ),
            *[
                f"{name}_{statistic}"
                for name in MEASURES
                for statistic in ("mean", "median", "min", "max")
            ],
        )
    )
