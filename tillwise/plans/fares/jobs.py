"""Job entry points for fare reports and price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise.concurrency import run_concurrently
from tillwise.ml.features import FEATURE_SCORE_SCHEMA, score_features
from tillwise.ml.neural import TrainedNetwork
from tillwise.ml.search import trial_table
from tillwise.operators.profiling import null_counts, repeated_rows
from tillwise.plans.fares import pricing, reports
from tillwise.plans.fares.pricing import FOREST_DEPTH, PriceData, PriceModel
from tillwise.sources.output import Output
from tillwise.sources.tables import read_columnar, read_table
from tillwise.sources.workspace import create_small_dataframe

FARES = "flight_fares"


def fare_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the fare table's categorical columns and count duplicate offers."""
    return reports.category_summary(read_table(spark, folder, FARES))


def fare_booking_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of fares by airline and class."""
    return reports.booking_mix(read_table(spark, folder, FARES))


def fare_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for price by airline, class, time slot and city."""
    return reports.price_box_stats(read_table(spark, folder, FARES))


def fare_numeric_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics, including outliers, for duration, days left and price."""
    return reports.numeric_box_stats(read_table(spark, folder, FARES))


def fare_price_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise prices by lead time to departure."""
    return reports.price_by_lead_time(read_table(spark, folder, FARES))


def fare_price_by_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise prices by number of stops for each airline and class."""
    return reports.price_by_stops(read_table(spark, folder, FARES))


def fare_price_sample(
    spark: SparkSession, folder: str, size: int = 100, seed: int = pricing.SEED
) -> DataFrame:
    """Sample prices for a strip plot of each time slot and city."""
    return reports.price_sample(read_table(spark, folder, FARES), size, seed)


def approx_route_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quartiles per route and class in a single pass."""
    return reports.approx_route_quartiles(read_table(spark, folder, FARES))


def fare_feature_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the encoded features by their univariate association with price across all fares."""
    fares = read_table(spark, folder, FARES)
    scores = score_features(
        fares, pricing.encoded_features(fares), "price", pricing.SELECTED_SHARE
    )
    return create_small_dataframe(spark, scores, FEATURE_SCORE_SCHEMA)


def fare_split(
    spark: SparkSession,
    folder: str,
    seed: int = pricing.SEED,
    train: float = pricing.SHARES["train"],
    validation: float = pricing.SHARES["validation"],
    test: float = pricing.SHARES["test"],
) -> DataFrame:
    """Assign fares to train, validation and test using a reproducible random split with the given fractions."""
    split_fractions = {"train": train, "validation": validation, "test": test}
    return pricing.with_split(
        read_table(spark, folder, FARES), seed, split_fractions
    ).select("fare_id", "split")


def _load_price_data(spark: SparkSession, folder: str) -> PriceData:
    return PriceData.prepare(read_columnar(spark, folder, FARES))


def _publish_model(
    spark: SparkSession,
    folder: str,
    output_folder: str | None,
    name: str,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    output = Output.at(spark, output_folder)
    search_space = pricing.search_spaces(forest_depth)[name]
    data = _load_price_data(spark, folder)
    model = PriceModel.tune(search_space, data)
    param_cols = {
        param: lit(getattr(model.learner, param)) for param in search_space.options
    }
    predictions = output.write(
        f"{name}_predictions", model.predictions(data).withColumns(param_cols)
    )

    supporting_tables = {
        f"{name}_metrics": pricing.split_metrics(predictions, "train", "validation")
    }
    if model.trials:
        supporting_tables[f"{name}_trials"] = trial_table(spark, model.trials)
    if isinstance(model.predictor, TrainedNetwork):
        supporting_tables[f"{name}_losses"] = pricing.learning_curve(
            model.predictor, data
        )
    output.write_all(supporting_tables)
    return predictions


def fare_linear_model(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit the baseline least-squares model; publish its price predictions and error metrics."""
    return _publish_model(spark, folder, output_folder, "linear")


def fare_untuned_trees(
    spark: SparkSession,
    folder: str,
    depths: tuple[int, ...] = (4, 8, 14),
    forest_trees: int = 100,
) -> DataFrame:
    """Compare train and validation errors of a tree and a random forest at each depth to measure overfitting."""
    return pricing.errors_by_depth(
        _load_price_data(spark, folder), depths, forest_trees
    )


def fare_tree_search(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Tune a regression tree; publish its predictions, error metrics and each candidate's cross-validation error."""
    return _publish_model(spark, folder, output_folder, "tree")


def fare_forest_search(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Tune a random forest; publish its predictions, error metrics and each candidate's cross-validation error."""
    return _publish_model(spark, folder, output_folder, "forest", forest_depth)


def fare_search_scores(
    spark: SparkSession, folder: str, forest_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Report per-fold scores for each tree and forest search candidate to measure overfitting."""
    search_spaces = pricing.search_spaces(forest_depth)
    return pricing.search_scores(
        _load_price_data(spark, folder),
        {name: search_spaces[name] for name in ("tree", "forest")},
    )


def fare_neural_model(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Train the neural network; publish its predictions, error metrics and per-epoch loss."""
    return _publish_model(spark, folder, output_folder, "neural")


def fare_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report the neural network's train and validation loss per epoch to check convergence."""
    data = _load_price_data(spark, folder)
    return pricing.learning_curve(
        PriceModel.tune(pricing.search_spaces()["neural"], data).predictor, data
    )


def fare_price_model(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Compare the four price models on the validation split and evaluate the best one on the test split.

    Also publishes `source_counts` (including the duplicate offer count), `feature_scores` and `set_sizes`.
    """
    output = Output.at(spark, output_folder)
    fares = read_columnar(spark, folder, FARES)
    data = PriceData.prepare(fares)
    duplicate_count = repeated_rows(fares.drop("fare_id"))
    supporting_tables = {
        "source_counts": null_counts({FARES: fares}).withColumn(
            "repeated_offers", duplicate_count
        ),
        "feature_scores": create_small_dataframe(
            spark, data.scores, FEATURE_SCORE_SCHEMA
        ),
        "set_sizes": data.fares.groupBy("split").agg(count("*").alias("fares")),
    }
    search_spaces = pricing.search_spaces(forest_depth)
    comparison_df, _ = run_concurrently(
        spark,
        lambda: pricing.compare_models(data, search_spaces),
        lambda: output.write_all(supporting_tables),
    )
    return output.write("fare_price_model", comparison_df)
