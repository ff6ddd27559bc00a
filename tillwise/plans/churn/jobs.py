"""Job entry points for churn features, models and predictions.

`month` is the month whose buyers are scored. The train, test and backtest splits come from the preceding year.
`features` may be any subset of the 36 snapshot features. `model_folder` is the output folder of an earlier job that
saved a model; when set, that model is loaded instead of fitting a new one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.concurrency import run_concurrently
from tillwise.ml.classifiers import GaussianBayes, Logistic
from tillwise.ml.metrics import classification_report, roc_curve
from tillwise.plans.churn import baseline, drift, models, risk, snapshots, training
from tillwise.plans.churn.features import (
    KEYS,
    PERIOD,
    booking_table,
    order_features,
    session_features,
)
from tillwise.plans.churn.models import SCORING_MODEL, ChurnData, ChurnModel
from tillwise.plans.churn.snapshots import LABEL, ShopHistory
from tillwise.plans.churn.training import (
    FEATURES,
    DISTINCT_PRODUCTS_FEATURE,
    filter_splits,
)
from tillwise.plans.rfm.jobs import rfm_scores
from tillwise.plans.rfm.scoring import with_segment
from tillwise.plans.shop.bookings import deduplicate_bookings
from tillwise.plans.shop.catalog import read_products
from tillwise.plans.shop.jobs import CLICKS, CUSTOMERS, TRANSACTIONS
from tillwise.sources.output import Output
from tillwise.sources.tables import read_columnar, read_table
from tillwise.sources.workspace import materialize

LATEST_MONTH = date(2022, 7, 1)

# A full search samples 65 boosting candidates. They share passes over the data, but each adds six fits per pass.
LOGISTIC_DRAWS = 10
NAIVE_BAYES_DRAWS = 25
BOOSTING_DRAWS = 2
SEARCH_SEED = 42

_WINNERS_TABLE = "churn_search_winners"


def _load_history(spark: SparkSession, folder: str, with_catalog: bool) -> ShopHistory:
    return ShopHistory(
        read_columnar(spark, folder, TRANSACTIONS),
        read_table(spark, folder, CLICKS),
        read_table(spark, folder, CUSTOMERS),
        read_products(spark, folder) if with_catalog else None,
    )


def _load_labels(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.monthly_labels(read_table(spark, folder, TRANSACTIONS))


def _load_train_snapshots(spark: SparkSession, folder: str, month: date) -> DataFrame:
    return materialize(
        training.split_snapshots(
            _load_history(spark, folder, with_catalog=True), month, ["train"]
        )
    )


def _load_training_set(spark: SparkSession, folder: str, month: date) -> DataFrame:
    return training.training_set(
        _load_history(spark, folder, with_catalog=False), month
    )


def _load_churn_data(
    spark: SparkSession,
    folder: str,
    month: date,
    features: Sequence[str],
    folded: bool = False,
) -> ChurnData:
    snapshots_df = training.split_snapshots(
        _load_history(
            spark, folder, with_catalog=DISTINCT_PRODUCTS_FEATURE in features
        ),
        month,
    )
    return ChurnData.prepare(
        training.model_rows(snapshots_df, features), folded, features
    )


def _score_splits(
    spark: SparkSession,
    folder: str,
    month: date,
    features: Sequence[str],
    model_folder: str | None,
    *splits: str,
) -> DataFrame:
    """Score the given splits with a saved model, which needs no training data, or fit a new one if none is given."""
    if model_folder is None:
        return _load_churn_data(spark, folder, month, features).scored(
            SCORING_MODEL, *splits
        )
    model = ChurnModel.load(Output(spark, model_folder))
    history = _load_history(
        spark, folder, with_catalog=DISTINCT_PRODUCTS_FEATURE in model.encoding.features
    )
    return model.score(training.split_snapshots(history, month, splits))


def _publish_search(
    data: ChurnData, output: Output, seed: int, **draws: int
) -> DataFrame:
    if min(draws.values()) < 2:
        raise ValueError("a search needs at least two candidates of each family")
    results = models.random_search(data, draws, seed)
    return output.write_all(
        {f"churn_search_{name}": table for name, table in results.items()}
    )[_WINNERS_TABLE]


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each month's buyers as churned if they made no purchase the following month."""
    return _load_labels(spark, folder).drop("last_booking")


def churn_session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute browsing session features per customer and month."""
    bookings = deduplicate_bookings(
        read_table(spark, folder, TRANSACTIONS),
        "customer_id",
        "session_id",
        "created_at",
    )
    return session_features(materialize(bookings), read_table(spark, folder, CLICKS))


def churn_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order features per customer and month."""
    bookings = booking_table(
        read_table(spark, folder, TRANSACTIONS), with_products=True
    )
    return order_features(bookings, read_products(spark, folder))


def churn_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build the point-in-time table of 36 features and next month's label for every buyer and month."""
    return snapshots.monthly_snapshots(_load_history(spark, folder, with_catalog=True))


def churn_window_snapshot(
    spark: SparkSession,
    folder: str,
    start: date = date(2022, 1, 1),
    parts: int = 2,
    months_per_part: int = 3,
) -> DataFrame:
    """Pivot features by period for customers who purchased in every period, with the following month's label."""
    return snapshots.window_snapshot(
        _load_history(spark, folder, with_catalog=True), start, parts, months_per_part
    )


def churn_training_set(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    month: date = LATEST_MONTH,
) -> DataFrame:
    """Publish the encoded train, test, backtest and predict splits, along with `churn_label_balance`."""
    encoded_df = _load_training_set(spark, folder, month)
    tables = {
        "churn_training_set": encoded_df,
        "churn_label_balance": training.label_balance(encoded_df),
    }
    return Output.at(spark, output_folder).write_all(tables)["churn_training_set"]


def churn_label_balance(
    spark: SparkSession, folder: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Report the class balance of the train and test splits."""
    history = _load_history(spark, folder, with_catalog=False)
    return training.label_balance(
        training.split_snapshots(history, month, ["train", "test"])
    )


def churn_woe_table(
    spark: SparkSession, folder: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Compute the weight of evidence for each discrete feature value on the train split."""
    return training.woe_table(_load_train_snapshots(spark, folder, month))


def churn_information_value(
    spark: SparkSession, folder: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Compute the information value of all 36 features on the train split, for feature selection."""
    return training.information_values(_load_train_snapshots(spark, folder, month))


def churn_feature_selection(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    month: date = LATEST_MONTH,
    count: int = len(FEATURES),
) -> DataFrame:
    """Select the top `count` features by information value, fit a logistic regression on them and score all splits.

    Publishes the scores, plus each feature's information value and rank as `churn_feature_choice`.
    """
    output = Output.at(spark, output_folder)
    snapshots_df = materialize(
        training.split_snapshots(_load_history(spark, folder, with_catalog=True), month)
    )
    ranking_df = output.write(
        "churn_feature_choice",
        training.select_features(filter_splits(snapshots_df, "train"), count),
    )
    selected_features = [
        row.feature
        for row in ranking_df.filter("chosen").orderBy("value_rank").collect()
    ]
    data = ChurnData.prepare(
        training.model_rows(snapshots_df, selected_features), features=selected_features
    )
    scored_df = (
        data.fit(Logistic())
        .score(data.rows)
        .withColumn("features", lit(",".join(selected_features)))
    )
    columns = [*KEYS, "split", LABEL, "features", "probability", "predicted"]
    return output.write("churn_feature_selection", scored_df.select(columns))


def churn_feature_drift(
    spark: SparkSession, folder: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Measure each month's feature drift relative to the train split, before its labels are available."""
    return drift.feature_drift(_load_training_set(spark, folder, month), FEATURES)


def churn_stratified_folds(
    spark: SparkSession, folder: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Assign the training rows to five folds, stratified by churn label."""
    return training.with_folds(
        training.train_labels(read_table(spark, folder, TRANSACTIONS), month)
    ).drop("split")


def churn_rule_report(
    spark: SparkSession, folder: str, last_early_day: int = 15
) -> DataFrame:
    """Report the confusion matrix, precision and recall of the baseline recency rule."""
    return baseline.rule_report(_load_labels(spark, folder), last_early_day)


def churn_rule_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC curve using time since the last order as the churn score."""
    return baseline.rule_roc(_load_labels(spark, folder))


def churn_logistic_model(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    penalty: str = Logistic.penalty,
    inverse_strength: float = Logistic.inverse_strength,
    balanced: bool = Logistic.balanced,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score the train and test splits with logistic regression; `penalty` is l1, l2, elasticnet or none."""
    learner = Logistic(penalty, inverse_strength, balanced)
    scored_df = _load_churn_data(spark, folder, month, features).scored(
        learner, "train", "test"
    )
    return scored_df.select(*KEYS, "split", LABEL, "probability", "predicted")


def churn_naive_bayes(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    smoothing: float = GaussianBayes.smoothing,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score the test split with Gaussian naive Bayes."""
    scored_df = _load_churn_data(spark, folder, month, features).scored(
        GaussianBayes(smoothing), "test"
    )
    return scored_df.select(*KEYS, LABEL, "log_odds", "predicted")


def churn_boosted_trees(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score the test split with three gradient boosting presets."""
    scored_df = _load_churn_data(spark, folder, month, features).scored_by_each(
        models.BOOSTING_PRESETS, "model", "test"
    )
    return scored_df.select("model", *KEYS, LABEL, "probability", "predicted")


def churn_model_leaderboard(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare the five baseline models."""
    return models.leaderboard(
        _load_churn_data(spark, folder, month, features, folded=True)
    )


def churn_random_search(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    month: date = LATEST_MONTH,
    logistic_draws: int = LOGISTIC_DRAWS,
    naive_bayes_draws: int = NAIVE_BAYES_DRAWS,
    boosting_draws: int = BOOSTING_DRAWS,
    seed: int = SEARCH_SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Tune each model family by random search; publish all trials, the best candidates and their test reports.

    Boosting candidates alternate between shallow and deep trees.
    """
    data = _load_churn_data(spark, folder, month, features, folded=True)
    output = Output.at(spark, output_folder)
    return _publish_search(
        data,
        output,
        seed,
        boosting=boosting_draws,
        logistic=logistic_draws,
        naive_bayes=naive_bayes_draws,
    )


def churn_tuned_predict(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    search_folder: str | None = None,
    month: date = LATEST_MONTH,
    logistic_draws: int = LOGISTIC_DRAWS,
    naive_bayes_draws: int = NAIVE_BAYES_DRAWS,
    boosting_draws: int = BOOSTING_DRAWS,
    seed: int = SEARCH_SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score the test, backtest and predict splits with the best overall model from `churn_random_search`.

    Runs the search first unless `search_folder` points to earlier results. Publishes `churn_model`,
    `churn_backtest_report` per month and class, and the predict split as the CSV table `churn_tuned_predictions`.
    """
    data = _load_churn_data(spark, folder, month, features, folded=not search_folder)
    output = Output.at(spark, output_folder)
    if search_folder:
        best_candidates_df = spark.read.parquet(
            Output(spark, search_folder).path(_WINNERS_TABLE)
        )
    else:
        best_candidates_df = _publish_search(
            data,
            output,
            seed,
            boosting=boosting_draws,
            logistic=logistic_draws,
            naive_bayes=naive_bayes_draws,
        )
    family, best_settings = models.best_winner(best_candidates_df)
    model = data.fit(models.learner_of(family, best_settings))
    metadata_cols = [
        lit(family).alias("family"),
        lit(best_settings).alias("best_settings"),
    ]
    scored_df = model.score(filter_splits(data.rows, "test", "backtest", "predict"))
    scored_df = materialize(
        scored_df.select(
            *KEYS, "split", LABEL, *metadata_cols, "probability", "predicted"
        )
    )
    run_concurrently(
        spark,
        lambda: model.save(output),
        lambda: output.write(
            "churn_backtest_report",
            models.monthly_report(filter_splits(scored_df, "backtest")),
        ),
        lambda: output.write_csv(
            "churn_tuned_predictions", filter_splits(scored_df, "predict")
        ),
    )
    return scored_df


def churn_feature_importance(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Rank the model features by their importance in a large gradient boosting model."""
    return models.feature_importance(
        spark,
        _load_churn_data(spark, folder, month, features).fit(models.INSPECTED_MODEL),
    )


def churn_model_report(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
    model_folder: str | None = None,
) -> DataFrame:
    """Report the scoring model's confusion matrix and per-class metrics for each test and backtest month."""
    scored_df = _score_splits(
        spark, folder, month, features, model_folder, "test", "backtest"
    )
    return classification_report(scored_df, LABEL, "predicted", by=["split", PERIOD])


def churn_model_roc(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
    model_folder: str | None = None,
) -> DataFrame:
    """Compute the scoring model's ROC curve on the test split, for choosing a probability threshold."""
    return roc_curve(
        _score_splits(spark, folder, month, features, model_folder, "test"),
        LABEL,
        "probability",
    )


def churn_backtest(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
    model_folder: str | None = None,
) -> DataFrame:
    """Backtest the scoring model on earlier months held out from training."""
    return models.backtest(
        materialize(
            _score_splits(spark, folder, month, features, model_folder, "backtest")
        )
    )


def churn_predict(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
    family: str = "boosting",
    best_settings: str | None = None,
) -> DataFrame:
    """Score the month's buyers, plus the test split for model evaluation.

    Publishes the buyers' scores as the CSV table `churn_predictions`, along with `churn_probability_histograms` and
    `churn_model`. Pass `family` and `best_settings` from `churn_random_search` to override the default model.
    """
    learner = (
        SCORING_MODEL
        if best_settings is None
        else models.learner_of(family, best_settings)
    )
    data = _load_churn_data(spark, folder, month, features)
    output = Output.at(spark, output_folder)
    model = data.fit(learner)
    predictions = risk.prediction_list(model.score(data.rows))

    def publish_predictions() -> DataFrame:
        published_df = output.write_csv(
            "churn_predictions", filter_splits(predictions, "predict")
        )
        output.write(
            "churn_probability_histograms", risk.probability_histograms(published_df)
        )
        return published_df

    latest_predictions, _ = run_concurrently(
        spark, publish_predictions, lambda: model.save(output)
    )
    return latest_predictions.unionByName(filter_splits(predictions, "test"))


def churn_saved_model_scoring(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
    model_folder: str | None = None,
) -> DataFrame:
    """Score every buyer in every month with a saved model and publish `churn_scores`.

    If `model_folder` is not set, first fits the default `churn_predict` model and saves it to the output folder.
    """
    output = Output.at(spark, output_folder)
    if model_folder is None:
        _load_churn_data(spark, folder, month, features).fit(SCORING_MODEL).save(output)
    model = ChurnModel.load(Output(spark, model_folder or output.folder))
    snapshots_df = snapshots.monthly_snapshots(
        _load_history(
            spark,
            folder,
            with_catalog=DISTINCT_PRODUCTS_FEATURE in model.encoding.features,
        )
    )
    return output.write(
        "churn_scores",
        model.score(snapshots_df).select(*KEYS, LABEL, "probability", "predicted"),
    )


def churn_risk_by_segment(
    spark: SparkSession,
    folder: str,
    month: date = LATEST_MONTH,
    features: Sequence[str] = FEATURES,
    model_folder: str | None = None,
) -> DataFrame:
    """Report churn risk and historical spend at risk for the month's buyers, by RFM segment."""
    scored_df, rfm_df = run_concurrently(
        spark,
        lambda: _score_splits(spark, folder, month, features, model_folder, "predict"),
        lambda: rfm_scores(spark, folder),
    )
    return risk.risk_by_segment(risk.prediction_list(scored_df), with_segment(rfm_df))
