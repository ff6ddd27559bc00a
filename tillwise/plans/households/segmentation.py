"""A household segmentation model that can be saved and applied to new households without refitting."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import sqrt

from tillwise.ml.clustering import Centres, assign
from tillwise.ml.features import Axis
from tillwise.ml.store import load_model, save_model
from tillwise.operators.quantiles import median
from tillwise.plans.households.features import (
    COMPONENTS,
    Plane,
    Scaling,
    imputed_features,
)
from tillwise.plans.households.segments import cluster_centres
from tillwise.sources.output import Output
from tillwise.sources.workspace import materialize

MODEL_NAME = "household_segmentation"


@dataclass(frozen=True)
class Segmentation:
    """Fitted imputation, scaling, PCA and k-means parameters for assigning raw households to clusters."""

    as_of_year: int
    missing_income: float | None
    plane: Plane
    centres: Centres

    @classmethod
    def fit(
        cls, households: DataFrame, as_of_year: int, k: int, seed: int
    ) -> "Segmentation":
        """Fit the model on raw household records."""
        median_income = median(households, "income")
        features = materialize(imputed_features(households, as_of_year, median_income))
        pca = Plane.learn(features)
        return cls(
            as_of_year,
            median_income,
            pca,
            cluster_centres(pca.project(features), k, seed),
        )

    def place(self, households: DataFrame) -> DataFrame:
        """Return each raw household's features, components, nearest `cluster` and `distance` to its centre."""
        points = self.plane.project(
            imputed_features(households, self.as_of_year, self.missing_income)
        )
        assignments = assign(points, COMPONENTS, {len(self.centres): self.centres})
        return assignments.withColumn("distance", sqrt("squared_distance")).drop(
            "k", "squared_distance"
        )

    def save(self, output: Output) -> None:
        """Save the model to the output folder."""
        save_model(output, MODEL_NAME, asdict(self))

    @classmethod
    def load(cls, output: Output) -> "Segmentation":
        """Load a saved model from the output folder."""
        params, _ = load_model(output, MODEL_NAME)
        pca = Plane(
            Scaling(**params["plane"]["scaling"]),
            [Axis(*axis) for axis in params["plane"]["axes"]],
        )
        return cls(**{**params, "plane": pca})
