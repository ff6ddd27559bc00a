"""Persist fitted models alongside a job's output tables so that later sessions can load them.

A model directory stores the description and parameters as JSON; MLlib tree models are saved in separate files.
A completion marker is written last, so partial output from an interrupted run is never loaded.
"""

import json
from dataclasses import asdict

from pyspark.ml.classification import GBTClassificationModel

from tillwise.ml.classifiers import (
    BoostedOdds,
    ConstantOdds,
    GaussianOdds,
    LinearOdds,
    TreeOdds,
)
from tillwise.ml.examples import Predictor
from tillwise.ml.trees import Ensemble
from tillwise.sources.files import exists, touch
from tillwise.sources.output import Output
from tillwise.sources.workspace import create_small_dataframe

_MARKER, _TREES = "_MODEL_COMPLETE", "_trees"
_PLAIN_PREDICTORS = {
    cls.__name__: cls for cls in (ConstantOdds, LinearOdds, GaussianOdds)
}


def save_model(
    output: Output, name: str, description: dict, classifier: Predictor | None = None
) -> None:
    """Save a model, overwriting any existing model with the same name."""
    is_mllib_model = isinstance(classifier, TreeOdds)
    record = {"description": description}
    if isinstance(classifier, BoostedOdds):
        record |= {
            "kind": BoostedOdds.__name__,
            "parameters": classifier.trees.as_lists(),
        }
    elif classifier is not None:
        record |= {
            "kind": type(classifier).__name__,
            "parameters": None if is_mllib_model else asdict(classifier),
        }
    output.write(
        name,
        create_small_dataframe(
            output.spark, [(json.dumps(record),)], "model string"
        ).coalesce(1),
    )
    if is_mllib_model:
        classifier.trees.save(f"{output.path(name)}/{_TREES}")
    touch(output.spark, f"{output.path(name)}/{_MARKER}")


def load_model(output: Output, name: str) -> tuple[dict, Predictor | None]:
    """Load the description and optional classifier written by `save_model`."""
    path = output.path(name)
    if not exists(output.spark, f"{path}/{_MARKER}"):
        raise FileNotFoundError(f"{path} holds no finished model")
    record = json.loads(output.spark.read.parquet(path).first()["model"])
    if "kind" not in record:
        return record["description"], None
    if record["kind"] == BoostedOdds.__name__:
        return record["description"], BoostedOdds(
            Ensemble.from_lists(**record["parameters"])
        )
    if record["kind"] == TreeOdds.__name__:
        return record["description"], TreeOdds(
            GBTClassificationModel.load(f"{path}/{_TREES}")
        )
    return record["description"], _PLAIN_PREDICTORS[record["kind"]](
        **record["parameters"]
    )
