"""Persistence for fitted models, so that later sessions can score unlabelled corpora.

A model is stored as a table with one row per array, serialized in NumPy's .npy format. Pickling is disabled, so
loading a model executes no code. The completion marker is written last, so partial writes are never loaded.
"""

import io
from collections.abc import Mapping

import numpy as np

from tillwise.sources.output import Output
from tillwise.sources.workspace import create_small_dataframe

Arrays = Mapping[str, np.ndarray]

# Parameters are only valid for the features they were trained on. Bump this whenever a hash or feature changes.
FEATURE_VERSION = "features_2"


def save_arrays(output: Output, name: str, arrays: Arrays) -> None:
    """Save a model's arrays, overwriting any existing model with the same name."""
    rows = [(key, _serialize_array(array)) for key, array in arrays.items()]
    output.write(
        name, create_small_dataframe(output.spark, rows, "name string, contents binary")
    )
    output.stamp(name, FEATURE_VERSION)


def load_arrays(output: Output, name: str) -> Arrays:
    """Load the arrays written by `save_arrays`, bit for bit."""
    if not output.is_stamped(name, FEATURE_VERSION):
        raise FileNotFoundError(
            f"{output.path(name)} holds no finished model of version {FEATURE_VERSION}"
        )
    rows = output.spark.read.parquet(output.path(name)).collect()
    return {
        key: np.load(io.BytesIO(contents), allow_pickle=False) for key, contents in rows
    }


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
