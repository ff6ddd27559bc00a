"""A feed-forward regression network, which MLlib lacks, trained with federated averaging.

In each epoch, every task runs Adam over its whole partition, starting from the same state. Spark then averages
the resulting weights and Adam moments, weighted by partition size (McMahan et al., 2017). An epoch is a pure
function of its initial state and the partitioning and order of the examples, so failed tasks are safe to retry.
"""

import logging
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrow_udf, col, posexplode_outer

from tillwise.ml.examples import Moments
from tillwise.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Shuffle buffer size in mini-batches. A task loads this many at a time and reshuffles their rows every epoch.
_SHUFFLED_BATCHES = 256

# State vectors are summed in blocks of this many elements, so that no single task receives them all.
_BLOCK_SIZE = 2_048

# Standard Adam hyperparameters (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# The weight matrix and bias vector of each layer.
_Layers = list[tuple[np.ndarray, np.ndarray]]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


@dataclass(frozen=True)
class _Network:
    """A NumPy implementation of a ReLU network that operates on a single flat weight vector."""

    widths: tuple[int, ...]
    rate: float
    batch_size: int

    def starting_weights(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        params = []
        for fan_in, fan_out in pairwise(self.widths):
            limit = math.sqrt(6 / (fan_in + fan_out))
            params += [rng.uniform(-limit, limit, fan_in * fan_out), np.zeros(fan_out)]
        return np.concatenate(params)

    def layers(self, weights: np.ndarray) -> _Layers:
        """Return each layer's weight matrix and bias as views into the flat vector."""
        views, offset = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            layer = weights[offset : offset + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            views.append((layer[:-1], layer[-1]))
            offset += layer.size
        return views

    def activations(self, layers: _Layers, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs followed by each layer's activations."""
        values = [inputs]
        for matrix, bias in layers:
            linear = values[-1].dot(matrix)
            linear += bias
            values.append(
                linear
                if len(values) == len(layers)
                else np.maximum(linear, 0, out=linear)
            )
        return values

    def _backpropagate(
        self, layers: _Layers, layer_grads: _Layers, batch: np.ndarray
    ) -> np.ndarray:
        """Write the MSE gradient into `layer_grads` in place and return each row's error."""
        *layer_inputs, output = self.activations(layers, batch[:, :-1])
        errors = output - batch[:, -1:]
        upstream_grad = errors * (2 / len(batch))
        for (matrix, _), (matrix_grad, bias_grad), inputs in zip(
            layers[::-1], layer_grads[::-1], layer_inputs[::-1]
        ):
            inputs.T.dot(upstream_grad, out=matrix_grad)
            np.add.reduce(upstream_grad, out=bias_grad)
            if inputs is not layer_inputs[0]:
                upstream_grad = upstream_grad.dot(matrix.T)
                upstream_grad *= inputs > 0
        return errors

    def gradient(
        self, weights: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the MSE gradient and the sum of squared errors for a batch whose last column is the label."""
        gradient = np.empty_like(weights)
        errors = self._backpropagate(self.layers(weights), self.layers(gradient), batch)
        return gradient, float(np.square(errors).sum())

    def train(self, state: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Run Adam over the rows and return the new state: the step count, weights, and first and second moments."""
        steps = float(state[0])
        state_matrix = state[1:].astype(np.float32).reshape(3, -1)
        # There are many small steps, so reuse the same buffers to avoid allocating in each one.
        (weights, exp_avg, exp_avg_sq), moments, deltas = (
            state_matrix,
            state_matrix[1:],
            np.empty_like(state_matrix[1:]),
        )
        gradient, scratch = deltas
        layers = self.layers(weights)
        layer_grads = self.layers(gradient)
        for start in range(0, len(rows), self.batch_size):
            self._backpropagate(
                layers, layer_grads, rows[start : start + self.batch_size]
            )
            steps += 1
            np.square(gradient, out=scratch)
            deltas -= moments
            gradient *= 1 - _MEAN_DECAY
            scratch *= 1 - _SQUARE_DECAY
            moments += deltas

            step_size = (
                self.rate
                * math.sqrt(1 - _SQUARE_DECAY**steps)
                / (1 - _MEAN_DECAY**steps)
            )
            update = np.multiply(exp_avg, step_size, out=gradient)
            denominator = np.sqrt(exp_avg_sq, out=scratch)
            denominator += _EPSILON
            update /= denominator
            weights -= update
        # Flush tiny moments to zero: those of inactive units decay to subnormals, which make arithmetic very slow.
        exp_avg[np.abs(exp_avg) < 1e-20] = 0
        exp_avg_sq[exp_avg_sq < 1e-35] = 0
        return np.concatenate([[steps], weights, exp_avg, exp_avg_sq])


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Yield a partition's rows in chunks of up to `size`, regardless of Arrow batch boundaries."""
    buffer = []
    for batch in batches:
        buffer.append(_to_matrix(batch.column(0)))
        while sum(map(len, buffer)) >= size:
            rows = np.concatenate(buffer)
            buffer = [rows[size:]]
            yield rows[:size]
    if sum(map(len, buffer)):
        yield np.concatenate(buffer)


def _serialize_chunks(
    size: int, centre: np.ndarray, scale: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield one row per chunk, containing its standardised values as float32 bytes."""
    for rows in _iter_chunks(batches, size):
        yield pa.record_batch(
            {"chunk": [((rows - centre) / scale).astype(np.float32).tobytes()]}
        )


def _train_partition(
    network: _Network,
    state: np.ndarray,
    seed: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on a partition for one epoch and yield the resulting state in blocks, weighted by row count."""
    rng, row_count = np.random.default_rng(seed), 0
    for batch in batches:
        for chunk in batch.column(0):
            rows = np.frombuffer(chunk.as_py(), np.float32).reshape(
                -1, network.widths[0] + 1
            )
            state = network.train(state, rng.permutation(rows))
            row_count += len(rows)
    weighted_state = row_count * state
    starts = range(0, len(weighted_state), _BLOCK_SIZE)
    yield pa.record_batch(
        {
            "start": starts,
            "block": [weighted_state[start : start + _BLOCK_SIZE] for start in starts],
        }
    )


@dataclass(frozen=True)
class TrainedNetwork:
    """A predictor that adds `prediction`. `history` holds the weights after each epoch; `steps` counts Adam steps."""

    network: _Network
    history: list[np.ndarray]
    steps: float
    centre: np.ndarray
    scale: np.ndarray

    def _predictions(self, history: list[np.ndarray]) -> Column:
        network = self.network
        centre = self.centre
        scale = self.scale

        @arrow_udf("array<float>")
        def predict(features: pa.Array) -> pa.Array:
            inputs = (_to_matrix(features) - centre[:-1]) / scale[:-1]
            outputs = np.hstack(
                [
                    network.activations(network.layers(weights), inputs)[-1]
                    for weights in history
                ]
            )
            # The low-order bits of a matrix product depend on row position; casting to float32 drops them.
            predictions = (outputs.ravel() * scale[-1] + centre[-1]).astype(np.float32)
            return pa.ListArray.from_arrays(
                np.arange(0, len(predictions) + 1, len(history), np.int32), predictions
            )

        return predict(vector_to_array(col("features"))).cast("array<double>")

    def __call__(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "prediction", self._predictions(self.history[-1:])[0]
        )

    def after_each_pass(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and epoch (one-based `pass_no`), with the `prediction` after that epoch."""
        epoch_predictions = posexplode_outer(self._predictions(self.history)).alias(
            "pass_no", "prediction"
        )
        return examples.select("*", epoch_predictions).withColumn(
            "pass_no", col("pass_no") + 1
        )


@dataclass(frozen=True)
class NeuralNetwork:
    """A regressor with ReLU hidden layers and a linear output, trained with MSE loss on standardised values."""

    hidden: tuple[int, ...] = (100, 100, 100)
    passes: int = 16
    rate: float = 0.005
    batch_size: int = 32
    seed: int = 0

    def fit(self, examples: DataFrame) -> TrainedNetwork:
        """Fit the network on all given examples, which should already be shuffled."""
        df = examples.select(
            array_append(vector_to_array(col("features")), col("label")).alias("values")
        )
        moments = Moments.from_row(
            df.agg(Moments.aggregate(array_to_vector("values"))).first()[0]
        )
        scale = np.where(moments.variance > 0, np.sqrt(moments.variance), 1.0)

        serialize_fn = partial(
            _serialize_chunks, _SHUFFLED_BATCHES * self.batch_size, moments.mean, scale
        )
        chunks = materialize(df.mapInArrow(serialize_fn, "chunk binary"))

        network = _Network(
            (len(scale) - 1, *self.hidden, 1), self.rate, self.batch_size
        )
        weights = network.starting_weights(self.seed)
        state = np.concatenate([[0.0], weights, np.zeros(2 * len(weights))])
        history = []
        for epoch in range(1, self.passes + 1):
            train_fn = partial(_train_partition, network, state, (self.seed, epoch))
            blocks = chunks.mapInArrow(train_fn, "start bigint, block array<double>")
            block_sums = dict(
                blocks.groupBy("start")
                .agg(Summarizer.sum(array_to_vector("block")))
                .collect()
            )
            state = (
                np.concatenate(
                    [block_sums[start].toArray() for start in sorted(block_sums)]
                )
                / moments.rows
            )
            history.append(state[1 : 1 + len(weights)].copy())
            log.info("finished pass %d of %d", epoch, self.passes)
        return TrainedNetwork(network, history, float(state[0]), moments.mean, scale)
