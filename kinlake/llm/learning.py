"""Utilities for training small NumPy models on a bounded sample of labelled rows."""

import pickle
from collections.abc import Callable, Iterator
from math import prod
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from kinlake.llm.batches import release_memory

Parameters = dict[str, np.ndarray]


def fit_on_sample(
    examples: DataFrame,
    fit: Callable[[pa.Table], dict[str, Any]],
    max_rows: int,
    max_bytes: int,
) -> dict[str, Any]:
    """Run ``fit`` on a sample of ``examples`` on one executor and collect the result to the driver.

    The sample has at most ``max_rows`` distinct rows and ``max_bytes`` of ``text``. Rows are sampled and sorted by
    content hash, so the model is independent of partitioning and deterministic across task retries.
    """
    hashed = examples.withColumns(
        {"draw": xxhash64(*examples.columns), "text": make_valid_utf8("text")}
    )
    sizes = (
        hashed.select("draw", octet_length("text").alias("size"))
        .where(col("size") <= max_bytes)
        .distinct()
    )
    sampled_hashes = (
        sizes.orderBy("draw")
        .limit(max_rows)
        .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
    )
    sample = hashed.join(
        broadcast(sampled_hashes.where(col("total") <= max_bytes)), "draw", "left_semi"
    ).distinct()
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(pa.Table.from_batches(buffered_batches)))]}
            )
        buffered_batches.clear()
        release_memory()

    model_rows = (
        sample.repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return (
        pickle.loads(model_rows[0].model) if model_rows else fit(schema.empty_table())
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays to zero over ``steps``."""

    def __init__(
        self,
        parameters: Parameters,
        learning_rate: float,
        steps: int,
        max_norm: float = 5.0,
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._max_norm = max_norm
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in parameters.items()
        }
        self._done = 0

    def step(self, gradients: Parameters) -> None:
        """Clip the gradients to a global norm of ``max_norm`` and update the corresponding parameters."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        global_norm = np.sqrt(
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
        )
        for name, gradient in gradients.items():
            clipped, (first_moment, second_moment) = (
                gradient / max(1.0, global_norm / self._max_norm),
                self._moments[name],
            )
            first_moment += 0.1 * (clipped - first_moment)
            second_moment += 0.01 * (clipped**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-4
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._done) / denominator
            )


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return variance-preserving (LeCun normal) initial weights, using the last axis as the fan-in."""
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute log-sum-exp along ``axis``, keeping the reduced dimension."""
    max_values = values.max(axis, keepdims=True)
    return max_values + np.log(np.exp(values - max_values).sum(axis, keepdims=True))


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute the softmax along ``axis``."""
    exponentials = np.exp(values - values.max(axis, keepdims=True))
    return exponentials / exponentials.sum(axis, keepdims=True)


def scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``rows`` into a new array of ``num_rows`` rows at the given ``indices``."""
    columns = rows.reshape(len(rows), prod(rows.shape[1:])).T
    totals = np.stack(
        [np.bincount(indices, column, num_rows) for column in columns], axis=1
    )
    return totals.reshape(num_rows, *rows.shape[1:]).astype(rows.dtype)
