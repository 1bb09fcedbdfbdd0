"""Train a single-hidden-layer network on NumPy blocks, matching MLlib's initialisation and optimiser steps."""

import math
from collections import deque
from itertools import islice

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import rand

from kinetrace.models.base import SEED, TrainRows
from kinetrace.models.blocks import Blocks
from kinetrace.models.lbfgs import Point, descend
from kinetrace.models.logistic import cross_entropy
from kinetrace.operators.matrices import (
    Matrix,
    non_empty_columns,
    from_picklable,
    rows_per_batch,
    to_picklable,
)

LayerSizes = tuple[int, int, int]

# Rows are batched into stacks of _STACK_ROWS. The overall loss is the mean of the per-stack mean losses.
_STACK_ROWS, _STACKS_PER_BLOCK = 128, 8
# Stop early if the gradient norm, or the improvement over _WATCHED_STEPS steps, is below _TOLERANCE times the loss.
_TOLERANCE, _WATCHED_STEPS = 1e-6, 20


def minimise_cross_entropy(
    train: TrainRows, layer_sizes: LayerSizes, iterations: int
) -> np.ndarray:
    """Train a network with the given input, hidden and output sizes, and return its flattened weights."""
    block_rows = _STACK_ROWS * int(
        np.clip(rows_per_batch(sum(layer_sizes)) // _STACK_ROWS, 1, _STACKS_PER_BLOCK)
    )
    with Blocks(
        train,
        lambda features, classes: (to_picklable(features), classes),
        block_rows=block_rows,
    ) as blocks:

        def evaluate(weights: np.ndarray) -> Point:
            sums = blocks.sum(
                lambda features, classes: _sum_losses_and_gradients(
                    unpack_layers(weights, layer_sizes),
                    from_picklable(features),
                    classes,
                )
            )
            return Point(weights, sums[1] / sums[0], sums[2:] / sums[0])

        point = start = evaluate(_initial_weights(train.rows.sparkSession, layer_sizes))
        recent_losses = deque([start.value], maxlen=_WATCHED_STEPS)
        for point in islice(descend(evaluate, start), iterations):
            recent_losses.append(point.value)
            gradient_converged = np.linalg.norm(point.gradient) <= max(
                _TOLERANCE * point.value, 1e-8
            )
            if (
                gradient_converged
                or recent_losses[0] - point.value <= _TOLERANCE * start.value
            ):
                break
    return point.weights


def unpack_layers(
    weights: np.ndarray, layer_sizes: LayerSizes
) -> tuple[np.ndarray, ...]:
    """Split a flat vector in MLlib's layout into the weights and intercepts of the hidden and output layers."""
    n_inputs, n_hidden, n_outputs = layer_sizes
    ends = np.cumsum([n_inputs * n_hidden, n_hidden, n_hidden * n_outputs])
    w_hidden, b_hidden, w_output, b_output = np.split(weights, ends)
    return (
        w_hidden.reshape(n_inputs, n_hidden),
        b_hidden,
        w_output.reshape(n_hidden, n_outputs),
        b_output,
    )


def _initial_weights(spark: SparkSession, layer_sizes: LayerSizes) -> np.ndarray:
    n_inputs, n_hidden, n_outputs = layer_sizes
    scales = np.sqrt([n_inputs, n_hidden]).repeat(
        [(n_inputs + 1) * n_hidden, (n_hidden + 1) * n_outputs]
    )
    [samples] = (
        spark.range(len(scales), numPartitions=1).select(rand(SEED)).toArrow().columns
    )
    return (samples.to_numpy() * 4.8 - 2.4) / scales


def _sum_losses_and_gradients(
    layers: tuple[np.ndarray, ...], features: Matrix, classes: np.ndarray
) -> np.ndarray:
    """Return a block's stack count, followed by the sums of its per-stack mean losses and gradients."""
    (w_hidden, b_hidden, w_output, b_output), (columns, values) = (
        layers,
        non_empty_columns(features),
    )
    row_weights = np.full(len(classes), 1 / _STACK_ROWS)
    remainder = len(classes) % _STACK_ROWS
    row_weights[len(classes) - remainder :] = 1 / max(remainder, 1)

    # Activations have shape (units, samples). In-place operations keep the arrays in the CPU cache.
    activations = w_hidden[columns].T @ values.T
    with np.errstate(over="ignore"):
        np.exp(
            np.subtract(-b_hidden[:, None], activations, out=activations),
            out=activations,
        )
    np.divide(1, np.add(activations, 1, out=activations), out=activations)
    output_deltas = w_output.T @ activations
    output_deltas += b_output[:, None]
    loss = cross_entropy(output_deltas, classes) @ row_weights
    output_deltas *= row_weights

    output_gradient = activations @ output_deltas.T
    hidden_deltas = w_output @ output_deltas
    hidden_deltas *= activations
    hidden_deltas *= np.subtract(1, activations, out=activations)
    hidden_gradient = np.zeros(w_hidden.shape)
    hidden_gradient[columns] = values.T @ hidden_deltas.T
    gradients = (
        hidden_gradient,
        hidden_deltas.sum(axis=1),
        output_gradient,
        output_deltas.sum(axis=1),
    )
    return np.concatenate(
        [[math.ceil(len(classes) / _STACK_ROWS), loss], *gradients], axis=None
    )
