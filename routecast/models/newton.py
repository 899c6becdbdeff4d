"""Fit multiple elastic-net logistic regressions in shared passes using the proximal Newton method (Lee et al., 2014).

MLlib scans the data for each of its dozens of iterations and fits one model at a time. With only ten weights per
class the full Hessian is small, so a single pass can aggregate it for all models, and Newton's method converges in
under ten passes. The objective matches MLlib's: mean log loss plus a penalty on the standardised weights.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    stddev_samp,
    struct,
    when,
)

from routecast.models.codes import FEATURE_COLUMNS
from routecast.models.fitting import FitSettings
from routecast.models.linear import ABSENT_CLASS_LOGIT, LinearClassifier
from routecast.schema import CLASSES

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEIGHT_SHAPE = (len(CLASSES), 1 + len(FEATURE_COLUMNS))
_NUM_WEIGHTS = _WEIGHT_SHAPE[0] * _WEIGHT_SHAPE[1]
_INNER_STEPS, _BLOCK_ROWS = 3000, 4096


@dataclass(frozen=True)
class SubsetStats:
    """Summary statistics of a training subset: class counts and per-feature mean and standard deviation."""

    class_sizes: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        """The inverse standard deviation of each feature, or 0 for a constant feature."""
        return np.divide(
            1,
            self.deviations,
            out=np.zeros_like(self.deviations),
            where=self.deviations > 0,
        )


def fit_grid_on_subsets(
    encoded_df: DataFrame, conditions: Sequence[Column], grid: Sequence[FitSettings]
) -> list[tuple[SubsetStats, list[LinearClassifier]]]:
    """Fit one ``status`` classifier per grid entry to convergence on the flights matching each condition."""
    subset_flags = [
        condition.alias(f"member{i}") for i, condition in enumerate(conditions)
    ]
    rows = encoded_df.select(*FEATURE_COLUMNS, "status", *subset_flags)
    subsets = _compute_subset_stats(rows, len(subset_flags))
    state_grid = [
        [_OptimiserState(i, subset, settings) for settings in grid]
        for i, subset in enumerate(subsets)
    ]
    while active_states := [
        state for states in state_grid for state in states if not state.is_done
    ]:
        for state, sums in zip(active_states, _derivative_sums(rows, active_states)):
            state.advance(sums / state.subset.class_sizes.sum())
    return [
        (subset, [state.classifier() for state in states])
        for subset, states in zip(subsets, state_grid)
    ]


class _OptimiserState:
    """Optimiser state for one model. Weights have one row per class: the intercept, then standardised coefficients."""

    def __init__(
        self, subset_id: int, subset: SubsetStats, settings: FitSettings
    ) -> None:
        self.member = subset_id
        self.subset = subset
        self._settings = settings
        self.trial = np.zeros(_WEIGHT_SHAPE)
        self.trial[:, 0] = np.where(
            subset.class_sizes > 0,
            np.log(np.maximum(subset.class_sizes, 1)),
            ABSENT_CLASS_LOGIT,
        )
        self._best = self.trial
        self._lowest = np.inf
        self._passes = 0
        self.is_done = np.count_nonzero(subset.class_sizes) < 2

        reg_strengths = (
            np.tile(np.arange(_WEIGHT_SHAPE[1]) > 0, _WEIGHT_SHAPE[0])
            * settings.reg_param
        )
        self._lasso = reg_strengths * settings.elastic_net
        self._ridge = reg_strengths * (1 - settings.elastic_net)

    def advance(self, derivatives: np.ndarray) -> None:
        """Take a Newton step or backtrack, given the mean loss, gradient and Hessian at ``trial``."""
        (loss,), gradient, hessian = np.split(derivatives, [1, 1 + _NUM_WEIGHTS])
        weights, self._passes = self.trial.ravel(), self._passes + 1
        if loss + self._penalty(weights) > self._lowest:
            self.trial = (self.trial + self._best) / 2
            self.is_done = np.allclose(self.trial, self._best)
        else:
            self._best, self._lowest = self.trial, loss + self._penalty(weights)
            target = self._minimum_of_model(
                weights, gradient, hessian.reshape(_NUM_WEIGHTS, _NUM_WEIGHTS)
            )
            decrement = (
                gradient @ (weights - target)
                + self._penalty(weights)
                - self._penalty(target)
            )
            self.trial, self.is_done = (
                target.reshape(_WEIGHT_SHAPE),
                decrement <= self._settings.tolerance * self._lowest,
            )
        self.is_done |= self._passes > self._settings.max_iter

    def classifier(self) -> LinearClassifier:
        """Build a classifier from the best weights so far, converted to the original feature scale."""
        coefficients = self._best[:, 1:] * self.subset.scales
        intercepts = self._best[:, 0] - coefficients @ self.subset.means
        return LinearClassifier(
            tuple(intercepts.tolist()), tuple(map(tuple, coefficients.tolist()))
        )

    def _penalty(self, weights: np.ndarray) -> float:
        return self._lasso @ np.abs(weights) + self._ridge @ weights**2 / 2

    def _minimum_of_model(
        self, weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Minimise the penalised quadratic approximation of the loss by accelerated proximal gradient with restarts."""
        step_sizes = 1 / (np.abs(hessian).sum(axis=1) + 1e-12)
        current = lookahead = weights
        momentum_steps = 0
        for _ in range(_INNER_STEPS):
            updated = lookahead - step_sizes * (
                gradient + hessian @ (lookahead - weights)
            )
            prox = (
                np.sign(updated)
                * np.maximum(np.abs(updated) - step_sizes * self._lasso, 0)
                / (1 + step_sizes * self._ridge)
            )
            delta, current = prox - current, prox
            if np.abs(delta).max() < 1e-10:
                break
            momentum_steps = (
                0 if (lookahead - prox) / step_sizes @ delta > 0 else momentum_steps + 1
            )
            lookahead = current + momentum_steps / (momentum_steps + 3) * delta
        return current


def _compute_subset_stats(rows: DataFrame, num_subsets: int) -> list[SubsetStats]:
    def build_stats_struct(flag_column: str) -> Column:
        values = [when(col(flag_column), col(name)) for name in FEATURE_COLUMNS]
        return struct(
            array(
                *(
                    count_if(col(flag_column) & (col("status") == label))
                    for label in CLASSES
                )
            ),
            array(*(coalesce(avg(value), lit(0.0)) for value in values)),
            array(*(coalesce(stddev_samp(value), lit(0.0)) for value in values)),
        )

    stats_row = rows.agg(
        *(build_stats_struct(f"member{i}") for i in range(num_subsets))
    ).first()
    return [SubsetStats(*map(np.array, stats)) for stats in stats_row]


def _derivative_sums(
    rows: DataFrame, searches: Sequence[_OptimiserState]
) -> np.ndarray:
    """Sum each model's loss, gradient and Hessian at its trial weights over its subset, in a single pass."""
    scaling_by_subset = {
        state.member: (state.subset.means, state.subset.scales) for state in searches
    }
    subset_ids = np.array([state.member for state in searches])
    weights = np.array([state.trial for state in searches])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(weights), 1 + _NUM_WEIGHTS + _NUM_WEIGHTS**2))
        blocks = (
            batch.slice(start, _BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BLOCK_ROWS)
        )
        for block in blocks:
            for subset_id, (means, scales) in scaling_by_subset.items():
                subset = block.filter(block[f"member{subset_id}"])
                standardised = (
                    np.column_stack([subset[name] for name in FEATURE_COLUMNS]) - means
                ) * scales
                inputs = np.column_stack([np.ones(len(subset)), standardised])
                sums[subset_ids == subset_id] += _compute_loss_derivatives(
                    inputs,
                    subset["status"].to_numpy(),
                    weights[subset_ids == subset_id],
                )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    totals_df = (
        rows.mapInArrow(aggregate_partition, "place long, amount double")
        .groupBy("place")
        .agg(F.sum("amount").alias("total"))
    )
    return (
        totals_df.toArrow()
        .sort_by("place")["total"]
        .to_numpy()
        .reshape(len(searches), -1)
    )


def _compute_loss_derivatives(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian, flattened into one row per set of weights."""
    (num_classes, num_inputs), num_models, num_rows = (
        _WEIGHT_SHAPE,
        len(weights),
        len(labels),
    )
    logits = weights @ inputs.T
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    one_hot = np.arange(num_classes)[:, None] == labels
    losses = (
        np.log(exp_logits.sum(axis=1)) - logits[:, labels, np.arange(num_rows)]
    ).sum(axis=1)
    gradients = (probs - one_hot) @ inputs

    # Each class pair adds the same term to two diagonal blocks and subtracts it from two off-diagonal blocks.
    outer_products = (inputs[:, :, None] * inputs[:, None, :]).reshape(
        num_rows, num_inputs**2
    )
    hessians = np.zeros((num_models, num_classes, num_inputs, num_classes, num_inputs))
    for i, j in zip(*np.triu_indices(num_classes, 1)):
        block = ((probs[:, i] * probs[:, j]) @ outer_products).reshape(
            num_models, num_inputs, num_inputs
        )
        for row, column, sign in ((i, i, 1), (j, j, 1), (i, j, -1), (j, i, -1)):
            hessians[:, row, :, column, :] += sign * block
    return np.column_stack(
        [losses, gradients.reshape(num_models, -1), hessians.reshape(num_models, -1)]
    )
