"""NumPy reference implementations of the models."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd

from routecast.schema import CODE_FIELDS, SCHEDULE_FIELDS


def read_flights(data_dir):
    """Read flights with no null schedule fields, indexed by id, and add both labels and the hash bucket."""
    flights = pd.read_parquet(f"{data_dir}/flights.parquet").dropna(
        subset=list(SCHEDULE_FIELDS)
    )
    is_disrupted = (flights.cancelled == 1) | (flights.diverted == 1)
    for label_col, sign in (("status", -1), ("late_status", 1)):
        minutes = (sign * flights[["arrdelay", "depdelay"]]).max(axis=1)
        flights[label_col] = np.select(
            [is_disrupted, minutes >= 60, minutes >= 15], [3, 2, 1], 0
        )
    flights["bucket"] = [
        int(hashlib.md5(str(n).encode()).hexdigest()[:8], 16) % 100
        for n in flights.flight_id
    ]
    return flights.set_index("flight_id").sort_index()


def features(flights, train_flights=None):
    """Build the feature matrix, indexing categorical codes by frequency in ``train_flights`` (default: ``flights``)."""
    matrix = flights[list(SCHEDULE_FIELDS)].copy()
    for name in CODE_FIELDS:
        counts = Counter((flights if train_flights is None else train_flights)[name])
        ranks = {
            code: rank
            for rank, code in enumerate(
                sorted(counts, key=lambda code: (-counts[code], code))
            )
        }
        matrix[name] = [ranks.get(code, len(ranks)) for code in matrix[name]]
    return matrix.to_numpy(float)


class ReferenceLogisticRegression:
    """Elastic-net multinomial logistic regression, fitted to convergence by accelerated proximal gradient descent."""

    def __init__(self, x, labels, reg_param, elastic_net=0.8, weights=None):
        sample_weights = (
            np.ones(len(x)) if weights is None else np.asarray(weights, float)
        )
        sample_weights = sample_weights / sample_weights.sum()
        self._mean = sample_weights @ x
        std = np.sqrt(
            sample_weights
            @ (x - self._mean) ** 2
            / (1 - sample_weights @ sample_weights)
        )
        self._scale = np.where(np.ptp(x, axis=0) > 0, std, np.inf)

        design = self._design(x)
        targets = np.eye(max(labels) + 1)[np.asarray(labels)]
        weighted_design = design.T * sample_weights
        penalty = reg_param * np.r_[0, np.ones(x.shape[1])][:, None]
        step_size = 2 / np.linalg.eigvalsh(weighted_design @ design).max()
        beta = lookahead = np.zeros((design.shape[1], targets.shape[1]))
        momentum = 0
        while True:
            updated = lookahead - step_size * weighted_design @ (
                _softmax(design @ lookahead) - targets
            )
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalty * elastic_net, 0
            )
            next_beta = thresholded / (1 + step_size * penalty * (1 - elastic_net))
            if np.abs(next_beta - lookahead).max() < 1e-7:
                break
            momentum = (
                0
                if np.vdot(lookahead - next_beta, next_beta - beta) > 0
                else momentum + 1
            )
            beta, lookahead = next_beta, next_beta + momentum / (momentum + 3) * (
                next_beta - beta
            )
        self._beta = next_beta
        self.weights = next_beta[1:].T

    def probabilities(self, x):
        return _softmax(self._design(x) @ self._beta)

    def _design(self, x):
        return np.c_[np.ones(len(x)), (x - self._mean) / self._scale]


def log_loss(probabilities, labels):
    true_class_probs = np.asarray(probabilities)[
        np.arange(len(labels)), np.asarray(labels)
    ]
    return -np.log(np.maximum(true_class_probs, 1e-15)).mean()


def accuracy(probabilities, labels):
    return (np.asarray(probabilities).argmax(axis=1) == np.asarray(labels)).mean()


def _softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
