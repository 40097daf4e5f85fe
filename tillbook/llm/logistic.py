"""Logistic regression for labels that a single word can determine, regardless of text length."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Assumed fraction of mislabelled negatives. It keeps separable data from driving the intercept
# so low that a single word can no longer offset it.
LABEL_NOISE = 0.02
# A word is predictive of a label if it multiplies the label's odds by at least MIN_ODDS_RATIO, with
# a log-likelihood ratio of at least MIN_EVIDENCE against chance. The odds threshold excludes common
# words of a language or topic that merely has a higher label rate, which keeps the features sparse.
MIN_ODDS_RATIO = 4.0
MIN_EVIDENCE = 9.0
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 8


class Examples(NamedTuple):
    """Example `rows[i]` contains word `columns[i]` out of `width`; `dense` holds other features."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    dense: np.ndarray

    def extended(self, values: np.ndarray) -> "Examples":
        """Return a copy with `values` appended as a dense feature."""
        return self._replace(dense=np.column_stack([self.dense, values]))

    def subset(self, row_mask: np.ndarray) -> "Examples":
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return Examples(
            rows, self.columns[entry_mask], self.width, self.dense[row_mask]
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        word_margins = np.bincount(self.rows, weights[self.columns], len(self.dense))
        return word_margins + (self.dense * weights[self.width :]).sum(axis=1)

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(weights))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of each feature over all examples, weighted by `values`."""
        word_totals = np.bincount(self.columns, values[self.rows], self.width)
        return np.concatenate([word_totals, values @ self.dense])


def min_predictive_rate(base_rate: float) -> float:
    """Return the minimum label rate among texts containing a word for it to be predictive."""
    return MIN_ODDS_RATIO * base_rate / (1 - base_rate + MIN_ODDS_RATIO * base_rate)


def fit_logistic(examples: Examples, labels: np.ndarray) -> np.ndarray:
    """Return the fitted word weights followed by the dense feature weights, intercept first.

    Words without enough evidence keep a weight of 0; otherwise thousands of them would add up in
    a long text. The rest are regularized toward their own log odds ratio rather than toward 0, so
    that a word which only co-occurred with stronger ones is still predictive on its own.
    """
    doc_counts = examples.totals(np.ones(len(labels)))[: examples.width]
    positives = examples.totals(labels.astype(float))[: examples.width]
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    evidence = _log_ratio(positives, doc_counts * base_rate) + _log_ratio(
        doc_counts - positives, doc_counts * (1 - base_rate)
    )
    is_predictive = (evidence >= MIN_EVIDENCE) & (
        positives >= doc_counts * min_predictive_rate(base_rate)
    )
    entry_mask = is_predictive[examples.columns]
    examples = examples._replace(
        rows=examples.rows[entry_mask], columns=examples.columns[entry_mask]
    )

    prior = np.zeros(examples.width + examples.dense.shape[1])
    prior[: examples.width] = is_predictive * (
        _logit((positives + 0.5) / (doc_counts + 1)) - _logit(base_rate)
    )
    prior[examples.width] = _logit(LABEL_NOISE)
    targets = np.where(labels, 1.0, LABEL_NOISE)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = examples.margins(weights)
        deviation = weights - prior
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + deviation @ deviation / 2
        return loss, examples.totals(_sigmoid(margins) - targets) + deviation

    curvature = 1 + examples.totals(np.full(len(labels), LABEL_NOISE))
    return _minimize(objective, prior, curvature)


def _minimize(objective: Callable, x: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking on a strongly convex `objective` returning (value, gradient)."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step / curvature
        for delta_x, delta_grad in list(history)[-1:]:
            step = (
                step * (delta_x @ delta_grad) / (delta_grad @ (delta_grad / curvature))
            )
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        if -gradient @ step < 1e-4:
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _log_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(
        np.maximum(observed, 1) / np.where(observed > 0, expected, 1)
    )


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
