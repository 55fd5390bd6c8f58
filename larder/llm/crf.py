"""A linear-chain conditional random field (CRF) with binary labels, vectorized over a batch of sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` map features to the emission score for label 1; ``transitions[a, b]`` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its whole sequence."""
        return _logistic(sum(self._forward_backward(features, offsets)))

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        forward, emissions, backward = self._forward_backward(features, offsets)
        is_last = np.zeros(len(labels) + 1, bool)
        is_last[offsets - 1] = True
        non_last = np.flatnonzero(~is_last[:-1])
        last = np.flatnonzero(is_last[:-1])
        prefix_scores = forward + emissions
        suffix_scores = backward + emissions

        pairwise = np.repeat(self.transitions[:, :, None], len(non_last), axis=2)
        pairwise[1] += prefix_scores[non_last]
        log_partition = (
            np.logaddexp(pairwise[0, 0], pairwise[1, 0]).sum()
            + np.logaddexp(0, prefix_scores[last]).sum()
        )
        pairwise[:, 1] += suffix_scores[non_last + 1]
        pairwise = np.exp(pairwise - pairwise.max(axis=(0, 1))).reshape(4, -1)

        observed_counts = np.bincount(
            2 * labels[non_last] + labels[non_last + 1], minlength=4
        )
        errors = _logistic(prefix_scores + backward) - labels
        gradient = np.concatenate(
            [
                errors @ features,
                (pairwise / pairwise.sum(axis=0)).sum(axis=1) - observed_counts,
            ]
        )
        return (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts,
            gradient,
        )

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the forward messages, emission scores and backward messages, as log-odds of label 1."""
        emissions = features @ self.weights
        forward = _pass_messages(emissions, offsets, self.transitions)
        backward = _pass_messages(
            emissions[::-1], offsets[-1] - offsets[::-1], self.transitions.T
        )[::-1]
        return forward, emissions, backward


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weight_penalty: float,
    transition_penalty: float,
) -> ChainCrf:
    """Fit a CRF by MAP estimation. The two L2 penalties are the precisions of the Gaussian priors."""
    n_features = features.shape[1]
    penalties = np.repeat([weight_penalty, transition_penalty], [n_features, 4])
    # Precondition by decorrelating the features, so the optimizer needs far fewer iterations.
    approx_hessian = np.diag(
        penalties + np.repeat([0, 0.01 * len(labels)], [n_features, 4])
    )
    approx_hessian[:n_features, :n_features] += 0.01 * (features.T @ features)
    basis = np.linalg.inv(np.linalg.cholesky(approx_hessian)).T

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:n_features], params[n_features:].reshape(2, 2))

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        params = basis @ point
        loss, gradient = build_model(params).loss(features, offsets, labels)
        return loss + penalties @ params**2 / 2, basis.T @ (
            gradient + penalties * params
        )

    return build_model(basis @ _minimise(objective, np.zeros(n_features + 4)))


def _pass_messages(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Propagate log-odds messages along all sequences, one position at a time."""
    messages = np.zeros(len(emissions))
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        scores = np.logaddexp(
            transitions[0],
            transitions[1]
            + (messages[positions - 1] + emissions[positions - 1])[:, None],
        )
        messages[positions] = scores[:, 1] - scores[:, 0]
        positions = positions + 1
    return messages


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ step / (point_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        for point_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (point_delta @ grad_delta))
                * point_delta
            )
        if -gradient @ step <= 1e-5 * (1 + value):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point
