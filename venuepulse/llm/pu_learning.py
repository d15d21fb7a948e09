"""Positive-unlabelled (PU) learning for linear classifiers.

Training data is passed as distinct feature rows, with each row's count in the positive and unlabelled sets.
"""

from collections.abc import Callable

import numpy as np

_STEPS = 600
_STEP_SIZE = 0.1
# Variance of the zero-mean Gaussian prior on the weights (L2 regularisation).
_WEIGHT_VARIANCE = 25.0
# Failure probability of the confidence bound used to estimate the class prior.
_BOUND_DELTA = 0.1


def estimate_prior(
    features: np.ndarray, pos_counts: np.ndarray, unl_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled set by best-bin estimation (Garg et al., 2021).

    A logistic model ranks rows by how likely they are to be positive. A top bin of that ranking contains almost no
    negatives, so its fraction of the unlabelled set is the prior times its fraction of the positive set. The estimate
    uses the bin that minimises the upper confidence bound on that ratio.
    """
    pos_freq = pos_counts / pos_counts.sum()
    unl_freq = unl_counts / unl_counts.sum()
    weights = _minimise_with_adam(
        features,
        lambda score: unl_freq * score - pos_freq * (1 - score),
        1 / pos_counts.sum(),
    )
    ranking = np.argsort(-features @ weights[1:], kind="stable")
    pos_cdf = np.cumsum(pos_freq[ranking]).clip(1e-12)
    unl_cdf = np.cumsum(unl_freq[ranking])
    error_bound = sum(
        np.sqrt(np.log(4 / _BOUND_DELTA) / (2 * counts.sum()))
        for counts in (pos_counts, unl_counts)
    )
    best_bin = np.argmin((unl_cdf + error_bound) / pos_cdf)
    return float(min(unl_cdf[best_bin] / pos_cdf[best_bin], 1))


def minimise_risk(
    features: np.ndarray, pos_counts: np.ndarray, unl_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the bias and weights that minimise the non-negative PU risk (Kiryo et al., 2017) under the sigmoid loss.

    The risk is ``prior * R(positives as 1) + max(0, R(unlabelled as 0) - prior * R(positives as 0))``. The difference
    is an unbiased estimate of the loss on negatives. A negative value indicates overfitting, so it is clamped to zero.
    """
    pos_weight = prior * pos_counts / pos_counts.sum()
    unl_weight = unl_counts / unl_counts.sum()
    neg_weight = unl_weight - pos_weight

    def logistic_loss_grad(score: np.ndarray) -> np.ndarray:
        return neg_weight * (
            neg_weight @ np.log(1 - score + 1e-12) < 0
        ) * score - pos_weight * (1 - score)

    def sigmoid_loss_grad(score: np.ndarray) -> np.ndarray:
        return (
            (neg_weight * (neg_weight @ score > 0) - pos_weight) * score * (1 - score)
        )

    # With zero initialisation, the majority class would saturate the sigmoid loss for all rows. Warm-start from the
    # minimum under the logistic loss instead, for which the risk is convex.
    weight_decay = 1 / (_WEIGHT_VARIANCE * pos_counts.sum())
    return _minimise_with_adam(
        features,
        sigmoid_loss_grad,
        weight_decay,
        start=_minimise_with_adam(features, logistic_loss_grad, weight_decay),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Map logits to scores between 0 and 1."""
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_with_adam(
    features: np.ndarray,
    grad_fn: Callable[[np.ndarray], np.ndarray],
    weight_decay: float,
    start: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Run full-batch Adam. ``grad_fn`` maps scores to the objective's gradient with respect to each row's logit."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = start + np.zeros(design_matrix.shape[1])
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        gradient = (
            grad_fn(sigmoid(design_matrix @ weights)) @ design_matrix
            + weight_decay * np.r_[0, weights[1:]]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights
