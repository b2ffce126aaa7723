"""Reference L2-regularised logistic regression, fitted on unaggregated rows with Newton's method."""

import numpy as np


def fit(features, labels, penalty=0.01):
    """Fit the model and return its weights (intercept first) and the final objective value."""
    x = with_intercept(features)
    y = np.array(labels, float)
    std = x.std(axis=0, ddof=1)
    trainable = (std > 0) | (np.arange(len(std)) == 0)
    ridge = penalty * std**2
    weights = np.zeros(len(std))
    for _ in range(40):
        p = predict_probabilities(weights, features)
        gradient = x.T @ (p - y) / len(y) + ridge * weights
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge)
        weights[trainable] -= np.linalg.solve(
            hessian[np.ix_(trainable, trainable)], gradient[trainable]
        )
    logits = x @ weights
    return (
        weights,
        np.mean(np.logaddexp(0, logits) - y * logits) + (ridge * weights**2).sum() / 2,
    )


def predict_probabilities(weights, features):
    return 1 / (1 + np.exp(-with_intercept(features) @ weights))


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])
