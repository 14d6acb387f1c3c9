"""Platt scaling: convert a few raw features into a calibrated probability."""

from dataclasses import dataclass

import numpy as np

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    slopes: np.ndarray
    intercept: float
    loss: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit a logistic regression on features of examples held out from the base model.

    A small ridge penalty keeps the coefficients finite when the classes are separable or one is
    missing. With no examples, every probability is 0.5.
    """
    if not len(labels):
        return Calibration(np.zeros(features.shape[1]), 0.0, 0.0)
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-9] = 1
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return float(log_loss + _RIDGE_PENALTY * params @ params / 2)

    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ coefs)
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        gradient = design.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(coefs)), gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    slopes = coefs[:-1] / std
    return Calibration(slopes, float(coefs[-1] - slopes @ mean), loss(coefs))
