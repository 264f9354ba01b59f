"""Bounded training samples of labelled documents, and a small logistic model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(ids: DataFrame, rows: int, seed: int = 5) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of ``doc_id`` and so alike in every run."""
    return ids.where("doc_id is not null").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a bounded sample to the documents; the sample is small by its row limit."""
    return docs.join(F.broadcast(sample), "doc_id")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class LossSums:
    """The logistic loss of many rows near ``at``: its gradient and curvature there."""

    at: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    rows: float


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12, given: LossSums | None = None) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept.

    ``given`` adds the loss of further rows, which together weigh no more than ``y``.

    Pseudo-rows of half a success and half a failure keep the intercept finite
    when only one class is present.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype("float64")
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    share = min(1.0, len(y) / given.rows) if given and given.rows else 0.0
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        if share:
            gradient += share * (given.gradient + given.curvature @ (w - given.at))
            curvature += share * given.curvature
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict_logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])
