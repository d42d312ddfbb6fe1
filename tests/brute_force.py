"""Brute-force reference implementations of the evaluation metrics."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float | None:
    """Return the fraction of (default, non-default) pairs ranked correctly; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float(((positives > negatives) + (positives == negatives) / 2).mean())


def average_precision(labels, scores) -> float | None:
    """Return the mean precision, using each defaulted row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [
        labels[scores >= threshold].mean() for threshold in scores[labels == 1]
    ]
    return float(np.mean(precisions)) if precisions else None


def credit_score_auc(loans: pd.DataFrame) -> float | None:
    """Return the `auc` of the negated credit score, treating missing scores (null or 9999) as 0."""
    return auc(loans.defaulted, -loans.credit_score.fillna(0).replace(9999, 0))
