"""Text quality: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, one document at a
time, on a bounded sample of labelled documents. A text is a sparse vector of unit
length, so its score does not depend on how long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from givenstats.llm.learning import fit_in_one_task, labelled_sample, logistic, score_texts
from givenstats.llm.terms import Terms, hashed_terms

BITS = 18
LONGEST = 2


def _values(terms: Terms) -> np.ndarray:
    """The square root of each term's share of its text."""
    totals = np.repeat(terms.sums(terms.counts), np.diff(terms.bounds))
    return np.sqrt(terms.counts / totals)


@dataclass
class QualityModel:
    weights: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        terms = hashed_terms(texts, BITS, LONGEST)
        return logistic(terms.sums(self.weights[terms.buckets] * _values(terms)))

    def score(self, text: Column) -> Column:
        """How likely a text is a good one, from 0 to 1; 0.5 for a text that is null or blank."""
        return score_texts(text, self.scores)


def train_weights(
    texts: list[bytes | None],
    labels: np.ndarray,
    passes: int = 5,
    rate: float = 2.0,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
) -> QualityModel:
    """Follow the regularised leader over the documents, ``passes`` times."""
    terms = hashed_terms(texts, BITS, LONGEST)
    values = _values(terms)
    lead, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for first, last, label in zip(terms.bounds[:-1], terms.bounds[1:], labels):
            at, x = terms.buckets[first:last], values[first:last]
            w = weights(at)
            gradient = (logistic(w @ x) - label) * x
            grown = squares[at] + gradient**2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return QualityModel(weights(slice(None)).astype(np.float32))


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> QualityModel:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents.

    Without labelled documents every text scores 0.5.
    """
    return fit_in_one_task(labelled_sample(documents, labels, "quality", max_rows), train_weights)


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.7) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns. Documents without words go."""
    return documents.filter(model.score(documents["text"]) >= least)
