"""A factorization machine over hashed terms, which tells texts of one kind from others.

Besides a weight, each term has a short vector; the products of the vectors of two
terms score the pair, such as an insult beside the mention of a group. Terms are
words and word stems. A term's value is how much more often texts of the kind hold it
than others, on a log scale, so the many words that say nothing about the kind don't
drown the few that do, however long the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from givenstats.llm.learning import logistic, score_texts
from givenstats.llm.terms import Terms, hashed_terms

BITS = 22
STEM = 4


def machine_terms(texts: list[bytes | None]) -> Terms:
    """The terms that machines are trained on and score."""
    return hashed_terms(texts, BITS, stem=STEM)


@dataclass
class FactorizationModel:
    """``buckets`` are the terms in use, in order; the other arrays hold a row for each."""

    bias: float
    buckets: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, terms: Terms) -> Terms:
        """The terms in use, as indices into the model's rows."""
        if not len(self.buckets):
            return Terms(terms.buckets[:0], terms.counts[:0], np.zeros_like(terms.bounds))
        at = np.minimum(np.searchsorted(self.buckets, terms.buckets), len(self.buckets) - 1)
        used = self.buckets[at] == terms.buckets
        return Terms(at[used], terms.counts[used], np.concatenate([[0], np.cumsum(used)])[terms.bounds])

    def scores(self, terms: Terms) -> np.ndarray:
        terms = self.known(terms)
        x = self.values[terms.buckets]
        scaled = self.vectors[terms.buckets] * x[:, None]
        pairs = (terms.sums(scaled) ** 2).sum(1) - terms.sums((scaled**2).sum(1))
        return logistic(self.bias + terms.sums(self.weights[terms.buckets] * x) + pairs / 2)

    def score(self, text: Column) -> Column:
        """How likely a text is of the kind, from 0 to 1; a text that is null or blank gets the model's bias alone."""
        return score_texts(text, lambda texts: self.scores(machine_terms(texts)))


def _choose_terms(terms: Terms, labels: np.ndarray, least_documents: int, least_value: float) -> tuple[np.ndarray, np.ndarray]:
    """The terms to use and their values: log ratios, shrunk as if each had been seen in four more average documents."""
    share, extra = labels.mean(), 4
    seen = np.bincount(terms.buckets, minlength=1 << BITS)
    kind = np.bincount(terms.buckets, weights=labels[terms.owner], minlength=1 << BITS)
    values = np.log((kind + extra * share) / share) - np.log((seen - kind + extra * (1 - share)) / (1 - share))
    used = np.flatnonzero((seen >= least_documents) & (np.abs(values) >= least_value))
    return used, values[used] / np.abs(values[used]).max(initial=1e-9)


def train_machine(
    terms: Terms,
    labels: np.ndarray,
    factors: int = 4,
    passes: int = 4,
    rate: float = 0.1,
    l2: float = 0.0001,
    least_documents: int = 3,
    least_value: float = 1.0,
    weight: float = 1.0,
) -> FactorizationModel:
    """Fit weights and vectors by gradient steps that shrink with each term's past gradients.

    Errors on texts of the kind count ``weight`` times, which finds more of a rare kind.
    Unless both labels, 0 and 1, occur, every text scores 0.5.
    """
    if len(np.unique(labels)) < 2:
        none = np.zeros(0)
        return FactorizationModel(0.0, none.astype(np.int64), none, none, np.zeros((0, factors)))
    used, values = _choose_terms(terms, labels, least_documents, least_value)
    random = np.random.default_rng(1)
    model = FactorizationModel(0.0, used, values, np.zeros(len(used)), random.normal(0, 0.02, (len(used), factors)))
    terms = model.known(terms)
    past_w, past_v, past_b = np.full(len(used), 0.1), np.full(len(used), 0.1), 1.0
    for _ in range(passes):
        for i in random.permutation(len(labels)):
            at = terms.buckets[terms.bounds[i] : terms.bounds[i + 1]]
            x, v = values[at], model.vectors[at]
            scaled = v * x[:, None]
            total = scaled.sum(0)
            error = logistic(model.bias + model.weights[at] @ x + (total @ total - (scaled**2).sum()) / 2) - labels[i]
            error *= weight if labels[i] else 1.0
            step = error * x + l2 * model.weights[at]
            past_w[at] += step**2
            model.weights[at] -= rate * step / np.sqrt(past_w[at])
            steps = error * x[:, None] * (total - scaled) + l2 * v
            past_v[at] += (steps**2).mean(1)
            model.vectors[at] -= rate * steps / np.sqrt(past_v[at])[:, None]
            past_b += error**2
            model.bias -= rate * error / np.sqrt(past_b)
    return model

