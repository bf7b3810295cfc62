"""Rates at which to repeat documents so that a corpus has chosen shares of domains.

Only some documents are labelled with a domain, so a classifier learnt from these gives
every document a probability for each domain. The rates then minimise the squared
differences between the expected words of each domain and its target, by projected
gradient steps that keep rates at 0 or more.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.factorization import FactorizationModel, machine_terms, train_machine
from givenstats.llm.learning import fit_in_one_task, labelled_sample
from givenstats.llm.passages import unused_names
from givenstats.llm.words import slices
from givenstats.scratch import staged

_log = logging.getLogger(__name__)

#: The log odds of a domain that no labelled document belongs to.
UNSEEN = -20.0


@dataclass
class DomainModel:
    """One model per domain that tells it from the others."""

    models: list[FactorizationModel]

    def posteriors(self, text: Column) -> Column:
        """The probability of each domain, which sum to 1, as an array."""

        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                terms = (machine_terms(part) for _, part in slices(batch))
                rows = [np.stack([m.scores(t) for m in self.models], 1) for t in terms]
                yield pa.array([row for part in rows for row in part / part.sum(1, keepdims=True)], pa.list_(pa.float64()))

        return F.arrow_udf(score, "array<double>")(text)


def train_domains(documents: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int = 10_000) -> DomainModel:
    """Learn ``labelled.domain`` from at most ``max_rows`` labelled documents; other domains than ``domains`` are left out.

    A domain without examples gets a probability near 0, unless all lack them.
    """
    known = labelled.select("doc_id", (F.array_position(F.lit(domains), F.col("domain")) - 1).alias("domain")).filter("domain >= 0")

    def fit(texts: list[bytes | None], labels: np.ndarray) -> DomainModel:
        terms = machine_terms(texts)
        models = [train_machine(terms, (labels == i).astype(np.int64)) for i in range(len(domains))]
        for i, model in enumerate(models):
            if not (labels == i).any():
                model.bias = UNSEEN
        return DomainModel(models)

    return fit_in_one_task(labelled_sample(documents, known, "domain", max_rows), fit)


def _rates(posteriors: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The rates after all steps so far: each lowers a rate by its domains' excess, to 0 at least."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(0, rates - posteriors @ step)
    return rates


def _matrix(posteriors: pa.Array, domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy(zero_copy_only=False).reshape(-1, domains)


def _domain_words(weighed: DataFrame, steps: np.ndarray, domains: int) -> tuple[np.ndarray, np.ndarray]:
    """The expected words of each domain at the rates after ``steps``, and how they answer to a further step.

    The answer is a matrix: what one more of a domain's step takes from the words of each domain,
    over the documents whose rate is not 0.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((domains + 1, domains))
        for batch in batches:
            posteriors, words = _matrix(batch["posteriors"], domains), batch["n_words"].to_numpy()
            rates = _rates(posteriors, steps)
            total[0] += (words * rates) @ posteriors
            total[1:] += (posteriors.T * (words * (rates > 0))) @ posteriors
        yield pa.record_batch({"place": np.arange(total.size), "sum": total.ravel()})

    sums = weighed.select("n_words", "posteriors").mapInArrow(add, "place bigint, sum double").groupBy("place").agg(F.sum("sum"))
    found = np.array([value for _, value in sorted(map(tuple, sums.collect()))] or np.zeros((domains + 1) * domains)).reshape(domains + 1, domains)
    return found[0], found[1:]


def fit_steps(weighed: DataFrame, shares: list[float], max_steps: int = 40, tolerance: float = 0.001) -> np.ndarray:
    """Projected gradient steps that bring the domains to ``shares`` of all words.

    The gradient is scaled by how the domains' words answer to a step, as domains overlap. The
    steps hold one number per domain each and give every document its rate, which no step
    has to store. They end once every domain is within ``tolerance`` of its own target, once three steps
    in a row have brought the domains no nearer, or after ``max_steps``. Targets that cannot be met,
    such as a domain that no document belongs to, are logged.
    """
    steps = np.zeros((0, len(shares)))
    words, answer = _domain_words(weighed, steps, len(shares))
    target = np.array(shares) * words.sum()
    least, idle = np.inf, 0
    while (missed := np.abs(words - target) > tolerance * target).any() and len(steps) < max_steps and idle < 3:
        error = (np.abs(words - target) / np.maximum(target, 1)).sum()
        least, idle = (error, 0) if error < 0.999 * least else (least, idle + 1)
        steps = np.vstack([steps, np.linalg.lstsq(answer, words - target)[0]])
        words, answer = _domain_words(weighed, steps, len(shares))
    for i in np.flatnonzero(missed):
        _log.warning("domain %d has %.0f words instead of %.0f", i, words[i], target[i])
    return steps


def mixing_rates(documents: DataFrame, labelled: DataFrame, shares: dict[str, float], max_rows: int = 10_000) -> DataFrame:
    """``doc_id``, ``print``, ``n_words``, ``posteriors``, ``rate`` and ``copies`` of every document.

    ``shares`` holds each domain's share of all words, which stay as many as they are.
    ``copies`` is the rate rounded up or down by a hash of the document, so that copies meet the
    rates on average. A null text has no words. Without labelled documents all domains are
    equally likely.
    """
    model = train_domains(documents, labelled, list(shares), max_rows)
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != "")).cast("bigint")
    weighed = documents.select("doc_id", F.xxhash64("text").alias("print"), words.alias("n_words"), model.posteriors(documents["text"]).alias("posteriors"))
    weighed = staged(weighed, "domain-posteriors")
    steps = fit_steps(weighed, list(shares.values()))

    def rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(_rates(_matrix(posteriors, len(shares)), steps))

    chance = F.pmod(F.xxhash64("doc_id", "print"), F.lit(1 << 20)) / (1 << 20)
    rated = weighed.withColumn("rate", F.arrow_udf(rate, "double")("posteriors"))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(documents: DataFrame, labelled: DataFrame, shares: dict[str, float], max_rows: int = 10_000) -> DataFrame:
    """The documents, with all their columns, each as often as its rate asks for.

    Null and empty texts have no words; they stay about once, as no domain's share depends on them.
    Rows without a ``doc_id`` are told apart by their texts.
    """
    rates = mixing_rates(documents, labelled, shares, max_rows).filter("copies > 0")
    own, own_print, copies, copy = unused_names(documents, "_id", "_print", "_copies", "_copy")
    wanted = rates.select(F.col("doc_id").alias(own), F.col("print").alias(own_print), F.col("copies").alias(copies)).distinct()
    joined = documents.join(wanted, documents["doc_id"].eqNullSafe(F.col(own)) & F.xxhash64(documents["text"]).eqNullSafe(F.col(own_print)))
    return joined.select(*documents.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copy)).drop(copy)
