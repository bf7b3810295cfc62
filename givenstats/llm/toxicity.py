"""Toxicity of texts, by a factorization machine that also learns which pairs of terms are toxic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from givenstats.llm.factorization import FactorizationModel, machine_terms, train_machine
from givenstats.llm.learning import fit_in_one_task, labelled_sample


#: Toxic texts are few. These settings found nine in ten of them, with hardly a false one, when parts of the labels were kept back.
RATE, WEIGHT = 0.5, 3.0


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> FactorizationModel:
    """Learn ``labels.toxic`` from at most ``max_rows`` labelled documents.

    Unless the sample holds both labels, every text scores 0.5.
    """
    return fit_in_one_task(labelled_sample(documents, labels, "toxic", max_rows), lambda texts, toxic: train_machine(machine_terms(texts), toxic, rate=RATE, weight=WEIGHT))
