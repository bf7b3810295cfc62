"""Fitting a text classifier on a bounded sample of labelled documents, and scoring with it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.words import slices


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and integer ``label`` of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or label are left out; an id that is labelled twice counts
    once, with its larger label.
    """
    chosen = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows pairs of numbers, so they can go to every task that reads texts.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[bytes | None], np.ndarray], Any]) -> Any:
    """Fit a model on a bounded sample, in one task; only the model comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (i, t or b"", y)
            for b in batches
            for i, t, y in zip(b["doc_id"].to_pylist(), b["text"].cast(pa.binary()).to_pylist(), b["label"].to_pylist())
        )
        model = fit([t for _, t, _ in rows], np.array([y for _, _, y in rows], np.int64))
        yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], np.zeros(0, np.int64))


def score_texts(text: Column, score: Callable[[list[bytes | None]], np.ndarray]) -> Column:
    """A double per text; ``score`` gets whole texts, some at a time."""

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [score(part) for _, part in slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(text)


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
