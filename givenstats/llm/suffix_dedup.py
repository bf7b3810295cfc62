"""Passages that several documents hold, by a sparse suffix array over all texts.

Only suffixes at content-selected positions are kept: in each run of ``window`` words, the
first position with the lowest seed. Equal runs select the same position, so they lie
around suffixes that start alike. In suffix order, neighbours tell how many words to the
right any two suffixes can share. Runs within that reach are then grouped by a digest of all
their words, since suffixes with the same words to the left need not be neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.llm.passages import SEED_WORDS, Marks, in_several_documents, lowest_seeds, with_print
from givenstats.llm.words import SPACED, Words, cut_words, run_hashes, slices
from givenstats.scratch import staged

WINDOW = 50
#: Suffixes that are written out at a time.
PART = 1 << 14


@dataclass
class Selected:
    """Selected positions in some texts: the word index, the seed there, and the runs of words that select it.

    These are ``runs`` runs that start one after the other, the first of them ``ahead`` words before the position.
    """

    words: Words
    places: np.ndarray
    seeds: np.ndarray
    ahead: np.ndarray
    runs: np.ndarray


def _select(texts: list[bytes | None], window: int) -> Selected:
    words = cut_words(texts, SPACED)
    starts, lowest = lowest_seeds(words, window)
    if not len(starts):
        return Selected(words, starts, lowest, starts, starts)
    seeds = np.arange(len(words.hashes) - SEED_WORDS + 1)
    seeds = run_hashes(words.hashes, seeds, seeds + SEED_WORDS)

    def first_lowest(at: np.ndarray) -> np.ndarray:
        return starts[at] + (seeds[starts[at, None] + np.arange(window - SEED_WORDS + 1)] == lowest[at, None]).argmax(1)

    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (lowest[1:] != lowest[:-1])
    heads = np.flatnonzero(new)
    places = np.repeat(first_lowest(heads), np.diff(np.append(heads, len(starts))))
    # Where words repeat, the same seed comes again after the position that a run has passed.
    passed = np.flatnonzero(starts > places)
    for i in range(0, len(passed), PART):
        places[passed[i : i + PART]] = first_lowest(passed[i : i + PART])
    places, first, runs = np.unique(places, return_index=True, return_counts=True)
    return Selected(words, places, seeds[places], places - starts[first], runs)


def _seeds(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and ``seed`` of each selected position."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                found = _select(texts, window)
                rows = pa.array(first + found.words.owner[found.places])
                yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), "seed": found.seeds.view(np.int64)})

    return documents.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(seeds, f"doc_id {kind}, seed bigint")


def _codes(codes: np.ndarray, at: np.ndarray, inside: np.ndarray) -> pa.Array:
    """Rows of 4-byte word codes as binary values that sort like them; 0 outside the text."""
    if not len(at):
        return pa.array([], pa.binary())
    rows = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], 0).astype(">u4")
    return pa.array(rows.view(f"V{4 * rows.shape[1]}").ravel().tolist(), pa.binary())


def _suffixes(documents: DataFrame, shared: Marks, window: int) -> DataFrame:
    """Each selected suffix with a shared seed: the ``window`` words that follow, and those before it that its runs can hold."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                found = _select(texts, window)
                words, owners = found.words, found.words.owner
                codes = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                picked = np.flatnonzero(shared.picks(found.seeds.view(np.int64)))
                for i in range(0, len(picked), PART):
                    part = picked[i : i + PART]
                    places = found.places[part]
                    owner = owners[places]
                    right = places[:, None] + np.arange(window)
                    left = places[:, None] + np.arange(SEED_WORDS - window, 0)
                    rows = pa.array(first + owner)
                    yield pa.record_batch(
                        {
                            "seed": found.seeds[part].view(np.int64),
                            "right": _codes(codes, right, right < words.bounds[owner + 1][:, None]),
                            "left": _codes(codes, left, left >= words.bounds[owner][:, None]),
                            "doc_id": batch["doc_id"].take(rows),
                            "print": batch["print"].take(rows),
                            "start": (places - found.ahead[part] - words.bounds[owner]).astype(np.int64),
                            "ahead": found.ahead[part].astype(np.int64),
                            "runs": found.runs[part].astype(np.int64),
                        }
                    )

    schema = f"seed bigint, right binary, left binary, doc_id {kind}, print bigint, start bigint, ahead bigint, runs bigint"
    return with_print(documents).filter("doc_id IS NOT NULL").mapInArrow(cut, schema)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(len(column), -1)


def _common(rows: np.ndarray) -> np.ndarray:
    """How many codes each row shares with the one before it, from the start on."""
    same = (rows[1:] == rows[:-1]) & (rows[1:] > 0)
    return np.where(same.all(1), rows.shape[1], (~same).argmax(1))


def _within_reach(suffixes: pa.Table, reach: np.ndarray, window: int) -> pa.RecordBatch:
    """The runs of each suffix that end within ``reach`` words from it, with a digest of their words."""
    runs = np.clip(suffixes["ahead"].to_numpy() - window + reach + 1, 0, suffixes["runs"].to_numpy())
    some = np.flatnonzero(runs)
    suffixes, runs = suffixes.take(pa.array(some)), runs[some]
    rows = np.repeat(np.arange(len(some)), runs)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs)
    digests = np.zeros(0, np.uint64)
    if len(some):
        codes = np.hstack([_matrix(suffixes["left"]), _matrix(suffixes["right"])]).astype(np.uint64)
        begin = rows * codes.shape[1] + window - SEED_WORDS - suffixes["ahead"].to_numpy()[rows] + step
        digests = run_hashes(codes.ravel(), begin, begin + window)
    own = suffixes.select(["seed", "doc_id", "print", "start"]).take(pa.array(rows)).combine_chunks()
    columns = {name: own[name].combine_chunks() for name in own.column_names}
    return pa.record_batch(columns | {"digest": digests.view(np.int64), "start": own["start"].to_numpy() + step})


def _candidates(suffixes: DataFrame, window: int) -> DataFrame:
    """The runs of ``window`` words whose words from the selected position on also follow a neighbour's.

    Suffixes are dealt to tasks by their order, so those of a frequent seed spread over many. What the
    first and the last suffix of a task share with the next task's is not known; all their runs are taken.
    """
    kind = suffixes.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reach = None, window
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch] if last is None else [last, batch])
            common = np.concatenate([[reach], _common(_matrix(table["right"]))])
            last, reach = batch.slice(len(batch) - 1), common[-1]
            yield _within_reach(table.slice(0, len(table) - 1), np.maximum(common[:-1], common[1:]), window)
        if last is not None:
            yield _within_reach(pa.Table.from_batches([last]), np.array([window]), window)

    ordered = suffixes.repartitionByRange("seed", "right", "doc_id", "print", "start").sortWithinPartitions("seed", "right")
    return ordered.mapInArrow(compare, f"seed bigint, doc_id {kind}, print bigint, start bigint, digest bigint")


def _held_earlier(candidates: DataFrame) -> DataFrame:
    """The runs that a smaller ``doc_id`` holds too, with the smallest as ``source``."""
    candidates = staged(candidates, "shared-runs")
    holders = candidates.groupBy("seed", "digest").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    # Stored first, so that Spark knows their size and moves the runs only if it must.
    holders = staged(holders.filter("source < last").drop("last"), "first-holders")
    return candidates.join(holders, ["seed", "digest"]).filter("doc_id > source").select("doc_id", "print", "start", "source")


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``start``, ``n_words`` and ``source_doc_id`` of passages that an earlier document holds.

    Every run of ``window`` words in a passage, which white space separates, is also in
    ``source_doc_id``, and in no document with a smaller ``doc_id``. Where the source changes,
    a new passage starts, so passages may overlap. Passages repeated only within a document, and
    rows without a ``doc_id``, don't count.
    """
    shared = Marks.of(in_several_documents(_seeds(documents, window), "seed"))
    repeated = _held_earlier(_candidates(_suffixes(documents, shared, window), window))
    order = Window.partitionBy("doc_id", "print", "source").orderBy("start")
    passages = repeated.withColumn("passage", F.col("start") - F.dense_rank().over(order)).groupBy("doc_id", "print", "source", "passage")
    found = passages.agg(F.min("start").alias("start"), F.max("start").alias("last"))
    return found.select("doc_id", "start", (F.col("last") - F.col("start") + window).alias("n_words"), F.col("source").alias("source_doc_id"))
