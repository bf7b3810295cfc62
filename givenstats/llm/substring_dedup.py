"""Passages that an earlier document holds too, found on a compacted de Bruijn graph.

Each run of ``window`` words is an edge of the graph. In a text, consecutive edges around the
same seed form a segment, known by a digest of its words. A segment whose occurrences all have
the same segment after them, which in turn follows no other, doesn't branch there, and joins
bring such segments together into long paths. A path is then looked up by its first segment
alone. Where different segments share a seed the graph branches, and each is taken apart into
edges in the first document that holds it, compared by digests of the words at their source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.llm.passages import Marks, in_several_documents, lowest_seeds, with_print
from givenstats.llm.words import SPACED, Words, cut_words, slices
from givenstats.scratch import staged

WINDOW = 50


def _cut_segments(texts: list[bytes | None], window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts, and for each segment its first word, its number of edges and its seed."""
    words = cut_words(texts, SPACED)
    starts, seeds = lowest_seeds(words, window)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (seeds[1:] != seeds[:-1])
    heads = np.flatnonzero(new)
    return words, starts[heads], np.diff(np.append(heads, len(starts))), seeds[heads].view(np.int64)


def _digests(words: Words, starts: np.ndarray, edges: np.ndarray, window: int) -> np.ndarray:
    """A digest of the words that each run of edges covers."""
    begin, end = words.starts[starts], words.ends[starts + edges + window - 2]
    return np.array([xxhash.xxh3_128_digest(b" ".join(words.data[b:e].split())) for b, e in zip(begin, end)], object)


def _seeds(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and ``seed`` of each segment."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                words, starts, _, found = _cut_segments(texts, window)
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(first + words.owner[starts])), "seed": found})

    return documents.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(seeds, f"doc_id {kind}, seed bigint")


def _segments(documents: DataFrame, shared: Marks, window: int) -> DataFrame:
    """Segments with a shared seed: where they are, and the digests of their words and of the segments around them.

    Before the first segment of a text and after its last one, the digest is empty.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                words, starts, edges, seeds = _cut_segments(texts, window)
                owner = words.owner[starts]
                digests = np.concatenate([[b""], _digests(words, starts, edges, window), [b""]])
                ends = np.concatenate([[True], owner[1:] != owner[:-1], [True]]) if len(owner) else np.ones(1, bool)
                picked = np.flatnonzero(shared.picks(seeds))
                rows = pa.array(first + owner[picked])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "print": batch["print"].take(rows),
                        "start": (starts - words.bounds[owner])[picked].astype(np.int64),
                        "edges": edges[picked].astype(np.int64),
                        "seed": seeds[picked],
                        "segment": pa.array(digests[picked + 1], pa.binary()),
                        "before": pa.array(np.where(ends[picked], b"", digests[picked]), pa.binary()),
                        "after": pa.array(np.where(ends[picked + 1], b"", digests[picked + 2]), pa.binary()),
                    }
                )

    schema = f"doc_id {kind}, print bigint, start bigint, edges bigint, seed bigint, segment binary, before binary, after binary"
    return with_print(documents).filter("doc_id IS NOT NULL").mapInArrow(segments, schema)


def _nodes(segments: DataFrame) -> DataFrame:
    """Each different segment once: its first place, whether another document holds it, and its neighbours if it has but one on a side."""

    def only(side: str) -> F.Column:
        return F.when(F.min(side) == F.max(side), F.min(side)).alias(side)

    return segments.groupBy("segment").agg(
        F.min(F.struct("doc_id", "print", "start")).alias("place"),
        (F.min("doc_id") < F.max("doc_id")).alias("repeated"),
        F.min("edges").alias("edges"),
        F.min("seed").alias("seed"),
        only("before"),
        only("after"),
    )


def _compacted(nodes: DataFrame) -> DataFrame:
    """Repeated paths without branches: the first ``segment``, the ``first`` document and the number of ``edges``.

    All segments of a path occur equally often and in the same order, so their first places follow
    each other in one text.
    """
    repeated = nodes.filter("repeated")
    links = repeated.select(F.col("segment").alias("before"), F.col("after").alias("segment"), F.lit(1).alias("linked"))
    along = Window.partitionBy("place.doc_id", "place.print").orderBy("place.start")
    paths = repeated.join(links, ["segment", "before"], "left").withColumn("path", F.count(F.when(F.col("linked").isNull(), 1)).over(along))
    return paths.groupBy(F.col("place.doc_id").alias("first"), F.col("place.print").alias("print"), "path").agg(
        F.min_by("segment", "place.start").alias("segment"), F.sum("edges").alias("edges")
    )


def _edges(documents: DataFrame, apart: Marks, window: int) -> DataFrame:
    """Digests of the words of each edge of the segments whose document and seed are in ``apart``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys = batch["doc_key"].to_numpy()
            for first, texts in slices(batch["text"]):
                words, starts, edges, seeds = _cut_segments(texts, window)
                picked = apart.picks(doc_keys[first + words.owner[starts]] ^ seeds)
                starts, edges = starts[picked], edges[picked]
                starts = np.repeat(starts - np.cumsum(edges) + edges, edges) + np.arange(edges.sum())
                owner = words.owner[starts]
                rows = pa.array(first + owner)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "print": batch["print"].take(rows),
                        "start": (starts - words.bounds[owner]).astype(np.int64),
                        "digest": pa.array(_digests(words, starts, np.ones(len(starts), np.int64), window), pa.binary()),
                    }
                )

    schema = f"doc_id {kind}, print bigint, start bigint, digest binary"
    keyed = with_print(documents).withColumn("doc_key", F.xxhash64("doc_id"))
    return keyed.filter("doc_id IS NOT NULL").mapInArrow(single, schema)


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``print``, ``start`` and ``length`` of passages whose windows all start in earlier documents too.

    Earlier means a smaller ``doc_id``. Passages may overlap. Rows that share a ``doc_id``
    don't count as earlier than each other; rows without one take no part.
    """
    shared = Marks.of(in_several_documents(_seeds(documents, window), "seed"))
    segments = staged(_segments(documents, shared, window), "segments")
    nodes = staged(_nodes(segments), "segment-nodes")
    # Stored first, so that Spark knows their size and moves the segments only if it must.
    paths = staged(_compacted(nodes).select("segment", "first", "edges"), "compacted-paths")
    whole = segments.drop("edges").join(paths, "segment").filter("doc_id > first")

    branching = nodes.groupBy("seed").agg(F.count("*").alias("ways")).filter("ways > 1")
    apart = nodes.join(branching, "seed").select(F.xxhash64("place.doc_id").bitwiseXOR(F.col("seed")).alias("key"))
    edges = staged(_edges(documents, Marks.of(apart), window), "edges")
    holders = edges.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    holders = staged(holders.filter("first < last").select("digest", "first"), "repeated-edges")
    single = edges.join(holders, "digest").filter("doc_id > first").withColumn("edges", F.lit(1))

    length = (F.col("edges") + window - 1).alias("length")
    return whole.select("doc_id", "print", "start", length).union(single.select("doc_id", "print", "start", length))


_KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Each text without the words of its passages; what is left is joined by single spaces."""
    out = []
    for text, spans in zip(texts.cast(pa.binary()), passages):
        words = (text.as_py() or b"").split()
        change = np.zeros(len(words) + 1, np.int64)
        for span in spans.as_py() or ():
            change[span["start"]] += 1
            change[span["start"] + span["length"]] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        left = words if len(kept) == len(words) else [words[i] for i in kept]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(left).decode()})
    return pa.array(out, _KEPT)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left of every document.

    A word goes if a run of ``window`` words around it also starts in a document of smaller
    ``doc_id``, as the texts were before anything went. White space separates words. A null
    text has no words.
    """
    passages = repeated_passages(documents, window).groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "length")).alias("passages"))
    without = F.arrow_udf(_without, "struct<n_words:bigint,n_removed:bigint,text:string>")
    kept = with_print(documents).join(passages, ["doc_id", "print"], "left").select("doc_id", without("text", "passages").alias("kept"))
    return kept.select("doc_id", "kept.*")
