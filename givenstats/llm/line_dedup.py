"""Lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles, in lower case. Two sets can only be similar
enough if they share one of their rarest shingles, so these are what lines are joined on.
The sizes of the sets and the places of the shared shingle rule out more pairs, and
the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.passages import Marks, place_key, text_print, unused_names, with_print
from givenstats.llm.words import SPACED, cut_words, mix, run_hashes, slices
from givenstats.scratch import staged

SHINGLE = 5
SIMILARITY = 0.8
#: Shingle counts are kept in this many buckets, whatever the size of the corpus.
RANK_BITS = 18
BUCKETS = 1 << RANK_BITS
_PART = 1 << 12


@dataclass
class LineSets:
    """Distinct shingles of each line with words, by line; line i has ``bounds[i]:bounds[i + 1]``."""

    shingles: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    number: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def hashes(self) -> np.ndarray:
        """One hash per line; lines with equal sets have equal hashes."""
        return np.add.reduceat(mix(self.shingles), self.bounds[:-1]).view(np.int64) if len(self.text) else np.zeros(0, np.int64)


def _order_in_lines(line: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Indices that sort by line and then by value; ``line`` is in order already."""
    bits = np.uint64(max(1, int(line.max(initial=0)).bit_length()))
    keys = line.astype(np.uint64) << (np.uint64(64) - bits) | values >> bits
    order = np.argsort(keys)
    # Sorting one integer is many times faster, but its lowest bits had to go.
    unsure = (np.diff(keys[order]) == 0) & (np.diff(values[order]) != 0)
    return np.lexsort((values, line)) if unsure.any() else order


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BUCKETS)).astype(np.int64)


def line_sets(texts: list[bytes | None], shingle: int, ranks: np.ndarray | None = None) -> LineSets:
    """Cut texts into lines and these into shingles; a line of fewer words is one shingle.

    ``ranks`` says how frequent the shingles of each bucket are; those of a line are then in
    this order.
    """
    words = cut_words(texts, SPACED, lower=True)
    breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == 10)
    line = np.searchsorted(breaks, words.starts)
    new = np.ones(len(line), bool)
    new[1:] = line[1:] != line[:-1]
    firsts = np.flatnonzero(new)
    counts = np.diff(np.append(firsts, len(line)))
    own, last = np.repeat(np.arange(len(firsts)), counts), np.repeat(firsts + counts, counts)
    starts = np.flatnonzero((np.arange(len(line)) + shingle <= last) | new)
    own, hashes = own[starts], run_hashes(words.hashes, starts, np.minimum(starts + shingle, last[starts]))
    # The bucket is the low bits of a hash, so its rank can take their place.
    values = hashes if ranks is None else ranks[_bucket(hashes)] << np.uint64(64 - RANK_BITS) | hashes >> np.uint64(RANK_BITS)
    order = _order_in_lines(own, values)
    hashes, own = hashes[order], own[order]
    new = np.ones(len(own), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    text = words.owner[firsts]
    begins = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    return LineSets(hashes[new], np.searchsorted(own[new], np.arange(len(firsts) + 1)), text, line[firsts] - np.searchsorted(breaks, begins)[text])


def _read_lines(documents: DataFrame, shingle: int) -> DataFrame:
    """``set``, ``doc_id``, ``print`` and ``line`` of every line with words.

    Further rows, with a ``part``, say how many lines of a task hold the shingles of each
    bucket, so that the texts are read once for both.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, ids = np.zeros(BUCKETS, np.int64), None
        for batch in batches:
            ids = batch["doc_id"].type
            for first, texts in slices(batch["text"]):
                sets = line_sets(texts, shingle)
                total += np.bincount(_bucket(sets.shingles), minlength=BUCKETS)
                rows, none = pa.array(first + sets.text), len(sets.text)
                yield pa.record_batch(
                    {
                        "set": sets.hashes,
                        "doc_id": batch["doc_id"].take(rows),
                        "print": batch["print"].take(rows),
                        "line": sets.number.astype(np.int32),
                        "part": pa.nulls(none, pa.int64()),
                        "counts": pa.nulls(none, pa.binary()),
                    }
                )
        if ids:
            parts = BUCKETS // _PART
            empty = {name: pa.nulls(parts, t) for name, t in (("set", pa.int64()), ("doc_id", ids), ("print", pa.int64()), ("line", pa.int32()))}
            yield pa.record_batch(empty | {"part": np.arange(parts), "counts": [row.tobytes() for row in total.reshape(-1, _PART)]})

    return documents.mapInArrow(read, f"set bigint, doc_id {kind}, print bigint, line int, part bigint, counts binary")


def _frequency_ranks(counts: DataFrame) -> np.ndarray:
    """The place of each bucket when they are sorted by their ``counts``, summed over all tasks."""

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(_PART, np.int64), None
        for batch in rows:
            for part, found in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                total += np.frombuffer(found, np.int64)
        yield pa.record_batch({"part": [part], "counts": [total.tobytes()]})

    # One small row per task and part of the buckets is read here.
    total = np.zeros((BUCKETS // _PART, _PART), np.int64)
    for row in counts.groupBy("part").applyInArrow(add, "part bigint, counts binary").toLocalIterator():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    ranks = np.empty(BUCKETS, np.uint64)
    ranks[np.argsort(total.ravel(), kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return ranks


def _sets_at(documents: DataFrame, wanted: Marks, shingle: int, ranks: np.ndarray | None, columns: Callable[[LineSets, np.ndarray], dict], schema: str) -> DataFrame:
    """What ``columns`` makes of the lines at the wanted places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy()
            for first, texts in slices(batch["text"]):
                sets = line_sets(texts, shingle, ranks)
                yield pa.record_batch(columns(sets, wanted.picks(place_key(prints[first + sets.text], sets.number))))

    return documents.mapInArrow(read, schema)


def _prefixes(documents: DataFrame, wanted: Marks, ranks: np.ndarray, shingle: int, similarity: float) -> DataFrame:
    """The rarest shingles of each wanted line, as many as a similar line must share one of."""

    def prefixes(sets: LineSets, picked: np.ndarray) -> dict:
        sizes = sets.sizes
        place = np.arange(len(sets.shingles)) - np.repeat(sets.bounds[:-1], sizes)
        length = np.where(picked, sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1, 0)
        chosen = place < np.repeat(length, sizes)
        return {
            "token": sets.shingles[chosen].view(np.int64),
            "set": np.repeat(sets.hashes, length),
            "size": np.repeat(sizes, length).astype(np.int32),
            "place": place[chosen].astype(np.int32),
        }

    return _sets_at(documents, wanted, shingle, ranks, prefixes, "token bigint, set bigint, size int, place int")


def _shingles_at(documents: DataFrame, wanted: Marks, shingle: int) -> DataFrame:
    """``set`` and all its ``shingles`` for the lines at the wanted places."""

    def whole(sets: LineSets, picked: np.ndarray) -> dict:
        sizes = sets.sizes
        ends = np.cumsum([0, *sizes[picked]]).astype(np.int32)
        values = sets.shingles[np.repeat(picked, sizes)].view(np.int64)
        return {"set": sets.hashes[picked], "shingles": pa.ListArray.from_arrays(ends, values)}

    return _sets_at(documents, wanted, shingle, None, whole, "set bigint, shingles array<bigint>").dropDuplicates(["set"])


def _marks(firsts: DataFrame) -> Marks:
    return Marks.of(firsts.select(place_key(F.col("first.print"), F.col("first.line").cast("bigint")).alias("place")))


def _possible(similarity: float) -> Column:
    """Whether sets of these sizes, with a shared shingle at these places, can be similar enough."""
    least, most = F.least("size", "other_size"), F.greatest("size", "other_size")
    shared = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) - 1
    return (least >= similarity * most - 1e-9) & (shared >= similarity / (1 + similarity) * (least + most) - 1e-9)


def _similar(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The sets of ``pairs`` that are similar to their partner."""
    # Both joins rename the columns of the shingles, so Spark shuffles these once for the two.
    both = pairs.select(F.col("set").alias("one"), "other").distinct()
    for name, held in (("one", "own"), ("other", "others")):
        both = both.join(shingles.select(F.col("set").alias(name), F.col("shingles").alias(held)), name)
    shared = F.size(F.array_intersect("own", "others"))
    close = shared >= similarity * (F.size("own") + F.size("others") - shared) - 1e-9
    return both.filter(close).select(F.col("one").alias("set")).distinct()


def repeated_lines(documents: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``print`` and ``line`` (from 0) of lines similar to an earlier one.

    Lines are in the order of ``doc_id`` and place. Every earlier line counts, whether or
    not it is itself a repeat. Blank lines are never repeats, and rows without a ``doc_id``
    take no part.
    """
    texts = with_print(documents).filter("doc_id IS NOT NULL")
    read = staged(_read_lines(texts, shingle), "lines")
    ranks = _frequency_ranks(read.filter("part IS NOT NULL").select("part", "counts"))
    lines = read.filter("part IS NULL").select("set", "doc_id", "print", "line")
    # Equal lines are repeats without a comparison; the first stands for all of them.
    firsts = staged(lines.groupBy("set").agg(F.min(F.struct("doc_id", "print", "line")).alias("first")), "first-lines")
    prefixes = _prefixes(texts, _marks(firsts), ranks, shingle, similarity)
    # A shingle that one set alone has joins nothing.
    several = F.expr("min(set) OVER (PARTITION BY token) < max(set) OVER (PARTITION BY token)")
    shared = prefixes.withColumn("several", several).filter("several").drop("several").distinct()
    tokens = staged(shared.join(firsts, "set"), "line-tokens")
    shingles = staged(_shingles_at(texts, _marks(tokens), shingle), "line-shingles")

    # Most repeats already match the first line with one of their shingles.
    leading = tokens.groupBy("token").agg(F.min(F.struct("first", "set", "size", "place")).alias("o"))
    leading = leading.select("token", F.col("o.set").alias("other"), F.col("o.size").alias("other_size"), F.col("o.place").alias("other_place"))
    pairs = tokens.join(leading, "token").filter((F.col("set") != F.col("other")) & _possible(similarity))
    repeats = staged(_similar(pairs, shingles, similarity), "repeated-sets")
    # The others are compared with every earlier line that shares one.
    earlier = tokens.select("token", *(F.col(c).alias(f"other_{c}") for c in ("set", "size", "place", "first")))
    rest = tokens.join(repeats, "set", "left_anti").join(earlier, "token")
    pairs = rest.filter((F.col("other_first") < F.col("first")) & _possible(similarity)).withColumnRenamed("other_set", "other")
    repeats = repeats.union(_similar(pairs, shingles, similarity)).withColumn("similar", F.lit(True))

    lines = lines.join(firsts, "set").join(repeats, "set", "left")
    return lines.filter(F.col("similar") | (F.struct("doc_id", "print", "line") > F.col("first"))).select("doc_id", "print", "line")


def _kept_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), lines.to_pylist()):
        gone = set(gone or ())
        out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
    return pa.array(out, pa.string())


def remove_repeated_lines(documents: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, without lines similar to an earlier one.

    A document that loses all its words goes. One that had none before stays.
    """
    own, own_print, gone = unused_names(documents, "_id", "_print", "_lines")
    repeats = repeated_lines(documents, shingle, similarity).groupBy(F.col("doc_id").alias(own), F.col("print").alias(own_print)).agg(F.collect_list("line").alias(gone))
    joined = documents.join(repeats, (documents["doc_id"] == F.col(own)) & (text_print(documents) == F.col(own_print)), "left")
    kept = joined.withColumn("text", F.arrow_udf(_kept_lines, "string")(documents["text"], gone))
    return kept.filter(F.col(gone).isNull() | F.col("text").rlike(r"\S")).select(documents.columns)
