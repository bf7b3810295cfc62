"""Benchmark texts found in training documents, by suffix arrays of the documents.

Each shard of documents gets a suffix array over its words, and every suffix of the
benchmark is looked up in it by binary search. Only words that the benchmark knows can
match, so suffixes that run into another word too soon are left out of the array.
Neighbouring hits join into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.words import ALNUM, cut_words, slices
from givenstats.scratch import staged

WINDOW = 10
BLOCK_BYTES = 32 << 20

_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("matches", _MATCHES)])
MATCHES_TYPE = "array<struct<item_id:string,item_start:bigint,start:bigint,length:bigint>>"


def _keys(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """The codes from each start on, as byte strings in sort order, with ``fill`` after ``length`` codes."""
    at = starts[:, None] + np.arange(window)
    inside = np.arange(window) < lengths[:, None]
    rows = np.where(inside, codes[np.minimum(at, len(codes) - 1)], fill) if len(starts) else np.zeros((0, window))
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * window}").ravel()


@dataclass
class BenchmarkBlock:
    """The suffixes of some benchmark items that start a window."""

    item_ids: list[str]
    vocabulary: np.ndarray
    window: int
    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> BenchmarkBlock:
        words = cut_words([text for _, text in items], ALNUM, lower=True)
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        sizes = np.minimum(words.counts, window)
        place = np.arange(len(codes)) - np.repeat(words.bounds[:-1], words.counts)
        first = np.flatnonzero(place + np.repeat(sizes, words.counts) <= np.repeat(words.counts, words.counts))
        owner, length = words.owner[first], np.repeat(sizes, words.counts)[first]
        low, high = (_keys(codes + 1, first, length, window, fill) for fill in (0, 0xFFFFFFFF))
        return cls([i for i, _ in items], vocabulary, window, owner, place[first], length, low, high)

    def find(self, texts: list[bytes | None]) -> Iterator[dict]:
        """For each text its number of words and the longest verbatim matches."""
        words = cut_words(texts, ALNUM, lower=True)
        found: list[list[dict]] = [[] for _ in texts]
        if len(words.hashes) and len(self.length):
            for doc, match in self._matches(words.hashes, words.bounds, words.owner):
                found[doc].append(match)
        return ({"n_words": int(n), "matches": m} for n, m in zip(words.counts, found))

    def _matches(self, hashes: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, dict]]:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        stops = np.union1d(np.flatnonzero(~known), bounds[1:])
        begins = np.flatnonzero(known)
        runs = stops[np.searchsorted(stops, begins, side="right")] - begins
        enough = runs >= self.length.min()
        begins, keys = begins[enough], _keys(at + 1, begins[enough], runs[enough], self.window)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = begins[order], keys[order]

        first, last = np.searchsorted(keys, self.low, side="left"), np.searchsorted(keys, self.high, side="right")
        hits = last - first
        item = np.repeat(np.arange(len(hits)), hits)
        place = suffixes[np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
        # Hits one word further in both texts continue a match.
        source = self.start[item]
        order = np.lexsort((place, place - source, self.owner[item]))
        item, place, source = item[order], place[order], source[order]
        goes_on = np.zeros(len(place), bool)
        goes_on[1:] = (np.diff(place) == 1) & (np.diff(source) == 1) & (np.diff(self.owner[item]) == 0) & (np.diff(owner[place]) == 0)
        heads = np.flatnonzero(~goes_on)
        for head, tail in zip(heads, np.append(heads[1:], len(place)) - 1):
            doc, start = owner[place[head]], place[head]
            yield doc, {
                "item_id": self.item_ids[self.owner[item[head]]],
                "item_start": int(source[head]),
                "start": int(start - bounds[doc]),
                "length": int(place[tail] - start + self.length[item[tail]]),
            }


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``block_bytes`` of text; one block at least."""
    items, size, blocks = [], 0, 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        text = (row[1] or "").encode()
        if items and size + len(text) > block_bytes:
            yield BenchmarkBlock.of(items, window)
            items, size, blocks = [], 0, blocks + 1
        items.append((row[0], text))
        size += len(text)
    if items or not blocks:
        yield BenchmarkBlock.of(items, window)


def _search(block: BenchmarkBlock) -> Callable[[Column], Column]:
    @F.arrow_udf(f"struct<n_words:bigint,matches:{MATCHES_TYPE}>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([found for _, part in slices(batch) for found in block.find(part)], _FOUND)

    return search


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` of every document.

    A match is a longest run of at least ``window`` words that a document shares with
    a benchmark item (or of all its words, if the item has fewer), with its first word
    in both; words count from 0. Words are runs of letters, digits and characters
    outside ASCII, A-Z in lower case. Null and wordless texts match nothing. An item
    without an id counts as the item with the empty id. Repeated rows each get their own
    result. A benchmark of more than ``block_bytes`` is searched block after block.
    """
    found = documents.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"), F.array().cast(MATCHES_TYPE).alias("matches"))
    for n, block in enumerate(_blocks(benchmark, window, block_bytes)):
        found = staged(found, "benchmark-matches") if n else found
        found = found.withColumn("found", _search(block)("text")).select(
            "doc_id", "text", "found.n_words", F.concat("matches", "found.matches").alias("matches")
        )
    return found.select("doc_id", "n_words", "matches")


def hit_words(matches: Column) -> Column:
    """How many words of a document lie in at least one of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("stop"))))
    none = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("stop"))
    return F.aggregate(
        spans,
        none,
        lambda seen, span: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["stop"]))).alias("hit"),
            F.greatest(seen["stop"], span["stop"]).alias("stop"),
        ),
        lambda seen: seen["hit"],
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, with all their columns, that share no window with the benchmark."""
    for n, block in enumerate(_blocks(benchmark, window, block_bytes)):
        documents = staged(documents, "uncontaminated") if n else documents
        documents = documents.filter(F.size(_search(block)(documents["text"])["matches"]) == 0)
    return documents
