"""Near copies by SimHash fingerprints, linked through an index of fingerprint segments.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most one bit
in one of ``max_bits // 2 + 1`` segments. Every distinct fingerprint is stored under
each of its segments and looked up under its segments with up to one bit changed;
what is found is kept if the whole fingerprints are near enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.components import smallest_reachable
from givenstats.scratch import staged

SHINGLE = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z count as lower case and white space separates words. A text of fewer than
    ``shingle`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        rows = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text, as a bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), shingle) for t in batch.cast(pa.binary())], pa.int64())

    return fingerprints(text)


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids of distinct fingerprints (``id``, ``fp``) that differ in at most ``max_bits`` bits."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    tables, lookups = [], []
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        segment = f"(shiftrightunsigned(fp, {low}) & {(1 << (high - low)) - 1 if high - low < 64 else -1}L)"
        # Of two segments that differ in one bit, one lacks that bit: it alone looks up the other.
        ball = f"transform(filter(sequence(0, {high - low - 1}), i -> getbit({segment}, i) = 0), i -> {segment} | shiftleft(1L, i))"
        tables.append(F.expr(f"struct({part} AS part, {segment} AS key)"))
        lookups.append(F.expr(f"transform(concat(array({segment}), {ball}), k -> struct({part} AS part, k AS key))"))
    stored = fingerprints.select(F.col("id").alias("b"), F.col("fp").alias("fp_b"), F.inline(F.array(*tables)))
    wanted = fingerprints.select(F.col("id").alias("a"), F.col("fp").alias("fp_a"), F.inline(F.concat(*lookups)))
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits
    return wanted.join(stored, ["part", "key"]).filter((F.col("a") != F.col("b")) & near).select("a", "b")


def simhash_groups(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of near fingerprints lead
    to, its own included. Copies share a fingerprint and are linked as one. Texts
    without words all have fingerprint 0. Rows that repeat a ``doc_id`` stay, each with
    its own fingerprint; a row without a ``doc_id`` gets the component of its
    fingerprint, or null if no document with an id is near.
    """
    printed = staged(documents.select("doc_id", simhash(documents["text"], shingle).alias("fp")), "fingerprints")
    distinct = staged(printed.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    reached = smallest_reachable(near_pairs(distinct.dropna(), max_bits))
    groups = distinct.join(reached, "id", "left").select("fp", F.coalesce("smallest", "id").alias("component_id"))
    return printed.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with all their columns, less those near a document of smaller ``doc_id``."""
    groups = simhash_groups(documents, shingle, max_bits)
    copies = groups.filter("doc_id > component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")
