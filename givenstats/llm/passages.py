"""Content-selected positions in texts, and texts read again at such positions.

Every run of ``window`` words holds a position whose next ``SEED_WORDS`` words hash lowest.
Equal runs select the same position, wherever they stand, so passages that documents
share can be found through a small part of all positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.words import Words, run_hashes, windows

SEED_WORDS = 8
#: Bits of a bitmap of places; 16 MB.
MARKS = 1 << 27


def lowest_seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all runs of ``window`` words within a text, and the lowest seed hash in each."""
    starts = windows(words, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.arange(len(words.hashes) - SEED_WORDS + 1)
    seeds = run_hashes(words.hashes, first, first + SEED_WORDS)
    # Minima of all runs of `width` seeds, from minima towards both ends of blocks.
    width = window - SEED_WORDS + 1
    padded = np.concatenate([seeds, np.full(2 * width - len(seeds) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return starts, np.minimum(behind[starts], ahead[starts + width - 1])


def in_several_documents(places: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that occur in at least two documents."""
    spread = places.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return spread.filter("first < last").select(key)


def unused_names(documents: DataFrame, *names: str) -> list[str]:
    """The names, each made longer until no column of the documents has it."""
    taken = {c.lower() for c in documents.columns}
    longer = max(map(len, taken), default=0) + 1
    return [name.ljust(longer, "_") if name in taken else name for name in names]


def text_print(documents: DataFrame) -> Column:
    """32 bits that tell apart texts which share a ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64(documents["doc_id"], documents["text"]), 32)


def with_print(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` and ``text``."""
    return documents.select("doc_id", text_print(documents).alias("print"), "text")


@dataclass
class Marks:
    """A bitmap of fixed size that lets tasks pick out wanted places while they read all texts.

    It needs no shuffle of the texts. Places that share a bit with a wanted one are picked
    too, so what is made of the places must not depend on which were wanted.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> Marks:
        """Marks for the integers in the only column of ``keys``."""
        bit = F.pmod(F.col(keys.columns[0]), F.lit(MARKS))
        words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
        # At most MARKS / 64 rows, whatever the number of keys.
        found = words.agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow()
        bits = np.zeros(MARKS // 64, np.int64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def picks(self, keys: np.ndarray) -> np.ndarray:
        """For each integer, whether its bit is set."""
        bit = keys.astype(np.int64) % MARKS
        return (self.bits[bit >> 3] >> (bit & 7)) & 1 == 1


def place_key(text_print: Column | np.ndarray, place: Column | np.ndarray) -> Column | np.ndarray:
    """An integer for a place in a text, the same for columns and arrays."""
    return text_print + place * 1_000_003
