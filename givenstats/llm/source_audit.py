"""How far the vocabularies of a language's sources lie apart.

Terms are counted with Arrow's own string and grouping functions, a piece of the texts at
a time, and Spark adds up the counts. The sources of a language are then compared on
shards of its terms, each a small table of counts, and the shards' sums are added up.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givenstats.scratch import staged

#: What separates terms: ASCII characters other than letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms in fewer documents of a language say little about its sources.
LEAST_DOCUMENTS = 3
#: Probabilities are whole numbers of this part of 1.
UNIT = 1_000_000_000
TOP_TERMS = 200

PIECE_BYTES = 1 << 20
#: Partial counts leave a task when it holds this many.
HELD_COUNTS = 200_000
#: About how many counts one shard of terms holds.
SHARD_COUNTS = 100_000

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])


def _pieces(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive texts of about ``PIECE_BYTES`` together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PIECE_BYTES, side="right"))
        yield first, max(last, first + 1)
        first = max(last, first + 1)


def _piece_counts(rows: pa.Table) -> pa.Table:
    """Occurrences and documents of each term in some rows of ``lang``, ``source`` and ``text``."""
    words = pc.split_pattern_regex(pc.ascii_lower(rows["text"].combine_chunks()), SEPARATORS)
    owner, terms = pc.list_parent_indices(words), pc.list_flatten(words).dictionary_encode()
    found = pa.table({"row": owner, "term": terms.indices})
    each = found.group_by(["row", "term"]).aggregate([([], "count_all")])
    each = each.append_column("term_text", terms.dictionary.take(each["term"]))
    each = each.filter(pc.not_equal(each["term_text"], ""))
    keyed = pa.table({"lang": rows["lang"].take(each["row"]), "source": rows["source"].take(each["row"]), "term": each["term_text"], "n": each["count_all"]})
    return keyed.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")]).rename_columns(_COUNTS.names).cast(_COUNTS)


def _merged(parts: list[pa.Table]) -> pa.Table:
    both = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("documents", "sum")])
    return both.rename_columns(_COUNTS.names)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = _COUNTS.empty_table()
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for first, last in _pieces(batch["text"]):
            held = _merged([held, _piece_counts(rows.slice(first, last - first))])
            if len(held) > HELD_COUNTS:
                yield from held.to_batches()
                held = _COUNTS.empty_table()
    yield from held.to_batches()


def _probability(n: Column, total: Column) -> Column:
    """The share of ``n`` in ``total`` with one more of every term, in parts of ``UNIT``, from 1."""
    return F.expr("CAST(1 AS BIGINT)") + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def _compare_sources(shard: pa.Table) -> pa.Table:
    """Sums of squared differences over the terms of one shard, for every two sources of its language.

    Rows without a term give each source's probability of a term that it lacks.
    """
    groups = shard.filter(pc.is_null(shard["term"]))
    sources = groups["source"].combine_chunks()
    rows = shard.filter(pc.is_valid(shard["term"]))
    terms = rows["term"].combine_chunks().dictionary_encode()
    column = pc.index_in(rows["source"], value_set=sources).to_numpy()
    order = np.argsort(terms.indices.to_numpy(), kind="stable")
    place, column, p = terms.indices.to_numpy()[order], column[order], rows["p"].to_numpy()[order]
    lacking = groups["p"].to_numpy()
    total = np.zeros((len(sources), len(sources)), np.int64)
    step = max(1, (1 << 20) // max(len(sources), 1))
    for first in range(0, len(terms.dictionary), step):
        some = slice(*np.searchsorted(place, [first, first + step]))
        table = np.tile(lacking, (min(step, len(terms.dictionary) - first), 1))
        table[place[some] - first, column[some]] = p[some]
        for other in range(len(sources)):
            q = table[:, other : other + 1]
            total[:, other] += ((table - q) ** 2 // q).sum(0)
    own, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.repeat(shard["lang"][0], len(own))
    return pa.table({"lang": lang, "source": sources.take(pa.array(own)), "item": sources.take(pa.array(other)), "value": total[own, other]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets the sources of a language apart.

    Terms are runs of letters and of characters outside ASCII, with A-Z in lower case; those in at
    least ``least_documents`` documents of their language count. Every source gives each of them a
    probability p, as if it held the term once more, in parts of ``UNIT``. The distance of p from
    another probability q is (p - q)² / q, rounded down.

    Part ``pair`` has the sum of distances to each other source of the language, and part ``term`` the
    ``top_terms`` terms that the source uses more than its language does, with their distances. Ranks
    start at 1; ties go to the smaller item. Null texts, languages and sources are read as empty
    strings. A source without terms, or a language without terms that count, still has its pairs.
    """
    filled = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = filled.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
    counts = staged(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("documents").alias("documents"))
    common = common.filter(F.col("documents") >= least_documents).select("lang", "term", "n_lang")
    kept = staged(counts.drop("documents").join(common, ["lang", "term"]), "common-terms")

    sizes = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    groups = filled.select("lang", "source").distinct().join(sizes, "lang", "left").join(sums, ["lang", "source"], "left")
    groups = groups.select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("terms", "total", "own")))
    groups = staged(groups, "sources")

    rows = kept.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("n"), F.col("own") + F.col("terms")))
    shards = kept.count() // SHARD_COUNTS + 1
    # A language without terms has no probabilities: any value will do, as there is nothing to sum.
    lacking = groups.withColumn("p", F.when(F.col("terms") > 0, _probability(F.lit(0), F.greatest(F.col("own") + F.col("terms"), F.lit(1)))).otherwise(1))
    every = lacking.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "source", F.lit(None).cast("string").alias("term"), "p")
    dealt = rows.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "p")
    compared = every.union(dealt).groupBy("lang", "shard").applyInArrow(_compare_sources, "lang string, source string, item string, value bigint")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = rows.withColumn("q", _probability(F.col("n_lang"), F.col("total") + F.col("terms"))).filter("p > q")
    typical = usual.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(pairs, "pair").union(_ranked(typical, "term").filter(F.col("rank") <= top_terms))
