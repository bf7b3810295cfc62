"""Jobs over a folder with one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givenstats.llm import chat, decontamination, line_dedup, mixing, quality, simhash, source_audit, substring_dedup, suffix_dedup, toxicity, vector_dedup, vector_search


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of all documents, by a checksum of their id, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


#: Shares of all words that the mixed corpus should have, by kind of text.
DOMAIN_SHARES = {"good": 0.97, "poor": 0.01, "toxic": 0.02}


def learnable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that models may learn from, with the kind of text they amount to."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when((F.col("quality") == 1) & (F.col("toxic") == 0), "good")
    return _table(spark, data_dir, "labels").filter(~_held_out()).withColumn("domain", kind)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is verbatim benchmark text, and a digest of the items found in it."""
    documents, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = decontamination.benchmark_matches(documents, benchmark)
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select("doc_id", "n_words", decontamination.hit_words(F.col("matches")).alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as one training text."""
    return chat.chat_texts(_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = vector_search.integer_vectors(_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _scored(documents: DataFrame, score: Column, least: float) -> DataFrame:
    scored = documents.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good text; learnt from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = quality.train_quality(documents, learnable_labels(spark, data_dir))
    return _scored(documents, model.score(documents["text"]), 0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; learnt from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(documents, learnable_labels(spark, data_dir))
    return _scored(documents, model.score(documents["text"]), 0.3)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of fifty words or more that earlier documents hold."""
    kept = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with an earlier one."""
    return suffix_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def near_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that nearly repeats an earlier one, by document and number within it."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "line")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat each document so that good, poor and toxic texts have their target shares."""
    rates = mixing.mixing_rates(_table(spark, data_dir, "documents"), learnable_labels(spark, data_dir), DOMAIN_SHARES)
    return rates.select("doc_id", "n_words", "posteriors", "rate", "copies")


def vocabulary_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their vocabulary, and which terms set each one apart."""
    return source_audit.source_divergence(_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector the number of near ones and the group of near vectors it belongs to."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))
