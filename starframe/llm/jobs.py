"""One job per document operator: ``(spark, folder of the tables) -> DataFrame`` with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.llm import (
    byte_repeats, exact_dedup, fingerprint, language_model, lexical_search, matrices, mixing, packing, quality, simhash, surrogates,
    word_repeats,
)
from starframe.llm.common import checkpointed

#: Replace by a secret of your own; it decides which surrogate an entity gets.
SURROGATE_KEY = "documents"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, root))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training windows, with a checksum of its ids."""
    packed = packing.pack_documents(documents(spark, root))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mixture_levels() -> dict[str, Column]:
    """Text form (by length), language and source."""
    size = F.length("text")
    form = F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long form")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


#: Articles are wanted most; within each form, languages and sources follow their tempered sizes.
MIXTURE_WEIGHTS = {("note",): 1.0, ("article",): 6.0, ("long form",): 3.0}


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for a training run and the pass in which each was drawn."""
    mixed = mixing.mix_documents(documents(spark, root), mixture_levels(), MIXTURE_WEIGHTS)
    return mixed.select("doc_id", F.col("_epoch").alias("epoch"), "lang", "source")


def token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of a token-id matrix with segment bounds and positions."""
    return matrices.id_matrices(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether its language and source would keep it."""
    measured = quality.rates(quality.measure(documents(spark, root)).drop("text"))
    rated = checkpointed(measured)
    return quality.judge(rated, quality.adaptive_limits(rated)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source",
        *quality.RATES,
    )


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash of every document, and how it follows an edit of the last quarter."""
    return fingerprint.edit_likeness(documents(spark, root))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(documents(spark, root), SURROGATE_KEY).withColumnRenamed("_mentions", "n_replaced")


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once 400-byte strings that occur twice are gone."""
    cut = byte_repeats.remove_repeated_bytes(documents(spark, root))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once passages of 50 words from earlier documents are gone."""
    cut = word_repeats.remove_repeated_words(documents(spark, root))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(documents(spark, root), held_out)


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find where benchmarks leaked into the corpus."""
    return lexical_search.rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all equal texts, and the digest of its text."""
    hashed = documents(spark, root).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_dedup.equal_texts(hashed, keep=["text_sha256"])
