"""From raw documents to packed training windows.

Documents of poor quality go, one document of every near-duplicate group
stays, personal data is replaced, sources are mixed to their target weights,
and what was drawn is packed into windows of tokens. Every stage takes
``(spark, docs, folder of the tables)`` and works on all that the stage before
it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.llm import mixing, packing, quality, simhash, surrogates
from starframe.llm.common import stored
from starframe.llm.jobs import MIXTURE_WEIGHTS, SURROGATE_KEY, mixture_levels
from starframe.plans.store import scratch_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the limits of their language and source; each text is measured once."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "lang", "source", "text")
    rated = stored(quality.rates(quality.measure(whole).drop("text")))
    limits = quality.adaptive_limits(rated)
    return quality.judge(rated, limits).filter("kept").select("_doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_per_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    replaced = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weights, as often as they were drawn."""
    return mixing.mix_documents(docs, mixture_levels(), MIXTURE_WEIGHTS).select(*docs.columns)


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training windows with their token ids; the stages before leave Python little memory."""
    return packing.pack_documents(docs, remembered_words=400_000)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixture", source_mixture),
    ("packed windows", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next one reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
