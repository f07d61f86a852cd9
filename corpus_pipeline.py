"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve their input columns, including any extra ones. Every stage returns an
empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from graphlake.llm import bpe, exact_dedup, language, mixing, simhash
from graphlake.llm.corpus import read_documents
from graphlake.llm.queries import SOURCE_WEIGHTS
from graphlake.storage.scratch import store_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled rows and keep the texts it classifies confidently.

    Texts that are null or contain no letters are dropped. Unlabelled rows are classified like any
    other; if no row is labelled, the model has no languages and the result is empty.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words."""
    return mixing.mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, duplicates included, with digests of the token ids and decoded text."""
    return bpe.with_digests(bpe.encode(docs, bpe.Vocabulary.load(), with_decoded=True))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging each as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    previous_result = None
    for _, stage in STAGES:
        result = store_result(spark, partial(stage, spark, docs, sf_dir))
        if previous_result:
            previous_result.drop()
        docs, previous_result = result.frame, result
    return docs
