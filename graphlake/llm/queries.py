"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from graphlake.llm import (
    bpe,
    chat,
    exact_dedup,
    language,
    licenses,
    line_dedup,
    mixing,
    quality,
    shards,
    simhash,
)
from graphlake.llm.corpus import read_conversations, read_documents
from graphlake.storage.output import OutputFolder

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 4, 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    model = language.train_language_model(documents.where(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.exact_duplicate_groups(read_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), bpe.Vocabulary.load(), with_decoded=True
    )
    return bpe.with_digests(encoded).drop("token_ids")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.drop_duplicate_lines(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, cleaned text and ``kept`` flag."""
    return quality.clean_documents(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return mixing.plan_mix(
        read_documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary token shards and return each sequence's location."""
    folder = OutputFolder.for_job(spark, "training_shards", output)
    documents = read_documents(spark, data_dir)
    return shards.write_training_shards(documents, bpe.Vocabulary.load(), folder)


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective as text, tokens and masks."""
    perspectives = chat.build_speaker_perspectives(read_conversations(spark, data_dir))
    return chat.render_samples(perspectives, bpe.Vocabulary.load())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families mentioned in each document, with the matching paragraphs."""
    documents = read_documents(spark, data_dir)
    return licenses.scan_licenses(documents, licenses.train_license_model(documents))
