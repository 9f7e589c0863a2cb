"""Ready-to-run corpus jobs over a folder of tables: f(spark, data_dir) -> DataFrame.

The folder holds ``documents`` (doc_id, text, lang, ...), ``conversations``
(conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding). Each job
runs one operator of this package over the whole table with its production
parameters. Vocabulary files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pinlake.llm import instructions, language, lines, near, nearest, packing, passages, personal, pieces, quality
from pinlake.sources.tables import load


def vocabulary(name: str) -> bytes:
    """A public vocabulary file, read here and sent to the tasks."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def varied_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, varied by merge-dropout."""
    return pieces.encoded_documents(load(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by compression."""
    return language.language_report(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal.personal_data_report(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(load(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place holds."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return passages.passage_report(load(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of equal and nearly equal texts of every document."""
    return near.near_duplicates(load(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(
        load(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), keep_tokens=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return nearest.nearest_report(load(spark, data_dir, "embeddings"))


def packed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences that need no padding."""
    return instructions.pack_examples(
        load(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), keep_tokens=False).drop("loss_tokens")
