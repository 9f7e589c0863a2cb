"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). It works on all that the
stage before it kept, and its result is written as Parquet and read again
before the next one starts, so a failed run resumes from whole tables:

1. quality: documents that a quality rule rejects go
2. repeated lines: runs of lines that an earlier place holds are cut out; copies
   of whole documents are left to the next stage
3. near duplicates: one document of each class of nearly equal ones stays
4. personal data: emails, numbers and accounts are masked
5. packing: texts are tokenized and packed into sequences of 2048 tokens

``run(spark, data_dir)`` applies them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinlake.llm import jobs, lines, near, packing, personal, quality
from pinlake.llm.columns import free_name
from pinlake.operators.joins import small_side
from pinlake.session import cut_lineage, work_dir
from pinlake.sources.tables import load


#: Near copies are alike in this share of their text.
COPIED_SHARE = 0.8


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the character count brought up to date."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.judge(docs).filter(F.col("rejected_by").isNull()).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out repeated runs of lines; a document of which nothing is left goes.

    A copy of another document is repeated as a whole, and a near copy but for
    the lines that differ. A document that loses ``COPIED_SHARE`` of its text or
    more, or all of it to a document with the same text, therefore stays whole,
    so that the next stage finds the copies and chooses one. Equal texts are told
    by their hashes.
    """
    original, copied = free_name(docs, "original"), free_name(docs, "copied")
    copies = small_side(cut_lineage(docs.groupBy(F.xxhash64("text").alias(copied)).count().filter("count > 1").select(copied)))
    cut = lines.remove_repeated_lines(docs.withColumn(original, F.col("text")))
    emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    is_copy = F.when(emptied, F.col(copied).isNotNull()).otherwise(
        F.length("text") <= (1 - COPIED_SHARE) * F.length(original))
    left = cut.join(copies, F.xxhash64(original) == F.col(copied), "left").filter(~emptied | is_copy)
    return _same_columns(left.withColumn("text", F.when(is_copy, F.col(original)).otherwise(F.col("text"))), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near.keep_one_per_class(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _same_columns(personal.mask_personal_data(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the packed sequences, piece by piece."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
