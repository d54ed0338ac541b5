"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory, which contains
the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns,
including extra ones. Null and empty texts, null ids, duplicate rows and empty tables are handled
as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import decontamination, packing, quality, sanitization, simhash
from reelkin.llm.jobs import SITE_COLUMNS, read_corpus, with_checksums
from reelkin.workspace import materialize_iteration, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects as junk or as toxic."""
    return quality.drop_rejected(
        docs, read_corpus(spark, sf_dir, "labels"), **SITE_COLUMNS
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the words that disclose it. No documents are dropped."""
    return sanitization.sanitize(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments packed in sequences of at most 1,024 tokens."""
    return with_checksums(packing.pack_documents(docs, max_length=1024))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, materializing each stage's output."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(first_stage(spark, read_corpus(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = materialize_iteration(docs, stage(spark, docs, sf_dir))
    return docs
