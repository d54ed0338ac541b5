"""Report jobs for a corpus directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables.

To keep output rows compact, jobs emit digests where the operator returns lists or token ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reelkin.llm import (
    decontamination,
    identifiers,
    language_model,
    packing,
    quality,
    sanitization,
    secret_scans,
    simhash,
    token_counts,
)

# Columns of ``documents`` that identify a document's origin: its site and the site section.
SITE_COLUMNS = {"host": "source", "path": "lang"}

_N_FOLDS = 5


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def near_copy_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id among its near-duplicates."""
    groups = simhash.group_near_duplicates(read_corpus(spark, corpus_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_report(
    spark: SparkSession, corpus_dir: str, max_length: int = 1024
) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum."""
    chunks = packing.pack_documents(read_corpus(spark, corpus_dir), max_length)
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column to packed chunks so that readers can verify the token ids."""
    leading_cols = ["doc_id", "start", "length"]
    return chunks.select(
        *leading_cols,
        crc32("ids").alias("ids_crc32"),
        *chunks.drop(*leading_cols).columns,
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, plus all spans."""
    detections = secret_scans.find_secrets(read_corpus(spark, corpus_dir))
    return _build_span_report(
        detections, [rule.kind for rule in secret_scans.BASE_RULES]
    )


def token_report(spark: SparkSession, corpus_dir: str, limit: int = 512) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counts = token_counts.count_tokens(read_corpus(spark, corpus_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for direct identifiers, plus all spans."""
    detections = sanitization.find_personal_data(read_corpus(spark, corpus_dir))
    return _build_span_report(
        detections, [detector.kind for detector in identifiers.DETECTORS]
    )


def language_model_report(
    spark: SparkSession, corpus_dir: str, fold: int = 1
) -> DataFrame:
    """Report each document's log10 probability under a model trained on four of five folds."""
    docs = read_corpus(spark, corpus_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % _N_FOLDS).eqNullSafe(fold)
    model = language_model.fit_language_model(docs.where(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the number of contaminated words and matched benchmark items per document."""
    docs = read_corpus(spark, corpus_dir)
    benchmark = read_corpus(spark, corpus_dir, "benchmark")
    return decontamination.compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size(col("hits")).alias("n_hit"),
        _array_size(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
        _array_size(col("near_items")).alias("n_near_items"),
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's keep/drop decision and its quality and toxicity probabilities."""
    docs = read_corpus(spark, corpus_dir)
    labels = read_corpus(spark, corpus_dir, "labels")
    return quality.classify_documents(docs, labels, **SITE_COLUMNS).drop("key")


def _array_size(array_col: Column) -> Column:
    return size(array_col).cast("long")


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
