"""Classify documents by their text and site, using hierarchical empirical Bayes.

A text classifier provides each document's likelihood ratio for a label. The prior is the label's
rate among the other documents under the same path. Path rates are shrunk toward the host rate, and
host rates toward the corpus rate, with more shrinkage for sites with fewer documents. The prior
strength is estimated from the between-site variance by fitting a beta-binomial model with the
method of moments (Kleinman, "Proportions with extraneous variance", 1973).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from reelkin.llm.batches import map_text_batches
from reelkin.llm.classifier import (
    Classifier,
    SampleLimits,
    fit_classifiers,
    extract_features,
)
from reelkin.llm.documents import document_key, clean_text, exclude_documents
from reelkin.operators.joins import broadcast_or_skew_join, broadcast_if_small
from reelkin.workspace import materialize

LABELS = ("quality", "toxic")

# Cap on a prior's effective sample size, reached when sites differ only by sampling noise.
_MAX_PRIOR_STRENGTH = 1e9
_MIN_RATE = 1e-6


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
    sample: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``keep`` flag and label probabilities.

    ``labels`` provides ``quality`` and ``toxic`` (0 or 1) for a subset of ids. For each label, the
    output column of the same name is the posterior, ``*_from_text`` is the classifier's
    probability, and ``*_of_host`` and ``*_of_path`` are the site rates. ``sample`` limits only the
    classifier's training data.

    A null host or path is treated as its own site. Duplicate rows are counted and classified
    individually. Thresholds are inclusive, and all documents are kept if there are no labels.
    """
    classifiers = fit_classifiers(docs, labels, LABELS, sample)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in classifiers]
    )

    def classify_batch(batch: pa.RecordBatch) -> dict:
        features = extract_features(batch["text"])
        log_odds = (
            Classifier(*model).log_odds(features) for model in broadcast_models.value
        )
        return {name: batch[name] for name in ("key", "host", "path")} | dict(
            zip(LABELS, log_odds)
        )

    keyed_docs = docs.select(
        document_key().alias("key"),
        xxhash64(host).alias("host"),
        xxhash64(path).alias("path"),
        clean_text().alias("text"),
    )
    schema = "key struct<doc_id long, digest long>, host long, path long, "
    scored = map_text_batches(
        keyed_docs,
        classify_batch,
        schema + ", ".join(f"{name} double" for name in LABELS),
    )
    scored = with_site_posteriors(
        scored, {n: c.prior for n, c in zip(LABELS, classifiers)}
    )
    keep = (col("quality") >= min_quality) & (col("toxic") <= max_toxic)
    return scored.select(
        "key.doc_id", keep.alias("keep"), *scored.drop("host", "path").columns
    )


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    **options,
) -> DataFrame:
    """Return the rows, with all columns, that ``classify_documents`` keeps under ``options``.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    rejected = classify_documents(docs, labels, host, path, **options).where(
        ~col("keep")
    )
    return exclude_documents(docs, broadcast_if_small(rejected.select("key")))


def with_site_posteriors(df: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Convert log-odds columns to posteriors, given each row's ``host`` and ``path``.

    ``priors`` maps each column name to the prior log odds used by its classifier.
    """
    df = materialize(df).withColumns(
        {f"{n}_from_text": _sigmoid(col(n)) for n in priors}
    )
    path_stats = df.groupBy("host", "path").agg(
        count("*").alias("path_n"),
        *(F.sum(f"{n}_from_text").alias(f"path_{n}") for n in priors),
    )
    path_stats = materialize(path_stats)
    sums = {name: F.sum(f"path_{name}") for name in ("n", *priors)}
    host_stats = path_stats.groupBy("host").agg(
        *(total.alias(f"host_{n}") for n, total in sums.items())
    )
    corpus_stats = path_stats.agg(
        *(total.alias(f"corpus_{n}") for n, total in sums.items())
    ).first()
    corpus_cols = {
        name: lit(total or 1) for name, total in corpus_stats.asDict().items()
    }
    site_stats = materialize(
        broadcast_or_skew_join(path_stats, host_stats, ["host"]).withColumns(
            corpus_cols
        )
    )
    host_strengths = _estimate_prior_strengths(
        site_stats, "host", "corpus", list(priors)
    )
    path_strengths = _estimate_prior_strengths(site_stats, "path", "host", list(priors))

    scored = broadcast_or_skew_join(df, site_stats, ["host", "path"])
    for label, prior in priors.items():
        corpus_rate = col(f"corpus_{label}") / col("corpus_n")
        host_rate = _leave_one_out_rate(
            "host", label, corpus_rate, host_strengths[label]
        )
        path_rate = _leave_one_out_rate("path", label, host_rate, path_strengths[label])
        posterior = _sigmoid(col(label) - prior + log(path_rate / (1 - path_rate)))
        rates = {f"{label}_of_host": host_rate, f"{label}_of_path": path_rate}
        scored = scored.withColumns({label: F.round(posterior, 12), **rates})
    return scored.drop(*site_stats.drop("host", "path").columns)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _leave_one_out_rate(
    level: str, label: str, prior_rate: Column, strength: float
) -> Column:
    """Return a site's posterior rate, excluding the current document to avoid double counting."""
    leave_one_out_sum = col(f"{level}_{label}") - col(f"{label}_from_text")
    rate = (leave_one_out_sum + strength * prior_rate) / (
        col(f"{level}_n") - 1 + strength
    )
    return least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))


def _estimate_prior_strengths(
    site_stats: DataFrame, level: str, parent_level: str, labels: list[str]
) -> dict:
    """Estimate the effective sample size of the ``parent_level`` rate as a prior for ``level``.

    ``site_stats`` has one row per path, so each row is weighted by its share of the enclosing site.
    """
    path_size = col("path_n")
    site_size = col(f"{level}_n")
    parent_size = col(f"{parent_level}_n")
    degrees_of_freedom = F.sum(path_size / site_size - path_size / parent_size)
    denominator = F.sum(path_size * (1 - site_size / parent_size)) - degrees_of_freedom

    def intraclass_correlation(label: str) -> Column:
        rate = col(f"{level}_{label}") / site_size
        parent_rate = col(f"{parent_level}_{label}") / parent_size
        variance = F.sum(path_size * parent_rate * (1 - parent_rate)) / F.sum(path_size)
        dispersion = try_divide(F.sum(path_size * (rate - parent_rate) ** 2), variance)
        return when(denominator > 0.5, (dispersion - degrees_of_freedom) / denominator)

    correlations = site_stats.agg(*map(intraclass_correlation, labels)).first()
    return {
        n: max(1.0, 1 / max(rho or 0, 1 / _MAX_PRIOR_STRENGTH) - 1)
        for n, rho in zip(labels, correlations)
    }
