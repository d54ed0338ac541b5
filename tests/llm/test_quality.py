import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelkin.llm.classifier import SampleLimits, fit_classifiers
from reelkin.llm.jobs import SITE_COLUMNS, read_corpus
from reelkin.llm.quality import drop_rejected, classify_documents, with_site_posteriors
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
HIGH_CONFIDENCE_LOG_ODDS = math.log(999)


def compute_site_posteriors(spark, site_counts):
    """Given (good, bad) counts per site, return the posterior of a zero-log-odds document on each."""
    rows = [
        (host, path, log_odds == 0, log_odds)
        for (host, path), (n_good, n_bad) in site_counts.items()
        for log_odds in [
            0.0,
            *[HIGH_CONFIDENCE_LOG_ODDS] * n_good,
            *[-HIGH_CONFIDENCE_LOG_ODDS] * n_bad,
        ]
    ]
    rows = table(spark, rows, "host long, path long, unsure boolean, good double")
    scored_rows = with_site_posteriors(rows, {"good": 0.0}).where("unsure").collect()
    return {(row.host, row.path): row.good for row in scored_rows}


def test_sparse_sites_shrink_toward_parent_prior(spark, both_strategies):
    site_counts = {(host, path): (27, 3) for host in range(6) for path in range(3)}
    site_counts |= {
        (6, 0): (3, 27),
        (6, 1): (12, 18),
        (6, 2): (0, 0),
        (0, 1): (18, 12),
        (0, 3): (0, 0),
    }
    site_counts |= {(7, 0): (0, 0), (8, 0): (0, 1), (9, 0): (0, 40)}
    posteriors = compute_site_posteriors(spark, site_counts)
    n_good, n_bad = np.sum(list(site_counts.values()), axis=0) + len(site_counts) / 2
    corpus_mean = n_good / (n_good + n_bad)
    assert posteriors[7, 0] == pytest.approx(corpus_mean, abs=0.001)
    assert (
        posteriors[9, 0]
        < 0.05
        < 0.2
        < posteriors[8, 0]
        < corpus_mean
        < posteriors[0, 3]
    )
    assert posteriors[6, 0] < posteriors[6, 2] < posteriors[6, 1] < corpus_mean


def test_sites_within_sampling_noise_share_prior(spark):
    posteriors = compute_site_posteriors(
        spark, {(host, 0): (8 + host % 2, 2) for host in range(10)}
    )
    assert max(posteriors.values()) - min(posteriors.values()) < 1e-6


def test_classifies_holdout_documents_accurately(spark, medium_dir):
    labels = to_sorted_rows(pq.read_table(f"{medium_dir}/labels.parquet"))
    train_df = table(spark, [row for row in labels if row[0] % 4], LABELS_SCHEMA)
    predictions = classify_documents(
        read_corpus(spark, medium_dir), train_df, **SITE_COLUMNS
    ).collect()
    predictions = {row.doc_id: row for row in predictions}
    holdout = [(predictions[n], good, toxic) for n, good, toxic in labels if n % 4 == 0]
    assert np.mean([(row.quality >= 0.5) == good for row, good, _ in holdout]) >= 0.97
    assert (
        np.mean([row.keep for row, good, toxic in holdout if good and not toxic])
        >= 0.97
    )


def test_drops_low_quality_and_toxic_rows_and_preserves_columns(spark):
    rng, rows, labels = random.Random(6), [], []
    for n in range(400):
        text = generate_text(n, rng.randint(20, 200))
        kind = rng.choice(["good"] * 3 + ["junk", "toxic"])
        # "grubnort" is a synthetic toxic term.
        corrupted_texts = {
            "junk": text.upper().replace(" ", "!! "),
            "toxic": f"{text} you grubnort",
        }
        rows.append((n, corrupted_texts.get(kind, text)))
        labels.append((n, int(kind != "junk"), int(kind == "toxic")))
    expected = [
        row for row, (_, good, toxic) in zip(rows, labels) if good and not toxic
    ]
    edge_case_rows = [expected[0], (None, expected[1][1])]
    docs = add_conflicting_columns(documents(spark, rows + edge_case_rows))
    labels_df = table(
        spark,
        [*labels[:250], labels[0], (300, None, None), (None, 0, 1)],
        LABELS_SCHEMA,
    )
    filtered_df = drop_rejected(docs, labels_df, **SITE_COLUMNS)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), expected + edge_case_rows)


@pytest.mark.parametrize(
    "sample, n_fitted", [(SampleLimits(documents=4), 4), (SampleLimits(features=0), 0)]
)
def test_training_sample_respects_limits(spark, sample, n_fitted):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(30)])
    labels = table(spark, [(n, 1, 0) for n in range(60)], LABELS_SCHEMA)
    [classifier] = fit_classifiers(docs, labels, ["quality"], sample)
    assert classifier.prior == pytest.approx(math.log(2 * n_fitted + 1))


def test_keeps_all_edge_case_rows_without_labels(spark, odd_docs):
    docs = odd_docs.selectExpr(
        "doc_id", "text", "if(doc_id > 0, source, NULL) AS source", "lang"
    )
    classified_df = classify_documents(
        docs, table(spark, [], LABELS_SCHEMA), **SITE_COLUMNS
    )
    expected = [(n, True, 0.5) for n, _ in make_edge_case_rows()]
    assert_same_rows(classified_df.select("doc_id", "keep", "quality"), expected)


def test_empty_input_returns_no_predictions(spark, no_docs):
    assert (
        classify_documents(
            no_docs, table(spark, [(1, 1, 0)], LABELS_SCHEMA), **SITE_COLUMNS
        ).collect()
        == []
    )
