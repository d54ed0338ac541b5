"""Tests that fitted models and their downstream results do not depend on the size thresholds."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest

from reelkin.plans import clusters, evaluation, factors, recommenders
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.conftest import LOW_THRESHOLD_CONF

JOBS = [
    partial(clusters.fit_user_clusters),
    partial(clusters.save_and_reload_cluster_model),
    partial(clusters.choose_cluster_count, max_k=3),
    partial(recommenders.user_based_recommender),
    partial(factors.fit_rating_factors),
    partial(factors.factor_recommendations),
    partial(factors.factor_guest_recommendations),
    partial(factors.factor_similar_items),
    partial(evaluation.factor_holdout_predictions),
    partial(
        evaluation.tune_factor_model, ranks=[3, 5], regularizations=[0.15], n_folds=2
    ),
]


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    """Yield futures for each job's results under the default and the low thresholds.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run(job, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return to_sorted_rows(job(session, odd_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        job: [pool.submit(run, job, conf) for conf in ({}, LOW_THRESHOLD_CONF)]
        for job in JOBS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=[job.func.__name__ for job in JOBS])
def test_results_match_under_default_and_low_thresholds(results, job):
    default_rows, low_threshold_rows = (future.result() for future in results[job])
    assert default_rows
    assert_same_rows(low_threshold_rows, default_rows)


def test_no_singleton_or_dominant_clusters(spark, small_dir):
    sizes = np.bincount(
        [row[1] for row in to_sorted_rows(clusters.fit_user_clusters(spark, small_dir))]
    )
    assert len(sizes) == 10 and sizes.min() > 1 and sizes.max() < 2 / 3 * sizes.sum()
