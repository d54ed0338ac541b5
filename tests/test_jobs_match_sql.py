"""Compare every job that can be expressed in SQL with its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.plans import (
    bands,
    bands_sql,
    clusters,
    clusters_sql,
    evaluation,
    evaluation_sql,
    explore,
    explore_sql,
    ingest,
    ingest_sql,
    item_graph,
    item_graph_sql,
    neighbors,
    neighbors_sql,
    recommenders,
    recommenders_sql,
)
from reelkin.streaming import jobs, jobs_sql
from tests.comparing import assert_matches_sql
from tests.conftest import LOW_THRESHOLD_CONF

CASES = [
    (
        recommenders.recommend_with_preset_centers,
        recommenders_sql.PRESET_CENTER_RECOMMENDATIONS,
    ),
    (recommenders.recommend_all_unseen, recommenders_sql.ALL_UNSEEN_RECOMMENDATIONS),
    (
        recommenders.recommend_with_preset_bands,
        recommenders_sql.PRESET_BAND_RECOMMENDATIONS,
    ),
    (recommenders.band_shortlists, recommenders_sql.BAND_SHORTLISTS),
    (recommenders.neighbor_recommendations, recommenders_sql.NEIGHBOR_RECOMMENDATIONS),
    (
        recommenders.weighted_neighbor_recommendations,
        recommenders_sql.WEIGHTED_NEIGHBOR_RECOMMENDATIONS,
    ),
    (
        recommenders.cluster_favorite_recommendations,
        recommenders_sql.CLUSTER_FAVORITE_RECOMMENDATIONS,
    ),
    (
        recommenders.similar_item_recommendations,
        recommenders_sql.SIMILAR_ITEM_RECOMMENDATIONS,
    ),
    (recommenders.item_based_predictions, recommenders_sql.ITEM_BASED_PREDICTIONS),
    (recommenders.recommendation_exposure, recommenders_sql.RECOMMENDATION_EXPOSURE),
    (ingest.load_ratings_text, ingest_sql.TYPED_TEXT_RATINGS),
    (ingest.load_ratings_csv, ingest_sql.TYPED_CSV_RATINGS),
    (ingest.load_movie_catalog, ingest_sql.MOVIE_CATALOG),
    (ingest.validate_rating_files, ingest_sql.RATING_FILE_REPORT),
    (ingest.preview_ratings_csv, ingest_sql.FIRST_CSV_RATINGS),
    (ingest.build_rating_table, ingest_sql.RATING_TABLE),
    (ingest.merge_rating_delivery, ingest_sql.MERGED_RATINGS),
    (ingest.export_ratings, ingest_sql.TITLED_RATINGS),
    (ingest.guest_intake, ingest_sql.GUEST_ANSWERS),
    (explore.rating_summary, explore_sql.RATING_SUMMARY),
    (explore.item_index, explore_sql.ITEM_INDEX),
    (explore.user_profiles, explore_sql.USER_PROFILES),
    (explore.top_item_ratings, explore_sql.TOP_ITEM_RATINGS),
    (explore.requested_user_histories, explore_sql.REQUESTED_USER_HISTORIES),
    (explore.rating_lookup, explore_sql.RATING_LOOKUP),
    (explore.catalog_coverage, explore_sql.CATALOG_COVERAGE),
    (explore.unseen_titles, explore_sql.UNSEEN_TITLES),
    (explore.user_vectors, explore_sql.USER_VECTORS),
    (explore.guest_vectors, explore_sql.GUEST_VECTORS),
    (clusters.center_distances, clusters_sql.CENTER_DISTANCES),
    (clusters.assign_users, clusters_sql.USER_ASSIGNMENTS),
    (clusters.cluster_members, clusters_sql.LARGEST_CLUSTER_MEMBERS),
    (clusters.clustering_cost, clusters_sql.CLUSTERING_COST),
    (clusters.predict_guest_clusters, clusters_sql.GUEST_CLUSTER_SIZES),
    (clusters.cluster_top_titles, clusters_sql.CLUSTER_TOP_TITLES),
    (clusters.cluster_migration, clusters_sql.CLUSTER_MIGRATION),
    (neighbors.co_rated_means, neighbors_sql.CO_RATED_MEANS),
    (neighbors.pearson_similarity, neighbors_sql.PEARSON_SIMILARITY),
    (neighbors.rank_cluster_neighbors, neighbors_sql.RANKED_CLUSTER_NEIGHBORS),
    (neighbors.best_cluster_neighbors, neighbors_sql.BEST_CLUSTER_NEIGHBORS),
    (neighbors.cluster_pruning_loss, neighbors_sql.CLUSTER_PRUNING_LOSS),
    (item_graph.item_distances, item_graph_sql.ITEM_DISTANCES),
    (item_graph.update_item_distances, item_graph_sql.CHANGED_ITEM_DISTANCES),
    (item_graph.item_adjacency, item_graph_sql.ITEM_ADJACENCY),
    (item_graph.nearest_items, item_graph_sql.NEAREST_ITEMS),
    (item_graph.similar_titles, item_graph_sql.SIMILAR_TITLES),
    (item_graph.item_correlations, item_graph_sql.ITEM_CORRELATIONS),
    (item_graph.item_components, item_graph_sql.ITEM_COMPONENTS),
    (item_graph.approx_frequent_pair_distances, item_graph_sql.FREQUENT_PAIR_DISTANCES),
    (item_graph.anchor_edges, item_graph_sql.ANCHOR_EDGES),
    (item_graph.anchor_rating_diffs, item_graph_sql.ANCHOR_RATING_DIFFS),
    (item_graph.likeness_chain, item_graph_sql.LIKENESS_CHAIN),
    (item_graph.likeness_walks, item_graph_sql.LIKENESS_WALKS),
    (item_graph.likeness_playlists, item_graph_sql.LIKENESS_PLAYLISTS),
    (item_graph.edges_outside_chain, item_graph_sql.EDGES_OUTSIDE_CHAIN),
    (item_graph.chain_coverage, item_graph_sql.CHAIN_COVERAGE),
    (bands.assign_bands, bands_sql.BANDED_EDGES),
    (bands.band_summary, bands_sql.BAND_SUMMARY),
    (bands.band_items, bands_sql.BAND_ITEMS),
    (bands.sheet_pair_distances, bands_sql.SHEET_PAIR_DISTANCES),
    (bands.sheet_band_matches, bands_sql.SHEET_BAND_MATCHES),
    (bands.band_scores, bands_sql.BAND_SCORES),
    (evaluation.holdout_error_by_method, evaluation_sql.HOLDOUT_ERROR_BY_METHOD),
    (evaluation.neighbor_holdout_hits, evaluation_sql.NEIGHBOR_HOLDOUT_HITS),
    (jobs.stream_rating_ingest, jobs_sql.INGESTED_RATINGS),
    (jobs.stream_item_activity, jobs_sql.DAILY_ITEM_ACTIVITY),
    (jobs.stream_user_clusters, jobs_sql.USER_CLUSTERS),
    (jobs.stream_item_distances, jobs_sql.ITEM_DISTANCES),
    (jobs.stream_guest_recommendations, jobs_sql.GUEST_RECOMMENDATIONS),
    (jobs.stream_sheet_bands, jobs_sql.SHEET_BANDS),
]

# Maps each scenario to its dataset fixture name and Spark config overrides.
SCENARIOS = {
    "typical tables": ("small_dir", {}),
    "odd rows beyond all size limits": ("odd_dir", LOW_THRESHOLD_CONF),
    "no usable ratings": ("unrated_dir", {}),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected test. Small jobs mostly wait, so several run concurrently."""

    def run_comparison(job, sql, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(job(session, data_dir), sql, data_dir)

    selected_cases = (
        item.callspec for item in request.session.items if item.module is request.module
    )
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        scenario, job, sql = (case.params[name] for name in ("situation", "job", "sql"))
        fixture_name, conf = SCENARIOS[scenario]
        data_dir = request.getfixturevalue(fixture_name)
        futures[scenario, job] = pool.submit(run_comparison, job, sql, data_dir, conf)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("situation", SCENARIOS)
def test_job_matches_sql(comparisons, situation, job, sql):
    comparisons[situation, job].result()
