"""Movie recommendation jobs: the two end-to-end pipelines and jobs that need no training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from reelkin.concurrency import run_concurrently
from reelkin.operators import item_based, user_based
from reelkin.operators.band_fitting import fit_distance_bands
from reelkin.operators.band_scoring import select_best_band, score_guest_bands
from reelkin.operators.bands import distinct_sources
from reelkin.operators.catalog import with_titles
from reelkin.operators.chain import build_chain_edges
from reelkin.operators.guests import deduplicate_answers
from reelkin.operators.item_pairs import compute_item_distances
from reelkin.operators.kmeans import DEFAULT_K, MAX_ITERATIONS, fit_user_clusters
from reelkin.operators.neighbors import get_best_neighbor, compute_pearson_similarity
from reelkin.operators.ratings import deduplicate_ratings, counts, count_item_raters
from reelkin.plans.inputs import Inputs
from reelkin.settings import DEFAULT_SEED
from reelkin.sources.catalog_files import read_catalog
from reelkin.sources.models import (
    load_band_model,
    load_cluster_model,
    save_band_model,
    save_cluster_model,
)
from reelkin.sources.rating_files import CSV, TEXT, RatingFormat, read_ratings
from reelkin.sources.results import require_outputs_absent, write_results
from reelkin.sources.tables import SCHEMAS, read_table
from reelkin.workspace import materialize, resolve_output_dir


def run_user_based(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    answers_path: str,
    output_dir: str,
    layout: RatingFormat = CSV,
    k: int = DEFAULT_K,
    max_iter: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    include_unrated: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Read the input files, cluster users, and recommend what each guest's best neighbor rated.

    Ratings and catalog may be text files or tables of raw lines. Writes ``quarantine``, ``model``,
    ``assignments`` and ``recommendations`` under ``output_dir``. With ``include_unrated``, a guest
    who has a neighbor is recommended every unseen movie, rated 0 if the neighbor did not rate it.
    If ``model_dir`` is set to a previous run's ``model`` directory, no model is fitted or saved.
    """
    require_outputs_absent(spark, output_dir, "model", "assignments", "recommendations")

    def load_ratings() -> DataFrame:
        rating_log = read_ratings(
            spark, ratings_path, layout, f"{output_dir}/quarantine/ratings", strict
        )
        return materialize(deduplicate_ratings(rating_log))

    def load_catalog() -> DataFrame:
        quarantine_path = f"{output_dir}/quarantine/catalog"
        return materialize(read_catalog(spark, catalog_path, quarantine_path, strict))

    guest_ratings = deduplicate_answers(
        read_table(spark, answers_path, SCHEMAS["guest_ratings"])
    )
    ratings, catalog = run_concurrently(spark, [load_ratings, load_catalog])

    def write_recommendations(
        centers: DataFrame, assignments: DataFrame | None = None
    ) -> DataFrame:
        recommendations = user_based.recommend_user_based(
            ratings, guest_ratings, catalog, centers, assignments, include_unrated
        )
        return write_results(recommendations, f"{output_dir}/recommendations")

    if model_dir:
        return write_recommendations(load_cluster_model(spark, model_dir).centers)
    model, assignments = fit_user_clusters(ratings, k, max_iter, seed)
    assignments = materialize(assignments)
    write_tasks = [
        partial(write_recommendations, model.centers, assignments),
        partial(save_cluster_model, model, f"{output_dir}/model"),
        partial(
            write_results,
            assignments,
            f"{output_dir}/assignments",
            None,
            ["cluster_id"],
        ),
    ]
    return run_concurrently(spark, write_tasks)[0]


def run_item_based(
    spark: SparkSession,
    ratings_path: str,
    sheets_path: str,
    output_dir: str,
    layout: RatingFormat = TEXT,
    k: int = DEFAULT_K,
    max_iter: int = MAX_ITERATIONS,
    strict: bool = False,
    require_match: bool = False,
    exclude_seen: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit distance bands on the similarity chain and recommend the items in each sheet's best band.

    Ratings may be text files or a table of raw lines. Writes ``quarantine``, ``chain``, ``bands``
    and ``recommendations`` under ``output_dir``. ``require_match`` skips bands that share no item
    pair with the sheet, and ``exclude_seen`` filters out movies the guest has seen. If
    ``model_dir`` is set to a previous run's output directory, no ratings are read and no model is
    fitted.
    """
    require_outputs_absent(spark, output_dir, "chain", "bands", "recommendations")
    sheets = read_table(spark, sheets_path, SCHEMAS["guest_sheets"])
    if not model_dir:
        rating_log = read_ratings(
            spark, ratings_path, layout, f"{output_dir}/quarantine/ratings", strict
        )
        chain = build_chain_edges(
            compute_item_distances(materialize(deduplicate_ratings(rating_log)))
        )
        save_band_model(chain, fit_distance_bands(chain, k, max_iter), output_dir)
    banded_chain = load_band_model(spark, model_dir or output_dir)
    recommendations = item_based.recommend_item_based(
        sheets, banded_chain, require_match, exclude_seen
    )
    output_df = recommendations.select("sheet_id", "item_id", "center", "score")
    return write_results(output_df, f"{output_dir}/recommendations")


def user_based_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end user-based pipeline on the raw CSV ratings and catalog."""
    inputs = Inputs(spark, data_dir)
    paths = map(inputs.path, ["rating_csv_lines", "movie_csv_lines", "guest_ratings"])
    return run_user_based(
        spark, *paths, resolve_output_dir(spark, output_dir), model_dir=model_dir
    )


def item_based_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end item-based pipeline on the raw '::'-delimited ratings."""
    paths = map(Inputs(spark, data_dir).path, ["rating_text_lines", "guest_sheets"])
    return run_item_based(
        spark, *paths, resolve_output_dir(spark, output_dir), model_dir=model_dir
    )


def recommend_with_preset_centers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate and write user-based recommendations from the preset centers, without training."""
    inputs = Inputs(spark, data_dir)
    recommendations = user_based.recommend_user_based(
        inputs.ratings(),
        inputs.answers(),
        inputs.table("movies"),
        inputs.table("preset_centers"),
    )
    return write_results(
        recommendations, f"{resolve_output_dir(spark, output_dir)}/recommendations"
    )


def recommend_all_unseen(
    spark: SparkSession, data_dir: str, n_neighbors: int = 20
) -> DataFrame:
    """Recommend every unseen movie rated by any of a guest's top in-cluster neighbors.

    Each row includes the most similar neighbor who rated the movie, and that neighbor's rating.
    """
    inputs = Inputs(spark, data_dir)
    users = user_based.ClusteredUsers(inputs.ratings(), inputs.table("preset_centers"))
    recommendations = with_titles(
        users.candidates(inputs.answers(), n_neighbors), inputs.titles()
    )
    return recommendations.select("guest_id", "item_id", "user_id", "rating", "title")


def recommend_with_preset_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    require_match: bool = False,
) -> DataFrame:
    """Generate and write item-based recommendations from the preset bands, without training."""
    inputs = Inputs(spark, data_dir)
    recommendations = item_based.recommend_item_based(
        inputs.table("guest_sheets"), inputs.banded_chain(), require_match
    )
    return write_results(
        recommendations.select("sheet_id", "item_id", "band_id", "score"),
        f"{resolve_output_dir(spark, output_dir)}/recommendations",
    )


def band_guest_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate item-based recommendations for guests who rated by title, for arbitrary movie IDs.

    Uses the bands saved in ``model_dir`` if given, otherwise the preset bands. Also writes all
    band scores.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    banded_chain = (
        load_band_model(spark, model_dir) if model_dir else inputs.banded_chain()
    )
    band_sources = materialize(distinct_sources(banded_chain))
    scores = score_guest_bands(
        inputs.guests(), inputs.answers(), banded_chain, band_sources
    )
    best_bands = select_best_band(
        write_results(scores, f"{output_path}/scores"), person="guest_id"
    )
    recommendations = item_based.join_band_items(best_bands, band_sources, "guest_id")
    output_df = recommendations.select(
        "guest_id", "item_id", "band_id", "n_matched", "score"
    )
    return write_results(output_df, f"{output_path}/recommendations")


def band_shortlists(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Recommend the top ``top_n`` unseen items from each sheet's best preset band."""
    inputs = Inputs(spark, data_dir)
    return item_based.recommend_top_band_items(
        inputs.table("guest_sheets"), inputs.banded_chain(), top_n
    )


def neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the unseen movies rated by each guest's nearest neighbor among all users."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.ratings()
    guest_ratings = materialize(inputs.answers())
    neighbors = get_best_neighbor(compute_pearson_similarity(guest_ratings, ratings))
    recommendations = user_based.recommend_from_neighbors(
        neighbors, ratings, guest_ratings
    )
    columns = ["guest_id", "item_id", "user_id", "similarity", "overlap", "rating"]
    return with_titles(recommendations.select(*columns), inputs.table("movies"))


def weighted_neighbor_recommendations(
    spark: SparkSession, data_dir: str, n_neighbors: int = 20, top_n: int = 10
) -> DataFrame:
    """Recommend items using the similarity-weighted ratings of each guest's nearest neighbors."""
    inputs = Inputs(spark, data_dir)
    return user_based.recommend_from_weighted_neighbors(
        inputs.ratings(), inputs.answers(), n_neighbors, top_n
    )


def cluster_favorite_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Recommend to each stored user the top items in their cluster that they have not rated."""
    inputs = Inputs(spark, data_dir)
    return user_based.recommend_cluster_favorites(
        inputs.ratings(), inputs.table("preset_centers"), top_n
    )


def similar_item_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Recommend to each stored user unseen items similar to those they rated."""
    inputs = Inputs(spark, data_dir)
    ratings = materialize(inputs.ratings())
    return item_based.recommend_similar_items(
        ratings, inputs.item_pairs(ratings), top_n=top_n
    )


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each requested user-item pair from the user's similar-item ratings."""
    inputs = Inputs(spark, data_dir)
    ratings = materialize(inputs.ratings())
    lookup_pairs = inputs.table("lookup_pairs")
    return item_based.predict_from_items(
        lookup_pairs, ratings, inputs.item_pairs(ratings)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's raters and the guests who receive it as a user-based recommendation."""
    inputs = Inputs(spark, data_dir)
    ratings = materialize(inputs.ratings())
    users = user_based.ClusteredUsers(ratings, inputs.table("preset_centers"))
    exposure = counts(users.recommend(inputs.answers()), ["item_id"], "n_guests")
    return (
        inputs.table("movies")
        .join(exposure, "item_id", "left")
        .join(count_item_raters(ratings), "item_id", "left")
        .select(
            "item_id",
            *(zeroifnull(name).alias(name) for name in ("n_guests", "n_raters")),
        )
    )
