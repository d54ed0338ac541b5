"""Jobs that profile, query and vectorize the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import catalog, ratings, vectors
from reelkin.plans.inputs import Inputs
from reelkin.settings import DEFAULT_SEED
from reelkin.workspace import materialize

_SUMMARY_SQL = """
    WITH users AS (
        SELECT count(*) AS n, sum(rating) AS stars FROM counted_ratings GROUP BY user_id
    ), totals AS (
        SELECT
            zeroifnull(sum(n)) AS n_ratings,
            count(*) AS n_users,
            sum(stars) AS stars,
            zeroifnull(sum(n * (n - 1) DIV 2)) AS n_pair_terms
        FROM users
    )
    SELECT
        (SELECT count(*) FROM rating_log) AS n_rows,
        n_ratings,
        n_users,
        (SELECT count(DISTINCT item_id) FROM counted_ratings) AS n_items,
        try_divide(stars, n_ratings) AS mean_rating,
        try_divide(n_ratings, double(n_users) * n_items) AS density,
        n_pair_terms
    FROM totals
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings before training: user and item counts, density and item-pair volume.

    The temp views ``rating_log`` and ``counted_ratings`` remain registered for further queries.
    """
    inputs = Inputs(spark, data_dir)
    inputs.table("ratings").createOrReplaceTempView("rating_log")
    inputs.ratings().createOrReplaceTempView("counted_ratings")
    return spark.sql(_SUMMARY_SQL)


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item's vector index, rater count and mean rating."""
    return vectors.build_item_index(Inputs(spark, data_dir).ratings()).table


def approx_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count from the raw log, without deduplicating first."""
    return ratings.estimate_item_raters(Inputs(spark, data_dir).table("ratings"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's ratings into one row."""
    return ratings.build_user_profiles(Inputs(spark, data_dir).ratings())


def top_item_ratings(
    spark: SparkSession, data_dir: str, item_id: int | None = None
) -> DataFrame:
    """Return all ratings for one item, defaulting to the most rated item."""
    user_ratings = Inputs(spark, data_dir).ratings()
    target_item_id = (
        ratings.find_most_rated_item(user_ratings) if item_id is None else item_id
    )
    return ratings.filter_ratings_by_item(user_ratings, target_item_id)


def requested_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history of each user in ``lookup_pairs``, with titles and genres."""
    inputs = Inputs(spark, data_dir)
    histories = ratings.filter_ratings_by_users(
        inputs.ratings(), inputs.table("lookup_pairs")
    )
    return catalog.with_titles(histories, inputs.table("movies"))


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rating for each requested user-item pair, defaulting to 0 if there is none."""
    inputs = Inputs(spark, data_dir)
    return ratings.lookup_ratings(inputs.ratings(), inputs.table("lookup_pairs"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that cannot be recommended because they are unrated or not in the catalog."""
    inputs = Inputs(spark, data_dir)
    return catalog.find_coverage_gaps(inputs.ratings(), inputs.titles())


def unseen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recommendable movies that each guest has not seen."""
    inputs = Inputs(spark, data_dir)
    candidates = materialize(
        catalog.filter_recommendable(inputs.titles(), inputs.ratings())
    )
    return catalog.get_unseen_movies(inputs.guests(), inputs.answers(), candidates)


def sample_titles_to_rate(
    spark: SparkSession, data_dir: str, n_draws: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample recommendable titles for each sheet's guest to rate."""
    inputs = Inputs(spark, data_dir)
    candidates = catalog.filter_recommendable(inputs.titles(), inputs.ratings())
    sheets = inputs.table("guest_sheets").select("sheet_id")
    return catalog.sample_items(sheets, candidates, n_draws, seed)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse rating vector per user, ready for clustering."""
    user_ratings = Inputs(spark, data_dir).ratings()
    return vectors.build_sparse_vectors(
        user_ratings, vectors.item_positions(user_ratings)
    )


def guest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dense, zero-filled vector per guest, with the same item index as user vectors."""
    inputs = Inputs(spark, data_dir)
    index = vectors.item_positions(inputs.ratings())
    return vectors.build_dense_guest_vectors(inputs.guests(), inputs.answers(), index)
