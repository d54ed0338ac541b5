"""Jobs that serve recommendations from a saved model or retrain it.

If ``model_dir`` is given, a job loads that model without modifying it. Otherwise, it first trains
a model from the preset centers or bands and saves it as ``model`` in its output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.operators.band_fitting import refine_bands
from reelkin.operators.centers import assign_users
from reelkin.operators.cluster_stats import cluster_drift, total_cost
from reelkin.operators.item_based import recommend_item_based
from reelkin.operators.kmeans import refit_user_clusters
from reelkin.operators.ratings import deduplicate_ratings
from reelkin.operators.user_based import recommend_user_based
from reelkin.plans.inputs import Inputs
from reelkin.sources import models
from reelkin.sources.rating_files import CSV, read_ratings
from reelkin.sources.results import write_results
from reelkin.workspace import materialize, resolve_output_dir


def recommend_from_saved_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate and write user-based recommendations from saved cluster centers."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    ratings = materialize(inputs.ratings())
    model = models.load_cluster_model(
        spark, model_dir or _train_clusters(inputs, ratings, output_path)
    )
    catalog = inputs.table("movies")
    recommendations = recommend_user_based(
        ratings, inputs.answers(), catalog, model.centers
    )
    return write_results(recommendations, f"{output_path}/recommendations")


def recommend_from_saved_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate and write item-based recommendations from a saved chain, without reading ratings."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    banded_chain = models.load_band_model(
        spark, model_dir or _train_bands(inputs, output_path)
    )
    recommendations = recommend_item_based(inputs.table("guest_sheets"), banded_chain)
    output_df = recommendations.select(
        "sheet_id", "item_id", "band_id", "center", "score"
    )
    return write_results(output_df, f"{output_path}/recommendations")


def retrain_cluster_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain from the saved centers after adding the CSV batch, and report per-cluster drift.

    The new model preserves cluster IDs and is saved as ``retrained_model``. On the updated ratings,
    ``stale_cost`` is the cost of the old centers and ``total_cost`` is the cost of the new ones.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    old_ratings = materialize(inputs.ratings())
    old_model = models.load_cluster_model(
        spark, model_dir or _train_clusters(inputs, old_ratings, output_path)
    )
    rating_log = inputs.table("ratings")
    incoming_ratings = read_ratings(
        spark, inputs.path("rating_csv_lines"), CSV, f"{output_path}/quarantine"
    )
    combined_log = rating_log.unionByName(incoming_ratings.select(*rating_log.columns))
    updated_ratings = materialize(deduplicate_ratings(combined_log, rating_log.count()))
    new_model, new_assignments = refit_user_clusters(updated_ratings, old_model.centers)
    models.save_cluster_model(new_model, f"{output_path}/retrained_model")

    old_assignments = assign_users(old_ratings, old_model.centers)
    costs = {
        "stale_cost": total_cost(assign_users(updated_ratings, old_model.centers)),
        "total_cost": new_model.cost,
    }
    drift = cluster_drift(
        old_model.centers, old_assignments, new_model.centers, new_assignments
    )
    return drift.withColumns({name: lit(cost) for name, cost in costs.items()})


def _train_clusters(inputs: Inputs, ratings: DataFrame, output_path: str) -> str:
    model, _ = refit_user_clusters(ratings, inputs.table("preset_centers"))
    models.save_cluster_model(model, f"{output_path}/model")
    return f"{output_path}/model"


def _train_bands(inputs: Inputs, output_path: str) -> str:
    chain = inputs.chain()
    bands = refine_bands(chain, inputs.table("preset_bands"))
    models.save_band_model(chain, bands, f"{output_path}/model")
    return f"{output_path}/model"
