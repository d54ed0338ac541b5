"""Jobs that cluster users and summarize the clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from reelkin.operators import centers, cluster_stats, kmeans, silhouettes
from reelkin.operators.catalog import with_titles
from reelkin.operators.passes import UserVectors
from reelkin.operators.ranking import rank_within_groups, top_k_per_group
from reelkin.operators.ratings import deduplicate_ratings, filter_ratings_by_users
from reelkin.plans.inputs import Inputs
from reelkin.sources.models import load_cluster_model, save_cluster_model
from reelkin.sources.rating_files import CSV, parse_rating_lines
from reelkin.sources.results import write_results
from reelkin.workspace import materialize, resolve_output_dir


def fit_user_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = kmeans.DEFAULT_K,
) -> DataFrame:
    """Cluster all users by their rating vectors; write the centers and report their cost."""
    model, assignments = kmeans.fit_user_clusters(Inputs(spark, data_dir).ratings(), k)
    save_cluster_model(model, f"{resolve_output_dir(spark, output_dir)}/model")
    return assignments


def save_and_reload_cluster_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = kmeans.DEFAULT_K,
) -> DataFrame:
    """Fit, save and reload the user cluster model, and return the loaded centers.

    Raises ``RuntimeError`` if the loaded and fitted models assign any user differently, ignoring ties.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/model"
    ratings = Inputs(spark, data_dir).ratings()
    fitted_model, fitted_assignments = kmeans.fit_user_clusters(ratings, k)
    save_cluster_model(fitted_model, path)

    loaded_model = load_cluster_model(spark, path)
    loaded_assignments = materialize(
        centers.assign_users(ratings, loaded_model.centers)
    )
    if n_reassigned := centers.find_reassigned_users(
        fitted_assignments, loaded_assignments
    ).count():
        raise RuntimeError(
            f"The model loaded from {path} assigns {n_reassigned} users differently."
        )
    sizes = loaded_model.centers.join(
        cluster_stats.cluster_sizes(loaded_assignments), "cluster_id", "left"
    )
    return sizes.fillna(0, ["n_users"]).withColumn("measure", lit(loaded_model.measure))


def refine_user_centers(
    spark: SparkSession, data_dir: str, max_iter: int = kmeans.MAX_ITERATIONS
) -> DataFrame:
    """Run k-means initialized from the preset centers, so that the result is reproducible."""
    inputs = Inputs(spark, data_dir)
    return kmeans.refine_centers(
        inputs.ratings(), inputs.table("preset_centers"), max_iter
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_k: int = kmeans.DEFAULT_K,
) -> DataFrame:
    """Compare cost and silhouette for 2 to ``max_k`` user clusters, and write each fit's centers.

    ``total_cost`` is the cost at ``k = 1``, which serves as the baseline for the other fits.
    """
    user_vectors = UserVectors(Inputs(spark, data_dir).ratings())
    path = f"{resolve_output_dir(spark, output_dir)}/centers"
    saved_centers = write_results(
        kmeans.fit_centers_for_each_k(user_vectors, max_k), path
    )
    cluster_scores = silhouettes.compare_clusterings(
        user_vectors, saved_centers.withColumnRenamed("k", "model_id")
    )
    model_scores = materialize(
        cluster_scores.groupBy(col("model_id").alias("k")).agg(
            F.sum("n_users").alias("n_users"),
            count("*").cast("int").alias("n_clusters"),
            F.sum("cost").alias("cost"),
            (F.sum(col("silhouette") * col("n_users")) / F.sum("n_users")).alias(
                "silhouette"
            ),
        )
    )
    total_cost = (
        model_scores.where(col("k") == 1).select("cost").scalar().alias("total_cost")
    )
    return model_scores.where(col("k") > 1).select(
        "k", "n_users", total_cost, "n_clusters", "cost", "silhouette"
    )


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every user to every preset center."""
    inputs = Inputs(spark, data_dir)
    return centers.center_distances(inputs.ratings(), inputs.table("preset_centers"))


def assign_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each user to the nearest preset cluster and write the result partitioned by cluster."""
    inputs = Inputs(spark, data_dir)
    assignments = centers.assign_users(inputs.ratings(), inputs.table("preset_centers"))
    path = f"{resolve_output_dir(spark, output_dir)}/assignments"
    return write_results(assignments.drop("n_items"), path, partition_by=["cluster_id"])


def cluster_members(
    spark: SparkSession, data_dir: str, cluster_id: int | None = None
) -> DataFrame:
    """Rank the members of one preset cluster (default: the largest) by distance to its center."""
    inputs = Inputs(spark, data_dir)
    assignments = materialize(
        centers.assign_users(inputs.ratings(), inputs.table("preset_centers"))
    )
    selected_id = (
        cluster_stats.find_largest_cluster(assignments)
        if cluster_id is None
        else cluster_id
    )
    members = centers.filter_by_cluster(assignments, [selected_id])
    return rank_within_groups(members, ["cluster_id"], ["distance", "user_id"])


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each preset cluster's size and sum of squared errors, along with the total cost."""
    inputs = Inputs(spark, data_dir)
    preset_centers = inputs.table("preset_centers")
    return cluster_stats.clustering_cost(
        centers.assign_users(inputs.ratings(), preset_centers), preset_centers
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each preset cluster."""
    inputs = Inputs(spark, data_dir)
    return silhouettes.compute_silhouette(
        inputs.ratings(), inputs.table("preset_centers")
    )


def predict_guest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each guest to a preset cluster and count its users, the guest's candidate neighbors."""
    inputs = Inputs(spark, data_dir)
    preset_centers = centers.Centers.of(inputs.table("preset_centers"))
    sizes = materialize(
        cluster_stats.cluster_sizes(
            centers.assign_users(inputs.ratings(), preset_centers)
        )
    )
    guest_assignments = centers.predict_clusters(
        inputs.guests(), inputs.answers(), preset_centers
    )
    return guest_assignments.join(sizes, "cluster_id", "left").select(
        "guest_id", "cluster_id", zeroifnull("n_users").alias("n_users")
    )


def cluster_top_titles(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """List the titles with the highest weights in each preset cluster's mean rating vector."""
    inputs = Inputs(spark, data_dir)
    ratings = materialize(inputs.ratings())
    assignments = materialize(
        centers.assign_users(ratings, inputs.table("preset_centers"))
    )
    means = with_titles(
        cluster_stats.cluster_means(ratings, assignments), inputs.titles()
    )
    top_titles = top_k_per_group(
        means, ["cluster_id"], [desc("weight"), "item_id"], top_n
    )
    return top_titles.select(
        "cluster_id", "rank", "item_id", "title", "n_raters", "weight"
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose preset cluster changes, or is first assigned, after the incoming CSV batch.

    Only users in the batch can change clusters, so distances are computed only for them.
    """
    inputs = Inputs(spark, data_dir)
    preset_centers = centers.Centers.of(inputs.table("preset_centers"))
    lines = inputs.table("rating_csv_lines")
    incoming = materialize(deduplicate_ratings(parse_rating_lines(lines, CSV)))
    old_ratings = materialize(filter_ratings_by_users(inputs.ratings(), incoming))
    new_ratings = deduplicate_ratings(old_ratings.unionByName(incoming))

    def assign_clusters(ratings: DataFrame, output_col: str) -> DataFrame:
        return centers.assign_users(ratings, preset_centers).selectExpr(
            "user_id", f"cluster_id AS {output_col}"
        )

    joined = assign_clusters(old_ratings, "old_cluster_id").join(
        assign_clusters(new_ratings, "new_cluster_id"), "user_id", "right"
    )
    return joined.where(~col("old_cluster_id").eqNullSafe(col("new_cluster_id")))
