"""Distances from users to cluster centers, computed on sparse ratings.

The squared distance is ``|x|^2 - 2 dot(x, c) + |c|^2``, and only the items a user rated contribute
to the dot product. One join on the item and one aggregation per user therefore give the distances
to all centers, without building dense vectors or shuffling a row per user and center.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    col,
    count,
    element_at,
    expr,
    inline,
    lit,
    reverse,
    sqrt,
    struct,
)

from reelkin.operators.joins import can_broadcast, spread
from reelkin.small_tables import to_array_literal, collect_with_limit
from reelkin.workspace import materialize

MAX_CENTERS = 1_024

CENTER_COLUMNS = ["cluster_id", "item_id", "weight"]

# Squared distances are rounded to multiples of this value (about 1e-11), so that distances that
# differ only because of floating-point summation order still tie.
RESOLUTION = 2.0**-36


@dataclass(frozen=True)
class Centers:
    """Cluster centers, pivoted by item for distance computation.

    ``labels`` holds each center's key (all columns except ``item_id`` and ``weight``) in ascending
    order, and ``norms`` holds its squared L2 norm. ``weights`` has one row per item, with an array
    of that item's weight in each center.
    """

    labels: list[Row]
    norms: list[float]
    weights: DataFrame
    is_broadcast: bool

    @classmethod
    def of(cls, df: "DataFrame | Centers") -> "Centers":
        """Build from a DataFrame of centers. Reuse the result if several operators need it."""
        if isinstance(df, Centers):
            return df
        label_cols = [
            column for column in df.columns if column not in ("item_id", "weight")
        ]
        summary = df.groupBy(struct(*label_cols).alias("label")).agg(
            expr("sum(weight * weight) AS norm"), count("*").alias("n_weights")
        )
        centers = sorted(collect_with_limit(summary, MAX_CENTERS, "centers"))
        labels = [center.label for center in centers]

        label_array = to_array_literal(labels, summary.schema["label"].dataType)
        indexed = df.withColumn(
            "slot", array_position(label_array, struct(*label_cols)) - 1
        )
        weight_array = _double_array(
            [f"max(if(slot = {i}, weight, NULL))" for i in range(len(labels))]
        )
        weights = indexed.groupBy("item_id").agg(weight_array.alias("weights"))
        is_broadcast = can_broadcast(df, sum(center.n_weights for center in centers))
        weights = broadcast(weights) if is_broadcast else materialize(weights)
        return cls(labels, [center.norm for center in centers], weights, is_broadcast)

    def cluster_ids(self) -> Column:
        """Return the centers' ``cluster_id`` values as an array column."""
        return lit([label.cluster_id for label in self.labels]).cast("array<long>")

    def measure(self, ratings: DataFrame, id_col: str = "user_id") -> DataFrame:
        """Compute each user's ``n_items``, squared ``norm`` and ``squared`` distances by label."""
        if self.is_broadcast:
            ratings = spread(ratings, id_col)
        dot_products = _double_array(
            [f"sum(rating * weights[{i}])" for i in range(len(self.labels))]
        )
        norms = _double_array([f"double('{norm}')" for norm in self.norms])
        # Inlining this per center would exceed the JVM's method size limit for compilation.
        exact_expr = "norm - 2 * coalesce(dot, 0) + center_norm"
        rounded_expr = (
            f"greatest(0, rint(({exact_expr}) / {RESOLUTION}) * {RESOLUTION})"
        )
        squared_expr = (
            f"zip_with(dots, norms, (dot, center_norm) -> {rounded_expr}) AS squared"
        )
        distances = (
            ratings.join(self.weights, "item_id", "left")
            .groupBy(id_col)
            .agg(
                expr("count(rating) AS n_items"),
                expr("coalesce(sum(rating * rating), 0) AS norm"),
                dot_products.alias("dots"),
            )
            .withColumn("norms", norms)
            .selectExpr(id_col, "n_items", "norm", squared_expr)
        )
        return distances if self.labels else distances.limit(0)


def _double_array(expressions: list[str]) -> Column:
    return expr(f"array({', '.join(expressions)})").cast("array<double>")


def nearest_cluster(squared_distances: Column, cluster_ids: Column) -> Column:
    """Return the element of ``cluster_ids`` with the smallest squared distance (ties: last)."""
    index_from_end = array_position(
        reverse(squared_distances), array_min(squared_distances)
    ).cast("int")
    return element_at(cluster_ids, -index_from_end)


def center_distances(ratings: DataFrame, centers: DataFrame | Centers) -> DataFrame:
    """Compute the Euclidean ``distance`` from every user to every center."""
    centers = Centers.of(centers)
    cluster_distances = arrays_zip(centers.cluster_ids().alias("cluster_id"), "squared")
    exploded = centers.measure(ratings).select("user_id", inline(cluster_distances))
    return exploded.select("user_id", "cluster_id", sqrt("squared").alias("distance"))


def assign_users(
    ratings: DataFrame, centers: DataFrame | Centers, id_col: str = "user_id"
) -> DataFrame:
    """Return each user's ``n_items``, nearest ``cluster_id`` (ties: highest) and ``distance``."""
    centers = Centers.of(centers)
    squared_distances = col("squared")
    return centers.measure(ratings, id_col).select(
        id_col,
        "n_items",
        nearest_cluster(squared_distances, centers.cluster_ids()).alias("cluster_id"),
        sqrt(array_min(squared_distances)).alias("distance"),
    )


def find_reassigned_users(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the users in ``before`` with no identical or equidistant assignment in ``after``."""
    after = after.selectExpr(
        "user_id AS id", "cluster_id AS new_id", "distance AS new_distance"
    )
    is_tie = (
        f"abs(distance * distance - new_distance * new_distance) <= {2 * RESOLUTION}"
    )
    is_unchanged = expr(f"user_id = id AND (cluster_id = new_id OR {is_tie})")
    return before.join(after, is_unchanged, "left_anti")


def predict_clusters(
    guests: DataFrame, guest_ratings: DataFrame, centers: DataFrame | Centers
) -> DataFrame:
    """Predict each guest's ``cluster_id``. A guest with no ratings is treated as a zero vector."""
    assignments = assign_users(
        guests.join(guest_ratings, "guest_id", "left"), centers, "guest_id"
    )
    return assignments.select("guest_id", "cluster_id")


def with_clusters(
    ratings: DataFrame, assignments: DataFrame, id_col: str = "user_id"
) -> DataFrame:
    """Add the user's ``cluster_id`` to each rating."""
    return ratings.join(assignments.select(id_col, "cluster_id"), id_col)


def filter_by_cluster(
    df: DataFrame, cluster_ids: list[int], cluster_col: str = "cluster_id"
) -> DataFrame:
    """Filter to the given clusters or bands, skipping files if stored by ``cluster_col``."""
    return df.where(col(cluster_col).isin(cluster_ids))
