"""Tests for column expressions and basic operators."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array_repeat, lit

from reelkin.functions import distance, stars
from reelkin.functions import vectors as arrays
from reelkin.operators import ratings, vectors
from reelkin.small_tables import create_df_from_rows
from tests.comparing import assert_same_rows
from tests.datasets import BIG_ID, RATINGS_SCHEMA


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_distance_functions(value_of):
    assert value_of(distance.squared_diff(lit(1.5), lit(4.0))) == 6.25
    assert value_of(distance.abs_distance(lit(1.5), 4.0)) == 2.5
    assert value_of(distance.euclidean(lit([1.0, 5.0]), lit([4.0, 1.0]))) == 5
    assert value_of(distance.euclidean(lit([1.0, 5.0]), lit([4.0]))) is None


def test_dot_and_outer_products(value_of):
    a, b = lit([1.0, 2.0]), lit([3.0, 4.0])
    assert value_of(arrays.dot(a, b)) == 11
    assert value_of(arrays.outer(a, b)) == [3, 4, 6, 8]


@pytest.mark.parametrize(
    "indices, dense",
    [
        ([], [0, 0, 0, 0]),
        ([0, 1], [7, 7, 0, 0]),
        ([3], [0, 0, 0, 7]),
        ([0, 2], [7, 0, 7, 0]),
    ],
)
def test_densify(value_of, indices, dense):
    indices_col = lit(indices).cast("array<int>")
    values_col = array_repeat(lit(7.0), len(indices))
    assert value_of(arrays.densify(indices_col, values_col, lit(4))) == dense


@pytest.mark.parametrize(
    "value, clipped", [(-2.0, 0.5), (3.2, 3.2), (7.0, 5.0), (None, None)]
)
def test_clip_to_scale(value_of, value, clipped):
    assert value_of(stars.clip_to_scale(lit(value).cast("double"))) == clipped


def test_to_ratings_schema_renames_and_casts_columns(spark):
    source_df = create_df_from_rows(
        spark, [("x", 4, "12", 7)], "note string, score int, film string, who int"
    )
    ratings_df = ratings.to_ratings_schema(source_df, "who", "film", "score")
    assert ratings_df.dtypes == [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
    ]
    assert_same_rows(ratings_df, [(7, 12, 4.0)])


def test_sparse_vectors_use_item_positions_instead_of_ids(spark):
    ratings_df = create_df_from_rows(
        spark, [(1, BIG_ID, 2.0), (1, -4, 3.0), (2, 900, 5.0)], RATINGS_SCHEMA
    )
    features_df = vectors.to_ml_vectors(
        vectors.build_sparse_vectors(ratings_df, vectors.item_positions(ratings_df))
    )
    expected = {1: SparseVector(3, [0, 2], [3, 2]), 2: SparseVector(3, [1], [5])}
    assert dict(features_df.collect()) == expected


def test_dense_rating_matrix_fills_missing_cells_with_zeros(spark, both_strategies):
    rows = [
        (user, item * item, 1.0 + item % 4)
        for item in range(20)
        for user in (item % 3, 7)
    ]
    ratings_df = create_df_from_rows(spark, rows, RATINGS_SCHEMA)
    items_df = ratings_df.select("item_id").distinct()
    dense_df = vectors.build_dense_rating_matrix(
        ratings.get_distinct_users(ratings_df), ratings_df, items_df
    )
    assert dense_df.count() == dense_df.drop("rating").distinct().count() == 4 * 20
    assert_same_rows(ratings.drop_zero_ratings(dense_df), rows)
