"""End-to-end tests for both recommenders. Trained centers may vary but determine all other output."""

import pytest

from reelkin.plans import ingest_sql, recommenders
from reelkin.sources.lines import MalformedLineError, read_quarantine
from reelkin.sources.models import load_bands, load_cluster_model
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.datasets import read_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_ingested_user_ratings(sql, data_dir):
    return brute_force.deduplicate_ratings(
        row[1:] for row in to_sorted_rows(run_sql(sql, data_dir))
    )


def test_user_based_output_is_consistent_with_saved_centers(spark, data_dir, tmp_path):
    recommendations_df = recommenders.user_based_recommender(
        spark, data_dir, str(tmp_path)
    )

    model = load_cluster_model(spark, f"{tmp_path}/model")
    centers = brute_force.to_nested_dict(to_sorted_rows(model.centers))
    users = load_ingested_user_ratings(ingest_sql.TYPED_CSV_RATINGS, data_dir)
    guests = brute_force.deduplicate_ratings(
        read_rows(data_dir, "guest_ratings"), lowest=0
    )
    movies = {
        item: metadata
        for item, *metadata in to_sorted_rows(
            run_sql(ingest_sql.MOVIE_CATALOG, data_dir)
        )
    }
    expected = [
        (*row, *movies[row[1]])
        for row in brute_force.user_based_recommendations(users, guests, centers)
        if row[1] in movies
    ]
    assert expected
    assert_same_rows(recommendations_df, expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/recommendations"), expected)

    expected_assignments = brute_force.assign_clusters(users, centers)
    assignments_df = spark.read.parquet(f"{tmp_path}/assignments")
    assert_same_rows(
        assignments_df.select("user_id", "cluster_id"), expected_assignments.items()
    )
    assert model.cost == pytest.approx(
        brute_force.cost(users, expected_assignments, centers)
    )
    for source in ("ratings", "catalog"):
        assert not read_quarantine(spark, f"{tmp_path}/quarantine/{source}").isEmpty()


def test_item_based_output_is_consistent_with_saved_bands(spark, data_dir, tmp_path):
    recommendations_df = recommenders.item_based_recommender(
        spark, data_dir, str(tmp_path)
    )

    centers = [band.center for band in load_bands(spark, f"{tmp_path}/bands").collect()]
    assert centers == sorted(centers)
    users = load_ingested_user_ratings(ingest_sql.TYPED_TEXT_RATINGS, data_dir)
    edges = brute_force.chain(brute_force.item_distances(users))
    guest_sheets = read_rows(data_dir, "guest_sheets")
    assert_same_rows(
        recommendations_df,
        brute_force.item_based_recommendations(edges, centers, guest_sheets),
    )

    banded_edges = [
        (*edge, brute_force.nearest_center(edge[-1], centers)) for edge in edges
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chain").drop("band_id"), banded_edges
    )
    summary = spark.read.json(f"{tmp_path}/bands/summary").first()
    assert summary.measure == "euclidean"
    assert summary.cost == pytest.approx(
        sum((distance - center) ** 2 for *_, distance, center in banded_edges)
    )


@pytest.mark.parametrize(
    "job", [recommenders.user_based_recommender, recommenders.item_based_recommender]
)
def test_recommendations_are_empty_without_ratings(spark, unrated_dir, job):
    assert job(spark, unrated_dir).isEmpty()


def test_strict_mode_fails_on_malformed_lines_before_training(spark, odd_dir, tmp_path):
    input_paths = (
        f"{odd_dir}/rating_text_lines.parquet",
        f"{odd_dir}/guest_sheets.parquet",
    )
    with pytest.raises(MalformedLineError):
        recommenders.run_item_based(spark, *input_paths, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]


@pytest.mark.parametrize(
    "job", [recommenders.user_based_recommender, recommenders.item_based_recommender]
)
def test_job_fails_fast_when_output_already_exists(spark, odd_dir, tmp_path, job):
    (tmp_path / "recommendations").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, odd_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["recommendations"]
