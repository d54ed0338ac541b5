"""Tests for fitting bands to chain distances and assigning edges to bands."""

import numpy as np
import pytest

from reelkin.operators.band_fitting import fit_distance_bands, refine_bands
from reelkin.operators.bands import BAND_SCHEMA, assign_bands
from reelkin.plans import bands
from reelkin.small_tables import create_df_from_rows
from reelkin.sources.models import load_bands
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.datasets import read_rows


def compute_chain_distances(data_dir):
    pairs = brute_force.item_distances(
        brute_force.deduplicate_ratings(read_rows(data_dir, "ratings"))
    )
    return [distance for *_, distance in brute_force.chain(pairs)]


def create_chain_df(spark, distances):
    return create_df_from_rows(
        spark, [(distance,) for distance in distances], "distance double"
    )


def test_assign_bands_breaks_ties_by_larger_center(spark):
    preset_df = create_df_from_rows(
        spark, [(9, 4.0), (1, 6.0), (5, 100.0)], BAND_SCHEMA
    )
    assigned_df = assign_bands(
        create_chain_df(spark, [0.0, 4.75, 5.0, 53.0, 1e9]), preset_df
    )
    assert [band for _, band, _ in to_sorted_rows(assigned_df)] == [9, 9, 1, 5, 5]


def test_empty_bands_return_empty_results(spark):
    chain_df = create_chain_df(spark, [1.0])
    empty_bands_df = create_df_from_rows(spark, [], BAND_SCHEMA)
    assert assign_bands(chain_df, empty_bands_df).isEmpty()
    assert refine_bands(chain_df, empty_bands_df).isEmpty()


def test_refined_preset_bands_match_brute_force(spark, small_dir):
    preset_bands = dict(read_rows(small_dir, "preset_bands"))
    expected = brute_force.refine_bands(
        compute_chain_distances(small_dir), preset_bands, 40
    )
    assert_same_rows(bands.refine_band_centers(spark, small_dir), expected)


@pytest.mark.parametrize("max_iter", [1, 40])
def test_refined_bands_match_brute_force_on_edge_cases(
    spark, odd_dir, both_strategies, max_iter
):
    distances = compute_chain_distances(odd_dir)
    preset_bands = read_rows(odd_dir, "preset_bands")
    initial_df = create_df_from_rows(spark, preset_bands, BAND_SCHEMA)
    refined_df = refine_bands(create_chain_df(spark, distances), initial_df, max_iter)
    assert_same_rows(
        refined_df, brute_force.refine_bands(distances, dict(preset_bands), max_iter)
    )


def test_fitted_bands_match_edge_statistics_and_can_be_loaded(
    spark, small_dir, tmp_path
):
    rows = to_sorted_rows(bands.fit_distance_bands(spark, small_dir, str(tmp_path)))

    centers = [center for _, center, *_ in rows]
    distances = np.array(compute_chain_distances(small_dir))
    nearest = np.array(
        [brute_force.nearest_center(distance, centers) for distance in distances]
    )
    groups = [distances[nearest == center] for center in sorted(centers)]
    expected = [
        (
            band,
            group.mean(),
            len(group),
            group.min(),
            group.max(),
            group.var() * len(group),
        )
        for band, group in enumerate(groups)
    ]
    assert len(rows) == 10
    assert_same_rows(rows, expected)
    assert_same_rows(load_bands(spark, f"{tmp_path}/bands"), enumerate(centers))


def test_band_count_is_capped_by_distinct_distances(spark, both_strategies):
    fitted_df = fit_distance_bands(create_chain_df(spark, [7.0, 0.0, 7.0, 2.5]))
    assert_same_rows(fitted_df, [(0, 0.0, 1), (1, 2.5, 1), (2, 7.0, 2)])


def test_empty_chain_fits_no_bands_and_leaves_presets_unchanged(spark, unrated_dir):
    assert bands.fit_distance_bands(spark, unrated_dir).isEmpty()
    expected = [(*band, 0) for band in read_rows(unrated_dir, "preset_bands")]
    assert_same_rows(bands.refine_band_centers(spark, unrated_dir), expected)
