"""Jobs that cluster the item similarity chain's edges into bands and score guest sheets against them."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import band_fitting, band_scoring, bands
from reelkin.operators.kmeans import DEFAULT_K, MAX_ITERATIONS
from reelkin.plans.inputs import Inputs
from reelkin.sources.models import save_bands
from reelkin.sources.results import write_results
from reelkin.workspace import resolve_output_dir


def fit_distance_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Cluster the chain's edge distances into bands and save the centers for downstream jobs."""
    chain = Inputs(spark, data_dir).chain()
    banded_edges = bands.assign_bands(chain, band_fitting.fit_distance_bands(chain, k))
    return save_bands(
        bands.band_costs(banded_edges), f"{resolve_output_dir(spark, output_dir)}/bands"
    )


def refine_band_centers(
    spark: SparkSession, data_dir: str, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means initialized from the preset bands, so that the result is reproducible."""
    inputs = Inputs(spark, data_dir)
    return band_fitting.refine_bands(
        inputs.chain(), inputs.table("preset_bands"), max_iter
    )


def assign_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each chain edge to the nearest preset band and write the result partitioned by band."""
    path = f"{resolve_output_dir(spark, output_dir)}/chain"
    return write_results(
        Inputs(spark, data_dir).banded_chain(), path, partition_by=["band_id"]
    )


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each preset band: rank, edge and item counts, distance range and cost."""
    inputs = Inputs(spark, data_dir)
    return bands.band_summary(inputs.banded_chain(), inputs.table("preset_bands"))


def band_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recommendation candidates in each preset band."""
    source_items = bands.distinct_sources(Inputs(spark, data_dir).banded_chain())
    return bands.rank_band_items(source_items).drop("center")


def sheet_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item pair distances within each guest's rating sheet."""
    return band_scoring.sheet_pair_distances(
        Inputs(spark, data_dir).table("guest_sheets")
    )


def sheet_band_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chain edges that contribute to each sheet's band scores, with each edge's gap."""
    inputs = Inputs(spark, data_dir)
    matches = band_scoring.match_band_edges(
        inputs.table("guest_sheets"), inputs.banded_chain()
    )
    return matches.drop("center")


def band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every non-empty preset band against every sheet and flag each sheet's best band."""
    inputs = Inputs(spark, data_dir)
    scores = band_scoring.score_bands(
        inputs.table("guest_sheets"), inputs.banded_chain()
    )
    return band_scoring.mark_best_band(scores).drop("center")
