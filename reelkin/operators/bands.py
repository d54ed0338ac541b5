"""Distance bands: clusters of similarity chain edges, represented as ``band_id, center``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, when

from reelkin.functions.distance import abs_distance, squared_diff
from reelkin.operators.ranking import rank_within_groups
from reelkin.small_tables import (
    to_array_literal,
    collect_with_limit,
    create_df_from_rows,
)

MAX_BANDS = 1_024

BAND_COLUMNS = ["band_id", "center"]
BAND_SCHEMA = "band_id long, center double"


def collect_bands(bands: DataFrame) -> list[Row]:
    """Collect the bands to the driver, sorted by ascending center."""
    rows = collect_with_limit(bands.select(*BAND_COLUMNS), MAX_BANDS, "bands")
    return sorted(rows, key=lambda band: (band.center, band.band_id))


def rank_bands(bands: DataFrame) -> DataFrame:
    """Return the bands with ``band_rank``, the number of bands with a smaller center."""
    rows = collect_bands(bands)
    centers = [band.center for band in rows]
    ranked = [(*band, centers.index(band.center)) for band in rows]
    return create_df_from_rows(
        bands.sparkSession, ranked, f"{BAND_SCHEMA}, band_rank int"
    )


def nearest_band(distance: Column, centers: Sequence[float]) -> Column:
    """Return the index of the nearest center (ties: higher index). ``centers`` must be sorted."""
    last_index_by_center = {center: index for index, center in enumerate(centers)}

    def binary_search(candidates: list[float]) -> Column:
        if len(candidates) == 1:
            return lit(last_index_by_center[candidates[0]])
        middle = len(candidates) // 2
        lower = candidates[:middle]
        upper = candidates[middle:]
        is_lower = abs_distance(distance, lower[-1]) < abs_distance(distance, upper[0])
        return when(is_lower, binary_search(lower)).otherwise(binary_search(upper))

    return (
        binary_search(list(last_index_by_center))
        if last_index_by_center
        else lit(None).cast("int")
    )


def assign_bands(chain: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the ``band_id`` and ``center`` nearest to each edge's distance (ties: larger center)."""
    rows = collect_bands(bands)
    band_index = nearest_band(col("distance"), [band.center for band in rows])
    with_band = chain.withColumn(
        "band", get(to_array_literal(rows, BAND_SCHEMA), band_index)
    )
    banded_edges = with_band.select(*chain.columns, "band.*")
    return banded_edges if rows else banded_edges.limit(0)


def _band_aggregates() -> list[Column]:
    return [
        count("*").alias("n_edges"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.sum(squared_diff(col("distance"), col("center"))).alias("cost"),
    ]


def band_costs(banded_edges: DataFrame) -> DataFrame:
    """Compute each non-empty band's ``n_edges``, distance range and ``cost`` (squared error)."""
    return banded_edges.groupBy(*BAND_COLUMNS).agg(*_band_aggregates())


def band_summary(banded_edges: DataFrame, bands: DataFrame) -> DataFrame:
    """Return ``band_costs`` for all bands, plus ``band_rank`` and distinct source ``n_items``."""
    item_stats = banded_edges.groupBy("band_id", "src").agg(*_band_aggregates())
    band_stats = item_stats.groupBy("band_id").agg(
        F.sum("n_edges").alias("n_edges"),
        count("*").alias("n_items"),
        F.min("min_distance").alias("min_distance"),
        F.max("max_distance").alias("max_distance"),
        F.sum("cost").alias("cost"),
    )
    summary = rank_bands(bands).join(band_stats, "band_id", "left")
    return summary.fillna(0, ["n_edges", "n_items", "cost"])


def distinct_sources(banded_edges: DataFrame) -> DataFrame:
    """Return one row per band and source item, with the minimum edge ``distance``."""
    by_source = banded_edges.groupBy(*BAND_COLUMNS, col("src").alias("item_id"))
    return by_source.agg(F.min("distance").alias("distance"))


def rank_band_items(sources: DataFrame) -> DataFrame:
    """Add ``rank`` to ``distinct_sources`` by distance within each band (ties: lowest item id)."""
    return rank_within_groups(sources, ["band_id"], ["distance", "item_id"])
