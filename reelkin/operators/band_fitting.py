"""One-dimensional k-means on the similarity chain's edge distances, with one point per edge.

Equal distances always fall in the same band, so the edges are first aggregated to a count per
distinct distance. The iterations read only that histogram: in memory if it fits within
``settings.MODEL_CELLS``, otherwise with one Spark aggregation per iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelkin import settings
from reelkin.operators.bands import BAND_SCHEMA, MAX_BANDS, collect_bands, nearest_band
from reelkin.operators.kmeans import DEFAULT_K, MAX_ITERATIONS
from reelkin.operators.ranking import add_row_index
from reelkin.operators.ratings import counts
from reelkin.small_tables import create_df_from_columns
from reelkin.workspace import materialize

_FITTED_BAND_SCHEMA = f"{BAND_SCHEMA}, n_edges long"


def fit_distance_bands(
    chain: DataFrame, k: int = DEFAULT_K, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit at most ``k`` non-empty bands, numbered from 0 by ascending center.

    Centers are initialized at ``k`` evenly spaced ranks of the distinct distances, so the fit is
    deterministic.
    """
    if not 1 <= k <= MAX_BANDS:
        raise ValueError(f"k must be from 1 to {MAX_BANDS}.")
    histogram = _build_histogram(chain, k)
    k = min(k, histogram.size)
    initial_centers = histogram.distances_at(
        [(2 * i + 1) * histogram.size // (2 * k) for i in range(k)]
    )
    centers, _ = _run_lloyd(histogram, initial_centers, max_iter)
    _, sizes = histogram.band_totals(centers)
    non_empty = sizes > 0
    columns = [np.arange(non_empty.sum()), centers[non_empty], sizes[non_empty]]
    return create_df_from_columns(chain.sparkSession, columns, _FITTED_BAND_SCHEMA)


def refine_bands(
    chain: DataFrame, initial_bands: DataFrame, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Run Lloyd's algorithm from ``initial_bands`` until convergence or ``max_iter`` iterations.

    An empty band keeps its center. ``n_edges`` is the band's edge count in the last iteration.
    """
    bands = collect_bands(initial_bands)
    centers = np.array([band.center for band in bands])
    centers, sizes = _run_lloyd(_build_histogram(chain, len(bands)), centers, max_iter)
    columns = [[band.band_id for band in bands], centers, sizes]
    return create_df_from_columns(chain.sparkSession, columns, _FITTED_BAND_SCHEMA)


class _DistributedHistogram:
    """Edge counts per distinct distance, backed by a DataFrame."""

    def __init__(self, df: DataFrame, size: int):
        self.table = df
        self.size = size

    def distances_at(self, ranks: list[int]) -> np.ndarray:
        """Return the distinct distances at the given ascending ranks."""
        ranked = add_row_index(self.table, ["distance"], "rank").table
        return np.sort(
            ranked.where(col("rank").isin(ranks)).toArrow()["distance"].to_numpy()
        )

    def band_totals(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and count of the distances nearest to each of the sorted centers."""
        band_index = nearest_band(col("distance"), centers.tolist()).alias("band")
        band_stats = self.table.groupBy(band_index).agg(
            F.sum(col("distance") * col("n_edges")), F.sum("n_edges")
        )
        totals = np.zeros(len(centers))
        sizes = np.zeros(len(centers), dtype=np.int64)
        for index, total, size in band_stats.dropna().collect():
            totals[index], sizes[index] = total, size
        return totals, sizes


class _InMemoryHistogram:
    """NumPy equivalent of ``_DistributedHistogram``, for histograms that fit on the driver."""

    def __init__(self, df: DataFrame, size: int):
        arrow_table = df.toArrow().sort_by("distance")
        self.distances = arrow_table["distance"].to_numpy()
        self.n_edges = arrow_table["n_edges"].to_numpy()
        self.size = size

    def distances_at(self, ranks: list[int]) -> np.ndarray:
        return self.distances[ranks]

    def band_totals(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = len(centers)
        band_indices = (
            k - 1 - np.abs(self.distances[:, None] - centers[::-1]).argmin(axis=1)
        )
        totals = np.bincount(band_indices, self.distances * self.n_edges, k)
        return totals, np.bincount(band_indices, self.n_edges, k).astype(np.int64)


_Histogram = _DistributedHistogram | _InMemoryHistogram


def _build_histogram(chain: DataFrame, k: int) -> _Histogram:
    distance_counts = materialize(counts(chain, ["distance"], "n_edges"))
    size = distance_counts.count()
    fits_in_memory = 0 < size * k <= settings.MODEL_CELLS.get(chain.sparkSession)
    return (_InMemoryHistogram if fits_in_memory else _DistributedHistogram)(
        distance_counts, size
    )


def _run_lloyd(
    histogram: _Histogram, centers: np.ndarray, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1.")
    for _ in range(max_iter):
        order = np.argsort(centers, kind="stable")
        totals, sizes = (
            values[np.argsort(order)]
            for values in histogram.band_totals(centers[order])
        )
        previous, centers = centers, np.divide(
            totals, sizes, out=centers.copy(), where=sizes > 0
        )
        if np.array_equal(centers, previous):
            break
    return centers, sizes
