"""Score new users' rating sheets against the distance bands of the similarity chain.

A sheet that rates both endpoints of a chain edge has its own distance for that item pair. The *gap*
is the edge's distance minus the sheet's. A band's score is ``(center - sqrt(S)) ** 4``, where ``S``
is the sum of its edges' squared gaps. Lower scores are better.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    inline,
    posexplode,
    row_number,
    size,
    sqrt,
    zeroifnull,
)

from reelkin import settings
from reelkin.functions.distance import squared_diff
from reelkin.functions.stars import is_valid_answer
from reelkin.operators.bands import BAND_COLUMNS, BAND_SCHEMA, collect_bands
from reelkin.operators.guests import explode_sheet_ratings
from reelkin.operators.item_pairs import PAIR_KEY, compute_pair_diffs
from reelkin.operators.joins import many_to_many_join, spread
from reelkin.operators.ranking import first_per_group
from reelkin.small_tables import to_array_literal

_BAND_SORT_COLUMNS = ["score", "center"]


def sheet_pair_distances(sheets: DataFrame) -> DataFrame:
    """Compute the ``distance`` for every item pair ``src > dst`` rated in the same sheet."""
    diffs = compute_pair_diffs(explode_sheet_ratings(sheets), "sheet_id")
    return diffs.withColumnRenamed("sq_diff", "distance")


def match_band_edges(sheets: DataFrame, banded_edges: DataFrame) -> DataFrame:
    """Match each sheet to edges ``src > dst``, adding ``sheet_distance`` and ``squared_gap``.

    Avoids generating all item pairs of a sheet. Each rating is joined to its item's outgoing edges,
    and the ``dst`` rating comes from an array lookup if sheets are short, or a second join if not.
    """
    max_sheet_length = sheets.agg(F.max(size("stars"))).first()[0] or 0
    edges = banded_edges.where(f"{max_sheet_length} > src AND src > dst AND dst >= 0")
    src_rating = col("src_rating")
    dst_rating = col("dst_rating")
    src_ratings_df = (
        spread(sheets, "sheet_id")
        .select("sheet_id", "stars", posexplode("stars").alias("src", "src_rating"))
        .withColumn("src", col("src").cast("long"))
        .where(is_valid_answer(src_rating))
    )
    joined = many_to_many_join(src_ratings_df, edges, ["src"], "sheet_id", "dst")
    if max_sheet_length <= settings.JOIN_TILE_ROWS.get(sheets.sparkSession):
        joined = joined.withColumn("dst_rating", get("stars", col("dst").cast("int")))
    else:
        dst_ratings_df = explode_sheet_ratings(sheets).toDF(
            "sheet_id", "dst", "dst_rating"
        )
        joined = joined.drop("stars").join(
            dst_ratings_df.hint("merge"), ["sheet_id", "dst"]
        )
    sheet_distance = squared_diff(src_rating, dst_rating)
    return joined.where(is_valid_answer(dst_rating)).select(
        "sheet_id",
        *banded_edges.columns,
        sheet_distance.alias("sheet_distance"),
        squared_diff(col("distance"), sheet_distance).alias("squared_gap"),
    )


def score_bands(
    sheets: DataFrame, banded_edges: DataFrame, non_empty_bands: DataFrame | None = None
) -> DataFrame:
    """Compute the ``score`` and ``n_matched`` edge count for every sheet and non-empty band.

    Pass ``non_empty_bands`` if they are already known, to avoid an extra scan of the chain.
    """
    non_empty_bands = banded_edges if non_empty_bands is None else non_empty_bands
    return _aggregate_scores(
        sheets, match_band_edges(sheets, banded_edges), non_empty_bands, "sheet_id"
    )


def score_guest_bands(
    guests: DataFrame,
    guest_ratings: DataFrame,
    banded_edges: DataFrame,
    non_empty_bands: DataFrame | None = None,
) -> DataFrame:
    """Like ``score_bands``, but score every guest from their cleaned ratings, given by title."""
    guest_pairs = compute_pair_diffs(guest_ratings, "guest_id")
    joined = many_to_many_join(
        banded_edges.where("src > dst"), guest_pairs, PAIR_KEY, "distance", "guest_id"
    )
    matches = joined.withColumn(
        "squared_gap", squared_diff(col("distance"), col("sq_diff"))
    )
    return _aggregate_scores(
        guests,
        matches,
        banded_edges if non_empty_bands is None else non_empty_bands,
        "guest_id",
    )


def _aggregate_scores(
    users: DataFrame, matches: DataFrame, non_empty_bands: DataFrame, person: str
) -> DataFrame:
    bands = collect_bands(non_empty_bands.select(*BAND_COLUMNS).distinct())
    user_band_pairs = users.select(person, inline(to_array_literal(bands, BAND_SCHEMA)))
    score = F.pow(col("center") - sqrt(zeroifnull(F.sum("squared_gap"))), 4)
    return (
        matches.select(person, *BAND_COLUMNS, "squared_gap")
        .unionByName(user_band_pairs, allowMissingColumns=True)
        .groupBy(person, *BAND_COLUMNS)
        .agg(count("squared_gap").alias("n_matched"), score.alias("score"))
    )


def mark_best_band(scores: DataFrame) -> DataFrame:
    """Flag each sheet's lowest-scoring band as ``is_best`` (ties: smaller center)."""
    rank = row_number().over(
        Window.partitionBy("sheet_id").orderBy(*_BAND_SORT_COLUMNS)
    )
    return scores.withColumn("is_best", rank == 1)


def select_best_band(
    scores: DataFrame, require_match: bool = False, person: str = "sheet_id"
) -> DataFrame:
    """Return the lowest-scoring band for each sheet or guest (ties: smaller center).

    Unless ``require_match`` is set, a band with no matching edges can be selected just because its
    center is small.
    """
    if require_match:
        scores = scores.where(col("n_matched") > 0)
    return first_per_group(scores, [person], _BAND_SORT_COLUMNS)
