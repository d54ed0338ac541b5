"""Tables maintained from a stream of new users' answers, scored against static models.

Each function stores its table and checkpoint in ``output_dir``. See ``start_foreach_batch`` for
``interval``.
"""

from pyspark.sql import DataFrame

from reelkin.operators.band_scoring import score_bands, select_best_band
from reelkin.operators.bands import BAND_COLUMNS
from reelkin.operators.catalog import with_titles
from reelkin.operators.guests import get_distinct_guests, filter_valid_answers
from reelkin.operators.user_based import ClusteredUsers
from reelkin.sources.stored_tables import StoredTable
from reelkin.streaming.histories import RatingHistoryStore
from reelkin.streaming.live_tables import StreamingTable, start_foreach_batch
from reelkin.workspace import materialize


def start_guest_recommendations_stream(
    raw_answers: DataFrame,
    users: ClusteredUsers,
    catalog: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain each guest's user-based recommendations, replacing them when new answers arrive.

    A guest with no recommendations gets a tombstone row with a null item, which supersedes their
    stale rows and is filtered out on read.
    """
    schema = (
        "guest_id long, item_id long, user_id long, similarity double, title string"
    )
    table = StoredTable(
        raw_answers.sparkSession, f"{output_dir}/recommendations", schema, ["guest_id"]
    )
    histories = RatingHistoryStore(raw_answers.sparkSession, output_dir, "guest_id")

    def process_batch(batch_df: DataFrame) -> None:
        answers = materialize(histories.extend(batch_df))
        recommendations = with_titles(users.recommend(answers), catalog)
        table.add(
            get_distinct_guests(answers).join(recommendations, "guest_id", "left")
        )

    checkpoint_dir = f"{output_dir}/checkpoints/recommendations"
    query = start_foreach_batch(
        filter_valid_answers(raw_answers), process_batch, checkpoint_dir, interval
    )
    return StreamingTable(lambda: table.read().dropna(subset="item_id"), [query])


def start_sheet_bands_stream(
    sheets: DataFrame,
    banded_chain: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Store each incoming sheet's best band and its score, exactly once."""
    schema = "sheet_id long, band_id long, score double"
    table = StoredTable(
        sheets.sparkSession, f"{output_dir}/sheet_bands", schema, ["sheet_id"]
    )
    used_bands = materialize(banded_chain.select(*BAND_COLUMNS).distinct())
    # A sheet rates only the first few items, so a batch scans only the start of this sorted table.
    edges = materialize(banded_chain.where("src > dst").orderBy("src", "dst"))

    def process_batch(batch_df: DataFrame) -> None:
        table.add(select_best_band(score_bands(batch_df, edges, used_bands)))

    query = start_foreach_batch(
        sheets, process_batch, f"{output_dir}/checkpoints/sheet_bands", interval
    )
    return StreamingTable(table.read, [query])
