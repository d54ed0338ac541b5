"""The persistent rating table. All batch and streaming writes to ratings go through this module."""

import weakref
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from reelkin.operators.item_pairs import (
    PAIR_KEY,
    PAIR_SCHEMA,
    compute_changed_distances,
    get_changed_histories,
    compute_item_distances,
)
from reelkin.operators.ratings import (
    RATING_KEY,
    deduplicate_ratings_with_ts,
    filter_valid_ratings,
)
from reelkin.small_tables import create_df_from_rows
from reelkin.sources.lines import QUARANTINE_SCHEMA
from reelkin.sources.rating_files import (
    RatingFormat,
    find_malformed_rating_lines,
    parse_rating_lines,
)
from reelkin.sources.stored_tables import StoredTable
from reelkin.workspace import materialize

_SCHEMA = (
    "user_id long, item_id long, rating double, ts long, n_rows long, n_lines long"
)

# Maps each temp view name to its table path, per session.
_views: weakref.WeakKeyDictionary[SparkSession, dict[str, str]] = (
    weakref.WeakKeyDictionary()
)


class RatingStore:
    """Stores one rating per user and item and, once enabled, the derived item distances.

    Each user-item pair keeps its highest ``rating`` and that rating's latest ``ts``. ``n_lines``
    counts its ingested lines, ignoring redeliveries, and ``n_rows`` also includes its rows in the
    log the table was built from. Updates are therefore idempotent, within and across jobs.

    An update writes the same version to each table, committing the ratings last, and reads every
    table as of before that version. If it is interrupted, the next update reuses the version number
    and supersedes the orphaned writes.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        make_table = partial(StoredTable, spark, across_files=False)
        self.ratings = make_table(f"{store_dir}/ratings", _SCHEMA, RATING_KEY)
        self.distances = make_table(
            f"{store_dir}/item_distances", PAIR_SCHEMA, PAIR_KEY
        )
        make_line_table = partial(make_table, order=["line_id"])
        self.quarantine = make_line_table(f"{store_dir}/quarantine", QUARANTINE_SCHEMA)
        self.lines = make_line_table(f"{store_dir}/lines", "line_id long, digest long")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.ratings.next_version() > 0

    def read(self) -> DataFrame:
        """Return the current ``rating`` for each ``user_id`` and ``item_id``."""
        return self.ratings.read().select(*RATING_KEY, "rating")

    def read_distances(self) -> DataFrame:
        """Return the item distances for the current ratings, if distances are enabled."""
        return self.distances.read(before=self.ratings.next_version())

    def show_as(self, view_name: str) -> DataFrame:
        """Register the table as a temp view that is refreshed after each write in this session."""
        _views.setdefault(self.ratings.spark, {})[view_name] = self.ratings.path
        view_df = self.ratings.read().drop("n_lines")
        view_df.createOrReplaceTempView(view_name)
        return view_df

    def build(self, rating_log: DataFrame) -> None:
        """Rebuild the store from a rating log, replacing the existing ratings."""
        version = self.ratings.next_version()
        ratings = deduplicate_ratings_with_ts(rating_log).withColumn("n_lines", lit(0))
        if self.distances.next_version():
            ratings = materialize(ratings)
            self.distances.replace(compute_item_distances(ratings), version)
        if self.lines.next_version():
            self.lines.replace(self._no_lines(), version)
        self.ratings.replace(ratings, version)
        self._refresh_views()

    def keep_distances(self) -> None:
        """Enable item distances and backfill them from the stored ratings, unless already enabled."""
        if not self.distances.next_version():
            self.distances.replace(
                compute_item_distances(self.read()), self.ratings.next_version() - 1
            )

    def accept(self, lines: DataFrame, rating_format: RatingFormat) -> DataFrame:
        """Quarantine a batch's malformed lines and return its valid ratings."""
        self.quarantine.add_missing(find_malformed_rating_lines(lines, rating_format))
        return materialize(
            filter_valid_ratings(parse_rating_lines(lines, rating_format))
        )

    def affected_by(self, updates: DataFrame) -> DataFrame:
        """Return the stored rows needed to upsert ``updates``.

        If distances are enabled, this is the full rating history of each affected user.
        """
        join_keys = ["user_id"] if self.distances.next_version() else RATING_KEY
        affected = self.ratings.matching(updates, join_keys)
        return materialize(affected) if self.exists() else affected

    def add_lines(
        self, accepted: DataFrame, affected: DataFrame | None = None
    ) -> DataFrame | None:
        """Upsert the output of ``accept`` and return the changed distances, if they are enabled.

        ``affected`` may be the batch's ``affected_by`` result, if computed since the last write.
        """
        new_lines = accepted.withColumn("digest", xxhash64(*RATING_KEY, "rating", "ts"))
        if self.lines.next_version():
            seen_lines = self.lines.matching(
                accepted, ["line_id"], before=self.ratings.next_version()
            )
            new_lines = materialize(
                new_lines.join(seen_lines, seen_lines.columns, "left_anti")
            )
        updates = deduplicate_ratings_with_ts(new_lines).withColumn(
            "n_lines", col("n_rows")
        )
        return self._upsert(updates, new_lines, affected)

    def add_log(self, rating_log: DataFrame) -> DataFrame | None:
        """Like ``add_lines``, but for rating log rows.

        Redelivered rows are indistinguishable from new ones, so the counts are not incremented.
        """
        updates = deduplicate_ratings_with_ts(rating_log).withColumns(
            {"n_rows": lit(0), "n_lines": lit(0)}
        )
        has_orphaned_lines = self.lines.next_version() > self.ratings.next_version()
        return self._upsert(updates, self._no_lines() if has_orphaned_lines else None)

    def _upsert(
        self,
        updates: DataFrame,
        lines: DataFrame | None,
        existing: DataFrame | None = None,
    ) -> DataFrame | None:
        version = self.ratings.next_version()
        changed_distances = None
        if existing is None:
            # Spark optimizes away joins with an empty table, so the first write skips materializing.
            updates = materialize(updates) if version else updates
            existing = self.affected_by(updates)
        if self.distances.next_version():
            updates = materialize(updates)
            rating_dfs = (
                df.select(*RATING_KEY, "rating") for df in (existing, updates)
            )
            histories = materialize(get_changed_histories(*rating_dfs))
            changed_distances = materialize(
                compute_changed_distances(self.read_distances(), histories)
            )
            self.distances.add(changed_distances, version)
        if lines is not None:
            self.lines.add(lines, version)
        self.ratings.add(_merge_with_stored(updates, existing), version)
        self._refresh_views()
        return changed_distances

    def _no_lines(self) -> DataFrame:
        return create_df_from_rows(self.lines.spark, [], self.lines.schema)

    def _refresh_views(self) -> None:
        for view_name, path in list(_views.get(self.ratings.spark, {}).items()):
            if path == self.ratings.path:
                self.show_as(view_name)


def _merge_with_stored(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge each row of ``updates`` with the ``existing`` row for its user and item, if any."""
    joined = updates.alias("new").join(existing.alias("old"), RATING_KEY, "left")
    merged = joined.selectExpr(
        *RATING_KEY,
        "greatest(struct(new.rating, new.ts), struct(old.rating, old.ts)) AS best",
        "new.n_rows + zeroifnull(old.n_rows) AS n_rows",
        "new.n_lines + zeroifnull(old.n_lines) AS n_lines",
    )
    return merged.select(*RATING_KEY, "best.*", "n_rows", "n_lines")
