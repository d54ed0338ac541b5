"""Map and aggregate passes over all user vectors with a model that fits in memory.

Users far outnumber items, so a model with a few values per item is broadcast to the partitions of
user vectors, and only model-sized partial sums are collected. Such an iteration shuffles no
ratings, and a movie that everyone rated causes no skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode

from reelkin import settings
from reelkin.operators.joins import spread
from reelkin.operators.ratings import build_user_profiles
from reelkin.small_tables import create_df_from_columns
from reelkin.workspace import materialize

# Each task emits its partial sums in chunks of this many values, so they can be merged in parallel.
_CHUNK_CELLS = 4_096
_CHUNK_SCHEMA = "start long, sums binary"

# A packed row holds a whole block and scans load many rows at once, so limit the rows per file.
_PACKED_BLOCK_SCHEMA = "lengths binary, items binary, stars binary"
_BLOCKS_PER_FILE = 16

# Broadcast values are pickled without the package's classes, so a model is a plain tuple.
Model = tuple[np.ndarray | float, ...]


class Block(NamedTuple):
    """A batch of sparse user vectors in COO format: user index, item index and value per rating."""

    n_users: int
    users: np.ndarray
    items: np.ndarray
    stars: np.ndarray
    labels: np.ndarray | None = None

    @classmethod
    def of(cls, batch: pa.RecordBatch, item_ids: pd.Index) -> "Block":
        """Build a block from per-user rows of ``item_ids``, ``stars`` and an optional ``label``."""
        users = np.repeat(
            np.arange(batch.num_rows), batch["stars"].value_lengths().to_numpy()
        )
        items = item_ids.get_indexer(batch["item_ids"].flatten().to_numpy())
        labels = batch["label"].to_numpy() if "label" in batch.column_names else None
        return cls(
            batch.num_rows, users, items, batch["stars"].flatten().to_numpy(), labels
        )

    @classmethod
    def unpacked(
        cls, lengths: pa.Buffer, items: pa.Buffer, stars: pa.Buffer
    ) -> "Block":
        """Deserialize a block from the buffers of a ``packed`` row."""
        lengths = np.frombuffer(lengths, np.int32)
        users = np.repeat(np.arange(len(lengths)), lengths)
        items = np.frombuffer(items, f"u{len(items) // len(users)}").astype(np.intp)
        stars = np.frombuffer(stars, f"f{len(stars) // len(users)}").astype(np.float64)
        return cls(len(lengths), users, items, stars)

    def packed(self) -> pa.RecordBatch:
        """Serialize this block, without labels, to one row, downcasting where it is lossless."""
        items = self.items.astype(np.min_scalar_type(self.items.max()))
        stars_fp16 = self.stars.astype(np.float16)
        stars = (
            stars_fp16
            if np.array_equal(stars_fp16, self.stars)
            else self.stars.astype(np.float64)
        )
        lengths = np.bincount(self.users).astype(np.int32)
        arrays = {"lengths": lengths, "items": items, "stars": stars}
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def per_user(self, values: np.ndarray) -> np.ndarray:
        """Sum per-rating ``values`` by user."""
        return np.bincount(self.users, values, self.n_users)

    def norms(self) -> np.ndarray:
        """Return the squared L2 norm of each user's vector."""
        return self.per_user(np.square(self.stars))

    def dots(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``matrix`` with each user's vector."""
        return np.stack(
            [self.per_user(row.take(self.items) * self.stars) for row in matrix]
        )


class UserVectors:
    """Per-user rating vectors, materialized on first use and then reused.

    A model has a position for each rated item, and for each item of ``centers`` if they are given.
    ``n_ratings`` is a row count hint for ratings that are not materialized.
    """

    def __init__(
        self,
        ratings: DataFrame,
        centers: DataFrame | None = None,
        n_ratings: int | None = None,
    ):
        self.ratings = ratings
        self._centers = centers
        self._n_ratings = n_ratings

    @cached_property
    def table(self) -> DataFrame:
        """One row per ``user_id``, with ascending ``item_ids`` and the matching ``stars``."""
        profiles = build_user_profiles(
            spread(self.ratings, "user_id", n_rows=self._n_ratings)
        )
        return materialize(profiles.select("user_id", "item_ids", "stars"))

    @cached_property
    def item_ids(self) -> np.ndarray:
        """The item id at each position, ascending; truncated only if no model fits in memory."""
        items = self.table.select(explode("item_ids").alias("item_id"))
        if self._centers is not None:
            items = items.union(self._centers.select("item_id"))
        fetch_limit = settings.MODEL_CELLS.get(items.sparkSession) + 1
        return np.sort(
            items.distinct().limit(fetch_limit).toArrow()["item_id"].to_numpy()
        )

    def has_room_for(self, values_per_item: int) -> bool:
        """Return whether a model with ``values_per_item`` values per item fits in memory."""
        return _fits_in_memory(
            self.ratings.sparkSession, values_per_item * len(self.item_ids)
        )

    def by_item(
        self, positions: np.ndarray, columns: Sequence[Sequence], schema: str
    ) -> DataFrame:
        """Build a DataFrame from model columns, mapping ``positions`` to an ``item_id`` column."""
        spark = self.ratings.sparkSession
        item_ids = self.item_ids[positions]
        return create_df_from_columns(
            spark, [item_ids, *columns], f"item_id long, {schema}"
        ).coalesce(1)

    def by_user(
        self, map_func: Callable[..., dict], model: Model, schema: str
    ) -> DataFrame:
        """Return each ``user_id`` with the named columns from ``map_func(block, *model)``."""
        model_bc = self.ratings.sparkSession.sparkContext.broadcast(model)
        items_bc = self._shared_items

        def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = map_func(Block.of(batch, items_bc.value), *model_bc.value)
                yield pa.record_batch({"user_id": batch["user_id"], **columns})

        return self.table.mapInArrow(add_columns, f"user_id long, {schema}")

    def add_up(
        self,
        agg_func: Callable[..., np.ndarray],
        models: Sequence[Model],
        shapes: Sequence[tuple[int, ...]],
        label: Column | None = None,
        packed: bool = False,
    ) -> list[np.ndarray]:
        """Sum ``agg_func(block, *model)`` over all users for each model, in a single pass.

        ``label`` is an expression over ``user_id`` that populates the blocks' ``labels``. Repeated
        lightweight passes without labels are faster on ``packed`` blocks, materialized only once.
        """
        spark = self.ratings.sparkSession
        sizes = [math.prod(shape) for shape in shapes]
        n_cells = sum(sizes)
        n_tasks = settings.get_parallelism(spark)
        models_bc = spark.sparkContext.broadcast(models)
        items_bc = self._shared_items

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_cells)
            blocks = (
                _unpack_blocks(batches)
                if packed
                else (Block.of(b, items_bc.value) for b in batches)
            )
            for block in blocks:
                sums += np.concatenate(
                    [agg_func(block, *model).ravel() for model in models_bc.value]
                )
            offsets = range(0, n_cells, _CHUNK_CELLS)
            yield _chunks_to_record_batch(
                {offset: sums[offset : offset + _CHUNK_CELLS] for offset in offsets}
            )

        vectors = self._packed if packed else self.table
        vectors = vectors if label is None else vectors.withColumn("label", label)
        chunks = vectors.coalesce(n_tasks).mapInArrow(
            aggregate_partition, _CHUNK_SCHEMA
        )
        if not _fits_in_memory(spark, n_tasks * n_cells):
            chunks = spread(chunks, "start").mapInArrow(_merge_chunks, _CHUNK_SCHEMA)
        total = np.zeros(n_cells)
        for offset, chunk in chunks.collect():
            total[offset : offset + _CHUNK_CELLS] += np.frombuffer(chunk)
        models_bc.destroy()
        model_totals = np.split(total, np.cumsum(sizes)[:-1])
        return [values.reshape(shape) for values, shape in zip(model_totals, shapes)]

    @cached_property
    def _packed(self) -> DataFrame:
        """The blocks serialized as bytes, which Spark passes on without converting each rating."""
        items_bc = self._shared_items

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                Block.of(batch, items_bc.value).packed()
                for batch in batches
                if len(batch)
            )

        return materialize(
            self.table.mapInArrow(pack_blocks, _PACKED_BLOCK_SCHEMA),
            maxRecordsPerFile=_BLOCKS_PER_FILE,
        )

    @cached_property
    def _shared_items(self) -> Broadcast:
        return self.ratings.sparkSession.sparkContext.broadcast(pd.Index(self.item_ids))


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield Block.unpacked(*(value.as_buffer() for value in row))


def _fits_in_memory(spark: SparkSession, n_cells: int) -> bool:
    return 0 < n_cells <= settings.MODEL_CELLS.get(spark)


def _chunks_to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch({"start": pa.array(list(chunks), pa.int64()), "sums": sums})


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for offset, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            totals[offset] = totals.get(offset, 0) + np.frombuffer(sums.as_buffer())
    yield _chunks_to_record_batch(totals)
