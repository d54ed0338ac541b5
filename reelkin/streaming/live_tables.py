"""Start, resume and await the streaming queries that write to a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelkin.workspace import scratch_scope


@dataclass(frozen=True)
class StreamingTable:
    """Running streaming queries and a function that reads their output table's current snapshot."""

    read: Callable[[], DataFrame]
    queries: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and read the table. If one fails, stop all and raise."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting with the same directory resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that passes each micro-batch to ``process_batch``.

    Without a trigger ``interval``, such as "1 minute", the query stops after processing all
    available data. ``process_batch`` must be idempotent: a restart may replay the last batch, and a
    new checkpoint replays all of them.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_in_scratch_scope).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
