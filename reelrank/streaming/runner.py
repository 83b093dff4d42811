"""Streaming file sources and exactly-once table sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.session import apply_defaults
from reelrank.sources import filesystem
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.scratch import materialize, releasing_intermediates

# Process a backlog in micro-batches of this size, so that an interruption loses little work.
BYTES_PER_BATCH = 32 * 2**30


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_caught_up(self) -> DataFrame:
        """Wait for the query to terminate, as it does with ``availableNow``, and read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """A stream's output path and trigger interval.

    Without ``every``, the stream processes the available input and then stops. The checkpoint is
    stored inside the table directory, because neither is valid without the other.
    """

    path: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.path}/_checkpoint"
        )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        delete_where: Column | None = None,
    ) -> LiveTable:
        """Upsert a streaming aggregation by key, writing only the rows that change."""
        table = KeyedTable(updates_df.sparkSession, self.path, updates_df.schema, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_df, batch_label(batch_id), delete_where):
                # A replayed batch is already in the table, but must still run to rebuild its state.
                batch_df.write.format("noop").mode("append").save()
            table.compact_if_due()

        writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return LiveTable(self.start(writer), table.read)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and call ``handler``, which must be idempotent.

        The batch is materialized in the caller's session. It can be read multiple times, and its
        joins get the adaptive (AQE) skew handling that Spark disables for stateful streams.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_intermediates():
                handler(materialize(transform(batch_df), spark), batch_id)

        return self.start(stream_df.writeStream.foreachBatch(process_batch))


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def read_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = apply_defaults(spark).readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
