"""Configure and start streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgelake.operators.deliveries import list_delivery_dates, in_deliveries
from forgelake.sources.files import Folder
from forgelake.sources.scratch import scratch_scope
from forgelake.sources.tables import BatchId


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger settings for a streaming query.

    Without ``every`` (a trigger interval such as ``"10 minutes"``), the query processes all available data and stops.
    ``drops_per_batch`` limits how much of a backlog is processed and committed at once. A drop is never split across
    batches, regardless of its file count. Change this limit only after a successful run.
    """

    checkpoint: str
    every: str | None = None
    drops_per_batch: int | None = None

    def is_resumed(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint contains offsets from a previously started batch."""
        return Folder(spark, self.checkpoint).count("offsets/*") > 0

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer with the checkpoint and trigger set. The caller configures the sink."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        ).trigger(**trigger)

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, BatchId], None]
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for each batch. The ``file_date`` column must identify each row's drop.

        Batch IDs are stable across replays and unique to the query, so a stored table can use them
        to make writes idempotent.
        """

        def process_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
            query_id = micro_batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            for batch_df, last_drop_date in self._whole_drops(micro_batch_df):
                with scratch_scope():
                    handler(
                        batch_df, {query_id: [epoch_id, last_drop_date.toordinal()]}
                    )

        return self.writer(stream_df).foreachBatch(process_micro_batch).start()

    def _whole_drops(
        self, micro_batch_df: DataFrame
    ) -> Iterator[tuple[DataFrame, date]]:
        if not self.drops_per_batch or not (
            drop_dates := list_delivery_dates(micro_batch_df)
        ):
            yield micro_batch_df, date.max
            return
        for batch_dates in batched(drop_dates, self.drops_per_batch):
            yield micro_batch_df.filter(in_deliveries(batch_dates)), batch_dates[-1]
