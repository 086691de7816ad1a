"""Apply streaming micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgermill.files import SharedPath
from ledgermill.scratch import Snapshot, snapshot
from ledgermill.sinks.parquet import DayTable, PartitionedTable

# Takes a micro-batch and its load ID. An interrupted batch is replayed with the same ID on restart.
ApplyBatch = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Progress:
    """The shared checkpoint folder and trigger interval of a streaming query.

    Without an `interval` (e.g. '1 minute'), the query processes all available data and stops.
    Restarting with the same folder resumes from the checkpoint.
    """

    folder: SharedPath
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = str(self.folder / "checkpoint")
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger)

    def start(
        self, stream_df: DataFrame, apply_batch: ApplyBatch, output_mode: str = "append"
    ) -> StreamingQuery:
        def apply_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable across restarts but changes with a new checkpoint.
            query_id = json.loads(
                (self.folder / "checkpoint" / "metadata").read_text()
            )["id"]
            apply_batch(batch_df, f"stream-{query_id}-{batch_id}")

        return (
            self.writer(stream_df)
            .outputMode(output_mode)
            .foreachBatch(apply_with_load_id)
            .start()
        )

    @property
    def seen(self) -> DayTable:
        """The deduplication state table maintained by `start_on_first_deliveries`."""
        return DayTable(self.folder / "seen", "block_timestamp")

    def start_on_first_deliveries(
        self,
        stream_df: DataFrame,
        key_columns: Sequence[str],
        apply_batch: ApplyBatch,
        extra_columns: Sequence[str] = (),
    ) -> StreamingQuery:
        """Like `start`, but deduplicate rows within and across batches before `apply_batch`.

        `seen` stores each row's key, block timestamp and `extra_columns`. It is written last, so
        a batch replayed after an interruption yields the same new rows as the first attempt.
        """
        state_table = self.seen
        state_columns = [*key_columns, "block_timestamp", *extra_columns]
        state_table.create(stream_df.select(*state_columns).schema)

        def apply_to_new_rows(batch_df: DataFrame, load_id: str) -> None:
            deduplicated = find_new_rows(state_table, batch_df, key_columns)
            apply_batch(deduplicated.rows, load_id)
            state_table.write(deduplicated.rows.select(*state_columns), load_id=load_id)
            deduplicated.discard()

        return self.start(stream_df, apply_to_new_rows)


def find_new_rows(
    table: PartitionedTable, df: DataFrame, key_columns: Sequence[str]
) -> Snapshot:
    """Return distinct rows whose key is not in `table`. Assumes duplicates share a partition."""
    incoming = snapshot(df.distinct(), partitions=collect_set(table.partition_name(df)))
    existing_df = table.read_partitions(incoming.totals["partitions"])
    if existing_df.isEmpty():
        return incoming
    return incoming.advance(
        incoming.rows.join(existing_df, list(key_columns), "left_anti")
    )
