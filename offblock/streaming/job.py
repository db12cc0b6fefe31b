"""Write a stream to a store with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offblock.sources.store import Store, Transaction
from offblock.sources.tables import literal_table


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job that applies micro-batches to a store.

    The Spark checkpoint, located inside the store, records which files belong to each batch, and the
    store commits a batch's tables atomically with its batch ID. A batch replayed after a restart
    has therefore either been fully applied, in which case it is skipped, or not applied at all.

    `prepare` holds the row-level transformations. It runs on the streaming DataFrame, because predicate
    pushdown and column pruning only reach the scan from there. `fold` processes each prepared batch.
    """

    name: str
    fold: Callable[[Transaction, DataFrame], object]
    prepare: Callable[[DataFrame], DataFrame] = _identity

    def start(
        self, stream: DataFrame, store: Store, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start a query that polls for new input at the given trigger interval until stopped."""
        return self._writer(stream, store).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame, store: Store) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._writer(stream, store).trigger(
            availableNow=True
        ).start().awaitTermination()
        if store.snapshot().note(self._progress) is None:
            # No input has arrived yet; create empty tables so readers don't hit missing ones.
            self.apply(
                store,
                literal_table(store.spark, [], self.prepare(stream).schema),
                batch_id=-1,
            )

    def apply(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch, skipping it if it is already committed."""
        last_batch_id = store.snapshot().note(self._progress)
        if last_batch_id is None or batch_id > last_batch_id:
            with store.update() as txn:
                self.fold(txn, batch)
                txn.set_note(self._progress, batch_id)
        elif batch_id < last_batch_id:
            # Spark only replays the last batch. Skipping an earlier batch ID would lose new rows.
            raise RuntimeError(
                f"{self.name} is at batch {last_batch_id}, but its checkpoint went back to {batch_id}"
            )

    @property
    def _progress(self) -> str:
        return f"last batch of {self.name}"

    def _writer(self, stream: DataFrame, store: Store) -> DataStreamWriter:
        checkpoint = f"{store.root}/_checkpoints/{self.name}"
        writer = self.prepare(stream).writeStream.option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(partial(self.apply, store))
