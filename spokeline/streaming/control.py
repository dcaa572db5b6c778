"""Utilities for starting, monitoring and stopping streaming queries."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeline.scratch import scratch_scope
from spokeline.session import using_settings
from spokeline.sources.files import FileSystem

DEFAULT_INTERVAL = "30 seconds"

_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class StreamingJob:
    """A group of streaming queries that share a state directory and terminate together.

    If ``interval`` is None, the job processes the available data and exits. Each query then runs
    to completion when started, so the next query sees all of its output.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        interval: str | None = DEFAULT_INTERVAL,
    ) -> None:
        self.spark = spark
        self.state_folder = state_folder
        self.interval = interval
        self.queries: list[StreamingQuery] = []
        self._files = FileSystem(spark)
        self._starting = threading.Lock()
        # Renames are already atomic on a mounted file system. Without Hadoop's native library, the
        # default checkpoint manager spawns several processes for every checkpoint file.
        use_fs_manager = self._files.is_mounted(state_folder) and not spark.conf.get(
            _CHECKPOINT_MANAGER_KEY, None
        )
        self._settings = (
            {_CHECKPOINT_MANAGER_KEY: _FILESYSTEM_CHECKPOINT_MANAGER}
            if use_fs_manager
            else {}
        )

    def start(
        self, name: str, writer: DataStreamWriter, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``name`` if one exists."""
        writer = writer.option("checkpointLocation", self._checkpoint(name))
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval or self.interval)
        with self._starting, using_settings(self.spark, self._settings):
            query = writer.start()
        self.queries.append(query)
        if self.interval is None:
            query.awaitTermination()
        return query

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and an ID that is stable across replays.

        Scratch space used by the handler is released when it returns.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a fresh start cannot reuse an old ID.
            query_id = json.loads(
                self._files.read_text(f"{self._checkpoint(name)}/metadata")
            )["id"]
            with scratch_scope(self.spark):
                batch_handler(batch_df, f"{query_id}-{batch_id}")

        return self.start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def catch_up(self) -> None:
        """Block until every query has processed all available data. The queries keep running."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(
        self, on_poll: Callable[[], object] = lambda: None, poll_seconds: float = 1
    ) -> None:
        """Block until a query terminates, then stop the others and raise its error if it failed."""
        try:
            while self.queries and all(query.isActive for query in self.queries):
                self.queries[0].awaitTermination(poll_seconds)
                on_poll()
        finally:
            self.stop()
        on_poll()
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        """Stop all queries, downstream queries first."""
        for query in reversed(self.queries):
            query.stop()

    def __enter__(self) -> StreamingJob:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def _checkpoint(self, name: str) -> str:
        return f"{self.state_folder}/checkpoints/{name}"
