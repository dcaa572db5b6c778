"""Publish streaming aggregates as temporary SQL views, refreshed after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokeline.sources.layers import LayeredTable
from spokeline.streaming.control import StreamingJob


def publish_view(job: StreamingJob, name: str, totals: DataFrame) -> StreamingQuery:
    """Publish the complete result of a streaming aggregate as the temporary view ``name``.

    Rows are persisted in the job's state directory, so they do not need to fit in memory and are
    available after a restart, before any new data arrives.
    """
    table = LayeredTable(job.spark, f"{job.state_folder}/views/{name}", totals.schema)

    def refresh_view(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)
        table.read().createOrReplaceTempView(name)

    table.read().createOrReplaceTempView(name)
    return job.start(
        name, totals.writeStream.outputMode("complete").foreachBatch(refresh_view)
    )


def publish_in_memory(
    job: StreamingJob, name: str, totals: DataFrame
) -> StreamingQuery:
    """Like :func:`publish_view`, but use the memory sink, for small interactive results.

    The entire result is held in driver memory. After a restart, the view is empty until the next
    batch.
    """
    writer = totals.writeStream.outputMode("complete").format("memory").queryName(name)
    return job.start(name, writer)
