"""Streaming deduplication that emits a row only the first time its key is seen.

A duplicate may arrive months after the original, so keys never expire. They are kept in the on-disk
state store, where a batch's keys can be looked up without scanning all earlier data.

``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task.
Instead, an aggregation emits a marker row for each key of a batch that was seen in an earlier one.
The marker sorts ahead of that key's data rows and suppresses them. Both steps reduce duplicates
map-side, before the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull

from spokeline import schemas
from spokeline.functions.missing import is_missing
from spokeline.operators.frames import ascending, keep_first_per_key
from spokeline.session import ROCKSDB_STATE_SETTINGS, using_settings
from spokeline.sources.table import Table
from spokeline.streaming.control import StreamingJob

log = logging.getLogger(__name__)


def start_deduplication(job: StreamingJob, raw_df: DataFrame, sink: Table) -> None:
    """Deduplicate a stream of raw trips by ride ID, appending the first occurrence to ``sink``.

    The first batch that contains a ride determines which version is kept, so multi-part
    deliveries must be streamed without a limit on files per batch.
    """
    keyed_df = raw_df.filter(~is_missing("ride_id"))
    order_by = ["source_file", *schemas.TRIP_COLUMNS[1:]]
    start_deduplication_by_key(
        job, "deduplication", keyed_df, ["ride_id"], sink, order_by
    )


def start_deduplication_by_key(
    job: StreamingJob,
    name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    sink: Table,
    order_by: Sequence[str] = (),
    output_filter: Column | bool = True,
) -> None:
    """Append one row per new key: the first by ``order_by`` in the key's earliest batch.

    If that row fails ``output_filter``, it is dropped but its key is still marked as seen.
    """
    sink.open()
    seen_keys_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") < F.max("batch_time")).alias("was_seen"))
        .filter("was_seen")
    )

    def append_new_rows(batch_df: DataFrame, batch_id: str) -> None:
        if sink.has_applied(batch_id):
            # The rows are already written, but the batch must be evaluated to advance the state.
            batch_df.write.format("noop").mode("append").save()
            return
        deduplicated_df = keep_first_per_key(
            batch_df, keys, ascending("was_seen", *order_by)
        )
        count = sink.append(
            deduplicated_df.filter(isnull("was_seen") & output_filter), batch_id
        )
        log.info("%s passed on %d new rows", name, count)

    candidates_df = stream_df.unionByName(seen_keys_df, allowMissingColumns=True)
    with using_settings(job.spark, ROCKSDB_STATE_SETTINGS):
        job.for_each_batch(name, candidates_df, append_new_rows, output_mode="update")
