"""Test skew join handling and broadcasting based on measured DataFrame size."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from spokeline.llm.frames import BROADCAST_BYTES, broadcast_if_small, join_summary
from spokeline.session import using_settings
from tests.comparison import get_physical_plan

SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_join_summary_splits_skewed_partition(spark):
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", least("id", lit(1000))
    )
    with using_settings(spark, SHUFFLE_CONF):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        totals_df = joined_df.agg(F.sum("id"), F.max("count"))
        assert totals_df.collect()[0][1] == 99_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_dataframe_above_size_threshold_is_not_broadcast(spark):
    with using_settings(spark, SHUFFLE_CONF):
        for num_rows, is_broadcast in ((4, True), (5, False)):
            right_df = broadcast_if_small(
                spark.range(num_rows), "side", row_bytes=BROADCAST_BYTES // 4
            )
            assert (
                "Broadcast" in get_physical_plan(spark.range(9).join(right_df, "id"))
            ) == is_broadcast
