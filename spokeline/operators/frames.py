"""Generic, domain-independent DataFrame helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    inline,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

# Maximum array length per chunk when exploding a numeric range.
_RANGE_CHUNK_SIZE = 4096


class WriteMetrics:
    """Collects a DataFrame's row count and other aggregate metrics while it is written."""

    def __init__(self, **metrics: Column) -> None:
        all_metrics = {"rows": count(lit(1)), **metrics}
        self._measures = [metric.alias(name) for name, metric in all_metrics.items()]
        self._observation = Observation()

    def watch(self, frame: DataFrame) -> DataFrame:
        """Return the DataFrame with the metrics observation attached."""
        return frame.observe(self._observation, *self._measures)

    def __getitem__(self, name: str):
        """Return a metric by name, once the observed DataFrame has been written."""
        return self._observation.get[name]

    @property
    def rows(self) -> int:
        """The row count, available once the observed DataFrame has been written."""
        return self["rows"]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the schema's column names and types."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def with_columns_once(frame: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Catalyst inlines a projected expression into every downstream filter on it. It does not inline
    generator output, so the values are passed through a single-row generator.
    """
    packed = struct(*(value.alias(f"_once_{name}") for name, value in columns.items()))
    unpacked = frame.select("*", inline(array(packed)))
    names = dict.fromkeys([*frame.columns, *columns])
    return unpacked.selectExpr(
        *(
            f"`_once_{name}` AS `{name}`" if name in columns else f"`{name}`"
            for name in names
        )
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, without reading any rows."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(frame: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def spread_by(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys before a step that explodes rows or is expensive per row.

    Adaptive query execution sizes tasks by shuffle bytes and would give such a step too few tasks.
    """
    return frame.repartition(get_shuffle_partitions(frame), *keys)


def keep_first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans this as a window group limit on both sides of the shuffle, so each input task
    shuffles only one row per key, however skewed the keys are.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def ascending(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [asc_nulls_last(name) for name in names]


def ascending_struct(*names: str) -> Column:
    """Build a struct of the columns that orders like :func:`ascending`, for use in ``min``."""
    fields = ", ".join(f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in names)
    return expr(f"struct({fields})")


def explode_range(
    frame: DataFrame, first: Column, last: Column, name: str, spread: bool = False
) -> DataFrame:
    """Explode each row to one per integer from ``first`` through ``last``, in column ``name``.

    Ranges are generated in chunks to avoid building large arrays. With ``spread``, the chunks are
    also repartitioned and sorted deterministically, based only on their values.
    """
    chunks = (
        frame.withColumns({"_first": first, "_last": last})
        .filter("_first <= _last")
        .withColumn(
            "_from", expr(f"explode(sequence(_first, _last, {_RANGE_CHUNK_SIZE}))")
        )
    )
    if spread:
        chunks = spread_by(chunks, *chunks.columns).sortWithinPartitions(
            *chunks.columns
        )
    numbers = expr(
        f"explode(sequence(_from, least(_from + {_RANGE_CHUNK_SIZE - 1}, _last)))"
    )
    return chunks.withColumn(name, numbers).drop("_first", "_last", "_from")


def explode_dates(
    frame: DataFrame,
    first: Column | str,
    last: Column | str,
    name: str,
    spread: bool = False,
) -> DataFrame:
    """Explode each row to one per date from ``first`` through ``last``, in column ``name``."""
    days = explode_range(frame, unix_date(first), unix_date(last), name, spread)
    return days.withColumn(name, date_from_unix_date(name))


def fill_date_gaps(
    daily: DataFrame,
    date_col: str,
    fill_values: Mapping[str, int | None],
    keys: Sequence[str] = (),
    until: Column | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Fill in missing dates for time series with one row per key and date.

    Each series runs from its first date to ``until``, or to its last date by default. Added rows
    take their values from ``fill_values``, and ``at_most`` limits the number of dates added after
    each existing row. A series has at most one row per day regardless of source data volume, so it
    fits in a window partition.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    fill_end = coalesce(
        date_sub(next_date, 1), col(date_col) if until is None else until
    )
    if at_most is not None:
        fill_end = least(fill_end, date_add(date_col, at_most))
    days = explode_dates(
        daily.withColumn("_until", fill_end), date_col, "_until", "_day"
    )
    is_original = col("_day") == col(date_col)
    return days.select(
        *keys,
        col("_day").alias(date_col),
        *(
            when(is_original, col(name)).otherwise(value).alias(name)
            for name, value in fill_values.items()
        ),
    )
