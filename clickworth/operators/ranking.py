"""Ranking of attributed rows: top-N selection and global row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworth.sources.scratch import materialize


def value_sort_order(*tie_breakers: str) -> list[Column]:
    """Return sort expressions for revenue, conversions and sessions, each descending with nulls last."""
    metrics = ("att_revenue", "att_conversions", "att_sessions")
    return [*map(F.desc_nulls_last, metrics), *map(F.asc, tie_breakers)]


def top_n_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with ``position`` as the first column. Each task keeps only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "*"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``value`` over all preceding rows. ``order`` must have no ties.

    An unpartitioned window would sort the whole table in one task. Instead, the rows are range-partitioned, and each
    partition computes a local running sum and adds its starting offset. The partitions are materialized first because
    their boundaries are sampled and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id())
    )
    sums = dict(partitioned.groupBy("range_id").agg(F.sum(value)).collect())
    offsets = list(
        accumulate(
            (sums.get(range_id, 0) for range_id in range(max(sums, default=0))),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("range_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.get(F.lit(offsets), "range_id") + F.sum(value).over(window) - value
    return partitioned.withColumn(output_col, prefix_sum).drop("range_id")


def with_global_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``position``, a 1-based row number over the whole DataFrame."""
    return with_exclusive_prefix_sum(df, order, F.lit(1), "position").withColumn(
        "position", F.col("position") + 1
    )
