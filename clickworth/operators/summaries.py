"""Building blocks for summary tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_placeholder_rows(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Append one row per value, with all other columns null, so that every value appears when grouping by ``column``."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def totals_by_level(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggs: Column
) -> DataFrame:
    """Aggregate at each named grouping ``level`` and at the grand-total level ``all``, in one pass.

    Keys outside a level's grouping set are null. Unlike ``rollup``, this returns the ``all`` row even for empty input.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    levels_by_key = {
        key: [name for name, level in levels.items() if key in level] for key in keys
    }
    exploded = df.withColumn("level", F.explode(F.lit([*levels, "all"])))
    masked = exploded.withColumns(
        {
            key: F.when(F.col("level").isin(levels_by_key[key]), F.col(key))
            for key in keys
        }
    )
    return (
        add_placeholder_rows(masked, "level", ["all"])
        .groupBy("level", *keys)
        .agg(*aggs)
    )


def share_of_total(value_col: str, *partition_cols: str) -> Column:
    """Return each row's fraction of the column sum, or null if the sum is 0. Only for small, fixed-size summaries."""
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols))
    )
