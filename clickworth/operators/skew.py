"""Salted joins for skewed data, where a hot key such as the home page accounts for a large share of the rows.

Attribution often compares a row with its group total. A window would send the whole group to one task, and adaptive
query execution (AQE) cannot split a skewed join when one side has just been aggregated. Each row is therefore assigned
one of ``NUM_SALTS`` salts. The aggregation records each group's salts in a bitmask, and its totals are replicated only
to those salts: once for a single-row group and 64 times for the home page, with no extra pass to detect hot keys.
Both sides of the resulting join are plain shuffles, so AQE can split any partition that is still too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64
SALT_MASK = "salt_mask"
BROADCAST_BYTES = 16 * 1024 * 1024


def compute_salt(*salt_cols: str) -> Column:
    """Hash ``salt_cols`` into a deterministic salt, so that task retries assign each row the same value."""
    return F.hash(*salt_cols).bitwiseAND(NUM_SALTS - 1)


def salt_mask(*salt_cols: str, where: Column | None = None) -> Column:
    """Aggregate the salts present in a group into the bitmask expected by ``salted_join_groups``."""
    bit = F.call_function("shiftleft", F.expr("1L"), compute_salt(*salt_cols))
    return F.bit_or(bit if where is None else F.when(where, bit)).alias(SALT_MASK)


def explode_salts(
    groups: DataFrame, mask: str = SALT_MASK, salt: str = "salt"
) -> DataFrame:
    """Replicate each row once per salt in its mask, with a fast path for the common single-salt case."""
    single_salt = f"IF({mask} < 0, {NUM_SALTS - 1}, bit_count({mask} - 1))"
    candidates = (
        f"IF(bit_count({mask}) = 1, array({single_salt}), sequence(0, {NUM_SALTS - 1}))"
    )
    return (
        groups.withColumn(salt, F.expr(f"explode({candidates})"))
        .filter(f"getbit({mask}, {salt}) = 1")
        .drop(mask)
    )


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each row to its group's columns on a salted key.

    ``groups`` must have one row per key, with the ``salt_mask`` of ``df`` computed over the same ``salt_cols``. As in
    a regular join, null keys never match.
    """
    salted = df.withColumn("salt", compute_salt(*salt_cols))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast could be NUM_SALTS times larger.
    return salted.join(explode_salts(groups).hint("merge"), ["salt", *keys], how).drop(
        "salt"
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Add group aggregates, like ``Window.partitionBy(*keys)`` but without sending a whole group to one task."""
    return salted_join_groups(
        df, df.groupBy(*keys).agg(*aggs, salt_mask(*salt_cols)), keys, salt_cols
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on a salted key to a lookup table of any size with only a few rows per key. ``df`` is read twice."""
    masks = df.groupBy(*keys).agg(salt_mask(*salt_cols))
    return salted_join_groups(df, masks.join(lookup, list(keys)), keys, salt_cols, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table, measured as uncompressed JSON, is small enough to broadcast."""
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a stored, usually small lookup table. Broadcast it if its measured size fits, else use ``salted_join``."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_cols, how)
