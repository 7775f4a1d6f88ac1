"""Join per-key or global aggregates to large DataFrames without sending a skewed key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, octet_length, struct

from martloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32_000_000
HOT_GROUP_ROWS = 1_000_000
MAX_HOT_GROUPS = 1000
GROUP_SIZE_COLUMN = "_rows"


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come directly
    from a shuffle, and a lookup aggregated on the join keys does not. Packing the keys into one struct column adds
    that shuffle. No downstream operator can rely on that column's partitioning either, so the skew optimization does
    not need to be forced. A lookup that turns out to be small is broadcast instead.
    """
    join_key = struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(lookup.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without moving a large group to one task."""
    return join_group_aggregates(
        df,
        df.groupBy(*keys).agg(count("*").alias(GROUP_SIZE_COLUMN), *aggregates),
        keys,
        hot_rows,
    )


def join_group_aggregates(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Join one row of aggregates per group using ``join_lookup``. ``GROUP_SIZE_COLUMN`` must hold the group's row count.

    Aggregates for up to ``MAX_HOT_GROUPS`` groups with more than ``hot_rows`` rows are broadcast, so those groups'
    rows are never shuffled. AQE alone is not enough: it detects skew by size in bytes, and a group of duplicate rows
    compresses too well to be detected.
    """
    groups = materialize(groups)
    hot_groups = groups.filter(col(GROUP_SIZE_COLUMN) > hot_rows)
    if hot_groups.isEmpty():
        return join_lookup(df, groups.drop(GROUP_SIZE_COLUMN), keys)
    hot_lookup = broadcast(
        hot_groups.orderBy(desc(GROUP_SIZE_COLUMN), *keys)
        .limit(MAX_HOT_GROUPS)
        .drop(GROUP_SIZE_COLUMN)
    )
    remaining = join_lookup(df, hot_lookup, keys, "left_anti")
    return join_lookup(df, hot_lookup, keys, "inner").unionByName(
        join_lookup(remaining, groups.drop(GROUP_SIZE_COLUMN), keys)
    )


def as_scalar_subquery(df: DataFrame) -> Column:
    """Convert a DataFrame with at most one row to a struct column usable in any other DataFrame; null if it is empty.

    Spark runs it once as a scalar subquery, so no join is needed.
    """
    return df.select(struct(*df.columns)).scalar()


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within both ``max_rows`` and ``max_bytes``.

    Size is estimated by casting the rows to strings. A larger DataFrame is left to a shuffle join.
    """
    materialized = materialize(df)
    row_count, size_bytes = materialized.agg(
        count("*"), F.sum(octet_length(struct("*").cast("string")))
    ).first()
    return (
        broadcast(materialized)
        if row_count <= max_rows and (size_bytes or 0) <= max_bytes
        else materialized
    )
