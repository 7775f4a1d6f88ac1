"""Repartitioning for high-cardinality aggregations, which have about as many groups as rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and hash-partition them by ``keys``, targeting at most ``ROWS_PER_TASK`` rows per partition.

    Use before an aggregation that barely reduces the row count. Spark partially aggregates a task's entire input
    before shuffling, and one split of well-compressed Parquet holds millions of rows. A grouping that includes these
    keys needs no second shuffle. Rows with equal keys share a partition, so the keys should be nearly unique.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
