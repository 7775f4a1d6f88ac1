"""JSON extracts for dashboards. Each is a directory of sorted JSON Lines files at ``<root>/extract=<name>``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from martloom.sources.scratch import staged

EXTRACT_PARTITION_COLUMN = "extract"


def extract_path(root: str, name: str) -> str:
    return f"{root}/{EXTRACT_PARTITION_COLUMN}={name}"


def publish_extract(
    df: DataFrame,
    root: str,
    name: str,
    order_by: Sequence[Column],
    limit: int | None = None,
) -> None:
    """Write all rows, or the first ``limit``, so that reading the files in name order yields them in sort order.

    If ``order_by`` is empty, all rows are written unsorted.

    Each extract is written as a partition of ``root`` using dynamic partition overwrite. Spark stages the files and
    swaps the directory only once all are complete, so a failed export leaves the previous one in place.
    """
    with staged(df.orderBy(*order_by).limit(limit) if limit else df) as staged_df:
        if staged_df.isEmpty():
            staged_df.write.mode("overwrite").json(extract_path(root, name))
            return
        if order_by:
            staged_df = (
                staged_df.coalesce(1)
                if limit
                else staged_df.repartitionByRange(*order_by)
            )
        sorted_df = staged_df.withColumn(
            EXTRACT_PARTITION_COLUMN, lit(name)
        ).sortWithinPartitions(EXTRACT_PARTITION_COLUMN, *order_by)
        writer = sorted_df.write.partitionBy(EXTRACT_PARTITION_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.json(root, mode="overwrite", ignoreNullFields=False)
