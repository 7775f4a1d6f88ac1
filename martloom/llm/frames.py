"""DataFrame helpers shared by the corpus operators. Everything here runs in the JVM."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from martloom.operators.joins import MAX_BROADCAST_ROWS
from martloom.sources.files import HadoopFileSystem
from martloom.sources.scratch import materialize, shared_folder

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pack_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` next to it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each result column replaces the column of the same name, or is appended if new."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Return a compact, non-null document key that distinguishes texts even when ids are duplicated or null."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def row_hash() -> Column:
    """Hash a ``pack_rows`` struct of any schema. As a final sort key, it keeps tie order stable across task retries."""
    return xxhash64(col("row").cast("string"))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform a skew-safe inner or left join with a narrow lookup table that has one row per key.

    A lookup of up to ``max_keys`` rows is broadcast. For a larger one, hot keys use a broadcast join and only the
    remaining rows are shuffled. In that case ``rows`` is scanned several times, so it should be materialized.
    """
    lookup = materialize(lookup)
    if lookup.count() <= max_keys:
        return rows.join(broadcast(lookup), key, how)
    # Fewer than n keys can each account for more than 1/n of the rows. A hot key may be missing from the lookup.
    hot_counts_df = (
        rows.groupBy(key).count().filter(col("count") > rows.count() // max_keys)
    )
    hot_keys_df = broadcast(materialize(hot_counts_df.select(key)))
    hot_joined_df = rows.join(hot_keys_df, key, "left_semi").join(
        broadcast(lookup.join(hot_keys_df, key, "left_semi")), key, how
    )
    return hot_joined_df.unionByName(
        rows.join(hot_keys_df, key, "left_anti").join(lookup.hint("merge"), key, how)
    )


def with_preceding_total(
    rows: DataFrame,
    group_col: str,
    weight: Column,
    tiebreak_col: str,
    outline: DataFrame | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``weight`` per group, ordered by ``lot`` and ``tiebreak_col``.

    ``lot`` must be a 64-bit hash. Its leading bits split each group into more buckets than there are shuffle
    partitions, so a skewed group is spread across all tasks and only its bucket totals go to a single task. The rows
    are shuffled once but scanned twice, unless ``outline`` provides a cheaper DataFrame with the same groups, ``lot``
    values and weights. If ``repeats`` is set, also add ``repeat``, the number of earlier rows with the same group and
    ``lot``.
    """
    bucket_bits = get_shuffle_partitions(rows).bit_length() + 1
    bucket = struct(
        col(group_col).alias("group"),
        shiftright("lot", 64 - bucket_bits).alias("number"),
    )

    def exclusive_prefix_sum(
        value: Column, partition_col: str, *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals_df = (
        (rows if outline is None else outline)
        .groupBy(bucket.alias("stretch"))
        .agg(F.sum(weight).alias("total"))
    )
    offsets_df = totals_df.select(
        "stretch",
        exclusive_prefix_sum(col("total"), "stretch.group", "stretch.number").alias(
            "base"
        ),
    )
    local_sums_df = rows.withColumn("stretch", bucket).withColumn(
        "preceding", exclusive_prefix_sum(weight, "stretch", "lot", tiebreak_col)
    )
    if repeats:
        local_sums_df = local_sums_df.withColumn(
            "repeat",
            row_number().over(
                Window.partitionBy("stretch", "lot").orderBy(tiebreak_col)
            )
            - 1,
        )
    result_df = local_sums_df.join(offsets_df, "stretch").withColumn(
        "preceding", col("base") + col("preceding")
    )
    return result_df.drop("stretch", "base")


@contextmanager
def iteration_materializer(
    rows: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes one iteration step in the shared folder. All steps are deleted on exit.

    Unlike a checkpoint, a table does not inherit its plan's size estimate, which every join in a loop would square.
    """
    spark = rows.sparkSession
    with HadoopFileSystem(spark).work_folder(
        shared_folder(spark), "steps-"
    ) as temp_dir:

        def materialize_step(step_df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid4().hex}"
            step_df.write.parquet(path)
            return spark.read.schema(step_df.schema).parquet(path)

        yield materialize_step
