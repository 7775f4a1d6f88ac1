"""Skew-resistant time series operators that avoid processing a hot key's full history in one task.

Rows are partitioned by key and time bucket, and sorted only within each partition. State from earlier buckets is
carried forward through a summary with one row per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from martloom.functions.columns import ColumnOrName, alias_columns, or_zero

_MICROSECOND = timedelta(microseconds=1)


def _time_bucket(micros: Column, width: timedelta) -> Column:
    if width <= timedelta():
        raise ValueError("a bucket must span some time")
    return floor(micros / (width // _MICROSECOND))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    tolerance: timedelta | None = None,
    bucket: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Right rows more than ``tolerance`` earlier do not match, and timestamp ties are broken by the smallest values.
    Unmatched rows, including those with a null key or timestamp, get nulls in the added columns. No candidate pairs
    are generated, so the cost is linear in both inputs. Both are scanned twice and should be cheap to read.
    ``bucket`` only affects performance.
    """
    value_columns = right.drop(*keys).columns
    if duplicate_columns := set(value_columns) & set(left.columns):
        raise ValueError(f"both sides have the columns {sorted(duplicate_columns)}")
    join_key = struct(*keys)
    right_micros = unix_micros(right_time)
    left_rows = left.select(
        *alias_columns(key=join_key, time=unix_micros(left_time), row=struct("*"))
    )
    # Negate the timestamp so that min() picks the latest right row, breaking ties by the smallest values.
    candidate = struct(
        *alias_columns(order=-right_micros, values=struct(*value_columns))
    )
    right_rows = (
        right.dropna(subset=list(keys))
        .select(*alias_columns(key=join_key, time=right_micros, offer=candidate))
        .dropna(subset="time")
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True).withColumn(
        "bucket", _time_bucket(col("time"), bucket)
    )

    prior_buckets_window = (
        Window.partitionBy("key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_summary = combined.groupBy("key", "bucket").agg(
        *alias_columns(offer=F.min("offer"), asked=bool_or(isnull("offer")))
    )
    carried_forward = bucket_summary.withColumn(
        "offer", F.min("offer").over(prior_buckets_window)
    ).filter(col("asked") & isnotnull("offer"))
    # Carried-forward rows have a null time, so they sort first in their bucket. The range frame includes timestamp ties.
    running_window = Window.partitionBy("key", "bucket").orderBy("time")
    timeline = combined.unionByName(
        carried_forward.drop("asked"), allowMissingColumns=True
    )
    joined = timeline.withColumn("best", F.min("offer").over(running_window)).filter(
        isnull("offer")
    )

    within_tolerance = (
        lit(True)
        if tolerance is None
        else col("time") + col("best.order") <= tolerance // _MICROSECOND
    )
    return joined.select(
        "row", when(within_tolerance, col("best.values")).alias("match")
    ).select("row.*", "match.*")


def with_run_number(
    df: DataFrame,
    key: str,
    time_column: str,
    state_column: str,
    bucket: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Add ``run``, numbering each key's runs of consecutive equal states from 1 in time order (gaps and islands).

    The key, time and state columns must be non-null, and timestamps must be unique per key. ``bucket`` only affects
    performance.
    """
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(time_column)
    key_window = Window.partitionBy(key).orderBy("_bucket")
    with_change_counts = (
        df.withColumn("_bucket", _time_bucket(unix_micros(time_column), bucket))
        .withColumn(
            "_changes",
            or_zero(
                (lag(state_column).over(bucket_window) != col(state_column)).cast("int")
            ),
        )
        .withColumn("_changes", F.sum("_changes").over(bucket_window))
    )
    aggregates = alias_columns(
        first=min_by(state_column, time_column),
        last=max_by(state_column, time_column),
        changes=F.max("_changes"),
    )
    new_run_flag = (~lag("last").over(key_window).eqNullSafe(col("first"))).cast("int")
    bucket_summary = (
        with_change_counts.groupBy(key, "_bucket")
        .agg(*aggregates)
        .withColumn("runs", new_run_flag + col("changes"))
    )
    run_offsets = bucket_summary.select(
        key,
        "_bucket",
        (F.sum("runs").over(key_window) - col("changes")).alias("_first_run"),
    )
    numbered = with_change_counts.join(run_offsets, [key, "_bucket"]).withColumn(
        "run", col("_first_run") + col("_changes")
    )
    return numbered.drop("_bucket", "_changes", "_first_run")
