"""Input table readers. Each table is a single file or a partitioned directory at ``<base_dir>/<name>.parquet``."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.functions.dates import SECONDS_PER_DAY, DateRange
from martloom.sources.schemas import INPUT_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's directory as a file stream, in order of arrival."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(base_dir, name))


def _date_string_in_range(column: str, date_range: DateRange) -> Column:
    start, end = (
        d.isoformat().replace("-", "")
        for d in (date_range.first or date.min, date_range.last or date.max)
    )
    return col(column).between(start, end)


def is_in_final_shards(date_range: DateRange = DateRange()) -> Column:
    """Return a predicate matching events delivered in a final daily export within the date range.

    Final shards are named yyyyMMdd and provisional ones intraday_yyyyMMdd, which sorts after every date. A single range
    predicate on the partition column therefore prunes both the other dates and the provisional shards.
    """
    return _date_string_in_range("shard", date_range)


def is_reported_on(date_range: DateRange) -> Column:
    """Return a predicate on raw events' ``event_date``. It allows Parquet row group skipping before flattening."""
    return _date_string_in_range("event_date", date_range)


def occurred_on_in_any_time_zone(date_range: DateRange) -> Column:
    """Return a predicate for raw events timestamped within the range in any time zone. It allows row group skipping."""

    def to_epoch_micros(day: date, offset_days: int) -> int:
        return (
            ((day - date(1970, 1, 1)).days + offset_days) * SECONDS_PER_DAY * 1_000_000
        )

    event_ts = col("event_timestamp")
    return (event_ts >= to_epoch_micros(date_range.first or date.min, -1)) & (
        event_ts < to_epoch_micros(date_range.last or date.max, 2)
    )


def scan_events(
    spark: SparkSession, base_dir: str, date_range: DateRange | date = DateRange()
) -> DataFrame:
    """Read raw web events from the final shards, optionally restricted to a date range or a single date."""
    if isinstance(date_range, date):
        date_range = DateRange(date_range, date_range)
    return read_table(spark, base_dir, "web_events").filter(
        is_in_final_shards(date_range)
    )
