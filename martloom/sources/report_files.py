"""Readers for social reports that land as UTF-8 newline-delimited JSON, partitioned by report and fetch time:

    social_reports/report=spend/fetched_at=2025-07-01T01%3A00%3A00Z/any-name.jsonl
    {"report_id": 7, "account_currency": "KRW", "record": {"ad_id": "1", "date_start": "2025-06-30", ...}}

Files are split into lines before any JSON is parsed, so a malformed line cannot corrupt adjacent records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnull, when

from martloom.functions.columns import prevent_inlining, alias_columns
from martloom.functions.parsing import parse_timestamp, parse_json_object
from martloom.sources.files import HadoopFileSystem
from martloom.sources.schemas import REPORT_LINE

FOLDER = "social_reports"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _read_landed_files(
    spark: SparkSession, landing_dir: str, file_format: str, data_schema: str
) -> DataFrame:
    """Read the landed files with their ``report`` and ``fetched_at`` partition columns and source ``file`` path."""
    reports_dir = f"{landing_dir}/{FOLDER}"
    schema = f"{data_schema}, report string, fetched_at string"
    if HadoopFileSystem(spark).names(f"{reports_dir}/report=*/fetched_at=*", "[^._]"):
        df = spark.read.load(reports_dir, file_format, schema).withColumn(
            "file", col("_metadata.file_path")
        )
    else:
        df = spark.createDataFrame([], f"{schema}, file string")
    return df.withColumn("fetched_at", parse_timestamp("fetched_at"))


def list_report_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List non-empty files with their report, fetch time, ``size_bytes`` and ``modified_at``, without opening them."""
    files_df = _read_landed_files(spark, landing_dir, "binaryFile", _BINARY_FILE_SCHEMA)
    return files_df.select(
        "report",
        "fetched_at",
        "file",
        *alias_columns(size_bytes="length", modified_at="modificationTime"),
    )


def read_report_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each line as a ``social_reports`` row with its ``file``. Filters on report or fetch time prune partitions.

    A line must be one complete JSON object whose ``record`` is also an object. Otherwise its payload is null and its
    raw text is kept in ``broken_line``. ``fetched_at`` is null if the partition value is not an ISO 8601 timestamp.
    """
    lines_df = _read_landed_files(spark, landing_dir, "text", "value string")
    # Parse record as a struct so a quoted JSON string becomes null. Parsed as a string, it would look like an object.
    is_record_object = from_json("value", "record struct<_none string>")[
        "record"
    ].isNotNull()
    parsed_df = lines_df.withColumn(
        "line",
        prevent_inlining(
            when(is_record_object, parse_json_object("value", REPORT_LINE))
        ),
    )
    return parsed_df.select(
        *("line.report_id", "fetched_at", "report", "line.account_currency"),
        *alias_columns(
            payload="line.record",
            file="file",
            broken_line=when(isnull("line"), col("value")),
        ),
    )
