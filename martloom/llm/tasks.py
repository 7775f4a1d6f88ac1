"""Utilities for running this package's Python functions on Spark executors."""

import sys
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Register this package for pickling by value, so it does not have to be installed on executors.

    Also cap the Arrow batch size unless the session already sets it. Each task holds several batches off-heap, in both
    the JVM and the Python worker, and batches of whole documents could otherwise reach 64 MB.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def apply_batch_udf(
    df: DataFrame,
    func: Callable[..., Iterable],
    return_type: str,
    *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF of SQL type ``return_type``. It takes an array per column and returns a value per row."""
    prepare_tasks(df.sparkSession)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(func(*arrays)), arrow_type)

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters on its result and evaluates each row twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[bytes], object],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to each text as UTF-8 bytes and return a column of SQL type ``return_type``.

    Nulls are passed as empty bytes. Texts arrive in Arrow batches and are converted to Python objects one at a time.
    """

    def apply(texts: pa.Array) -> Iterable:
        return (func(value.as_py() or b"") for value in texts)

    return apply_batch_udf(docs, apply, return_type, col(column).cast("binary"))
