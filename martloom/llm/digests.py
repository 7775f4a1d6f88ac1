"""SHA-256 digests of texts that are too large to fit in a single row."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martloom.llm.tasks import prepare_tasks


def compute_digests_by_key(chunks_df: DataFrame, separator: str) -> DataFrame:
    """Given (key, order, text) rows, return each key with the ``sha256`` of its non-empty texts, joined in order.

    SHA-256 cannot be parallelized, so a single task processes all chunks of a key. The chunks are streamed, so the
    full text is never held in memory.
    """
    prepare_tasks(chunks_df.sparkSession)
    (key_col, key_type), (order_col, _), (text_col, _) = chunks_df.dtypes

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for key, group in groupby(rows, lambda row: row[0]):
            hasher, prefix = sha256(), b""
            for chunk in filter(None, (chunk.as_py() for _, chunk in group)):
                hasher.update(prefix + chunk)
                prefix = separator.encode()
            yield pa.record_batch(
                {key_col: pa.array([key], key.type), "sha256": [hasher.hexdigest()]}
            )

    sorted_df = (
        chunks_df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .select(key_col, col(text_col).cast("binary"))
    )
    return sorted_df.mapInArrow(
        hash_partition, f"`{key_col}` {key_type}, sha256 string"
    )
