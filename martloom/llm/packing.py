"""Best-fit packing of tokenized documents into fixed-length training sequences, planned from a length histogram.

Chunks of equal length are interchangeable, as are sequences with equal free space. Best-fit decreasing can therefore
run on counts, at a cost that depends on the sequence length rather than the corpus size. The plan maps the r-th chunk
of each length to a position, and chunks are assigned by joining on that rank. The result is equivalent to a single
global best-fit pass over all chunks.
"""

import math
import random
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from martloom.llm.frames import pack_rows, row_hash, unpack_rows, with_preceding_total
from martloom.llm.tasks import prepare_tasks
from martloom.llm.tokens import TokenEncoder
from martloom.operators.joins import MAX_BROADCAST_ROWS
from martloom.sources.scratch import materialize

_CHUNK_BATCH_SIZE = 2048


def split_into_chunks(
    docs: DataFrame, encoder: TokenEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and return chunks as (doc_id, piece, start, length, token_ids).

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and all others are full.
    ``token_ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Duplicate
    rows and rows with a null id are processed normally. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    prepare_tasks(docs.sparkSession)
    end_token_bytes = np.array([end_id], "<u4").tobytes()

    def to_record_batch(doc_ids: pa.Array, chunks: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*chunks, strict=True)
        arrays = map(
            pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        )
        return pa.record_batch(
            [doc_ids.take(list(row_indices)), *arrays],
            ["doc_id", "piece", "start", "length", "token_ids"],
        )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode, chunks = encode or encoder.start(), []
            for row_index, text in enumerate(batch["text"]):
                token_bytes = (
                    encode((text.as_py() or b"").decode(errors="replace"))
                    .astype("<u4")
                    .tobytes()
                    + end_token_bytes
                )
                start, length = 0, len(token_bytes) // 4
                for chunk_index, stop in enumerate(
                    range(length % capacity or capacity, length + 1, capacity)
                ):
                    chunks.append(
                        (
                            row_index,
                            chunk_index,
                            start,
                            stop - start,
                            token_bytes[4 * start : 4 * stop],
                        )
                    )
                    start = stop
                if len(chunks) >= _CHUNK_BATCH_SIZE or row_index == len(batch) - 1:
                    yield to_record_batch(batch["doc_id"], chunks)
                    chunks = []

    texts = docs.select("doc_id", col("text").cast("binary")).toDF("doc_id", "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary",
    )


class Slots(NamedTuple):
    """A rank range of one chunk length, assigned to consecutive sequences, ``per_sequence`` each from ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan best-fit decreasing packing in bulk: longest chunks first, each into the fullest sequence it fits."""
    plan, num_sequences = [], 0
    open_runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), sorted by free space
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if (best_index := bisect_left(open_runs, (length,))) < len(open_runs):
                free_space, first_sequence, num_available = open_runs.pop(best_index)
            else:
                free_space = capacity
                first_sequence = num_sequences
                num_available = max(1, remaining // (capacity // length))
                num_sequences += num_available
            # The best-fit sequence stays the best fit after taking a chunk, so fill it before moving to the next.
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_available, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    open_runs,
                    (free_space - per_sequence * length, first_sequence, num_used),
                )
            if num_available > num_used:
                insort(
                    open_runs,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def _choose_coprime_stride(count: int, rng: random.Random) -> int:
    """Choose a stride coprime to ``count``, giving a modular permutation that spreads adjacent indices far apart."""
    stride = rng.randint(count // 4, count * 3 // 4)
    while math.gcd(stride, count) != 1:
        stride += 1
    return stride


def _permute_index(index: Column, stride: Column | int, count: Column | int) -> Column:
    return ((index + 1).cast("decimal(19)") * stride % count).cast("long")


def pack_best_fit(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and gapless.

    Every ``length`` must be between 1 and ``capacity``. Chunks of equal length are ranked by row hash, so the result
    is independent of partitioning. Ranks and sequence ids are then permuted using ``seed``, so that neither duplicates
    nor equal lengths cluster together. Each duplicate row gets its own position and a zero-based ``copy_number``.
    Other columns pass through, including nulls, and empty input gives empty output. The chunks are computed and
    shuffled once.
    """
    hashed_df = materialize(
        pack_rows(chunks, length=col("length").cast("long")).withColumn(
            "lot", row_hash()
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = plan_best_fit(histogram, capacity)
    rng = random.Random(seed)
    permutation_params = {
        length: (count, _choose_coprime_stride(count, rng))
        for length, count in sorted(histogram.items())
    }
    num_sequences = (
        sum(
            (run.end_rank - run.first_rank) // run.per_sequence
            for run in slots
            if not run.offset
        )
        or 1
    )
    fields = *Slots._fields, "pieces", "stride"
    plan_rows = np.array(
        [(*run, *permutation_params[run.length]) for run in slots], np.int64
    ).reshape(-1, len(fields))
    plan = chunks.sparkSession.createDataFrame(pa.table(list(plan_rows.T), fields))

    with_tiebreaker = hashed_df.withColumn("tie", monotonically_increasing_id())
    ranked_df = with_preceding_total(
        with_tiebreaker, "length", lit(1), "tie", outline=hashed_df, repeats=True
    )
    joined_df = ranked_df.join(
        broadcast(plan) if len(slots) <= MAX_BROADCAST_ROWS else plan, "length"
    )
    permuted_df = joined_df.withColumn(
        "rank", _permute_index(col("preceding"), col("stride"), col("pieces"))
    )
    sequence_index = expr("first_sequence + (rank - first_rank) div per_sequence")
    return unpack_rows(
        permuted_df.filter("rank >= first_rank AND rank < end_rank"),
        sequence_id=_permute_index(
            sequence_index, _choose_coprime_stride(num_sequences, rng), num_sequences
        ),
        offset=expr("offset + (rank - first_rank) % per_sequence * length"),
        copy_number=col("repeat"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated, unpadded ``token_ids`` and chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    ).alias("token_ids")
    boundaries = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, *boundaries)
    )
