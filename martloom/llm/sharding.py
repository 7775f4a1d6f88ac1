"""Uniform random shuffle into exact-size shards without a global sort (Gustedt, J. Discrete Algorithms 2008).

Under a uniform permutation, the number of rows sent from each partition to each shard is hypergeometric. This
communication matrix is sampled first. Each partition then permutes its rows and assigns them to shards according to
its matrix row, and each shard permutes what it receives. Sums over blocks of partitions are also hypergeometric, so
a coarse block-level matrix is sampled first and then refined by one task per block.

Partition assignment and both permutations come from seeded hashes and do not depend on Spark's input partitioning.
Results are therefore deterministic across clusters and task retries.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from martloom.llm.frames import (
    pack_rows,
    row_hash,
    get_shuffle_partitions,
    unpack_rows,
    with_preceding_total,
)
from martloom.llm.tasks import prepare_tasks
from martloom.sources.scratch import materialize

MAX_COARSE_CELLS = 2_000_000
_NUMPY_MAX_POPULATION = 10**9


def draw_hypergeometric(
    good: int, bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items drawn without replacement, without NumPy's limit of a billion items.

    Uses inverse transform sampling. Tails with a total probability below 1e-21 by Hoeffding's bound are truncated.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mean = draws * good // (good + bad)
    margin = 5 * math.isqrt(high) + 6
    low = max(low, mean - margin)
    high = min(high, mean + margin)
    k = np.arange(low, high, dtype=float)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def draw_multivariate_hypergeometric(
    rows: int, room: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample row counts for receivers with capacities ``room``, splitting recursively to stay within NumPy's limit."""
    if len(room) == 1:
        return np.array([rows])
    if room.sum() < _NUMPY_MAX_POPULATION:
        return rng.multivariate_hypergeometric(room, rows)
    left, right = np.array_split(room, 2)
    left_rows = draw_hypergeometric(int(left.sum()), int(right.sum()), rows, rng)
    return np.concatenate(
        [
            draw_multivariate_hypergeometric(left_rows, left, rng),
            draw_multivariate_hypergeometric(rows - left_rows, right, rng),
        ]
    )


def _iter_matrix_rows(
    send_counts: Sequence[int], recv_counts: Sequence[int], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    remaining_capacity = np.array(recv_counts, np.int64)
    for num_rows in send_counts:
        matrix_row = draw_multivariate_hypergeometric(num_rows, remaining_capacity, rng)
        remaining_capacity -= matrix_row
        yield matrix_row


def draw_communication_matrix(
    send_counts: Sequence[int], recv_counts: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each sender passes to each receiver under a uniformly random permutation."""
    return np.array(
        list(_iter_matrix_rows(send_counts, recv_counts, rng)), np.int64
    ).reshape(len(send_counts), len(recv_counts))


def matrix_table(
    partition_sizes: DataFrame, shard_sizes: Sequence[int], blocks: int, seed: int
) -> DataFrame:
    """Sample the communication matrix from (partition, count) rows and return it as (partition, ends).

    ``ends`` holds the cumulative sums of the partition's matrix row. Only block totals are collected to the driver.
    Each task holds its block's partition sizes and one matrix row at a time.
    """
    spark = partition_sizes.sparkSession
    entropy = seed % 2**64
    prepare_tasks(spark)
    members = sort_array(collect_list(struct("partition", "count"))).alias("members")
    grouped = partition_sizes.groupBy((col("partition") % blocks).alias("block")).agg(
        members, F.sum("count").alias("rows")
    )
    grouped = materialize(grouped)
    block_totals = dict(sorted(grouped.select("block", "rows").collect()))
    coarse_matrix = draw_communication_matrix(
        list(block_totals.values()), shard_sizes, np.random.default_rng(entropy)
    )
    capacities = {
        "block": pa.array(block_totals.keys(), pa.int64()),
        "room": pa.array(list(coarse_matrix), pa.list_(pa.int64())),
    }

    def refine_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            matrix_rows = _iter_matrix_rows(
                block["count"],
                block["room"],
                np.random.default_rng([entropy, block["block"] + 1]),
            )
            for partition, matrix_row in zip(
                block["partition"], matrix_rows, strict=True
            ):
                yield pa.record_batch(
                    {"partition": [partition], "ends": [matrix_row.cumsum()]}
                )

    with_capacity = grouped.join(
        broadcast(spark.createDataFrame(pa.table(capacities))), "block"
    )
    task_inputs = with_capacity.select(
        "block", "room", "members.partition", "members.count"
    ).repartition(blocks, "block")
    matrix = task_inputs.mapInArrow(refine_blocks, "partition long, ends array<long>")
    return materialize(
        matrix.repartition(get_shuffle_partitions(partition_sizes), "partition")
    )


def _assign_shards(ranked: DataFrame, shards: int, seed: int) -> DataFrame:
    """Binary-search ``ends`` for each ``rank``, replacing it with ``shard``, ``origin`` and the random sort key ``lot``."""
    ranked = ranked.withColumn("shard", lit(0))
    for bit in reversed(range((shards - 1).bit_length())):
        candidate = f"shard + {1 << bit}"
        next_shard = expr(f"if(get(ends, {candidate} - 1) < rank, {candidate}, shard)")
        # explode acts as an optimizer barrier. A plain column would be inlined, tripling the expression at every step.
        ranked = ranked.withColumn("shard", explode(array(next_shard)))
    origin = struct("partition", col("rank").cast("long"))
    return ranked.withColumns(
        {"origin": origin, "lot": xxhash64(lit(seed), lit("lot"), origin)}
    ).drop("ends")


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, key: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a random ``shard`` and a gapless ``slot`` within it, both zero-based.

    Shard sizes differ by at most one. Rows are hashed on all columns by default, so repeated or null ids, sources or
    texts do not cause skew. If some columns form a unique key, pass them as ``key`` to count partition sizes without
    reading the other columns. Duplicate rows get distinct slots but hash to the same partition. All columns are
    preserved, including nulls, and empty input returns an empty result.

    The partition count is about the square root of the row count, capped so the matrix has no more cells than there are
    rows. Only the coarse matrix (at most ``MAX_COARSE_CELLS`` cells) is broadcast. Each shard is permuted in parallel.
    """
    if not 1 <= shards <= MAX_COARSE_CELLS:
        raise ValueError(f"shards must lie between 1 and {MAX_COARSE_CELLS}")
    total_rows = rows.count()
    num_partitions = max(1, min(math.isqrt(total_rows), total_rows // shards))
    hash_cols = key or [struct("*").cast("string")]
    partition = pmod(
        xxhash64(lit(seed), lit("partition"), *hash_cols), lit(num_partitions)
    )
    keyed = pack_rows(
        rows, partition=partition, draw=xxhash64(lit(seed), lit("draw"), *hash_cols)
    )

    shard_sizes = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    num_blocks = min(math.isqrt(num_partitions), MAX_COARSE_CELLS // shards)
    matrix = matrix_table(
        keyed.groupBy("partition").count(), shard_sizes, num_blocks, seed
    )

    rank = row_number().over(
        Window.partitionBy("partition").orderBy("draw", row_hash())
    )
    # The window already partitions and sorts the rows by the join key, so the sort-merge join does not reshuffle them.
    assigned = _assign_shards(
        keyed.withColumn("rank", rank).join(matrix.hint("merge"), "partition"),
        shards,
        seed,
    )
    # The matrix alone determines the shard of each (partition, rank), so computing slots needs no second input scan.
    ranks = explode(sequence(lit(1), element_at("ends", -1)))
    shard_layout = _assign_shards(matrix.withColumn("rank", ranks), shards, seed)
    with_slots = with_preceding_total(assigned, "shard", lit(1), "origin", shard_layout)
    return unpack_rows(with_slots, shard=col("shard"), slot=col("preceding"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
