import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from martloom.llm import jobs, sharding
from martloom.llm.sharding import (
    draw_communication_matrix,
    draw_hypergeometric,
    draw_multivariate_hypergeometric,
    matrix_table,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    get_physical_plan,
    collect_records,
    spark_xxhash64,
    with_conflicting_columns,
)


def assert_exact_shards(rows, num_shards):
    assert to_multiset(rows, "shard", "slot") == Counter(
        (n % num_shards, n // num_shards) for n in range(len(rows))
    )


@pytest.fixture
def partition_sizes(monkeypatch):
    sizes = []

    def matrix_table_spy(counts_df, *args):
        sizes.extend(row["count"] for row in collect_records(counts_df))
        return matrix_table(counts_df, *args)

    monkeypatch.setattr(sharding, "matrix_table", matrix_table_spy)
    return sizes


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sample_counts = Counter(draw_hypergeometric(7, 5, 6, rng) for _ in range(20_000))
    for k in range(7):
        assert sample_counts[k] / 20_000 == pytest.approx(
            math.comb(7, k) * math.comb(5, 6 - k) / 924, abs=0.01
        )


def test_hypergeometric_sampling_scales_to_a_trillion_items():
    rng = np.random.default_rng(0)
    samples = [draw_hypergeometric(10**11, 9 * 10**11, 10**6, rng) for _ in range(1000)]
    assert np.mean(samples) == pytest.approx(10**5, abs=40) and np.std(
        samples
    ) == pytest.approx(300, rel=0.1)


def test_multivariate_hypergeometric_sampling_scales_to_a_trillion_items():
    rng = np.random.default_rng(0)
    capacities = np.array([10**11, 0, 9 * 10**11 - 10**8, 10**8, 0])
    samples = np.array(
        [draw_multivariate_hypergeometric(10**6, capacities, rng) for _ in range(1000)]
    )
    assert (samples.sum(axis=1) == 10**6).all() and not samples[
        :, capacities == 0
    ].any()
    assert samples[:, [0, 3]].mean(axis=0) == pytest.approx(
        [10**5, 100], rel=4e-4, abs=1.5
    )
    assert samples[:, [0, 3]].std(axis=0) == pytest.approx([300, 10], rel=0.1)


def test_communication_matrix_matches_uniform_permutation():
    rng = np.random.default_rng(0)
    matrices = np.array(
        [draw_communication_matrix([3, 0, 1, 2], [2, 2, 2], rng) for _ in range(4000)]
    )
    assert (matrices.sum(axis=1) == [2, 2, 2]).all() and (
        matrices.sum(axis=2) == [3, 0, 1, 2]
    ).all()
    # With six rows in three equal shards, two given rows share a shard with probability 1/5.
    assert (matrices[:, 3].max(axis=1) == 2).mean() == pytest.approx(0.2, abs=0.02)


def test_blockwise_sampling_preserves_matrix_distribution(spark):
    sizes_df = spark.range(3000).selectExpr("id AS partition", "2L AS count")
    matrix = np.diff(
        [
            row["ends"]
            for row in collect_records(
                matrix_table(sizes_df, [2000] * 3, blocks=5, seed=-1)
            )
        ],
        prepend=0,
    )
    assert (matrix.sum(axis=0) == 2000).all() and (matrix.sum(axis=1) == 2).all()
    assert (matrix.max(axis=1) == 2).mean() == pytest.approx(1999 / 5999, abs=0.03)


def test_shuffle_is_uniform_seeded_and_independent_of_partitioning(spark):
    def run_shuffle(num_partitions, seed):
        return shuffle_into_shards(
            spark.range(0, 7003, numPartitions=num_partitions).toDF("doc_id"), 7, seed
        )

    rows = collect_records(run_shuffle(3, seed=1))
    assert_exact_shards(rows, 7)
    cell_counts = Counter(
        (row["doc_id"] * 5 // 7003, row["shard"], row["slot"] * 5 // 1001)
        for row in rows
    )
    chi_square = sum(
        (count - 7003 / 175) ** 2 / (7003 / 175) for count in cell_counts.values()
    )
    assert len(cell_counts) == 175 and 90 < chi_square < 195
    columns = "doc_id", "shard", "slot"
    assert to_multiset(run_shuffle(11, seed=1), *columns) == to_multiset(rows, *columns)
    assert (
        len(to_multiset(run_shuffle(3, seed=2), *columns) & to_multiset(rows, *columns))
        < 10
    )


@pytest.mark.parametrize("shards", [5, 24])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    rows = collect_records(
        shuffle_into_shards(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
            shards,
        )
    )
    assert to_multiset(rows, "doc_id", "text") == Counter(
        row[:2] for row in make_edge_case_rows()
    )
    assert_exact_shards(rows, shards)
    assert_extra_columns_preserved(rows)


def test_duplicate_or_null_ids_do_not_skew_partitions(spark, partition_sizes):
    docs_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id", "string(id) AS text"
    )
    assert_exact_shards(collect_records(shuffle_into_shards(docs_df, 4)), 4)
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 200


def test_high_shard_count_adds_no_partitions_or_shuffles(
    spark, partition_sizes, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_COARSE_CELLS", 10_000)
    sharded_df = shuffle_into_shards(spark.range(100_003), 5000)
    assert (
        get_physical_plan(sharded_df).count("Exchange hashpartitioning(partition") <= 2
    )
    assert_exact_shards(collect_records(sharded_df), 5000)
    assert len(partition_sizes) == 20


def test_shard_assignments_match_reference_computed_from_matrix(spark, monkeypatch):
    shard_counts, seed = {}, np.int32(3)

    def matrix_table_spy(*args):
        matrix_df = matrix_table(*args)
        shard_counts.update(
            (row["partition"], np.diff(row["ends"], prepend=0))
            for row in collect_records(matrix_df)
        )
        return matrix_df

    monkeypatch.setattr(sharding, "matrix_table", matrix_table_spy)
    sharded_df = shuffle_into_shards(
        spark.range(2000).toDF("doc_id"), 7, int(seed), key=["doc_id"]
    )

    ids_by_partition = {partition: [] for partition in shard_counts}
    for doc_id in sorted(
        range(2000), key=lambda doc_id: spark_xxhash64(seed, "draw", doc_id)
    ):
        ids_by_partition[
            spark_xxhash64(seed, "partition", doc_id) % len(shard_counts)
        ].append(doc_id)
    rows_by_shard = [[] for _ in range(7)]
    for partition, doc_ids in ids_by_partition.items():
        for rank, (doc_id, shard) in enumerate(
            zip(doc_ids, np.repeat(range(7), shard_counts[partition]), strict=True), 1
        ):
            rows_by_shard[shard].append(
                (spark_xxhash64(seed, "lot", partition, rank), doc_id)
            )
    assert to_multiset(sharded_df, "doc_id", "shard", "slot") == Counter(
        (doc_id, shard, slot)
        for shard, rows in enumerate(rows_by_shard)
        for slot, (_, doc_id) in enumerate(sorted(rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 3).count() == 0


def test_writes_rows_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(30_000).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(15_000))


def test_manifest_describes_every_document(spark, data_root):
    rows = collect_records(jobs.build_shard_manifest(spark, str(data_root / "sf0.01")))
    source_rows = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    assert to_multiset(rows, "doc_id", "size", "text_crc32") == Counter(
        (row["doc_id"], len(row["text"].encode()) + 8, zlib.crc32(row["text"].encode()))
        for row in source_rows
    )
    assert_exact_shards(rows, 24)
