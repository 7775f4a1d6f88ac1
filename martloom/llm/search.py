"""Exact top-k inner product search that scans vectors in descending norm order with Cauchy-Schwarz pruning.

Two upper bounds avoid computing most inner products (Li, Chan, Yiu and Mamoulis, SIGMOD 2017):

- q.v <= |q| |v|, so a query stops at the first vector whose norm is too small to beat its k-th best score;
- after a rotation onto the singular vectors, q.v <= (partial sum over the leading axes) + |q residual| |v residual|.

Vectors are sorted by norm, materialized once and searched in bands of consecutive rows. Every query first searches
the highest-norm band. Queries whose results could still improve are then broadcast in blocks, so the vectors are not
shuffled again. A task holds one band and one query block in memory, regardless of the size of either table.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from martloom.llm.tasks import prepare_tasks
from martloom.operators.ranking import get_top_n, with_position
from martloom.sources.scratch import materialize

MAX_BLOCK_VALUES = 4_000_000
MIN_BAND_ROWS = 2048
# Bounds are relaxed by this fraction of |q| |v|, well above floating-point error, so ties are never pruned.
_TOLERANCE = 1e-9
_MERGE_FAN_IN = 16
_QUERY_BATCH_SIZE = 512
_VECTOR_BATCH_SIZE = 1024


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows, deduplicate by id and materialize (id, vector, norm)."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    valid = df.filter(col("vec_id").isNotNull() & is_finite)
    vector = F.min(col("embedding").cast(f"array<{numeric_type}>")).alias("vector")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return materialize(
        valid.groupBy(col("vec_id").cast("long").alias("id"))
        .agg(vector)
        .withColumn("norm", norm)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _compute_principal_axes(
    vectors: DataFrame, dim: int, energy_ratio: float
) -> np.ndarray:
    """Return, as columns, the fewest right singular vectors that capture ``energy_ratio`` of the table's energy."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        indices = np.flatnonzero(gram)
        yield pa.record_batch({"cell": indices, "value": gram.ravel()[indices]})

    sums = (
        vectors.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    gram = np.zeros(dim * dim)
    gram[indices] = values
    _, eigenvalues, axes = np.linalg.svd(gram.reshape(dim, dim), hermitian=True)
    return axes[
        : np.searchsorted(np.cumsum(eigenvalues), energy_ratio * eigenvalues.sum()) + 1
    ].T


def _project_with_residual_norm(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project onto ``axes`` and append the residual norm. Inner products of these rows upper-bound the original ones."""
    projected = matrix @ axes
    return np.column_stack(
        [projected, np.linalg.norm(matrix - projected @ axes.T, axis=1)]
    )


def search_band(
    queries: pa.Table, band: pa.Table, axes: np.ndarray, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top k hits in a band that score at least its ``floor``, and the number of pairs scored."""
    band = band.sort_by([("norm", "descending"), ("id", "ascending")])
    query_matrix = _to_matrix(queries["vector"], len(axes))
    band_matrix = _to_matrix(band["vector"], len(axes))
    query_proj = _project_with_residual_norm(query_matrix, axes)
    band_proj = _project_with_residual_norm(band_matrix, axes)
    query_ids, query_norms, thresholds = (
        queries[name].to_numpy().copy() for name in ("id", "norm", "floor")
    )
    ids = band["id"].to_numpy()
    norms = band["norm"].to_numpy()
    hit_dtype = np.dtype(
        [("query", np.int64), ("id", np.int64), ("score", band_matrix.dtype)]
    )
    pair_batch_size = max(1, MAX_BLOCK_VALUES // 4 // len(axes))

    def score_candidates(query_idx: np.ndarray, vector_idx: np.ndarray) -> np.ndarray:
        hits = np.empty(len(query_idx), hit_dtype)
        hits["query"], hits["id"] = query_idx, ids[vector_idx]
        for offset in range(0, len(query_idx), pair_batch_size):
            batch = slice(offset, offset + pair_batch_size)
            hits["score"][batch] = np.einsum(
                "ij,ij->i",
                query_matrix[query_idx[batch]],
                band_matrix[vector_idx[batch]],
            )
        return hits[
            (hits["id"] != query_ids[query_idx])
            & (hits["score"] >= thresholds[query_idx])
        ]

    results, num_scored = [np.empty(0, hit_dtype)], 0
    for offset in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        active = np.arange(offset, min(offset + _QUERY_BATCH_SIZE, len(query_matrix)))
        top_hits = results[0]
        start = 0
        while start < len(band_matrix) and len(active):
            # Start with small batches to raise the pruning thresholds before evaluating many vectors at once.
            stop = start + min(max(start, 2 * k), _VECTOR_BATCH_SIZE)
            upper_bounds = query_norms[active] * norms[start]
            cutoffs = thresholds[active] - _TOLERANCE * upper_bounds
            active = active[upper_bounds >= cutoffs]
            cutoffs = cutoffs[upper_bounds >= cutoffs]
            rows, columns = np.nonzero(
                query_proj[active] @ band_proj[start:stop].T >= cutoffs[:, None]
            )
            top_hits = np.concatenate(
                [top_hits, score_candidates(active[rows], start + columns)]
            )
            top_hits = top_hits[
                np.lexsort((top_hits["id"], -top_hits["score"], top_hits["query"]))
            ]
            rank = np.arange(len(top_hits)) - np.searchsorted(
                top_hits["query"], top_hits["query"]
            )
            kth_hits = top_hits[rank == k - 1]
            thresholds[kth_hits["query"]] = kth_hits["score"]
            top_hits = top_hits[rank < k]
            start = stop
            num_scored = num_scored + len(rows)
        results.append(top_hits)
    hits = np.concatenate(results)
    return (
        pa.table(
            {
                "query_id": query_ids[hits["query"]],
                "vec_id": hits["id"],
                "score": hits["score"],
            }
        ),
        num_scored,
    )


def _top_k_hits(hits: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    return get_top_n(
        hits, [desc("score"), "vec_id"], k, within=["query_id", *extra_keys]
    )


def _search_first_band(
    queries: DataFrame, band: pa.Table, axes: np.ndarray, k: int, hit_schema: str
) -> DataFrame:
    """Broadcast the highest-norm band and search it for every query."""
    broadcast_band = queries.sparkSession.sparkContext.broadcast(band)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_band(pa.table(batch), broadcast_band.value, axes, k)[
                0
            ].to_batches()

    repartitioned = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "id"
    )
    return materialize(
        _top_k_hits(
            repartitioned.withColumn("floor", lit(-math.inf)).mapInArrow(
                search, hit_schema
            ),
            k,
        )
    )


def _search_other_bands(
    query_block: pa.Table, vectors: DataFrame, axes: np.ndarray, k: int, hit_schema: str
) -> DataFrame:
    """Broadcast a query block and search each vector partition band by band, raising the thresholds after each band."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        query_block.sort_by("id")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_queries.value
        for batch in batches:
            hits, _ = search_band(queries, pa.table(batch), axes, k)
            yield from hits.to_batches()
            ids, offsets, counts = np.unique(
                hits["query_id"].to_numpy(), return_index=True, return_counts=True
            )
            thresholds = queries["floor"].to_numpy().copy()
            has_k_hits = counts == k
            thresholds[np.searchsorted(queries["id"].to_numpy(), ids[has_k_hits])] = (
                hits["score"].take(offsets[has_k_hits] + k - 1)
            )
            queries = queries.drop_columns("floor").append_column("floor", [thresholds])

    norms = query_block["norm"].to_numpy()
    thresholds = query_block["floor"].to_numpy()
    min_norm = (
        float((thresholds / norms).min()) * (1 - _TOLERANCE)
        if (thresholds > 0).all()
        else 0.0
    )
    # With many ties, every task may emit k hits for one query. Take a salted partial top-k to avoid skew in the merge.
    candidates = vectors.filter(col("norm") >= min_norm).mapInArrow(search, hit_schema)
    salted = candidates.withColumn("way", pmod(xxhash64("vec_id"), lit(_MERGE_FAN_IN)))
    hits = materialize(_top_k_hits(salted, k, "way").drop("way"))
    broadcast_queries.unpersist()
    return hits


def _prune_queries(
    queries: DataFrame, top_hits: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Keep queries whose top k could include a vector of norm ``max_norm``, adding their k-th score as ``floor``."""
    thresholds = top_hits.filter(col("place") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    with_threshold = queries.join(thresholds, "id", "left").withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    )
    return with_threshold.filter(
        col("norm") * max_norm * (1 + _TOLERANCE) >= col("floor")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    energy_ratio: float = 0.9,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the k vectors with the highest inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches the vector with its
    own id, ties go to the smaller id, and queries with fewer than k candidates return fewer rows. Integer embeddings
    are scored exactly as longs, raising ``OverflowError`` if a score could overflow; others are scored as doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Vectors are zero-padded to a common dimension. If either input is
    empty, so is the result. ``energy_ratio`` (the fraction of spectral energy covered by the partial sums) and
    ``block_rows`` (the maximum rows per band or query block) affect only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_tasks(spark)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _prepare_vectors(queries, numeric_type), _prepare_vectors(
        vectors, numeric_type
    )
    agg_exprs = (
        count("*").alias("rows"),
        F.max(size("vector")).alias("width"),
        F.max("norm").alias("norm"),
    )
    query_stats = queries.agg(*agg_exprs).first()
    vector_stats = vectors.agg(*agg_exprs).first()
    if not query_stats.rows or not vector_stats.rows:
        return spark.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {numeric_type}"
        )
    if (
        numeric_type == "long"
        and query_stats.norm * vector_stats.norm * (1 + _TOLERANCE) >= 2**63
    ):
        raise OverflowError("the inner products of these vectors may not fit in a long")

    dim = max(query_stats.width, vector_stats.width, 1)
    parallelism = spark.sparkContext.defaultParallelism
    max_rows = block_rows or max(1, MAX_BLOCK_VALUES // dim)
    band_rows = min(
        max_rows, max(MIN_BAND_ROWS, math.ceil(vector_stats.rows / parallelism))
    )
    axes = _compute_principal_axes(vectors, dim, energy_ratio)
    hit_schema = f"query_id long, vec_id long, score {numeric_type}"
    sorted_vectors, _ = with_position(vectors, [desc("norm"), "id"])
    position = col("position")

    # Bands and query blocks are sliced by position, so neither exceeds ``max_rows`` vectors.
    first_band = sorted_vectors.filter(position < band_rows).toArrow()
    results = [_search_first_band(queries, first_band, axes, k, hit_schema)]
    if vector_stats.rows > band_rows:
        active_queries, num_active = with_position(
            _prune_queries(queries, results[0], k, pc.min(first_band["norm"]).as_py()),
            [],
        )
        for offset in range(0, num_active, max_rows):
            query_block = active_queries.filter(
                position.between(offset, offset + max_rows - 1)
            ).toArrow()
            results.append(
                _search_other_bands(
                    query_block,
                    sorted_vectors.filter(position >= band_rows),
                    axes,
                    k,
                    hit_schema,
                )
            )
    top_hits = _top_k_hits(reduce(DataFrame.unionByName, results), k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")
