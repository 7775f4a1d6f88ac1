"""Exact top-k BM25 search, pruned with hashed max-sketches (Bruch, Nardini, Ingber and Liberty, 2023).

A document's term impacts are compressed into a fixed-width sketch: each term is hashed to two coordinates, and each
coordinate stores the maximum impact hashed to it. The minimum of a term's two coordinates is an upper bound on its
impact, so looking up a query's terms bounds its score for thousands of documents at once. Candidates are then scored
exactly in descending order of upper bound, until the bound drops below the k-th best score.

Queries are broadcast in blocks of bounded size. Documents are never shuffled and no index is stored: each block scans
them twice, once to compute corpus statistics for its terms and once to search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, lit, pmod, xxhash64

from martloom.functions.columns import fill_null
from martloom.llm.frames import with_preceding_total
from martloom.llm.tasks import prepare_tasks
from martloom.operators.ranking import get_top_n
from martloom.sources.scratch import materialize

BLOCK_BYTES = 4_000_000
SKETCH_WIDTH = 2048

# Added to each query's size so that the number of queries per block stays bounded even when they are very short.
_QUERY_OVERHEAD_BYTES = 64
# Quantization step: an impact is at most one million, and a sketch stores it in one byte, rounded up.
_IMPACT_STEP = math.ceil(1_000_000 / 255)
_MERGE_FAN_IN = 64
# A term is a run of ASCII letters, digits and non-ASCII bytes. Only A-Z are lowercased.
_TERM_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as scaled integers: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )


class TermCounts(NamedTuple):
    """Sparse counts of vocabulary terms, sorted by text and term. ``lengths`` includes out-of-vocabulary terms."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the flattened terms with the index of each term's source text."""
    # Strip each text and map empty ones to null, as Arrow would otherwise emit an empty term at either end.
    cleaned = pa.array(
        [
            (text or b"").translate(_TERM_BYTES).strip() or None
            for text in texts.to_pylist()
        ],
        pa.binary(),
    )
    terms = pc.ascii_split_whitespace(cleaned.view(pa.string()))
    return (
        pc.list_flatten(terms).view(pa.binary()),
        pc.list_parent_indices(terms).to_numpy(),
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
    terms, text_indices = _split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return TermCounts(
        keys >> 32,
        keys & 0xFFFFFFFF,
        counts,
        np.bincount(text_indices, minlength=len(texts)),
    )


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries and the corpus statistics needed to score them.

    Query ``q`` uses the entries from ``starts[q]`` to ``starts[q + 1]`` of ``terms`` and ``weights``. ``coordinates``
    has two rows, each giving a sketch index for every term in ``vocabulary``.
    """

    vocabulary: pa.Array
    coordinates: np.ndarray
    width: int
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    corpus_documents: int
    corpus_terms: int
    bm25: Bm25

    def impacts(self, doc_terms: TermCounts) -> np.ndarray:
        """Return BM25's saturated term frequencies, scaled by one million."""
        k1, b = self.bm25.k1_tenths, self.bm25.b_percent
        norms = [
            100 - b + b * size * self.corpus_documents // self.corpus_terms
            for size in doc_terms.lengths.tolist()
        ]
        return (
            1_000_000_000
            * doc_terms.counts
            // (
                1000 * doc_terms.counts
                + k1 * np.array(norms, np.int64)[doc_terms.texts]
            )
        )

    def sketches(self, doc_terms: TermCounts, impacts: np.ndarray) -> np.ndarray:
        """Build one max-sketch column per document. Non-query terms are omitted, as they only loosen the bounds."""
        maxima = np.zeros(self.width * len(doc_terms.lengths), np.uint8)
        quantized = (-(-impacts // _IMPACT_STEP)).astype(np.uint8)
        for buckets in self.coordinates:
            np.maximum.at(
                maxima,
                buckets[doc_terms.terms] * len(doc_terms.lengths) + doc_terms.texts,
                quantized,
            )
        return maxima.reshape(self.width, -1)


class TopKCollector:
    """Track the top k documents seen so far for each query. ``rescored`` counts the exact scores computed."""

    def __init__(self, block: QueryBlock, k: int) -> None:
        self.block, self.k, self.rescored = block, k, 0
        self.scores, self.ids = np.zeros((2, len(block.starts) - 1, k), np.int64)

    def consider(self, ids: np.ndarray, texts: pa.Array) -> None:
        block = self.block
        doc_terms = count_terms(texts, block.vocabulary)
        if not len(doc_terms.terms):
            return
        impacts = block.impacts(doc_terms)
        keys = doc_terms.texts << 32 | doc_terms.terms
        sketches = block.sketches(doc_terms, impacts)
        for query, entries in enumerate(map(slice, block.starts, block.starts[1:])):
            terms = block.terms[entries]
            weights = block.weights[entries]
            upper_bounds = np.zeros(len(ids), np.int64)
            for weight, first, second in zip(
                weights * _IMPACT_STEP, *block.coordinates[:, terms], strict=True
            ):
                upper_bounds += weight * np.minimum(sketches[first], sketches[second])
            candidates = np.flatnonzero(upper_bounds >= max(self.scores[query, -1], 1))
            candidates = candidates[np.argsort(-upper_bounds[candidates])]
            while len(candidates):
                batch = candidates[: 2 * self.k]
                candidates = candidates[2 * self.k :]
                lookup_keys = batch[:, None] << 32 | terms
                indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
                self._admit(
                    query,
                    ids[batch],
                    np.where(keys[indices] == lookup_keys, impacts[indices], 0)
                    @ weights,
                )
                candidates = candidates[
                    upper_bounds[candidates] >= self.scores[query, -1]
                ]

    def _admit(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        self.rescored += len(ids)
        ids = np.concatenate([self.ids[query], ids])
        scores = np.concatenate([self.scores[query], scores])
        top_k = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[top_k], scores[top_k]


def _compute_corpus_statistics(
    docs: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int, int]:
    """Return each term's document frequency, the number of documents with any term, and the total term count."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size + 2, np.int64)
        for batch in batches:
            doc_terms = count_terms(batch["text"], broadcast_vocab.value)
            totals[:vocab_size] += np.bincount(doc_terms.terms, minlength=vocab_size)
            totals[vocab_size:] += (
                np.count_nonzero(doc_terms.lengths),
                doc_terms.lengths.sum(),
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    sums = (
        docs.select("text")
        .mapInArrow(count_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    broadcast_vocab.unpersist()
    totals = np.zeros(vocab_size + 2, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals[:vocab_size], *totals[vocab_size:].tolist()


def build_query_block(
    texts: pa.Array, docs: DataFrame, width: int = SKETCH_WIDTH, bm25: Bm25 = Bm25()
) -> QueryBlock:
    """Build a block from query texts and the documents' binary ``text``. Weights are IDF times query term frequency."""
    vocabulary = _split_terms(texts)[0].unique()
    query_terms = count_terms(texts, vocabulary)
    doc_freqs, num_docs, num_terms = _compute_corpus_statistics(docs, vocabulary)
    idf = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs.tolist()
    ]
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(term) for term in vocabulary.to_pylist()], np.uint64
    )
    coordinates = (np.stack([hashes >> 32, hashes & 0xFFFFFFFF]) % width).astype(
        np.int64
    )
    starts = np.searchsorted(query_terms.texts, np.arange(len(texts) + 1))
    weights = np.array(idf, np.int64)[query_terms.terms] * query_terms.counts
    return QueryBlock(
        vocabulary,
        coordinates,
        width,
        starts,
        query_terms.terms,
        weights,
        num_docs,
        num_terms,
        bm25,
    )


def _search_block(
    queries: DataFrame, docs: DataFrame, k: int, width: int, bm25: Bm25
) -> DataFrame:
    item_ids, texts = (
        column.combine_chunks()
        for column in queries.select("item_id", "text").toArrow().columns
    )
    broadcast_block = docs.sparkSession.sparkContext.broadcast(
        (item_ids, build_query_block(texts, docs, width, bm25))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, block = broadcast_block.value
        top_k = TopKCollector(block, k)
        for batch in batches:
            top_k.consider(batch["doc_id"].to_numpy(), batch["text"])
        hits = np.nonzero(top_k.scores)
        yield pa.record_batch(
            {
                "item_id": query_ids.take(hits[0]),
                "doc_id": top_k.ids[hits],
                "score": top_k.scores[hits],
            }
        )

    schema = f"item_id {dict(queries.dtypes)['item_id']}, doc_id long, score long"
    hits_df = docs.dropna(subset="doc_id").mapInArrow(search_partition, schema)
    order = [desc("score"), "doc_id"]
    # Each task emits up to k hits per query. Salt and merge in two stages so no task receives all of a query's hits.
    salted_df = hits_df.withColumn("way", pmod(xxhash64("doc_id"), lit(_MERGE_FAN_IN)))
    merged_df = materialize(
        get_top_n(
            get_top_n(salted_df, order, k, within=["item_id", "way"]),
            order,
            k,
            within=["item_id"],
        )
    )
    broadcast_block.unpersist()
    return merged_df.select("item_id", col("place").alias("rank"), "doc_id", "score")


def ranked_search(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    sketch_width: int = SKETCH_WIDTH,
    block_bytes: int = BLOCK_BYTES,
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top k documents (doc_id, text) for each query (item_id, text) as (item_id, rank, doc_id, score).

    Let N be the number of documents with at least one term, L the total term count and df a term's document frequency.
    The term's weight is floor(1000 ln((2N + 2) / (2 df + 1))). Its impact on a document of n terms where it occurs tf
    times is 10^9 tf div (1000 tf + 12 m), where m = 100 - 25 + 25 n N div L; ``bm25`` sets the 12 and the 25. The score
    is the integer sum of weight times impact over the query's terms, including repeats. Only positive scores are
    returned, and ties are broken by ascending ``doc_id``.

    Texts are read in full, and null or empty texts have no terms. Every row of ``docs`` counts, including duplicates;
    rows with a null id contribute to the statistics but are not returned. Queries are deduplicated by id, including
    null ids, keeping the lexicographically smallest text. Other columns are ignored, and empty input gives empty
    output. ``block_bytes`` limits the query text a task holds at once, and may be exceeded by one query. Both it and
    ``sketch_width`` affect only performance.
    """
    if min(k, sketch_width, block_bytes) < 1:
        raise ValueError("k, sketch_width and block_bytes must be at least 1")
    prepare_tasks(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).toDF(
        "doc_id", "text"
    )
    deduplicated_df = queries.groupBy("item_id").agg(
        fill_null(F.min("text"), "").cast("binary").alias("text")
    )
    hashed_df = deduplicated_df.withColumns({"all": lit(0), "lot": xxhash64("item_id")})
    offsets_df = with_preceding_total(
        hashed_df, "all", length("text") + _QUERY_OVERHEAD_BYTES, "item_id"
    )
    blocks_df = materialize(
        offsets_df.withColumn("block", expr(f"preceding div {block_bytes:d}"))
    )
    block_ids = sorted(
        block_id for (block_id,) in blocks_df.select("block").distinct().collect()
    ) or [0]
    results = (
        _search_block(
            blocks_df.filter(col("block") == block_id), docs, k, sketch_width, bm25
        )
        for block_id in block_ids
    )
    return reduce(DataFrame.unionByName, results)
