"""Near-duplicate detection by SimHash, with a grid join on the bit counts of fingerprint segments.

Flipping a bit changes the count of one segment by one. The Manhattan distance between two fingerprints' vectors of
counts is therefore a lower bound of their Hamming distance. Each vector is a cell of an integer grid; fingerprints in
cells within range of each other are the candidates, and their differing bits are then counted exactly.

With 32 segments, about 2 in 10^11 unrelated pairs are candidates at a distance of two. With 16 it is 3 in 10^7.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, row_number, struct

from martloom.llm.components import find_connected_components
from martloom.llm.frames import (
    document_key,
    look_up,
    pack_rows,
    row_hash,
    get_shuffle_partitions,
    unpack_rows,
)
from martloom.llm.tasks import apply_text_udf
from martloom.operators.joins import with_group_aggregates
from martloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 32
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def compute_simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the XXH64 hashes of a text's shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text with too few words is one shingle; none give 0.
    """
    words = data.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[first : first + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def _expand_neighbor_cells(
    fingerprints: DataFrame, segments: int, radius: int
) -> DataFrame:
    """(fingerprint, cell) for every cell within a Manhattan distance. A cell holds each count where its segment was."""
    width = 64 // segments
    mask = (1 << width) - 1
    shifts = range(0, 64, width)
    counts = (
        f"shiftleft(bigint(bit_count(shiftright(fingerprint, {shift}) & {mask})), {shift})"
        for shift in shifts
    )
    cells = fingerprints.selectExpr("fingerprint", f"{' | '.join(counts)} AS cell")
    moves = [(0, 0), *((shift, change) for shift in shifts for change in (-1, 1))]
    each_move = f"inline(array({', '.join(f'struct({at} AS shift, {by} AS change)' for at, by in moves)}))"
    for step in range(radius):
        moving = cells.selectExpr("*", each_move).withColumn(
            "bits", expr(f"shiftright(cell, shift) & {mask}")
        )
        on_grid = moving.filter(f"bits + change BETWEEN 0 AND {width}")
        cells = on_grid.selectExpr(
            "fingerprint", "cell ^ shiftleft(bits ^ (bits + change), shift) AS cell"
        )
        cells = cells.distinct() if step else cells
    return cells


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """(high, low) for all distinct fingerprints that differ in at most ``max_distance`` bits; a pair may repeat.

    Two cells are in range exactly if some cell lies halfway between them. So each side walks only half the range,
    which takes about 50 cells at a distance of two, where the whole range has over a thousand.
    """
    if segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4, 8, 16 or 32, and max_distance must not be negative"
        )
    high = _expand_neighbor_cells(
        fingerprints, segments, (max_distance + 1) // 2
    ).withColumnRenamed("fingerprint", "high")
    low = _expand_neighbor_cells(
        fingerprints, segments, max_distance // 2
    ).withColumnRenamed("fingerprint", "low")
    # Size estimates ignore the walk, so without the hint a side fifty times too large might be broadcast.
    candidates = high.join(low.hint("merge"), "cell").filter("high > low")
    return candidates.filter(f"bit_count(high ^ low) <= {max_distance}").select(
        "high", "low"
    )


def _aggregate_duplicate_groups(
    docs: DataFrame,
    figure: Column,
    shingle_words: int,
    max_distance: int,
    segments: int,
) -> DataFrame:
    """(document, fingerprint) of each row, with an aggregate over its group of near duplicates."""
    of_text = apply_text_udf(
        docs, partial(compute_simhash, shingle_words=shingle_words), "long"
    )
    prints = materialize(
        docs.select(document_key().alias("document"), of_text.alias("fingerprint"))
    )
    # However many copies share a fingerprint, it enters the grid and the graph once. Rows multiply in the grid, so
    # they are spread over all partitions first, which adaptive execution would merge for their present size.
    distinct = prints.select("fingerprint").distinct()
    distinct = materialize(
        distinct.repartition(get_shuffle_partitions(docs), "fingerprint")
    )
    roots = find_connected_components(
        find_near_duplicate_pairs(distinct, max_distance, segments)
    )
    rooted = look_up(
        prints, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_group_aggregates(
        rooted.withColumn("root", coalesce("root", "fingerprint")), ["root"], [figure]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """For each row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that a chain of links reaches.

    Fingerprints link if at most ``max_distance`` bits differ; ``segments`` affects only the speed. Null, empty and
    blank texts have fingerprint 0 and link like any other. Repeated rows are all returned. Rows that share an id are
    grouped each by its own text, and a null id is never a group's smallest unless it has no other. Other columns are
    ignored, and no rows give no rows. Texts are read once and never shuffled.
    """
    smallest = F.min("document.doc_id").alias("component_id")
    groups = _aggregate_duplicate_groups(
        docs, smallest, shingle_words, max_distance, segments
    )
    return groups.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Exactly one row, with all its columns, of each of the ``near_duplicate_groups``: one with the smallest id."""
    first = F.min(struct(isnull("document.doc_id"), "document")).alias("first")
    groups = _aggregate_duplicate_groups(
        docs, first, shingle_words, max_distance, segments
    )
    keepers = groups.filter(col("document") == col("first.document")).select("document")
    kept = pack_rows(docs, document=document_key()).join(
        keepers, "document", "left_semi"
    )
    copy = row_number().over(Window.partitionBy("document").orderBy(row_hash()))
    return unpack_rows(kept.withColumn("copy", copy).filter("copy = 1"))
