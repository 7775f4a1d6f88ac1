"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative ones, weighted by token kind and page zone (see ``page_tokens``). A single
linear scan finds the contiguous span with the highest total. The weights are learned from labelled pages by a
structured perceptron with multiplicative updates, so no weight ever changes sign. Each task trains on a shard of the
pages and the results are averaged (McDonald, Hall and Mann, NAACL 2010), so only weights are collected to the driver.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from martloom.llm.frames import pack_rows, unpack_rows
from martloom.llm.markup import parse_html
from martloom.llm.page_tokens import TokenKind, Tokens, MarkupView, tokenize
from martloom.llm.tasks import apply_text_udf, prepare_tasks
from martloom.operators.ranking import get_top_n

SAMPLE_SIZE = 1024

# Starting weights for training: one row per ``PageZone`` and one column per ``TokenKind``.
INITIAL_WEIGHTS = np.array(
    [
        [1.0, 2.0, 1.0, 1.0, -0.01, -0.01, -0.01, -0.01, -0.01],
        [0.1, 2.0, 0.1, 0.02, -0.01, -0.3, -0.1, -4.0, -1.0],
        [1.0, 2.0, 1.0, 0.1, -0.01, -0.3, -0.05, -3.0, -0.3],
        [1.0, 2.0, 1.0, 0.1, -0.01, -0.3, -0.05, -5.0, -0.3],
    ]
)

_PAGES_PER_LEARNER = 128
_EPOCHS = 5
_LEARNING_RATE = 0.3
# Per-step decay towards the initial weights, which prevents divergence on labels that the model cannot fit.
_DECAY = 0.002


class _TrainingExample(NamedTuple):
    """A page's tokens and the inclusive block range of its main text, or None if it has no main text."""

    tokens: Tokens
    extent: tuple[int, int] | None


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the (start, stop) of the maximum-sum subarray, breaking ties by earliest end, then shortest length.

    The range is empty if no score is positive.
    """
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_span = running_sum, (start, stop)
        elif running_sum <= 0:
            running_sum, start = 0.0, stop
    return best_span


def _find_best_block_range(
    tokens: Tokens, weights: np.ndarray
) -> tuple[int, int] | None:
    """Return the first and last block of the top-scoring span. Whole blocks are kept so no sentence loses a link."""
    start, stop = find_max_subarray(
        (weights.take(tokens.features) * tokens.counts).tolist()
    )
    return (int(tokens.blocks[start]), int(tokens.blocks[stop - 1])) if stop else None


def _join_blocks(tokens: Tokens, block_range: tuple[int, int] | None) -> str:
    return (
        " ".join(filter(None, tokens.texts[block_range[0] : block_range[1] + 1]))
        if block_range
        else ""
    )


def extract_page_text(html: str, weights: np.ndarray = INITIAL_WEIGHTS) -> str:
    tokens = tokenize(parse_html(html))
    return _join_blocks(tokens, _find_best_block_range(tokens, weights))


def _locate(label: str, block_texts: Sequence[str]) -> tuple[int, int] | None:
    """Find the blocks that ``label`` starts and ends with, preferring the range closest to it in length."""
    offsets = [0, *accumulate(len(text) + bool(text) for text in block_texts)]
    end_blocks = [
        block for block, text in enumerate(block_texts) if text and label.endswith(text)
    ]
    candidates = []
    for first, text in enumerate(block_texts):
        if text and label.startswith(text):
            expected_end = offsets[first] + len(label) + 1
            index = bisect_left(
                end_blocks, expected_end, key=lambda last: offsets[last + 1]
            )
            nearest_ends = (
                last
                for last in end_blocks[max(index - 1, 0) : index + 1]
                if last >= first
            )
            candidates += (
                (abs(offsets[last + 1] - expected_end), first, last)
                for last in nearest_ends
            )
    return min(candidates)[1:] if candidates else None


def _build_training_examples(
    html: str, label: str | None
) -> Iterator[_TrainingExample]:
    """Yield up to one training example per markup view. An unlabelled page uses its marked-up article as the label."""
    events = parse_html(html)
    tokens_by_view = [tokenize(events, view) for view in MarkupView]
    full_view = tokens_by_view[MarkupView.EVERYTHING]
    if label is None and not full_view.article:
        return
    label = (
        _join_blocks(full_view, full_view.article)
        if label is None
        else " ".join(label.split())
    )
    for tokens in tokens_by_view:
        if (block_range := _locate(label, tokens.texts)) or not label:
            yield _TrainingExample(tokens._replace(texts=[]), block_range)


def _count_features(tokens: Tokens, block_range: tuple[int, int] | None) -> np.ndarray:
    """Count the occurrences of each feature from the first to the last word of ``block_range``."""
    if not block_range:
        return np.zeros(INITIAL_WEIGHTS.size)
    is_word = tokens.features % len(TokenKind) <= TokenKind.LINKED
    word_indices = np.flatnonzero(
        is_word & (tokens.blocks >= block_range[0]) & (tokens.blocks <= block_range[1])
    )
    span = slice(word_indices[0], word_indices[-1] + 1)
    return np.bincount(tokens.features[span], tokens.counts[span], INITIAL_WEIGHTS.size)


def _train_on_pages(pages: pa.Table) -> pa.Table:
    """Train on one shard and return the log scale factors of the initial weights, summed over all steps."""
    pages = pages.sort_by("place")
    labelled_pages = zip(pages["html"], pages["label"].to_pylist(), strict=True)
    examples = [
        example
        for html, label in labelled_pages
        for example in _build_training_examples(
            html.as_py().decode(errors="replace"), label
        )
    ]
    log_scale, log_scale_sum = np.zeros((2, INITIAL_WEIGHTS.size))
    for tokens, target_range in examples * _EPOCHS:
        weights = INITIAL_WEIGHTS.ravel() * np.exp(log_scale)
        if (predicted_range := _find_best_block_range(tokens, weights)) != target_range:
            gradient = weights * (
                _count_features(tokens, target_range)
                - _count_features(tokens, predicted_range)
            )
            log_scale += _LEARNING_RATE * gradient / (np.abs(gradient).sum() or 1)
        log_scale *= 1 - _DECAY
        log_scale_sum += log_scale
    return pa.table(
        {
            "learner": pages["learner"][:1],
            "steps": [len(examples) * _EPOCHS],
            "total": [log_scale_sum],
        }
    )


def learn_weights(
    pages: DataFrame, label: str | None = None, sample_size: int = SAMPLE_SIZE
) -> np.ndarray:
    """Learn weights from the ``html`` of at most ``sample_size`` pages, hash-sampled from the whole table.

    ``label`` names the column holding each page's main text, which is empty if the page has none. An unlabelled page
    is labelled from its markup if it marks exactly one article, and is skipped otherwise. Pages are deduplicated, and
    the result does not depend on partitioning. If there are no training examples, it equals ``INITIAL_WEIGHTS``.
    """
    if sample_size < 1:
        raise ValueError("sample_size must be at least 1")
    prepare_tasks(pages.sparkSession)
    num_learners = math.ceil(sample_size / _PAGES_PER_LEARNER)
    input_df = pages.select(
        col("html").cast("binary"), pages[label] if label else lit(None).cast("string")
    )
    hashed_df = (
        input_df.toDF("html", "label")
        .dropna(subset="html")
        .withColumn("lot", xxhash64("html", "label"))
    )
    # Downsample to about twice the sample size first to keep the shuffle small.
    downsampled_df = hashed_df.filter(
        col("lot") / 2.0**64 + 0.5 <= 2 * sample_size / max(pages.count(), 1)
    ).distinct()
    sharded_df = downsampled_df.withColumn("learner", pmod("lot", lit(num_learners)))
    sample_df = get_top_n(
        sharded_df, ["lot"], sample_size // num_learners, within=["learner"]
    ).repartition(num_learners, "learner")
    results_df = sample_df.groupBy("learner").applyInArrow(
        _train_on_pages, "learner long, steps long, total array<double>"
    )
    results = sorted(results_df.collect())
    log_scale_sum = sum(
        (np.array(row.total) for row in results), np.zeros(INITIAL_WEIGHTS.size)
    )
    return INITIAL_WEIGHTS * np.exp(
        log_scale_sum / (sum(row.steps for row in results) or 1)
    ).reshape(INITIAL_WEIGHTS.shape)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single space.
    Scripts, styles, hidden elements and boilerplate are removed even inside the selected span. Null, empty and
    boilerplate-only pages produce an empty text. If two spans score equally, the first is selected.

    Each page is processed independently in linear time, without a shuffle, so duplicate rows get the same result.
    Other columns pass through unchanged, including nulls, and an empty input produces an empty output.
    """
    text = apply_text_udf(
        pages,
        lambda html: extract_page_text(html.decode(errors="replace"), weights),
        "string",
        "html",
    )
    return unpack_rows(
        pack_rows(pages, text=text),
        text=col("text"),
        n_chars=length("text").cast("long"),
    )
