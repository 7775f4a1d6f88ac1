"""Text quality filtering: two fixed rules, followed by outlier detection per language and source.

The fixed rules drop texts that are too short to evaluate or too repetitive. The remaining texts of each language and
source are used to fit a robust estimate of their statistics (see ``robust``), and outliers are rejected. A source with
few texts is evaluated mostly against the pooled estimate for its language.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    asin,
    avg,
    coalesce,
    col,
    flatten,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from martloom.llm.frames import WORD_PATTERN
from martloom.llm.robust import chi_square_quantile, compute_robust_distances
from martloom.operators.joins import join_lookup, broadcast_if_small
from martloom.sources.scratch import materialize

WINDOW_WORDS = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)


def _zip_with_offset(values: Column, offset: int, combine) -> Column:
    """Return ``combine(values[i], values[i + offset])`` for each ``i`` where both elements exist."""
    length = greatest(size(values) - offset, lit(0))
    return zip_with(
        F.slice(values, 1, length), F.slice(values, offset + 1, length), combine
    )


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that occurs more than once.

    N-grams are compared by 64-bit hashes, built by doubling from single words. Only texts with a duplicate are sorted.
    Each step is a separate column, because an expression inside a lambda would be re-evaluated for every element.
    """
    ngrams = col("windows")
    sorted_ngrams = col("ordered")
    starts = col("starts")
    texts = texts.withColumn("windows", col("words"))
    for step in range(WINDOW_WORDS.bit_length() - 1):
        texts = texts.withColumn(
            "windows", _zip_with_offset(ngrams, 2**step, lambda a, b: xxhash64(a, b))
        )

    def get_duplicate_starts(left: Column, right: Column) -> Column:
        return when(left["hash"] == right["hash"], array(left["start"], right["start"]))

    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("hash"), start.alias("start"))
    )
    has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
    texts = texts.withColumn(
        "ordered", when(has_duplicates, sort_array(indexed_ngrams))
    )
    duplicate_pairs = array_compact(
        _zip_with_offset(sorted_ngrams, 1, get_duplicate_starts)
    )
    texts = texts.withColumn("starts", sort_array(flatten(duplicate_pairs)))
    increments = _zip_with_offset(
        starts,
        1,
        lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
    )
    covered_words = aggregate(
        increments, lit(WINDOW_WORDS), lambda acc, increment: acc + increment
    )
    return texts.withColumn("n_repeat_words", coalesce(covered_words, lit(0)))


def compute_text_statistics(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_columns`` and the ``STATISTICS`` of each full text, which are all 0 for a null text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those among ``#*$%&|<>``. Only lines containing a
    word are counted, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    text = coalesce("text", lit("")).alias("text")
    texts = docs.select(
        "doc_id", text, *(value.alias(name) for name, value in extra_columns.items())
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts_df = _with_repeated_words(
        texts.withColumns({"words": words, "lines": lines})
    ).withColumns(
        {
            "n_words": size("words"),
            "word_chars": F.length(array_join("words", "")),
            "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_lines": size("lines"),
            "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
            "n_non_letters": regexp_count("text", lit(r"[^\p{L}\p{M}\s]")),
        }
    )
    return counts_df.select(
        "doc_id", *extra_columns, *(col(name).cast("long") for name in STATISTICS)
    )


def _variance_stabilized_statistics() -> list[tuple[Column, Column]]:
    """Return (transformed statistic, sampling variance) pairs, where the variance depends only on the text's size.

    Length is deliberately excluded, since being long is not a quality defect.
    """

    def stabilize_ratio(
        numerator: str, denominator: str, min_count: int = 1
    ) -> tuple[Column, Column]:
        return asin(
            sqrt(least(col(numerator) / col(denominator), lit(1.0)))
        ), min_count / (4 * col(denominator))

    return [
        (log(col("word_chars") / col("n_words")), 1 / col("word_chars")),
        stabilize_ratio("n_symbols", "word_chars"),
        stabilize_ratio("n_capitals", "word_chars"),
        stabilize_ratio("n_non_letters", "word_chars"),
        stabilize_ratio("n_dup_lines", "n_lines"),
        stabilize_ratio("n_repeat_words", "n_words", min_count=2 * WINDOW_WORDS),
    ]


def compute_language_scales(statistics: DataFrame) -> DataFrame:
    """Return (language, units): the sampling standard deviation of each transformed statistic, per language.

    This is a lower bound on every group's spread, even if all its texts share a value (most texts have no symbols, for
    example). Duplicates count once, and variances are summed as decimals so the result is independent of row order.
    """
    distinct_texts = statistics.select("language", "text_hash", *STATISTICS).distinct()
    scales = (
        sqrt(avg(variance.cast("decimal(18, 16)")))
        for _, variance in _variance_stabilized_statistics()
    )
    return distinct_texts.groupBy("language").agg(array(*scales).alias("units"))


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    level: float = 0.999,
    min_words: int = 20,
    max_repeat_pct: int = 30,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    A text fails the base rules if it has fewer than ``min_words`` words, as null and empty texts do, or if more than
    ``max_repeat_pct`` percent of its words are in repeated n-grams. It is then rejected with a null distance. Any other
    text is kept unless its squared distance from its group's estimate exceeds the chi-square quantile at ``level``.
    Texts that are short for their language have more sampling noise, so the covariance is scaled up proportionally.

    Each group's estimate is shrunk towards the pooled estimate for its value of the first ``by`` column. Smaller groups
    are shrunk more, so even a source's only text can be rejected. The pooled texts also determine the minimum spreads
    (``compute_language_scales``), so no scale is hand-tuned. Null is a valid language or source. Duplicate texts count
    once in an estimate, but they, duplicate rows and rows with a null id each get a result. Other columns are ignored,
    and empty input gives empty output. Texts are read once and never shuffled.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    fails_base_rules = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_pct * col("n_words")
    )
    statistics = materialize(
        compute_text_statistics(docs, peers=struct(*by), text_hash=xxhash64("text"))
    )
    passed_df = statistics.filter(~fails_base_rules).withColumn(
        "language", col("peers")[by[0]] if by else lit("")
    )
    with_scales = join_lookup(
        passed_df, broadcast_if_small(compute_language_scales(passed_df)), ["language"]
    )
    features = [
        value / col("units")[axis]
        for axis, (value, _) in enumerate(_variance_stabilized_statistics())
    ]
    pool_key = col("language") if len(by) > 1 else None
    scored_df = compute_robust_distances(
        with_scales, col("peers"), features, col("text_hash"), pool=pool_key
    )
    noise_factor = greatest(1 / (sqrt("word_chars") * col("units")[0]), lit(1.0))
    scored_df = scored_df.withColumn("distance", col("distance") / noise_factor)
    is_inlier = col("distance") ** 2 <= chi_square_quantile(level, len(features))
    combined_df = scored_df.unionByName(
        statistics.filter(fails_base_rules), allowMissingColumns=True
    )
    result_columns = (
        fails_base_rules.alias("base_failed"),
        "distance",
        (~fails_base_rules & is_inlier).alias("kept"),
    )
    return combined_df.select("doc_id", *STATISTICS, *result_columns)
