"""Cross-site line deduplication: a line found on many distinct sites is boilerplate, regardless of per-site frequency.

Lines repeated only within one site are kept. Distinct sites are estimated with a HyperLogLog sketch per line hash.
Each task shuffles at most one bounded-size sketch per line, so very frequent lines cause little reducer skew.
An exact count is computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from martloom.llm.frames import document_key, look_up, pack_rows, unpack_rows
from martloom.sources.scratch import materialize

MIN_SITES = 10
_WHITESPACE = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return (document, site, position, line_hash) for each non-blank line. Lines are trimmed before hashing."""
    exploded = posexplode(split("text", "\n")).alias("position", "line")
    keyed_docs = docs.select(
        document_key().alias("document"),
        col(site_col).cast("string").alias("site"),
        "text",
    )
    trimmed_line = btrim("line", lit(_WHITESPACE))
    non_blank_lines = keyed_docs.select("document", "site", exploded).filter(
        trimmed_line != ""
    )
    # Hash the site because HLL sketches ignore empty strings.
    site_hash = when(col("site").isNotNull(), xxhash64("site")).alias("site")
    return non_blank_lines.select(
        "document", site_hash, "position", xxhash64(trimmed_line).alias("line_hash")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return (line_hash, first, exact) for lines that appear on at least ``min_sites`` sites.

    ``first`` is the lowest-id document containing the line, and ``exact`` indicates whether an exact count was needed.
    """
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "estimate"
    )
    first_doc = F.min(when(col("document.doc_id").isNotNull(), col("document"))).alias(
        "first"
    )
    line_stats = occurrences.groupBy("line_hash").agg(estimate, first_doc)
    candidates = line_stats.filter(col("estimate") >= min_sites - margin)
    candidates = materialize(
        candidates.withColumn("exact", col("estimate") < min_sites + margin).drop(
            "estimate"
        )
    )

    borderline = look_up(occurrences, candidates.filter("exact"), "line_hash")
    exact_counts = borderline.groupBy(*candidates.columns).agg(
        count_distinct("site").alias("sites")
    )
    return candidates.filter("NOT exact").unionByName(
        exact_counts.filter(col("sites") >= min_sites).drop("sites")
    )


def _with_line_positions(
    docs: DataFrame, boilerplate: DataFrame, **conditions: Column
) -> DataFrame:
    """Pack documents and add an array of boilerplate line positions per condition; null if there is no boilerplate."""
    positions = (
        collect_set(when(condition, col("position"))).alias(name)
        for name, condition in conditions.items()
    )
    return pack_rows(docs, document=document_key()).join(
        boilerplate.groupBy("document").agg(*positions), "document", "left"
    )


def _with_removals_keeping_first(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Pack documents and add ``cuts``, the line positions to remove.

    Each line is kept in its first document, and in exact duplicates of that document if they have other content.
    """
    later_occurrences = boilerplate.filter(
        ~col("document.doc_id").eqNullSafe(col("first.doc_id"))
    )
    is_copy = col("document.text_hash").eqNullSafe(col("first.text_hash"))
    n_non_blank = size(
        F.filter(
            split("row.text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)) != ""
        )
    )
    positions = concat("cuts", "copied")
    removals = when(
        (array_size("copied") > 0) & (array_size(positions) == n_non_blank), positions
    ).otherwise(col("cuts"))
    return _with_line_positions(
        docs, later_occurrences, cuts=~is_copy, copied=is_copy
    ).withColumn("cuts", removals)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text`` and add ``n_removed``. No rows are dropped.

    Lines are split on ``\\n``, trimmed and compared by 64-bit hash. All other lines, including blank ones, are left
    unchanged. A text may end up empty; a null text stays null. With ``keep_first``, the lowest ``doc_id`` containing
    a line keeps it, which preserves one copy of an article mirrored across many sites. Exact duplicates of that
    document also keep the line, unless removal would leave them blank: removing it would only make them differ from
    the original, so downstream deduplication could miss them.

    Null sites are not counted, but their documents are still cleaned. Duplicate rows do not increase the site count
    and are all returned, as are rows with a null or shared id. Other columns pass through, and empty input yields
    empty output. Texts are shuffled at most once, by document; all earlier shuffles carry only hashes.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    occurrences = materialize(extract_line_occurrences(docs, site_col))
    boilerplate = look_up(
        occurrences,
        find_boilerplate_lines(occurrences, min_sites, sketch_bits),
        "line_hash",
    )
    if keep_first:
        with_removals = _with_removals_keeping_first(docs, boilerplate)
    else:
        with_removals = _with_line_positions(docs, boilerplate, cuts=lit(True))

    def remove_lines(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), "cuts")
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = transform(array(split("row.text", "\n")), remove_lines)[0]
    return unpack_rows(
        with_removals,
        text=when(col("cuts").isNull(), col("row.text")).otherwise(cleaned_text),
        n_removed=coalesce(array_size("cuts"), lit(0)).cast("long"),
    )
