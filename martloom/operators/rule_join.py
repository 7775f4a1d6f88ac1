"""Join texts to an arbitrarily large table of substring and regex rules without a cross join.

Each rule yields required literals, at least one of which must occur in any match. The n-gram of each literal that
occurs in the fewest texts becomes a join key. Texts are split into n-grams of the same lengths, and an equi-join
produces candidate pairs. The full rule is evaluated only on those candidates.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    regexp_extract_all,
    regexp_like,
    replace,
    struct,
    upper,
    when,
    xxhash64,
)

from martloom.functions.columns import ColumnOrName, alias_columns, fill_null, or_zero
from martloom.functions.rules import first_match
from martloom.operators import regex_literals
from martloom.operators.joins import join_lookup, broadcast_if_small
from martloom.sources.scratch import materialize

# Pickle the module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(regex_literals)

NGRAM_LENGTHS = (8, 4, 2, 1, 0)
_NUM_SALTS = 256


def _extract_ngrams(text_col: str, length: int) -> Column:
    """Extract the distinct character n-grams of the given length in one pass. Length 0 yields the empty string."""
    if not length:
        return array(lit(""))
    return array_distinct(
        regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def _casefold(text_col: str) -> Column:
    """Case-fold text so that characters differing only in case compare equal, regardless of context.

    Lowercasing alone produces two forms of sigma and leaves a combining dot behind for the Turkish dotted capital I.
    The dot is removed between the two case conversions; otherwise the optimizer would keep only the outer one.
    """
    return upper(replace(lower(text_col), lit("\N{COMBINING DOT ABOVE}")))


def _build_rule_ngrams(rules: DataFrame, ignore_case: bool) -> DataFrame:
    """Return a (rule, literal, piece) row per n-gram of each rule literal, using the longest length that fits."""
    extract_literals = regex_literals.extract_required_literals

    @pandas_udf("array<string>")
    def extract_literals_udf(patterns: pd.Series) -> pd.Series:
        return patterns.map(extract_literals)

    valid_rules = rules.dropna(subset="pattern")
    rule = struct("*").alias("rule")
    substrings = valid_rules.where(~fill_null("is_regex", False)).select(
        rule, col("pattern").alias("literal")
    )
    literals = substrings.union(
        valid_rules.where("is_regex").select(
            rule, explode(extract_literals_udf("pattern"))
        )
    )
    if ignore_case:
        literals = literals.withColumn("literal", _casefold("literal"))
    ngrams = first_match(
        (F.length("literal") >= length, _extract_ngrams("literal", length))
        for length in NGRAM_LENGTHS
    )
    return literals.withColumn("piece", explode(ngrams))


def find_candidate_pairs(
    texts: DataFrame, rules: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Given (text_id, text) rows, return the distinct (text_id, rule) pairs that share an n-gram join key."""
    rule_ngrams = materialize(_build_rule_ngrams(rules, ignore_case))
    if ignore_case:
        texts = texts.withColumn("text", _casefold("text"))
    lengths = [
        length
        for (length,) in rule_ngrams.select(F.length("piece")).distinct().collect()
    ] or [0]
    text_ngrams = texts.select(
        "text_id",
        explode(concat(*(_extract_ngrams("text", length) for length in lengths))).alias(
            "piece"
        ),
    )
    matched_ngrams = join_lookup(
        text_ngrams,
        broadcast_if_small(rule_ngrams.select("piece").distinct()),
        ["piece"],
        "left_semi",
    )
    # Salt to avoid skew, as one n-gram may occur in a third of all texts. Rules are replicated only to salts in use.
    matched_ngrams = materialize(
        matched_ngrams.withColumn("salt", pmod(xxhash64("text_id"), lit(_NUM_SALTS)))
    )
    ngram_stats = matched_ngrams.groupBy("piece").agg(
        *alias_columns(texts=count("*"), salts=collect_set("salt"))
    )
    rarest_ngram = F.min(struct(or_zero("texts"), "piece", "salts")).alias("rarest")
    join_keys = (
        join_lookup(rule_ngrams, ngram_stats, ["piece"])
        .groupBy("rule", "literal")
        .agg(rarest_ngram)
    )
    salted_keys = join_keys.select(
        "rule", "rarest.piece", explode("rarest.salts").alias("salt")
    )
    return (
        matched_ngrams.join(salted_keys, ["piece", "salt"])
        .select("text_id", "rule")
        .distinct()
    )


def join_on_rules(
    df: DataFrame, text_col: ColumnOrName, rules: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Join each row to every distinct rule that matches anywhere in its text, returning the columns of both.

    A rule's ``pattern`` is a regular expression if ``is_regex`` is true, and a plain substring otherwise. Matching is
    case-sensitive unless ``ignore_case`` is set. Null text is treated as empty, and a null pattern matches nothing.
    A regex with no required literal, such as ``\\w+``, is evaluated against every text. An invalid regex fails the job.
    """
    projection = alias_columns(
        row=struct("*"),
        text=fill_null(text_col, ""),
        text_id=monotonically_increasing_id(),
    )
    texts = materialize(df.select(*projection))
    pattern = col("rule.pattern")
    regex_match = regexp_like("text", pattern)
    substring_match = col("text").contains(pattern)
    if ignore_case:
        regex_match = regexp_like("text", concat(lit("(?iu)"), pattern))
        substring_match = _casefold("text").contains(_casefold("rule.pattern"))
    is_match = when(col("rule.is_regex"), regex_match).otherwise(substring_match)
    return (
        find_candidate_pairs(texts, rules, ignore_case)
        .join(texts, "text_id")
        .where(is_match)
        .select("row.*", "rule.*")
    )
