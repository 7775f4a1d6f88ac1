"""Tag ads with appeal themes from a dictionary of any size.

A small dictionary is inlined as literals in the query plan, so tagging is a projection. A large one stays a DataFrame
and is joined to the ad copy using ``rule_join``. Both strategies produce the same tags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
)

from martloom.functions.columns import prevent_inlining, alias_columns
from martloom.functions.rules import matching_labels
from martloom.functions.themes import theme_matches
from martloom.operators.joins import (
    GROUP_SIZE_COLUMN,
    join_group_aggregates,
    with_group_aggregates,
)
from martloom.operators.rule_join import join_on_rules
from martloom.sources.lookups import Dictionary
from martloom.sources.scratch import materialize


def with_themes(
    ads: DataFrame,
    ad_copy: Column,
    dictionary: Dictionary,
    ignore_case: bool = False,
    per: str | None = None,
) -> DataFrame:
    """Add ``appeal_tags``: the themes with a pattern matching ``ad_copy``, in ascending order.

    Null copy matches no theme. If ``per`` names a grouping column, each row gets the themes matched by any row in its
    group, and rows with a null group key get none.
    """
    df = ads.withColumn("_copy", ad_copy)
    if isinstance(dictionary, DataFrame):
        tagged = _tag_by_join(
            df, col(per) if per else sha2("_copy", 256), dictionary, ignore_case
        )
    elif per:
        # Map-side aggregation reduces each group to one flag per theme, regardless of group size.
        matches = theme_matches("_copy", dictionary, ignore_case)
        themes = matching_labels(
            {
                theme: bool_or(col(per).isNotNull() & is_match)
                for theme, is_match in matches.items()
            }
        )
        tagged = with_group_aggregates(df, [per], alias_columns(appeal_tags=themes))
    else:
        themes = matching_labels(theme_matches("_copy", dictionary, ignore_case))
        tagged = df.withColumn("appeal_tags", prevent_inlining(themes))
    return tagged.drop("_copy")


def _tag_by_join(
    df: DataFrame, group_key: Column, dictionary: DataFrame, ignore_case: bool
) -> DataFrame:
    """Tag rows by matching each distinct text once per group. A group's tag set is bounded by the number of themes."""
    keyed = df.withColumn("_group", group_key)
    copy_counts = materialize(keyed.groupBy("_group", "_copy").count())
    rules = dictionary.select("pattern", "label", lit(True).alias("is_regex"))
    matches = join_on_rules(copy_counts.dropna(), "_copy", rules, ignore_case)
    group_tags = matches.groupBy("_group").agg(
        sort_array(collect_set("label")).alias("appeal_tags")
    )
    groups = (
        copy_counts.groupBy("_group")
        .agg(F.sum("count").alias(GROUP_SIZE_COLUMN))
        .join(group_tags, "_group", "left")
    )
    groups = groups.withColumn("appeal_tags", coalesce("appeal_tags", array()))
    return join_group_aggregates(keyed, groups, ["_group"]).drop("_group")
