"""Competition metrics for the shop's search keywords and for appeal themes, based on other advertisers' ad copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, lower, trim

from martloom.functions.columns import alias_columns
from martloom.functions.text import first_non_empty
from martloom.operators.rule_join import join_on_rules

RULE_KEY = ("rule_kind", "pattern")
WINNER_DAYS = 30


def build_watch_rules(search_entities: DataFrame, lookup_rules: DataFrame) -> DataFrame:
    """Build match rules from the shop's keywords (lowercase substrings) and the market theme patterns (regexes)."""
    keywords = search_entities.filter(col("entity_type") == "keyword").select(
        *alias_columns(
            rule_kind=lit("keyword"), pattern=trim(lower("name")), is_regex=lit(False)
        )
    )
    themes = lookup_rules.filter(col("rule_set") == "market_appeal").select(
        lit("appeal"), "pattern", lit(True)
    )
    return keywords.filter(col("pattern") != "").union(themes).distinct()


def market_rule_matches(
    market_ads: DataFrame, rules: DataFrame, winner_days: int = WINNER_DAYS
) -> DataFrame:
    """Count the ads and advertisers whose lowercased copy matches each rule, and summarize those ads' performance.

    An ad counts as active, or as a winner, if any of its matching rows qualifies. Rows with a null ad ID are dropped.
    """
    is_active = col("is_active")
    running_days = col("running_days")
    valid_ads = market_ads.dropna(subset="ad_id").withColumn(
        "page_name", first_non_empty("page_name")
    )
    ad_texts = valid_ads.groupBy("ad_id", "page_name", "body_text").agg(
        *alias_columns(
            active=F.max(is_active),
            winner=F.max(is_active & (running_days >= winner_days)),
            days=F.max(running_days),
        )
    )
    # Deduplicate by (rule, ad) and by (rule, advertiser), so that plain counts equal distinct counts.
    matched = join_on_rules(ad_texts, lower("body_text"), rules)
    grouped = matched.groupingSets(
        [(*RULE_KEY, "ad_id"), (*RULE_KEY, "page_name")],
        *RULE_KEY,
        "ad_id",
        "page_name"
    )
    distinct_matches = grouped.agg(
        *alias_columns({name: F.max(name) for name in ("active", "winner", "days")})
    )
    counts = {
        "ads": count("ad_id"),
        "advertisers": count("page_name"),
        "active_ads": count_if(isnotnull("ad_id") & col("active")),
        "winner_ads": count_if(isnotnull("ad_id") & col("winner")),
    }
    rule_metrics = distinct_matches.groupBy(*RULE_KEY).agg(
        *alias_columns(counts, longest_running_days=F.max("days"))
    )
    return (
        rules.select(*RULE_KEY)
        .join(rule_metrics, list(RULE_KEY), "left")
        .fillna(0, list(counts))
    )
