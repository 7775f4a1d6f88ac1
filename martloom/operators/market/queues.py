"""Work queues for the collectors: keywords to search, landing pages to capture and images to download."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    desc,
    explode,
    format_string,
    lit,
    split,
)

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.rules import first_match
from martloom.operators.market.winners import WINNING_GRADES
from martloom.operators.ranking import desc_rounded, get_top_n
from martloom.operators.social.delivery import aggregate_ad_totals
from martloom.sources.lookups import Rule


def _filter_missing_files(
    ads: DataFrame, stored_files: DataFrame, path_pattern: str
) -> DataFrame:
    """Return the ads with no file at their expected path. Empty files are failed attempts and count as missing."""
    valid_files = stored_files.filter(
        (col("size_bytes") > 0) & col("file_path").like(path_pattern % "%")
    )
    return ads.join(
        valid_files,
        format_string(path_pattern, "ad_id") == col("file_path"),
        "left_anti",
    )


def discovery_keywords(
    own_tags: DataFrame,
    insights: DataFrame,
    base_keywords: Sequence[Rule],
    keyword_rules: Sequence[Rule],
    run_date: date,
    lookback_days: int = 30,
    top_themes: int = 8,
) -> DataFrame:
    """Build ad library search keywords from the base keywords and the shop's highest-spend themes.

    Each theme maps to the comma-separated keywords of the first rule whose pattern is a substring of its name.
    """
    theme = col("appeal_tag")
    keywords_csv = first_match(
        (theme.contains(rule.pattern), rule.label) for rule in keyword_rules
    ).cast("string")
    theme_keywords_df = (
        own_tags.join(
            aggregate_ad_totals(
                insights, DateRange.through_today(run_date, lookback_days)
            ),
            "ad_id",
        )
        .withColumn("appeal_tag", explode("appeal_tags"))
        .groupBy(theme)
        .agg(*sum_columns("spend_krw"))
        .orderBy(desc_rounded("spend_krw"), theme)
        .limit(top_themes)
        .select(
            *alias_columns(keyword=explode(split(keywords_csv, ",")), fixed=lit(False))
        )
    )
    base_keyword_array = lit([rule.label for rule in base_keywords]).cast(
        "array<string>"
    )
    base_keywords_df = own_tags.sparkSession.tvf.explode(base_keyword_array).select(
        *alias_columns(keyword="col", fixed=lit(True))
    )
    source_flags = alias_columns(
        is_base=bool_or("fixed"), from_appeal=~bool_and("fixed")
    )
    return (
        theme_keywords_df.unionByName(base_keywords_df)
        .groupBy("keyword")
        .agg(*source_flags)
    )


def build_landing_capture_queue(
    graded_ads: DataFrame, stored_files: DataFrame, size: int = 50
) -> DataFrame:
    """Return the longest-running winners that have a URL but no screenshot yet, with the URLs to try.

    The top ``size`` ads are selected before captured ads are filtered out, so the queue empties once they are done.
    """
    url_columns = ["landing_url", "snapshot_url"]
    ads_with_url = graded_ads.dropna(subset="ad_id").dropna("all", subset=url_columns)
    winners = ads_with_url.filter(col("winner_grade").isin(*WINNING_GRADES))
    longest_running = get_top_n(
        winners,
        [desc("running_days"), *map(asc_nulls_last, ("ad_id", *url_columns))],
        size,
    )
    target_urls = F.filter(array(*url_columns), lambda url: url.startswith("http"))
    pending = _filter_missing_files(longest_running, stored_files, "landings/%s.png")
    return pending.select(
        "place", "ad_id", "running_days", target_urls.alias("targets")
    )


def image_download_queue(catalog: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the shop's ads with no stored image yet. Images are downloaded because the platform's URLs expire."""
    return _filter_missing_files(
        catalog.select("ad_id", "image_url").dropna(), stored_files, "creatives/%s.jpg"
    )
