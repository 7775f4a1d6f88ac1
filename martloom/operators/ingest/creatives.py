"""Flatten the ad platform's nested list of the shop's own ads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    lit,
    lower,
    split,
    struct,
    transform,
    try_element_at,
)

from martloom.functions.columns import alias_columns, fill_null
from martloom.functions.text import first_non_empty, strip

# Defaults that site analytics assume when a social ad is missing a UTM tag.
UTM_DEFAULTS = {"utm_source": "facebook", "utm_medium": "cpc", "utm_campaign": ""}

_LINK = "creative.object_story_spec.link_data"
_VIDEO = "creative.object_story_spec.video_data"
_FEED = "creative.asset_feed_spec"


def build_creative_catalog(ads: DataFrame) -> DataFrame:
    """Flatten ads and their creatives into one row per ad.

    Plain, link, video and dynamic creatives store their copy, call to action and landing URL in different fields.
    Each column takes the first non-empty field, in that order.
    """

    def get_first_asset(feed_field: str) -> Column:
        return get(f"{_FEED}.{feed_field}", 0)

    catalog_columns = alias_columns(
        ad_id="id",
        ad_name="name",
        status="status",
        effective_status="effective_status",
        adset_id="adset_id",
        adset_name="adset.name",
        campaign_id="campaign_id",
        campaign_name="campaign.name",
        creative_id="creative.id",
        image_url=first_non_empty("creative.image_url", "creative.thumbnail_url"),
        thumbnail_url="creative.thumbnail_url",
        video_id="creative.video_id",
        object_type="creative.object_type",
        body_text=first_non_empty(
            "creative.body",
            f"{_LINK}.message",
            f"{_VIDEO}.message",
            get_first_asset("bodies.text"),
        ),
        title_text=first_non_empty(
            "creative.title",
            f"{_LINK}.name",
            f"{_VIDEO}.title",
            get_first_asset("titles.text"),
        ),
        description_text=first_non_empty(
            f"{_LINK}.description",
            f"{_VIDEO}.link_description",
            get_first_asset("descriptions.text"),
        ),
        call_to_action_type=first_non_empty(
            f"{_LINK}.call_to_action.type",
            f"{_VIDEO}.call_to_action.type",
            get_first_asset("call_to_action_types"),
        ),
        landing_url=first_non_empty(
            f"{_LINK}.link",
            f"{_LINK}.call_to_action.value.link",
            f"{_VIDEO}.call_to_action.value.link",
            get_first_asset("link_urls.website_url"),
        ),
    )
    return ads.select(*catalog_columns).dropDuplicates(["ad_id"])


def creative_coverage(catalog: DataFrame) -> DataFrame:
    """Count the ads with a body, a title and a call to action. A drop means the platform has moved these fields."""
    columns = {
        "with_body": "body_text",
        "with_title": "title_text",
        "with_call_to_action": "call_to_action_type",
    }
    return catalog.agg(
        *alias_columns(
            ads=count("*"), **{name: count(column) for name, column in columns.items()}
        )
    )


def build_ad_utm_map(ads: DataFrame) -> DataFrame:
    """Extract each ad's UTM source, medium and campaign from its URL tags, falling back to its creative's tags.

    Keys are case-insensitive, and duplicate keys resolve to the last value. Values are trimmed but not URL-decoded.
    """

    def parse_tag(raw_tag: Column) -> Column:
        parts = split(raw_tag, "=", 2)
        return struct(
            *alias_columns(key=lower(strip(get(parts, 0))), value=strip(get(parts, 1)))
        )

    def get_last_value(key: str) -> Column:
        values = F.filter(
            "tags", lambda tag: (tag["key"] == key) & tag["value"].isNotNull()
        )["value"]
        return fill_null(try_element_at(values, lit(-1)), UTM_DEFAULTS[key])

    raw_tags = split(first_non_empty("url_tags", "creative.url_tags"), "&")
    return (
        ads.select(*alias_columns(ad_id="id", tags=transform(raw_tags, parse_tag)))
        .select(
            "ad_id", *alias_columns({key: get_last_value(key) for key in UTM_DEFAULTS})
        )
        .distinct()
    )
