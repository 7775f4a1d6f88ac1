"""Explicit schemas for the input tables and their JSON payloads. Input schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
COUNT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(38, 9)
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_struct(*field_groups: tuple[str, DataType]) -> StructType:
    """Build a struct from (space-separated field names, data type) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in field_groups
            for name in names.split()
        ]
    )


def _build_string_struct(names: str) -> StructType:
    return _build_struct((names, STRING))


_KEY_VALUES = ArrayType(
    _build_struct(
        ("key", STRING),
        ("value", _build_struct(("string_value", STRING), ("int_value", COUNT))),
    )
)

WEB_EVENTS = _build_struct(
    ("shard event_date", STRING),
    ("event_timestamp", COUNT),
    ("event_name user_pseudo_id", STRING),
    ("user_first_touch_timestamp", COUNT),
    ("event_params user_properties", _KEY_VALUES),
    ("traffic_source", _build_string_struct("source medium name")),
    ("device", _build_string_struct("category")),
    ("geo", _build_string_struct("country region city")),
    (
        "ecommerce",
        _build_struct(
            ("purchase_revenue purchase_revenue_in_usd", DOUBLE),
            ("total_item_quantity", COUNT),
            ("transaction_id", STRING),
        ),
    ),
)

_CALL_TO_ACTION = _build_struct(
    ("type", STRING), ("value", _build_string_struct("link"))
)
_STORY_SPEC = _build_struct(
    (
        "link_data",
        _build_struct(
            ("message name description link", STRING),
            ("call_to_action", _CALL_TO_ACTION),
        ),
    ),
    (
        "video_data",
        _build_struct(
            ("message title link_description", STRING),
            ("call_to_action", _CALL_TO_ACTION),
        ),
    ),
)
_ASSET_FEED_SPEC = _build_struct(
    ("bodies titles descriptions", ArrayType(_build_string_struct("text"))),
    ("call_to_action_types", ArrayType(STRING)),
    ("link_urls", ArrayType(_build_string_struct("website_url"))),
)
_CREATIVE = _build_struct(
    ("id url_tags image_url thumbnail_url video_id body title object_type", STRING),
    ("object_story_spec", _STORY_SPEC),
    ("asset_feed_spec", _ASSET_FEED_SPEC),
)

SOCIAL_ADS = _build_struct(
    ("id name status effective_status adset_id", STRING),
    ("adset", _build_string_struct("name")),
    ("campaign_id", STRING),
    ("campaign", _build_string_struct("name")),
    ("url_tags", STRING),
    ("creative", _CREATIVE),
)

SOCIAL_REPORTS = _build_struct(
    ("report_id", COUNT),
    ("fetched_at", TIMESTAMP),
    ("report account_currency payload", STRING),
)

REPORT_LINE = _build_struct(("report_id", COUNT), ("account_currency record", STRING))

_ACTIONS = ArrayType(_build_string_struct("action_type value"))
_AD_HIERARCHY_FIELDS = "ad_id ad_name adset_id adset_name campaign_id campaign_name"

SPEND_PAYLOAD = _build_struct(
    (
        f"date_start account_id account_name {_AD_HIERARCHY_FIELDS} impressions clicks spend",
        STRING,
    ),
    ("actions action_values", _ACTIONS),
)

INSIGHT_PAYLOAD = _build_struct(
    (f"date_start date_stop {_AD_HIERARCHY_FIELDS}", STRING),
    ("impressions reach frequency clicks inline_link_clicks spend cpc cpm ctr", STRING),
    ("actions action_values video_avg_time_watched_actions", _ACTIONS),
    *((f"video_p{percent}_watched_actions", _ACTIONS) for percent in (25, 50, 75, 100)),
    ("age gender publisher_platform platform_position region country", STRING),
)

AD_SPEND = _build_struct(
    ("event_date", DATE),
    (
        "platform ad_id account_id account_name campaign_id campaign_name adset_id adset_name ad_name",
        STRING,
    ),
    ("utm_source utm_medium utm_campaign", STRING),
    ("impressions clicks", COUNT),
    ("spend_krw spend_original", MONEY),
    ("currency", STRING),
    ("platform_conversions", COUNT),
    ("platform_revenue", MONEY),
    ("loaded_at", TIMESTAMP),
)

AD_INSIGHTS = _build_struct(
    ("event_date date_end", DATE),
    (f"breakdown {_AD_HIERARCHY_FIELDS}", STRING),
    ("impressions reach", COUNT),
    ("frequency", DOUBLE),
    ("clicks inline_link_clicks", COUNT),
    ("spend_original spend_krw", DOUBLE),
    ("currency", STRING),
    ("cpc cpm ctr", DOUBLE),
    ("meta_purchases", COUNT),
    ("meta_purchase_value", DOUBLE),
    ("meta_add_to_cart meta_initiate_checkout meta_view_content", COUNT),
    ("video_p25 video_p50 video_p75 video_p100 video_avg_watch_sec", COUNT),
    ("age_bracket gender publisher_platform platform_position region country", STRING),
)

SEARCH_ENTITIES = _build_struct(
    (
        "entity_id entity_type parent_id brand customer_id name campaign_type status",
        STRING,
    ),
    ("bid_amt", DOUBLE),
)

SEARCH_REPORTS = _build_struct(
    ("report_id", COUNT),
    ("fetched_at", TIMESTAMP),
    ("period_start period_end", DATE),
    ("report entity_id payload", STRING),
)

SEARCH_ITEM = _build_struct(
    (
        "impCnt clkCnt salesAmt purchaseCcnt purchaseConvAmt ctr cpc avgRnk dateStart",
        STRING,
    ),
    ("searchKeyword keyword nccKeywordId date ccnt convAmt", STRING),
)

# Keep elements as strings and parse them individually, so a non-object element cannot invalidate the whole array.
SEARCH_PAYLOAD = _build_struct(("data", ArrayType(STRING)))

SEARCH_STATS = _build_struct(
    ("event_date", DATE),
    ("brand customer_id campaign_id campaign_name campaign_type", STRING),
    ("adgroup_id adgroup_name keyword_id keyword keyword_status", STRING),
    ("bid_amt", DOUBLE),
    ("impressions clicks", COUNT),
    ("cost_krw", DOUBLE),
    ("conversions", COUNT),
    ("conversion_value ctr cpc avg_rank", DOUBLE),
    ("device", STRING),
)

LIBRARY_HITS = _build_struct(
    ("hit_id", COUNT),
    ("fetched_at", TIMESTAMP),
    ("search_kind search_term id page_id page_name", STRING),
    (
        "ad_creation_time ad_delivery_start_time ad_delivery_stop_time ad_snapshot_url",
        STRING,
    ),
    (
        "ad_creative_bodies ad_creative_link_titles ad_creative_link_descriptions",
        ArrayType(STRING),
    ),
    ("ad_creative_link_captions publisher_platforms", ArrayType(STRING)),
    ("impressions spend", _build_string_struct("lower_bound upper_bound")),
    ("currency", STRING),
    ("target_ages", ArrayType(STRING)),
    ("target_gender", STRING),
    ("languages", ArrayType(STRING)),
)

MARKET_ADS = _build_struct(
    ("ad_id page_name search_keyword delivery_start_raw", STRING),
    ("running_days", COUNT),
    ("is_active", BooleanType()),
    ("snapshot_url landing_url image_url body_text platforms", STRING),
)

STORED_FILES = _build_struct(
    ("file_path", STRING), ("size_bytes", COUNT), ("modified_at", TIMESTAMP)
)

LOOKUP_RULES = _build_struct(("rule_id", COUNT), ("rule_set pattern label", STRING))


def _json_fields(
    strings: str, numbers: str = "", action_lists: str = ""
) -> dict[str, str]:
    """Map space-separated field names to JSON types. An action list is an array of objects with two string fields."""
    nested_fields = [
        f"{name}[].{key}"
        for name in action_lists.split()
        for key in _ACTIONS.elementType.names
    ]
    by_type = {
        "string": strings.split() + nested_fields,
        "number": numbers.split(),
        "array": action_lists.split(),
    }
    return {name: json_type for json_type, names in by_type.items() for name in names}


# Every field that the platforms document for each report, whether or not a load reads it.
_SOCIAL_FIELDS = _json_fields(
    f"date_start date_stop {_AD_HIERARCHY_FIELDS} impressions clicks spend",
    action_lists="actions action_values",
)
_INSIGHT_FIELDS = _SOCIAL_FIELDS | _json_fields(
    "reach frequency inline_link_clicks cpc cpm ctr",
    action_lists=" ".join(
        f"video_{metric}_watched_actions"
        for metric in ("p25", "p50", "p75", "p100", "avg_time")
    ),
)
_SEARCH_METRICS = "impCnt clkCnt salesAmt purchaseCcnt purchaseConvAmt ctr cpc avgRnk"
REPORT_FIELDS = {
    "spend": _SOCIAL_FIELDS | _json_fields("account_id account_name"),
    "base": _INSIGHT_FIELDS,
    "demo": _INSIGHT_FIELDS | _json_fields("age gender"),
    "placement": _INSIGHT_FIELDS | _json_fields("publisher_platform platform_position"),
    "region": _INSIGHT_FIELDS | _json_fields("region country"),
    "campaign_daily": _json_fields("dateStart dateEnd", _SEARCH_METRICS),
    "keyword_total": _json_fields("id", _SEARCH_METRICS),
    "shopping_terms": _json_fields(
        "searchKeyword keyword nccKeywordId date", f"{_SEARCH_METRICS} ccnt convAmt"
    ),
}

INPUT_TABLES = {
    "web_events": WEB_EVENTS,
    "social_ads": SOCIAL_ADS,
    "social_reports": SOCIAL_REPORTS,
    "ad_spend": AD_SPEND,
    "ad_insights": AD_INSIGHTS,
    "search_entities": SEARCH_ENTITIES,
    "search_reports": SEARCH_REPORTS,
    "search_stats": SEARCH_STATS,
    "library_hits": LIBRARY_HITS,
    "market_ads": MARKET_ADS,
    "stored_files": STORED_FILES,
    "lookup_rules": LOOKUP_RULES,
}
