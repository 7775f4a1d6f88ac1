"""Parse and validate raw social-ad reports and merge them into the daily spend table.

The ``parse_`` functions keep every record. Invalid records get a ``reject_reason`` and retain their ``payload``, so a
single pass over the JSON feeds both the table and the rejects. ``passthrough_columns`` are left unchanged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    desc_nulls_last,
    get,
    isnull,
    lit,
    try_add,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from martloom.functions.columns import (
    ColumnOrName,
    prevent_inlining,
    alias_columns,
    fill_null,
)
from martloom.functions.dates import DateRange
from martloom.functions.parsing import parse_date, parse_json_object, parse_number
from martloom.functions.rules import first_match
from martloom.functions.text import first_non_empty, is_blank
from martloom.operators.ingest.creatives import UTM_DEFAULTS
from martloom.operators.joins import join_lookup
from martloom.settings import KRW_PER_USD
from martloom.sources import schemas

PLATFORM = "meta"
BREAKDOWNS = ("base", "demo", "placement", "region")
SPEND_KEY = ("event_date", "platform", "ad_id")
# Identify a row's source record; the highest version takes precedence.
VERSION_COLUMNS = ("fetched_at", "report_id")

# The platform's purchase action types. The spend table sums all three; the insight tables use one of two.
PIXEL_PURCHASE = "offsite_conversion.fb_pixel_purchase"
SUMMED_PURCHASE_ACTIONS = ("purchase", "omni_purchase", PIXEL_PURCHASE)
PREFERRED_PURCHASE_ACTIONS = (PIXEL_PURCHASE, "onsite_web_purchase")

_MONEY_TYPE = schemas.MONEY.simpleString()
# One digit less precision than the stored type, so that adding two amounts preserves all nine decimal places.
_MONEY_SUM_TYPE = "decimal(37,9)"


def _parse_number(column: ColumnOrName, data_type: str) -> Column:
    """Parse a number, returning 0 if it is missing or blank and null if it is invalid."""
    return when(is_blank(column), lit(0).cast(data_type)).otherwise(
        parse_number(column, data_type)
    )


def _sum_action_values(
    actions: ColumnOrName, parse_value: Callable[[Column], Column], data_type: str
) -> Column:
    """Sum action values parsed by ``parse_value``. Return 0 for a null array and null if any parsed value is null."""

    def add_action(acc: Column, action: Column) -> Column:
        return try_add(acc, parse_value(action["value"])).try_cast(data_type)

    zero = lit(0).cast(data_type)
    return when(isnull(actions), zero).otherwise(aggregate(actions, zero, add_action))


def _parse_and_validate(
    records: DataFrame,
    schema: StructType,
    dimensions: Mapping,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Parse each payload into ``body``, select the given columns and set ``reject_reason`` to the first failed check."""
    reject_rules = [
        (col("unreadable"), "not a complete JSON object"),
        (is_blank("ad_id"), "no ad_id"),
        (col("event_date").isNull(), "no valid date_start"),
        *((col(name).isNull(), f"{name} is not a number") for name in metrics),
    ]
    base_columns = alias_columns(
        unreadable=col("body").isNull(),
        ad_id="body.ad_id",
        event_date=parse_date("body.date_start"),
    )
    return (
        records.withColumn(
            "body", prevent_inlining(parse_json_object("payload", schema))
        )
        .select(
            *VERSION_COLUMNS,
            "report",
            "payload",
            *base_columns,
            *alias_columns(dimensions),
            *alias_columns(metrics),
        )
        .withColumn("reject_reason", first_match(reject_rules))
        .withColumn("payload", when(col("reject_reason").isNotNull(), col("payload")))
        .drop("unreadable")
    )


def build_fetch_id() -> Column:
    """Build an id from a record's report type and fetch time that is safe to use as a directory name."""
    return concat_ws("-", "report", unix_micros("fetched_at"))


def filter_accepted(
    parsed: DataFrame, date_range: DateRange = DateRange()
) -> DataFrame:
    return parsed.filter(col("reject_reason").isNull() & date_range.holds()).drop(
        "reject_reason", "payload"
    )


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reject_reason").isNotNull()).select(
        *VERSION_COLUMNS, "report", "reject_reason", "payload"
    )


def parse_spend_reports(
    reports: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate spend records. Invalid purchase values are skipped without rejecting the record."""

    def sum_purchases(actions: str, data_type: str) -> Column:
        purchases = F.filter(
            actions, lambda action: action["action_type"].isin(*SUMMED_PURCHASE_ACTIONS)
        )
        zero = lit(0).cast(data_type)
        return _sum_action_values(
            purchases,
            lambda value: coalesce(parse_number(value, data_type), zero),
            data_type,
        )

    entity_fields = (
        "account_id",
        "account_name",
        "campaign_id",
        "campaign_name",
        "adset_id",
        "adset_name",
        "ad_name",
    )
    metrics = {
        "impressions": _parse_number("body.impressions", "bigint"),
        "clicks": _parse_number("body.clicks", "bigint"),
        "spend": _parse_number("body.spend", _MONEY_TYPE),
        "platform_conversions": sum_purchases("body.actions", "bigint"),
        "platform_revenue": sum_purchases("body.action_values", _MONEY_SUM_TYPE).cast(
            _MONEY_TYPE
        ),
    }
    dimensions = {name: fill_null(f"body.{name}", "") for name in entity_fields} | {
        name: name for name in passthrough_columns
    }
    return _parse_and_validate(
        reports.filter(col("report") == "spend"),
        schemas.SPEND_PAYLOAD,
        dimensions,
        metrics,
    )


def _deduplicate_spend(df: DataFrame, *order_by: str) -> DataFrame:
    """Keep the latest row per spend key. Each task drops its older rows first, so local duplicates are not shuffled."""
    row_number = F.row_number().over(
        Window.partitionBy(*SPEND_KEY).orderBy(*map(desc_nulls_last, order_by))
    )
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def build_spend_rows(records: DataFrame, utm_map: DataFrame) -> DataFrame:
    """Build spend rows with UTM tags and version columns from the latest accepted record per ad and day."""
    latest = _deduplicate_spend(
        records.withColumn("platform", lit(PLATFORM)), *VERSION_COLUMNS
    )
    fallbacks = {key: lit(default) for key, default in UTM_DEFAULTS.items()} | {
        "utm_campaign": col("campaign_name")
    }
    return (
        latest.join(utm_map, "ad_id", "left")
        .withColumns(
            {
                key: coalesce(first_non_empty(key), default)
                for key, default in fallbacks.items()
            }
        )
        .withColumns(
            {
                "spend_krw": col("spend"),
                "spend_original": col("spend"),
                "currency": lit("KRW"),
            }
        )
        .withColumn("loaded_at", current_timestamp())
        .select(*schemas.AD_SPEND.names, *VERSION_COLUMNS)
    )


def with_default_version(ad_spend: DataFrame) -> DataFrame:
    """Add null version columns to spend rows with no known source record, so any incoming record replaces them."""
    return ad_spend.withColumns(
        {
            name: lit(None).cast(schemas.SOCIAL_REPORTS[name].dataType)
            for name in VERSION_COLUMNS
        }
    )


def merge_spend(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``build_spend_rows`` output, keeping the latest version per key so late or replayed batches are safe."""
    combined = stored.withColumn("incoming", lit(False)).unionByName(
        incoming.withColumn("incoming", lit(True))
    )
    return _deduplicate_spend(combined, *VERSION_COLUMNS, "incoming").drop("incoming")


def get_latest_insight_fetches(reports: DataFrame) -> DataFrame:
    """Return the records from the latest fetch of each breakdown."""
    insights = reports.filter(col("report").isin(*BREAKDOWNS))
    latest_per_breakdown = insights.groupBy("report").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return insights.join(
        broadcast(latest_per_breakdown), ["report", "fetched_at"], "left_semi"
    )


def parse_insight_reports(
    reports: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate insight records. An invalid number rejects a record only if that value is used."""

    def get_action_value(actions: str, *action_types: str) -> Column:
        """Return the value of the first matching action, trying ``action_types`` in priority order."""
        positions = (
            array_position(f"body.{actions}.action_type", action_type)
            for action_type in action_types
        )
        position = coalesce(*(when(position > 0, position) for position in positions))
        return get(f"body.{actions}.value", position.cast("int") - 1)

    def sum_video_actions(metric: str) -> Column:
        return _sum_action_values(
            f"body.video_{metric}_watched_actions",
            lambda value: _parse_number(value, "bigint"),
            "bigint",
        )

    count_fields = ("impressions", "reach", "clicks", "inline_link_clicks")
    funnel_actions = ("add_to_cart", "initiate_checkout", "view_content")
    metrics = {
        **{name: _parse_number(f"body.{name}", "bigint") for name in count_fields},
        **{
            name: _parse_number(f"body.{name}", "double")
            for name in ("frequency", "spend", "cpc", "cpm", "ctr")
        },
        "meta_purchases": _parse_number(
            get_action_value("actions", *PREFERRED_PURCHASE_ACTIONS), "bigint"
        ),
        "meta_purchase_value": _parse_number(
            get_action_value("action_values", *PREFERRED_PURCHASE_ACTIONS), "double"
        ),
        **{
            f"meta_{action}": _parse_number(
                get_action_value("actions", action), "bigint"
            )
            for action in funnel_actions
        },
        **{
            f"video_{quartile}": sum_video_actions(quartile)
            for quartile in ("p25", "p50", "p75", "p100")
        },
        "video_avg_watch_sec": sum_video_actions("avg_time"),
    }
    entity_fields = (
        "ad_name",
        "adset_id",
        "adset_name",
        "campaign_id",
        "campaign_name",
    )
    breakdown_fields = (
        "gender",
        "publisher_platform",
        "platform_position",
        "region",
        "country",
    )
    dimensions = {
        name: f"body.{name}" for name in (*entity_fields, *breakdown_fields)
    } | {
        "age_bracket": "body.age",
        "date_end": parse_date("body.date_stop"),
        "currency": fill_null("account_currency", "USD"),
        **{name: name for name in passthrough_columns},
    }
    return _parse_and_validate(
        reports.filter(col("report").isin(*BREAKDOWNS)),
        schemas.INSIGHT_PAYLOAD,
        dimensions,
        metrics,
    )


def build_insight_rows(
    records: DataFrame, ads: DataFrame, exchange_rate: float = KRW_PER_USD
) -> DataFrame:
    """Build insight rows in KRW from accepted records. Missing ad names are looked up in ``ads``."""
    ad_names = ads.select(*alias_columns(ad_id="id", listed_name="name")).distinct()
    krw_rate = when(col("currency") == "KRW", 1.0).otherwise(exchange_rate)
    derived = {
        "breakdown": col("report"),
        "ad_name": coalesce(first_non_empty("ad_name"), "listed_name"),
        "spend_original": col("spend"),
        "spend_krw": col("spend") * krw_rate,
        "meta_purchase_value": col("meta_purchase_value") * krw_rate,
    }
    return (
        join_lookup(records, ad_names, ["ad_id"])
        .withColumns(derived)
        .select(*VERSION_COLUMNS, *schemas.AD_INSIGHTS.names)
    )


def merge_insights(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert ``build_insight_rows`` output, replacing only the stored rows with the same breakdown, date and ad."""
    keys = ["breakdown", "event_date", "ad_id"]
    return join_lookup(
        stored, loaded.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(loaded.drop(*VERSION_COLUMNS))
