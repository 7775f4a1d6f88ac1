"""Parse raw search-ad responses, enrich them with names from the account hierarchy, and overwrite date ranges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    from_json,
    lit,
    when,
)

from martloom.functions.columns import (
    prevent_inlining,
    alias_columns,
    fill_null,
    or_zero,
    sum_columns,
)
from martloom.functions.parsing import parse_date, parse_json_number, parse_json_object
from martloom.functions.ratios import ratio
from martloom.functions.rules import first_match
from martloom.functions.text import first_non_empty
from martloom.operators.joins import join_lookup
from martloom.sources import schemas

ROW_LEVELS = {"campaign_daily": "campaign", "keyword_total": "keyword"}
UNNAMED = "(unnamed)"

_ROW_COLUMNS = [name for name in schemas.SEARCH_STATS.names if name != "device"]
# Maps each metric to its API field. Despite its name, salesAmt is the cost of the clicks.
_METRIC_FIELDS = {
    "impressions": "impCnt",
    "clicks": "clkCnt",
    "cost_krw": "salesAmt",
    "conversions": "purchaseCcnt",
    "conversion_value": "purchaseConvAmt",
    "ctr": "ctr",
    "cpc": "cpc",
    "avg_rank": "avgRnk",
}


def _parse_metrics(**fallbacks: str) -> dict[str, Column]:
    """Parse typed metrics from the response element ``item``. Missing or non-numeric values become 0."""
    metrics = {}
    for name, field in _METRIC_FIELDS.items():
        raw_value = (
            coalesce(f"item.{field}", f"item.{fallbacks[name]}")
            if name in fallbacks
            else f"item.{field}"
        )
        metrics[name] = or_zero(
            parse_json_number(
                raw_value, schemas.SEARCH_STATS[name].dataType.simpleString()
            )
        )
    return metrics


def _explode_items(reports: DataFrame, payload: Column) -> DataFrame:
    """Explode each payload's data array into one ``item`` per row. Non-object elements yield null fields."""
    elements = reports.withColumn(
        "item", explode(parse_json_object(payload, schemas.SEARCH_PAYLOAD)["data"])
    )
    return elements.withColumn(
        "item", prevent_inlining(from_json("item", schemas.SEARCH_ITEM))
    )


def _select_campaigns(entities: DataFrame) -> DataFrame:
    return entities.filter(col("entity_type") == "campaign").select(
        "brand",
        "customer_id",
        *alias_columns(campaign_id="entity_id", campaign_name="name"),
        "campaign_type",
    )


def _select_adgroups(entities: DataFrame) -> DataFrame:
    """Return the ad groups of known campaigns, joined with their campaign columns."""
    adgroup_entities = entities.filter(col("entity_type") == "adgroup")
    adgroups = adgroup_entities.select(
        *alias_columns(
            campaign_id="parent_id", adgroup_id="entity_id", adgroup_name="name"
        )
    )
    return adgroups.join(_select_campaigns(entities), "campaign_id")


def _select_keywords(entities: DataFrame) -> DataFrame:
    """Return the keywords of known ad groups, joined with their ad group and campaign columns."""
    keywords = entities.filter(col("entity_type") == "keyword").select(
        *alias_columns(
            adgroup_id="parent_id",
            keyword_id="entity_id",
            keyword="name",
            keyword_status="status",
        ),
        "bid_amt",
    )
    return keywords.join(_select_adgroups(entities), "adgroup_id")


def _filter_stats_responses(reports: DataFrame) -> DataFrame:
    return reports.filter(col("report").isin(*ROW_LEVELS))


def find_invalid_responses(reports: DataFrame) -> DataFrame:
    """Return statistics responses with no data array: truncated payloads, invalid JSON or error messages."""
    body = col("body")
    reason = first_match(
        [
            (body.isNull(), "not a complete JSON object"),
            (body["data"].isNull(), "no data list"),
        ]
    )
    return (
        _filter_stats_responses(reports)
        .withColumn(
            "body",
            prevent_inlining(parse_json_object("payload", schemas.SEARCH_PAYLOAD)),
        )
        .select(
            "report_id",
            "fetched_at",
            "report",
            "entity_id",
            reason.alias("reject_reason"),
            "payload",
        )
        .dropna(subset="reject_reason")
    )


def search_report_rows(reports: DataFrame, entities: DataFrame) -> DataFrame:
    """Parse valid responses for known campaigns and keywords into one row per data element.

    ``row_level`` identifies the grain: one campaign per day, or one keyword's total for the whole period, dated at
    the period start. The grains overlap, so filter on it before aggregating to avoid double counting.
    """
    campaigns = _select_campaigns(entities).withColumns(
        {"entity_id": col("campaign_id"), "row_level": lit("campaign")}
    )
    keywords = _select_keywords(entities).withColumns(
        {"entity_id": col("keyword_id"), "row_level": lit("keyword")}
    )
    entity_lookup = (
        keywords.fillna({"adgroup_name": UNNAMED})
        .unionByName(campaigns, allowMissingColumns=True)
        .fillna({"campaign_name": UNNAMED, "campaign_type": "UNKNOWN", "bid_amt": 0.0})
        .fillna("")
    )
    row_level = first_match(
        (col("report") == report, level) for report, level in ROW_LEVELS.items()
    )
    event_date = when(row_level == "campaign", parse_date("item.dateStart")).otherwise(
        col("period_start")
    )
    items = (
        _explode_items(_filter_stats_responses(reports), col("payload"))
        .select(
            "report_id",
            "fetched_at",
            "entity_id",
            *alias_columns(
                _parse_metrics(), row_level=row_level, event_date=event_date
            ),
        )
        .dropna(subset="event_date")
    )
    enriched_items = join_lookup(
        items, entity_lookup, ["row_level", "entity_id"], "inner"
    )
    return enriched_items.select("report_id", "fetched_at", "row_level", *_ROW_COLUMNS)


def shopping_search_terms(reports: DataFrame, entities: DataFrame) -> DataFrame:
    """Parse the search terms that led to shopping-ad clicks into the search statistics layout.

    The API returns either a bare array or an object wrapping one, and uses two names for several fields.
    """
    payload = col("payload")
    is_array = payload.rlike(r"(?s)^\s*\[.*\]\s*\z")
    normalized_payload = when(
        is_array, format_string('{"data":%s}', payload)
    ).otherwise(payload)
    term_columns = alias_columns(
        adgroup_id="entity_id",
        event_date=coalesce(parse_date("item.date"), "period_end"),
        keyword_id=fill_null("item.nccKeywordId", ""),
        keyword=first_non_empty("item.searchKeyword", "item.keyword"),
        keyword_status=lit("SEARCH_KW"),
        bid_amt=lit(0.0),
    )
    terms = (
        _explode_items(
            reports.filter(col("report") == "shopping_terms"), normalized_payload
        )
        .select(
            "report_id",
            *term_columns,
            *alias_columns(
                _parse_metrics(conversions="ccnt", conversion_value="convAmt")
            ),
        )
        .dropna(subset="keyword")
    )
    adgroups = (
        _select_adgroups(entities).filter(col("campaign_type") == "SHOPPING").fillna("")
    )
    return join_lookup(terms, adgroups, ["adgroup_id"], "inner").select(
        "report_id", *_ROW_COLUMNS
    )


def get_fetch_ranges(stats: DataFrame) -> DataFrame:
    """Return overwrite ranges for ``search_report_rows`` rows: each fetch's full date span, for each of its brands."""
    per_brand = stats.groupBy("fetched_at", "brand").agg(
        *alias_columns(first=F.min("event_date"), last=F.max("event_date"))
    )
    fetch_window = Window.partitionBy("fetched_at")
    return per_brand.select(
        *alias_columns(range_fetched_at="fetched_at", range_brand="brand"),
        *alias_columns(
            range_first=F.min("first").over(fetch_window),
            range_last=F.max("last").over(fetch_window),
        ),
    )


def replace_ranges(
    stored: DataFrame, incoming: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Overwrite each fetch's range in the stored statistics with its rows, as if the fetches were applied in order.

    A row is kept if and only if no later fetch covers its brand and date, and stored rows are older than all
    fetches. A single anti join therefore handles any number of fetches.
    """
    is_superseded = (
        (col("brand") == col("range_brand"))
        & col("event_date").between(col("range_first"), col("range_last"))
        & (col("fetched_at").isNull() | (col("fetched_at") < col("range_fetched_at")))
    )
    candidates = stored.unionByName(incoming, allowMissingColumns=True)
    return candidates.join(ranges, is_superseded, "left_anti").select(*stored.columns)


def summarize_search_load(stats: DataFrame) -> DataFrame:
    """Aggregate loaded rows by fetch and brand for reconciliation against the platform's totals."""
    metrics = sum_columns(
        "impressions", "clicks", "cost_krw", "conversions", revenue="conversion_value"
    )
    totals = stats.groupBy("fetched_at", "brand").agg(
        count("*").alias("row_count"), *metrics
    )
    return totals.withColumn("roas", or_zero(ratio("revenue", "cost_krw")))
