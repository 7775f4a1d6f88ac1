"""Build the flattened event table that feeds all site marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, make_date, timestamp_micros

from martloom.functions.columns import alias_columns, fill_null
from martloom.functions.dates import local_date
from martloom.functions.text import UNKNOWN
from martloom.settings import SHOP_TIME_ZONE

USER_PROPERTIES = (
    "age_bracket",
    "gender",
    "affinity_category",
    "in_market_segment",
    "life_event",
)


def _get_first_entry_field(
    entries: str, key: str, field: str = "string_value"
) -> Column:
    """Return ``field`` from the first entry matching ``key`` in a key/value array.

    Unlike ``filter`` or ``explode``, a positional lookup stays in codegen and allows nested schema pruning down to
    the keys and this one field. For example, a mart that needs only the session id never reads the URLs.
    """
    return expr(
        f"get({entries}.value.{field}, int(array_position({entries}.key, '{key}')) - 1)"
    )


def parse_compact_date(column: str) -> Column:
    """Parse a yyyyMMdd string column as a date, avoiding the cost of a general date parser."""
    digits = col(column).try_cast("int")
    return make_date(
        (digits / 10_000).cast("int"), (digits / 100).cast("int") % 100, digits % 100
    )


def flatten_events(
    events: DataFrame, time_zone: str = SHOP_TIME_ZONE, missing: str | None = UNKNOWN
) -> DataFrame:
    """Flatten nested site events into one row per event.

    Each event has two dates: ``event_date`` as reported by the export, and ``local_date``, derived from its timestamp
    in ``time_zone``. Null user properties, device and location default to ``missing``. This is a single projection,
    so predicate pushdown and column pruning still work for downstream marts.
    """
    profile = {
        name: _get_first_entry_field("user_properties", name)
        for name in USER_PROPERTIES
    }
    profile |= {
        "device": "device.category",
        "country": "geo.country",
        "region": "geo.region",
    }
    event_time = timestamp_micros("event_timestamp")
    return events.select(
        "shard",
        "event_name",
        "user_pseudo_id",
        *alias_columns(
            event_time=event_time,
            first_touch_time=timestamp_micros("user_first_touch_timestamp"),
            local_date=local_date(event_time, time_zone),
            event_date=parse_compact_date("event_date"),
            session_id=_get_first_entry_field(
                "event_params", "ga_session_id", "int_value"
            ),
            engagement_time_msec=_get_first_entry_field(
                "event_params", "engagement_time_msec", "int_value"
            ),
            percent_scrolled=_get_first_entry_field(
                "event_params", "percent_scrolled", "int_value"
            ),
            page_location=_get_first_entry_field("event_params", "page_location"),
            page_referrer=_get_first_entry_field("event_params", "page_referrer"),
            utm_source=_get_first_entry_field("event_params", "source"),
            utm_medium=_get_first_entry_field("event_params", "medium"),
            utm_content=_get_first_entry_field("event_params", "content"),
            outbound=_get_first_entry_field("event_params", "outbound"),
            **{name: fill_null(value, missing) for name, value in profile.items()},
            source=fill_null("traffic_source.source", "(direct)"),
            medium=fill_null("traffic_source.medium", "(none)"),
            campaign=fill_null("traffic_source.name", "(not set)"),
            revenue_krw="ecommerce.purchase_revenue",
            revenue_usd="ecommerce.purchase_revenue_in_usd",
            units="ecommerce.total_item_quantity",
            transaction_id="ecommerce.transaction_id",
        ),
    )
