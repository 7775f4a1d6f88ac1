"""Last-touch attribution of purchases to social ads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    from_utc_timestamp,
    isnotnull,
    when,
)

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import utc_midnight
from martloom.operators.social.delivery import filter_breakdown, is_from_social_ad
from martloom.operators.timelines import as_of_join
from martloom.operators.web.sessions import USER_COLUMN, is_event
from martloom.settings import SHOP_TIME_ZONE
from martloom.sources.scratch import materialize

TOUCH_LOOKBACK_HOURS = 720
DELIVERY_LOOKBACK_DAYS = 7


def find_last_ad_touches(
    events: DataFrame, lookback_hours: float = TOUCH_LOOKBACK_HOURS
) -> DataFrame:
    """Return every purchase with the ad ID and time of the user's latest ad touch within ``lookback_hours``.

    The touch may be the purchase event itself. Timestamp ties are broken by the smallest ad ID.
    """
    ad_id = when(is_from_social_ad(), col("utm_content"))
    columns = (
        USER_COLUMN,
        "event_time",
        "transaction_id",
        *alias_columns(revenue="revenue_krw", bought=is_event("purchase"), ad_id=ad_id),
    )
    relevant_events = materialize(
        events.select(*columns).filter(col("bought") | isnotnull("ad_id"))
    )
    purchases = relevant_events.filter("bought").select(
        USER_COLUMN,
        *alias_columns(purchased_at="event_time"),
        "transaction_id",
        "revenue"
    )
    touches = relevant_events.dropna(subset="ad_id").select(
        USER_COLUMN, "ad_id", *alias_columns(touched_at="event_time")
    )
    return as_of_join(
        purchases,
        touches,
        [USER_COLUMN],
        "purchased_at",
        "touched_at",
        timedelta(hours=lookback_hours),
    )


def with_earlier_delivery(
    purchases: DataFrame,
    insights: DataFrame,
    lookback_days: int = DELIVERY_LOOKBACK_DAYS,
    time_zone: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Add the ad's metrics from its latest delivery date in the ``lookback_days`` before the purchase date."""
    aggregates = *sum_columns("impressions", "clicks", "spend_krw"), avg(
        "frequency"
    ).alias("frequency")
    daily_delivery = (
        filter_breakdown(insights, "base")
        .groupBy("ad_id", *alias_columns(delivery_date="event_date"))
        .agg(*aggregates)
    )
    # Daily metrics are available once the day ends. Joining on local timestamps splits a hot ad by hour to limit skew.
    local_purchase_time = from_utc_timestamp("purchased_at", time_zone)
    available_at = utc_midnight(date_add("delivery_date", 1))
    return as_of_join(
        purchases,
        daily_delivery,
        ["ad_id"],
        local_purchase_time,
        available_at,
        timedelta(lookback_days, microseconds=-1),
    )
