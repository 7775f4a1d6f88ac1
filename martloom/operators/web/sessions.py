"""Aggregation helpers for events, sessions and users.

Every web mart aggregates events to one row per session before counting users and sessions. The first stage benefits
from map-side aggregation and reduces skew by spreading a shared browser id across its sessions. The distinct counts
in the second stage then process far fewer rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from martloom.functions.columns import (
    alias_columns,
    or_zero,
    sum_columns,
    sum_if_or_zero,
)
from martloom.functions.ratios import percent, ratio, rounded

USER_COLUMN = "user_pseudo_id"
SESSION_KEY = (USER_COLUMN, "session_id")
CHANNEL_KEY = ("source", "medium", "campaign")

SHOPPING_STEPS = ("pdp_views", "add_to_carts", "checkouts", "purchases")
SALES_MEASURES = ("add_to_carts", "purchases", "revenue")
_COUNTED_EVENTS = {
    "page_views": "page_view",
    "pdp_views": "view_item",
    "add_to_carts": "add_to_cart",
    "checkouts": "begin_checkout",
    "purchases": "purchase",
}


def is_event(*names: str) -> Column:
    return col("event_name").isin(*names)


def event_counts(*measures: str) -> dict[str, Column]:
    """Return a count expression for each measure's event, such as ``view_item`` for ``pdp_views``."""
    return {
        measure: count_if(is_event(_COUNTED_EVENTS[measure])) for measure in measures
    }


def sum_over_purchases(amount_column: str) -> Column:
    """Sum a column over purchase events."""
    return sum_if_or_zero(is_event("purchase"), amount_column)


def any_event(condition: Column) -> Column:
    """Return whether any event in the group matches the condition. The result is never null."""
    return count_if(condition) > 0


def aggregate_sessions(
    events: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate events by ``keys``, user id and session id. Null ids are grouped together."""
    return events.groupBy(*keys, *SESSION_KEY).agg(*alias_columns(measures))


def count_identified_sessions() -> Column:
    """Count ``aggregate_sessions`` rows where both the user id and session id are non-null."""
    return count_if(col(USER_COLUMN).isNotNull() & col("session_id").isNotNull())


def count_distinct_session_ids() -> Column:
    """Count distinct session ids. An id shared by several users counts as one session."""
    return count_distinct("session_id")


def aggregate_audience(
    sessions: DataFrame, keys: Sequence[str], session_count: Column, *aggregates: Column
) -> DataFrame:
    """Group ``aggregate_sessions`` output by ``keys``, computing ``users``, ``sessions`` and any extra aggregates."""
    return sessions.groupBy(*keys).agg(
        *alias_columns(users=count_distinct(USER_COLUMN), sessions=session_count),
        *aggregates
    )


def event_measures(revenue_column: str) -> dict[str, Column]:
    """Return per-event measures: a 0/1 indicator for each shopping step, and ``revenue`` from ``revenue_column``."""
    step_indicators = {
        step: is_event(_COUNTED_EVENTS[step]).cast("long") for step in SHOPPING_STEPS
    }
    return step_indicators | {"revenue": purchase_amount_or_zero(revenue_column)}


def purchase_amount_or_zero(amount_column: str) -> Column:
    return or_zero(when(is_event("purchase"), col(amount_column)))


def preaggregate_facts(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Reduce the row count by grouping on all non-measure columns and summing the measures."""
    return facts.groupBy(*facts.drop(*measures).columns).agg(*sum_columns(*measures))


def aggregate_traffic(
    facts: DataFrame,
    keys: Sequence[str],
    session_count: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Count users and sessions and sum measures by ``keys``, from event-level or pre-aggregated facts."""
    return aggregate_audience(
        preaggregate_facts(facts.select(*keys, *SESSION_KEY, *measures), measures),
        keys,
        session_count,
        *sum_columns(*measures)
    )


def select_visits_and_purchases(
    events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the events and columns needed for cohorts, buyer scores and attribution, plus ``extra_columns``."""
    columns = (
        USER_COLUMN,
        "event_name",
        "event_time",
        "local_date",
        *CHANNEL_KEY,
        "revenue_usd",
    )
    return events.filter(is_event("session_start", "purchase")).select(
        *columns, *extra_columns
    )


def sales_rates() -> dict[str, Column]:
    """Return rounded revenue, user conversion rate and average order value, computed from unrounded totals."""
    return {
        "revenue": rounded("revenue", 2),
        "cvr_user_pct": rounded(percent("purchases", "users"), 3),
        "aov": rounded(ratio("revenue", "purchases"), 2),
    }
