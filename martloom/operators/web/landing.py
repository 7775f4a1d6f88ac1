"""Session engagement and conversion metrics by landing page."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    grouping,
    inline,
    least,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from martloom.functions.columns import alias_columns, or_zero, sum_if, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.ratios import percent, ratio, rounded, round_for_comparison
from martloom.functions.rules import first_match, make_struct
from martloom.functions.text import first_non_empty
from martloom.operators.metrics import aggregate_levels
from martloom.operators.ranking import top_entry
from martloom.operators.web.sessions import (
    SESSION_KEY,
    SHOPPING_STEPS,
    USER_COLUMN,
    event_counts,
    is_event,
    aggregate_sessions,
    sum_over_purchases,
)
from martloom.sources.tables import is_in_final_shards

PAGE_DAY_KEY = ("event_date", "landing_url")
SCROLL_DEPTHS = (10, 25, 50, 75, 90, 100)
# This depth comes from the standard scroll event; the site's custom tags report the others as "N% Scroll".
STANDARD_SCROLL_DEPTH = 90

SCROLL_FUNNEL = {
    "entry": "sessions",
    **{f"scroll_{depth}": f"scroll_{depth}_sessions" for depth in (25, 50, 75, 90)},
    "cart": "add_to_carts",
    "checkout": "checkouts",
    "purchase": "purchases",
}


@dataclass(frozen=True)
class PageThresholds:
    """(GOOD, WARN) thresholds per metric: upper bounds for bounce rate, lower bounds for the rest."""

    seconds: tuple[float, float] = (30, 10)
    cvr_pct: tuple[float, float] = (1, 0.3)
    scroll_pct: tuple[float, float] = (50, 30)
    bounce_pct: tuple[float, float] = (40, 70)


def _scroll_depth() -> Column:
    def is_scroll_event(depth: int) -> Column:
        if depth == STANDARD_SCROLL_DEPTH:
            return is_event("scroll") & (col("percent_scrolled") == depth)
        return is_event(f"{depth}% Scroll")

    return first_match(((is_scroll_event(depth), depth) for depth in SCROLL_DEPTHS), 0)


def build_landing_sessions(
    events: DataFrame, run_date: date, days: int = 60, quick_exit_seconds: int = 10
) -> DataFrame:
    """Return one row per date and session with at least one page view.

    The landing URL is that of the earliest page view, with the query string removed.
    """
    recent_events = events.filter(
        is_in_final_shards(DateRange.through_today(run_date, days))
    )
    measures = event_counts("page_views", *SHOPPING_STEPS) | {
        "entry": F.min(
            when(is_event("page_view"), struct("event_time", "page_location"))
        ),
        "seconds": or_zero(F.sum("engagement_time_msec")) / 1000,
        "depth": F.max(_scroll_depth()),
        "revenue": sum_over_purchases("revenue_krw"),
        "content": F.min("utm_content"),
    }
    sessions = aggregate_sessions(
        recent_events.dropna(subset=[*SESSION_KEY, "page_location"]),
        ["event_date"],
        measures,
    )
    derived_columns = {
        "landing_url": substring_index("entry.page_location", "?", 1),
        "quick_exit": col("seconds") < quick_exit_seconds,
        "bounced": col("page_views") == 1,
    }
    return (
        sessions.filter(col("page_views") > 0)
        .withColumns(derived_columns)
        .drop("entry")
    )


def landing_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate engagement, scroll depth, sales and top ad content per date and page from ``build_landing_sessions``.

    The distinct user count and the most frequent content each need a finer-grained aggregation first. Grouping sets
    compute both in one pass without collecting a page's users or content values in memory.
    """
    totals = {
        "quick_exit_sessions": count_if("quick_exit"),
        "bounce_sessions": count_if("bounced"),
        **{
            f"scroll_{depth}_sessions": count_if(col("depth") >= depth)
            for depth in SCROLL_DEPTHS
        },
        **{name: F.sum(name) for name in (*SHOPPING_STEPS, "revenue")},
    }
    measures = totals | {
        "sessions": count("*"),
        "seconds": F.sum("seconds"),
        "depth": F.sum("depth"),
    }
    subtotals = sessions.groupingSets(
        [[*PAGE_DAY_KEY, USER_COLUMN], [*PAGE_DAY_KEY, "content"]],
        *PAGE_DAY_KEY,
        USER_COLUMN,
        "content",
    ).agg(*alias_columns(measures, by_content=grouping(USER_COLUMN) == 1))
    pages = subtotals.groupBy(*PAGE_DAY_KEY).agg(
        *alias_columns({name: sum_if(col("by_content"), name) for name in measures}),
        count(USER_COLUMN).alias("users"),
        top_entry("content", when(col("content").isNotNull(), col("sessions"))).alias(
            "commonest"
        ),
    )
    return pages.select(
        *PAGE_DAY_KEY,
        first_non_empty(
            regexp_extract("landing_url", r"(?s)https?://[^/]+(.*)", 1)
        ).alias("landing_path"),
        "sessions",
        "users",
        rounded(ratio("seconds", "sessions"), 1).alias("avg_engagement_sec"),
        rounded(ratio("depth", "sessions"), 1).alias("avg_scroll_pct"),
        *totals,
        *alias_columns(
            session_cvr_pct=percent("purchases", "sessions"),
            top_utm_content="commonest.name",
        ),
    )


def landing_rates(performance: DataFrame) -> DataFrame:
    """Convert ``landing_performance`` counts to rates, so pages with different traffic volumes are comparable."""
    rate_numerators = {
        "bounce_rate_pct": "bounce_sessions",
        "quick_exit_rate_pct": "quick_exit_sessions",
        **{f"reach_{depth}_pct": f"scroll_{depth}_sessions" for depth in SCROLL_DEPTHS},
        "atc_rate_pct": "add_to_carts",
        "checkout_rate_pct": "checkouts",
    }
    return performance.select(
        *PAGE_DAY_KEY,
        "sessions",
        *alias_columns(
            {
                name: percent(count_column, "sessions")
                for name, count_column in rate_numerators.items()
            },
            cart_conversion_pct=percent("purchases", "add_to_carts"),
            revenue_per_session=ratio("revenue", "sessions"),
            aov=ratio("revenue", "purchases"),
        ),
    )


def approx_landing_top_content(
    sessions: DataFrame, max_items_tracked: int = 1000
) -> DataFrame:
    """Estimate the most frequent ad content per date and page with a frequent-items sketch, saving a shuffle.

    Counts are exact for up to ``max_items_tracked`` distinct values. Beyond that, the error at the default setting is
    under 0.4% of tagged sessions. If the sketch returns no item, every count is within that error bound, so any value
    is an acceptable fallback.
    """
    sketch = expr(
        f"approx_top_k(content, 1, {max_items_tracked:d}) FILTER (WHERE content IS NOT NULL)"
    )
    pages = sessions.groupBy(*PAGE_DAY_KEY).agg(
        *alias_columns(
            sessions=count("*"),
            tagged_sessions=count("content"),
            top=get(sketch, 0),
            any=F.min("content"),
        )
    )
    return pages.select(
        *(*PAGE_DAY_KEY, "sessions", "tagged_sessions"),
        coalesce("top.item", "any").alias("top_utm_content"),
        coalesce("top.count", least("tagged_sessions", lit(1))).alias("top_sessions"),
    )


def _filter_recent_pages(df: DataFrame, run_date: date, days: int) -> DataFrame:
    return df.filter(
        DateRange.since(run_date, days).holds() & (col("landing_url") != "")
    )


def landing_scorecard(
    sessions: DataFrame,
    run_date: date,
    days: int = 7,
    min_sessions: int = 10,
    thresholds: PageThresholds = PageThresholds(),
) -> DataFrame:
    """Rate each page and the whole site as GOOD, WARN or BAD on engagement, conversion, scroll depth and bounce rate.

    Expects ``build_landing_sessions`` output. Pages below ``min_sessions`` count only toward the site-wide row.
    """
    session_count = count("*")
    metrics = alias_columns(
        sessions=session_count,
        purchases=F.sum("purchases"),
        revenue=F.sum("revenue"),
        avg_engagement_sec=avg("seconds"),
        avg_scroll_pct=avg("depth"),
        bounce_rate_pct=percent(count_if("bounced"), session_count),
        quick_exit_rate_pct=percent(count_if("quick_exit"), session_count),
        atc_rate_pct=percent(F.sum("add_to_carts"), session_count),
        cvr_pct=percent(F.sum("purchases"), session_count),
        aov=or_zero(ratio(F.sum("revenue"), F.sum("purchases"))),
    )
    levels = {"page": ["landing_url"], "overall": []}
    aggregated = aggregate_levels(
        _filter_recent_pages(sessions, run_date, days), levels, metrics
    )

    def assign_band(metric: str, compare: Callable, good: float, warn: float) -> Column:
        return first_match(
            [
                (compare(round_for_comparison(metric), good), "GOOD"),
                (compare(round_for_comparison(metric), warn), "WARN"),
            ],
            "BAD",
        )

    return aggregated.filter(
        (col("level") == "overall") | (col("sessions") >= min_sessions)
    ).withColumns(
        {
            "engagement_band": assign_band(
                "avg_engagement_sec", ge, *thresholds.seconds
            ),
            "cvr_band": assign_band("cvr_pct", ge, *thresholds.cvr_pct),
            "scroll_band": assign_band("avg_scroll_pct", ge, *thresholds.scroll_pct),
            "bounce_band": assign_band("bounce_rate_pct", le, *thresholds.bounce_pct),
        }
    )


def landing_scroll_funnel(
    performance: DataFrame, run_date: date, days: int = 7
) -> DataFrame:
    """Build an eight-step entry-to-purchase funnel per page from ``landing_performance`` output.

    The last three steps count events rather than sessions.
    """
    steps = [
        make_struct(
            step_number=number,
            step_name=name,
            step_count=col(count_column),
            pct_of_sessions=percent(count_column, "sessions"),
        )
        for number, (name, count_column) in enumerate(SCROLL_FUNNEL.items(), 1)
    ]
    pages = (
        _filter_recent_pages(performance, run_date, days)
        .groupBy("landing_url")
        .agg(*sum_columns(*SCROLL_FUNNEL.values()))
    )
    return pages.select("landing_url", inline(array(*steps)))
