"""Audience demographics, interests and reach."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from martloom.functions.columns import (
    alias_columns,
    fill_null,
    or_zero,
    sum_columns,
    sum_if_or_zero,
)
from martloom.functions.dates import DateRange, week_start_date
from martloom.functions.ratios import percent, ratio, rounded
from martloom.functions.text import UNKNOWN, first_non_empty
from martloom.operators.metrics import (
    aggregate_levels,
    roll_up_metrics,
    get_standard_metrics,
)
from martloom.operators.periods import Period
from martloom.operators.ranking import get_top_n
from martloom.operators.web.sessions import (
    SALES_MEASURES,
    SESSION_KEY,
    USER_COLUMN,
    aggregate_audience,
    count_distinct_session_ids,
    event_measures,
    preaggregate_facts,
    sales_rates,
    aggregate_traffic,
)
from martloom.sources.scratch import materialize
from martloom.sources.tables import is_in_final_shards

DEMOGRAPHIC_KEYS = (
    "event_date",
    "age_bracket",
    "gender",
    "country",
    "region",
    "device",
)
INTEREST_TYPES = {
    "affinity_category": "affinity",
    "in_market_segment": "in_market",
    "life_event": "life_event",
}
DEMOGRAPHIC_GROUPINGS = {
    "age": ["age_bracket"],
    "gender": ["gender"],
    "age_gender": ["age_bracket", "gender"],
    "region": ["country", "region"],
    "overall": [],
}


def build_profile_facts(events: DataFrame, run_date: date, days: int = 30) -> DataFrame:
    """Build event-level facts over the last ``days`` days for the demographic and interest marts, with revenue in KRW."""
    recent_events = events.filter(
        is_in_final_shards(DateRange.through_yesterday(run_date, days))
    )
    return recent_events.withColumns(event_measures("revenue_krw")).select(
        *DEMOGRAPHIC_KEYS, *INTEREST_TYPES, *SESSION_KEY, *SALES_MEASURES
    )


def build_site_demographics(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_profile_facts`` output into daily traffic and sales by age, gender, location and device."""
    totals = aggregate_traffic(
        facts, DEMOGRAPHIC_KEYS, count_distinct_session_ids(), SALES_MEASURES
    )
    return totals.withColumns(sales_rates()).withColumnRenamed(
        "device", "device_category"
    )


def interest_affinity(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_profile_facts`` output into daily traffic and sales by interest.

    Each event is counted once under each of the three interest types.
    """
    interest_types = list(INTEREST_TYPES.values())
    measures = ["purchases", "revenue"]
    interests = facts.withColumnsRenamed(INTEREST_TYPES).select(
        "event_date", *interest_types, *SESSION_KEY, *measures
    )
    sessions = preaggregate_facts(interests, measures)
    unpivoted = sessions.unpivot(
        ["event_date", *SESSION_KEY, *measures],
        interest_types,
        "interest_type",
        "interest_value",
    )
    keys = ["event_date", "interest_type", "interest_value"]
    totals = aggregate_audience(
        unpivoted, keys, count_distinct_session_ids(), *sum_columns(*measures)
    )
    return totals.withColumn("revenue", rounded("revenue", 2)).withColumns(
        sales_rates()
    )


def demographic_breakdown(
    demographics: DataFrame, period: Period = Period(), top_regions: int = 10
) -> DataFrame:
    """Roll up ``build_site_demographics`` output for a period by age, gender, both, top regions by users, and overall."""
    metrics = get_standard_metrics(
        "users",
        "sessions",
        "add_to_carts",
        "purchases",
        "revenue",
        "cvr_user_pct",
        "aov",
    )
    breakdowns = materialize(
        roll_up_metrics(
            period.current(demographics), DEMOGRAPHIC_GROUPINGS, metrics, "cut"
        )
    )
    is_region = col("cut") == "region"
    regions = (
        breakdowns.filter(is_region)
        .orderBy(desc("users"), "country", "region")
        .limit(top_regions)
    )
    return breakdowns.filter(~is_region).unionByName(regions)


def interest_ranking(
    interests: DataFrame, period: Period = Period(), top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` interests of each type by users for a period of ``interest_affinity`` output.

    Unknown interests are excluded from ranks and shares unless the type has no known values.
    Conversion rate and average order value are unweighted means of the daily values.
    """
    interest_totals = materialize(
        period.current(interests)
        .groupBy(
            "interest_type",
            fill_null(first_non_empty("interest_value"), UNKNOWN).alias(
                "interest_value"
            ),
        )
        .agg(
            *sum_columns("users", "sessions", "purchases", "revenue"),
            or_zero(avg(percent("purchases", "users"))).alias("cvr_user_pct"),
            or_zero(avg(ratio("revenue", "purchases"))).alias("aov"),
        )
    )
    is_known = col("interest_value") != UNKNOWN
    type_aggregates = alias_columns(
        any_known=bool_or(is_known), known_users=sum_if_or_zero(is_known, "users")
    )
    type_totals = interest_totals.groupBy("interest_type").agg(*type_aggregates)
    top_interests = get_top_n(
        interest_totals,
        [is_known.desc(), desc("users"), "interest_value"],
        top_n,
        within=["interest_type"],
    )
    user_share = percent(
        "users", when(is_known, col("known_users")).otherwise(col("users"))
    )
    return (
        top_interests.join(type_totals, "interest_type")
        .filter(is_known | ~col("any_known"))
        .select(
            "interest_type",
            "place",
            *interest_totals.columns[1:],
            or_zero(user_share).alias("user_share_pct"),
        )
    )


def approx_audience_reach(events: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct users and sessions per source and overall, at daily, weekly and all-time grain.

    Events are scanned once to build a theta sketch per day and source. Coarser grains union those sketches, which
    avoids the overcounting caused by summing daily counts. Estimates are independent of row order and duplicates.
    They are exact up to the sketch size and, at the default size, have a standard error of 0.8% beyond it.
    """
    has_user = col(USER_COLUMN).isNotNull()
    hashed_ids = {
        "users": when(has_user, xxhash64(USER_COLUMN)),
        "sessions": when(
            has_user & col("session_id").isNotNull(), xxhash64(*SESSION_KEY)
        ),
    }
    sketches = {name: theta_sketch_agg(name, log2_sketch_size) for name in hashed_ids}
    daily_sketches = (
        events.select(
            col("local_date").alias("day"), "source", *alias_columns(hashed_ids)
        )
        .groupBy("day", "source")
        .agg(*alias_columns(sketches, events=count("*")))
        .withColumn("week", week_start_date("day"))
    )
    grains = {"day": ["day"], "week": ["week"], "all": []}
    levels = grains | {
        f"{grain} by source": [*keys, "source"] for grain, keys in grains.items()
    }
    estimates = {
        name: theta_sketch_estimate(theta_union_agg(name, log2_sketch_size))
        for name in hashed_ids
    }
    return aggregate_levels(
        daily_sketches, levels, [*sum_columns("events"), *alias_columns(estimates)]
    ).select(
        *alias_columns(
            grain=substring_index("level", " ", 1), period_start=coalesce("day", "week")
        ),
        *("source", "events", *hashed_ids),
    )
