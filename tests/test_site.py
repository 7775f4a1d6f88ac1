from datetime import UTC, date, datetime, timedelta

from martloom.operators.web import (
    audience,
    buyers,
    cohorts,
    engagement,
    funnel,
    landing,
    patterns,
    traffic,
)
from martloom.sources.lookups import Rule
from tests.builders import (
    NOON,
    TODAY,
    days_ago,
    make_event,
    events,
    make_dataframe,
    rows,
)

SECONDS_TO_MIDNIGHT = 12 * 3600


def test_event_param_uses_first_entry_with_matching_key(spark):
    event_params = [
        None,
        {"key": "content", "value": None},
        {"key": "content", "value": {"string_value": "second"}},
    ]
    event_params += [
        {"key": "ga_session_id", "value": {"int_value": session_id}}
        for session_id in (7, 8)
    ]
    events_df = events(
        spark,
        make_event("click", gender="")
        | {"event_params": event_params, "traffic_source": None},
    )
    assert rows(
        events_df, "session_id utm_content page_location source gender age_bracket"
    ) == [(7, None, None, "(direct)", "", "unknown")]


def test_kpi_sessions_count_distinct_non_null_user_session_pairs(spark):
    events_df = events(
        spark,
        make_event("purchase", "1", 11, revenue=10.004),
        make_event("purchase", "11", 1, revenue=10.004),
        make_event("purchase", "11", None),
        make_event("add_to_cart", None, 1, revenue=99),
        make_event("view_item", "1", 11, at=SECONDS_TO_MIDNIGHT),
    )
    kpi_df = traffic.daily_kpi(traffic.build_traffic_facts(events_df))
    assert rows(
        kpi_df,
        "event_date users sessions revenue aov cvr_user_pct cart_abandonment_pct",
    ) == [
        (days_ago(1), 2, 2, 20.01, 6.67, 150, -200),
        (TODAY, 1, 1, 0, None, 0, None),
    ]


def test_demographics_deduplicate_sessions_by_session_id_only(spark):
    events_df = events(
        spark,
        make_event("page_view", "a", 1),
        make_event("page_view", "b", 1),
        make_event("page_view", at=SECONDS_TO_MIDNIGHT),
    )
    assert rows(
        audience.build_site_demographics(
            audience.build_profile_facts(events_df, TODAY)
        ),
        "users sessions",
    ) == [(2, 1)]


def test_visitors_are_new_on_local_first_touch_date(spark):
    day_start = NOON - timedelta(hours=12)
    first_touches = {"a": day_start, "b": None, "c": day_start - timedelta(seconds=1)}
    events_df = events(
        spark,
        *(
            make_event("page_view", user, first_touch=timestamp)
            for user, timestamp in first_touches.items()
        ),
    )
    mart_df = traffic.build_new_vs_returning(traffic.build_traffic_facts(events_df))
    assert rows(mart_df, "user_type users") == [("new", 2), ("returning", 1)]
    user_mix_df = patterns.visitor_mix(mart_df).filter("metric = 'users'")
    assert rows(user_mix_df, "ratio leader share_band") == [(2, "NEW", "BALANCED")]


def test_heatmap_peaks_fill_missing_cells_but_average_only_observed_cells(spark):
    events_df = events(
        spark,
        *(make_event("page_view", user) for user in "abc"),
        make_event("page_view", at=-86400),
    )
    heatmap_df = traffic.build_time_heatmap(traffic.build_traffic_facts(events_df))
    cells = rows(heatmap_df, "day_of_week_num day_of_week hour_of_day users")
    assert cells == [(1, "Sunday", 12, 1), (2, "Monday", 12, 3)]
    peaks_df = patterns.find_heatmap_peaks(heatmap_df).filter(
        "metric = 'users' AND cell_rank IN (1, 2, 3, 168)"
    )
    assert rows(
        peaks_df,
        "cell_rank day_of_week_num hour_of_day multiple_of_mean day_rank hour_rank",
    ) == [
        (1, 2, 12, 1.5, 1, 1),
        (2, 1, 12, 0.5, 2, 1),
        (3, 1, 0, 0, 2, 2),
        (168, 7, 23, 0, 7, 24),
    ]


def test_funnel_counts_steps_only_when_first_events_are_in_order(spark):
    events_df = events(
        spark,
        *(
            make_event(name, "all at once")
            for name in (*funnel.PURCHASE_STEPS, "naverpay_start")
        ),
        *(
            make_event(name, "cart first", at=offset)
            for offset, name in enumerate(["add_to_cart", "view_item", "add_to_cart"])
        ),
        *(
            make_event(name, "no checkout", at=offset)
            for offset, name in enumerate(["view_item", "add_to_cart", "purchase"])
        ),
    )
    assert rows(
        funnel.funnel_dropoff(events_df),
        "funnel_type segment step_number sessions dropoff_from_prev_pct",
    ) == [
        ("by_payment_method", "naverpay", 3, 1, None),
        ("by_payment_method", "naverpay", 4, 1, 0),
        ("login_subfunnel", "all", 1, 0, None),
        ("login_subfunnel", "all", 2, 0, None),
        ("main_funnel", "all", 1, 3, None),
        ("main_funnel", "all", 2, 2, 33.33),
        ("main_funnel", "all", 3, 1, 50),
        ("main_funnel", "all", 4, 1, 0),
    ]


def test_funnel_change_thresholds_are_inclusive(spark):
    session_counts = {5: (3000, 1000, 30), 1: (3000, 1150, 39)}
    steps = [
        (
            days_ago(days_back),
            "f",
            "all",
            n,
            f"step {n}",
            session_counts[days_back][n - 1],
        )
        for days_back in session_counts
        for n in (1, 2, 3)
    ]
    schema = "event_date date, funnel_type string, segment string, step_number int, step_name string, sessions long"
    diagnosis_df = funnel.diagnose_funnels(make_dataframe(spark, schema, steps))
    assert rows(
        diagnosis_df, "previous_date worst_step severity cvr_moved moved_steps"
    ) == [
        (None, "step 3", "SEVERE", False, []),
        (days_ago(5), "step 3", "SEVERE", True, ["step 2"]),
    ]


def test_cohort_weeks_start_on_monday_and_skip_empty_weeks(spark):
    sunday = datetime(2025, 6, 8, 14, tzinfo=UTC)
    monday = datetime(2025, 6, 8, 15, tzinfo=UTC)
    events_df = events(
        spark,
        make_event("session_start", "a", at=sunday),
        make_event("session_start", "a", at=monday),
        make_event("purchase", "b", at=sunday, revenue=5),
        make_event("purchase", "b", at=monday + timedelta(14), revenue=7),
    )
    retention_df = cohorts.cohort_retention(events_df)
    assert rows(
        retention_df,
        "cohort_week week_number cohort_size retention_rate_pct repurchase_rate_pct revenue",
    ) == [
        (date(2025, 6, 2), 0, 2, 50, 50, 5),
        (date(2025, 6, 2), 1, 2, 50, 0, 0),
        (date(2025, 6, 2), 3, 2, 0, 50, 7),
    ]


def test_rfm_segments(spark):
    orders = {
        "champion": (0, 3, 90),
        "new": (1, 1, 30),
        "regular": (2, 1, 20),
        "lapsed": (3, 2, 80),
        "zed": (4, 1, 10),
    }
    purchases = [
        make_event("purchase", user, at=-days_back * 86400, revenue=revenue)
        for user, (days_back, count, revenue) in orders.items()
        for _ in range(count)
    ]
    buyer_metrics_df = buyers.aggregate_buyer_metrics(
        events(spark, *purchases, make_event("purchase", "without revenue"))
    )
    assert rows(
        buyers.user_rfm(buyer_metrics_df),
        "recency_days r_score f_score m_score rfm_segment",
    ) == [
        (0, 1, 1, 1, "Champions"),
        (1, 2, 3, 3, "New Customer"),
        (2, 3, 4, 4, "Regular"),
        (3, 4, 2, 2, "Loyal Customers"),
        (4, 5, 5, 5, "Lost"),
    ]
    at_risk_df = buyers.user_rfm(buyer_metrics_df, mark_at_risk=True).filter(
        "rfm_segment = 'At Risk'"
    )
    assert rows(at_risk_df, "user_pseudo_id") == ["lapsed"]


def test_engagement_tier_boundaries(spark):
    events_df = events(
        spark,
        *(
            make_event("page_view", session=msec, engagement_time_msec=msec)
            for msec in (14_999, 15_000, 59_999, 60_000)
        ),
        make_event("scroll", session=1, percent_scrolled=90),
        make_event("click", session=1, outbound="true"),
        make_event("click", session=2, outbound="TRUE"),
    )
    tiers_df = engagement.engagement_tiers(events_df, TODAY)
    assert rows(tiers_df, "engagement_tier sessions avg_engagement_seconds") == [
        ("high", 2, 60),
        ("low", 2, 15),
        ("medium", 2, 37.5),
    ]


def test_dark_social_matches_null_but_not_empty_referrer(spark):
    events_df = events(
        spark,
        make_event("page_view", page_referrer="https://CHAT.bot.example/", source="x"),
        make_event("page_view", page_referrer="https://chat.example/"),
        make_event("page_view", medium="(none)"),
        make_event("page_view", medium="(none)", page_referrer="", source="Mail"),
        make_event("page_view", page_referrer="https://botXexample/"),
    )
    channels_df = engagement.build_referral_channels(
        events_df, TODAY, [Rule("bot.example", "ai")], [Rule("chat", "messenger")]
    )
    labels = rows(channels_df, "traffic_channel")
    assert labels == [
        "Mail / (none)",
        "ai",
        "direct_or_dark_social",
        "messenger",
        "unclassified",
    ]


def test_landing_path_is_first_page_without_query_string(spark):
    page = "https://shop.example/a"
    events_df = events(
        spark,
        make_event(
            "page_view",
            session=1,
            page_location=f"{page}?x=1",
            engagement_time_msec=10_000,
            content="ad2",
        ),
        make_event(
            "page_view",
            session=1,
            page_location="https://shop.example/",
            at=1,
            content="ad1",
        ),
        make_event(
            "page_view",
            session=2,
            page_location=f"{page}?x=2",
            engagement_time_msec=9_999,
        ),
        make_event("100% Scroll", session=2, page_location=page),
        make_event("purchase", session=3, page_location=page),
        make_event("page_view", session=4, page_location="https://shop.example"),
    )
    mart_df = landing.landing_performance(
        landing.build_landing_sessions(events_df, TODAY)
    )
    columns = "landing_path sessions users bounce_sessions quick_exit_sessions scroll_25_sessions top_utm_content"
    assert rows(mart_df, columns) == [
        (None, 1, 1, 1, 1, 0, None),
        ("/a", 2, 1, 1, 1, 1, "ad1"),
    ]


def test_unknown_interest_is_ranked_only_as_fallback(spark):
    interests = {
        "a": "books",
        "b": None,
        "c": "",
        "d": "art",
        "e": "books",
        "f": "books",
    }
    events_df = events(
        spark,
        *(
            make_event("page_view", user, affinity_category=category)
            for user, category in interests.items()
        ),
    )
    ranking_df = audience.interest_ranking(
        audience.interest_affinity(audience.build_profile_facts(events_df, TODAY))
    )
    assert rows(ranking_df, "interest_type place interest_value user_share_pct") == [
        ("affinity", 1, "books", 75),
        ("affinity", 2, "art", 25),
        ("in_market", 1, "unknown", 100),
        ("life_event", 1, "unknown", 100),
    ]
