"""Site job tests with hand-computed results and inputs on both sides of each threshold."""

from datetime import timedelta

from tests.builders import NOON, days_ago, make_event

SECONDS_PER_DAY = 86_400


def test_channel_sessions_bounce_rate_and_date_range(report):
    web_events = [
        *(
            make_event("page_view", via=source, engagement_time_msec=3000)
            for source in ("Mail", "MAIL")
        ),
        make_event("purchase", via="mail", revenue=70),
        make_event("page_view", session=2, via="mail", revenue=999),
        *(
            make_event(name, None, via="mail")
            for name in ("add_to_cart", "begin_checkout", "purchase")
        ),
        make_event("scroll", "other", via="mail"),
        make_event("purchase", session=None, via="mail", revenue=999),
        make_event("purchase", via="mail", revenue=999, shard="intraday_20250630"),
        *(
            make_event("page_view", at=(1 - days_back) * SECONDS_PER_DAY)
            for days_back in (-1, 0, 60, 61)
        ),
    ]
    columns = "event_date source sessions users avg_session_duration bounce_rate page_views checkouts revenue cvr_pct"
    assert report("channel_deep", columns, web_events=web_events) == [
        (days_ago(60), "(direct)", 1, 1, 0, 100, 1, 0, 0, 0),
        (days_ago(1), "mail", 4, 2, 1.5, 75, 3, 1, 70, 50),
        (days_ago(0), "(direct)", 1, 1, 0, 100, 1, 0, 0, 0),
    ]


def test_kpi_rollup_sums_rounded_values_in_local_date_range_including_late_events(
    report,
):
    start_offset = -89 * SECONDS_PER_DAY - SECONDS_PER_DAY // 2
    web_events = [
        make_event(
            "purchase", via=source, revenue=1.004, at=start_offset, shard="20250705"
        )
        for source in "ab"
    ]
    web_events += [make_event("begin_checkout", via="a", at=start_offset)] * 3
    web_events += [
        make_event("view_item", at=offset)
        for offset in (
            start_offset - 1,
            3 * SECONDS_PER_DAY // 2 - 1,
            3 * SECONDS_PER_DAY // 2,
        )
    ]
    columns = "event_date users revenue cvr_user_pct aov cart_abandonment_pct"
    assert report("daily_kpi_rollup", columns, web_events=web_events) == [
        (days_ago(90), 2, 2, 100, 1, 33.3),
        (days_ago(0), 1, 0, 0, None, None),
    ]


def test_latest_week_ends_at_max_event_date_and_includes_late_events(report):
    web_events = [
        make_event(
            "view_item",
            str(days_back),
            at=(1 - days_back) * SECONDS_PER_DAY,
            shard="20250701",
        )
        for days_back in (40, 46, 47, 53, 54)
    ]
    assert ("users", 2) in report(
        "visitor_mix", "metric new_value", web_events=web_events
    )
    assert report(
        "period_overlay",
        "event_date previous_date previous_sessions",
        web_events=web_events,
    ) == [
        (days_ago(46), days_ago(53), 1),
        (days_ago(40), days_ago(47), 1),
    ]


def test_sessions_span_days_and_new_user_flag_uses_utc_date(report):
    web_events = [
        make_event(
            "page_view", device="tablet", first_touch=NOON, engagement_time_msec=1500
        ),
        make_event(
            "purchase",
            at=SECONDS_PER_DAY,
            device="mobile",
            engagement_time_msec=500,
            shard="intraday_20250701",
        ),
        *[make_event("add_to_cart", "early", first_touch=NOON - timedelta(hours=4))]
        * 2,
        make_event("page_view", None, None),
    ]
    columns = "user_pseudo_id device_category is_new_user pageviews add_to_cart_events engagement_seconds is_purchase"
    assert report("session_features", columns, web_events=web_events) == [
        (None, None, 0, 1, 0, None, 0),
        ("early", None, 0, 0, 2, None, 0),
        ("u", "mobile", 1, 1, 0, 2, 1),
    ]


def test_demographic_breakdown_aggregates_by_dimension_and_keeps_top_ten_regions(
    report,
):
    web_events = [
        make_event("page_view", region, gender="male", geo={"region": region})
        for region in "abcdefghijk"
    ]
    web_events += [
        make_event(
            "purchase",
            at=-days_back * SECONDS_PER_DAY,
            revenue=30,
            gender="female",
            geo={"region": "z"},
        )
        for days_back in (0, 6, 7)
    ]
    assert report(
        "demographic_breakdown",
        "cut gender region users cvr_user_pct aov",
        web_events=web_events,
    ) == [
        ("age", None, None, 13, 200 / 13, 30),
        ("age_gender", "female", None, 2, 100, 30),
        ("age_gender", "male", None, 11, 0, 0),
        ("gender", "female", None, 2, 100, 30),
        ("gender", "male", None, 11, 0, 0),
        ("overall", None, None, 13, 200 / 13, 30),
        *(("region", None, region, 1, 0, 0) for region in "abcdefghi"),
        ("region", None, "z", 2, 100, 30),
    ]


def make_landing_events() -> list[dict]:
    events_by_session = {
        1: [
            "page_view",
            "page_view",
            "100% Scroll",
            *["add_to_cart"] * 5,
            "begin_checkout",
            "purchase",
        ],
        2: ["page_view", "50% Scroll"],
        3: ["page_view", "scroll"],
        4: ["page_view"],
    }
    defaults = {
        "at": -6 * SECONDS_PER_DAY,
        "shard": "20250701",
        "percent_scrolled": 89,
        "engagement_time_msec": 5000,
        "revenue": 60,
    }
    return [
        make_event(
            name, session=session_id, page_location=f"p?{session_id}", **defaults
        )
        for session_id, names in events_by_session.items()
        for name in names
    ]


def test_scroll_funnel_is_cumulative_and_includes_late_events(report):
    web_events = [
        *make_landing_events(),
        make_event(
            "page_view", at=-7 * SECONDS_PER_DAY, page_location="p", shard="20250630"
        ),
    ]
    assert report(
        "landing_scroll_funnel",
        "step_number step_name step_count pct_of_sessions",
        web_events=web_events,
    ) == [
        (1, "entry", 4, 100),
        (2, "scroll_25", 2, 50),
        (3, "scroll_50", 2, 50),
        (4, "scroll_75", 1, 25),
        (5, "scroll_90", 1, 25),
        (6, "cart", 5, 125),
        (7, "checkout", 1, 25),
        (8, "purchase", 1, 25),
    ]


def test_landing_rates(report):
    columns = "bounce_rate_pct quick_exit_rate_pct reach_10_pct atc_rate_pct cart_conversion_pct revenue_per_session"
    assert report(
        "landing_rates", f"{columns} aov", web_events=make_landing_events()
    ) == [(75, 25, 50, 125, 20, 15, 60)]
