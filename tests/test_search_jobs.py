"""Search ad job tests with hand-computed results and inputs on both sides of each threshold."""

import pytest

from tests.builders import days_ago, make_event, stat


def test_search_performance_grades_keywords_and_joins_paid_traffic(report):
    revenues = {"a": 500, "b": 499, "c": 200, "d": 199, "e": 100, "f": 99}
    stats = [
        stat(1, 100, revenue, keyword=keyword, campaign_name="Sale")
        for keyword, revenue in revenues.items()
    ]
    stats += [
        stat(90, 0, 9, avg_rank=1),
        stat(90, keyword="", device="PC", avg_rank=4),
        stat(91, 1),
        stat(-1, 1),
    ]
    channels = [
        ("Naver", "cpc"),
        ("naver", "paid"),
        ("naver", "search"),
        ("naver", "organic"),
        ("m.naver", "cpc"),
    ]
    web_events = [
        make_event(
            "purchase",
            via=source,
            tagged={"medium": medium, "name": "SALE"},
            revenue=50,
        )
        for source, medium in channels
    ]
    columns = "keyword avg_rank ga_sessions ga_roas performance_grade"
    grades = "WINNER", "HEALTHY", "HEALTHY", "BREAKEVEN", "BREAKEVEN", "LOSS"
    assert report(
        "search_performance", columns, search_stats=stats, web_events=web_events
    ) == [
        ("", 2.5, None, None, "NO_SPEND"),
        *((keyword, 0, 3, 1.5, grade) for keyword, grade in zip(revenues, grades)),
    ]


def test_brand_summary_counts_empty_ids_but_not_nulls(report):
    stats = [
        stat(90, 100, 300, impressions=50, clicks=5, keyword_id=keyword_id)
        for keyword_id in (None, "", "k", "k")
    ]
    stats += [
        stat(90, campaign_id="c2", device="PC", conversions=8),
        stat(91, 1),
        stat(0, brand="idle"),
    ]
    columns = "brand campaigns adgroups keywords cost_krw ctr_pct cpc_krw cpa_krw roas"
    assert report("search_brand_summary", columns, search_stats=stats) == [
        ("b", 2, 0, 2, 400, 10, 20, 50, 3),
        ("idle", 1, 0, 0, 0, None, None, None, None),
    ]


def test_campaign_type_grades_unrounded_roas_and_uses_seven_row_lag(report):
    daily_metrics = {
        30: (3000, 15_000),
        7: (1000, 4999),
        6: (1000, 2000),
        5: (1000, 1999),
        4: (1000, 1000),
        3: (1000, 999),
    }
    stats = [
        stat(days_back, *daily_metrics[days_back]) for days_back in daily_metrics
    ] + [stat(2), stat(1, 4000, 3000), stat(1, 9, device="PC")]
    columns = "event_date roas efficiency_grade cost_wow_pct rev_wow_pct"
    graded_rows = report("search_campaign_type", columns, search_stats=stats)
    assert [row[1:] for row in graded_rows] == [
        (5, "HIGH_ROAS", None, None),
        (5, "STABLE", None, None),
        (2, "STABLE", None, None),
        (2, "BREAKEVEN", None, None),
        (1, "BREAKEVEN", None, None),
        (1, "LOSS", None, None),
        (None, "LOSS", None, None),
        (0.75, "LOSS", 33.3, -80),
    ]


def test_leaderboards_include_only_campaigns_above_thresholds(report):
    campaign_metrics = {
        "a": (5000, 1, 0),
        "b": (5001, 50, 9),
        "c": (3000, 1, 0),
        "d": (4000, 2, 0),
        "e": (3001, 1, 0),
    }
    campaign_metrics |= {name: (1, 51, 1 + (name == "k")) for name in "fghijk"}
    stats = [
        stat(1, cost, campaign_name=name, clicks=clicks, conversions=conversions)
        for name, (cost, clicks, conversions) in campaign_metrics.items()
    ]
    leaderboards = {}
    for list_name, _, name in report(
        "campaign_leaderboards", "list_name place campaign_name", search_stats=stats
    ):
        leaderboards[list_name] = leaderboards.get(list_name, "") + name
    assert leaderboards == {
        "top_roas": "b",
        "top_cpc": "ae",
        "low_cvr": "fghijk",
        "top_cvr": "kfghi",
        "top_cost": "badecfgh",
    }


def test_top_campaigns_break_ties_by_name_for_large_float_revenues(report):
    revenues = [
        ("b", 30_000_000.1),
        ("b", 0.1),
        ("a", 30_000_000.2),
        ("", 9e9),
        *((name, 1) for name in "fedc"),
    ]
    stats = [
        stat(90, 10, revenue, campaign_name=name, clicks=2)
        for name, revenue in revenues
    ]
    stats += [
        stat(91, 1, 9e9, campaign_name="old"),
        stat(1, campaign_name="", campaign_type="IDLE"),
    ]
    columns = "campaign_type campaigns cost_krw ctr_pct cpc_krw top_campaigns"
    assert report("campaign_type_scorecard", columns, search_stats=stats) == [
        ("IDLE", 1, 0, 0, 0, []),
        ("WEB_SITE", 7, 80, 0, 5, ["a", "b", "c", "d", "e"]),
    ]


def test_weekdays_are_ranked_by_aggregate_roas(report):
    stats = [
        stat(1, 100, 0),
        stat(8, 300, 800),
        stat(2, 10, 20),
        stat(3, 0, 5),
        stat(4, 1, 99, device="PC"),
    ]
    ranked_rows = report(
        "weekday_roas", "roas_rank day_of_week_num days roas", search_stats=stats
    )
    assert ranked_rows == [(1, 1, 1, 2), (2, 2, 2, 2), (3, 7, 1, 0)]


@pytest.mark.parametrize(
    ("cost", "revenue", "verdicts"),
    [
        (370, 1110, ("GROWTH", "STRONG")),
        (367, 1100, ("STABLE", "FAIR")),
        (450, 900, ("STABLE", "FAIR")),
        (450, 899, ("WARNING", "WEAK")),
    ],
)
def test_search_summary_compares_reported_dates_regardless_of_gaps(
    report, cost, revenue, verdicts
):
    stats = [stat(days_back, cost, revenue) for days_back in range(40, 47)]
    stats += [stat(days_back, 500, 1000) for days_back in range(100, 170, 10)] + [
        stat(171, 9, 9),
        stat(39, 9, 9, device="PC"),
    ]
    columns = "latest_date week_cost previous_roas top_revenue_campaign revenue_status roas_band"
    assert report("search_summary", columns, search_stats=stats) == [
        (days_ago(40), 7 * cost, 2, "c", *verdicts)
    ]


def test_search_summary_counts_dead_and_star_keywords(report):
    keyword_metrics = [(3001, 3000), (3000, 0), (3001, 3001), (100, 500), (100, 499)]
    stats = [
        stat(1, cost, revenue, keyword=str(i))
        for i, (cost, revenue) in enumerate(keyword_metrics)
    ]
    assert report(
        "search_summary", "dead_keywords star_keywords latest_cost", search_stats=stats
    ) == [(1, 1, 9202)]
