import pytest

from martloom.operators.search import advice, campaigns, keywords, performance, trends
from tests.builders import TODAY, days_ago, make_dataframe, rows, stat, table


def stats(spark, *records: dict):
    return table(spark, "search_stats", list(records))


def test_keyword_grade_boundaries(spark):
    expected = [
        (0, 100, "INACTIVE", "WAIT"),
        (100, 100, "MONITORING", "WAIT"),
        (100, 200, "HEALTHY", "KEEP"),
        (100, 500, "STAR", "RAISE_BID"),
        (19_999, 0, "LOSING", "WAIT"),
        (20_000, 0, "LOSING", "LOWER_BID"),
        (50_000, 0, "DEAD", "EXCLUDE"),
        (50_000, 100_000, "HEALTHY", "EXCLUDE"),
    ]
    records = [
        stat(30, cost, revenue, keyword=f"{cost} {revenue}")
        for cost, revenue, *_ in expected
    ]
    graded_df = performance.keyword_grades(
        stats(spark, *records, stat(31, keyword="old"), stat(1, keyword="")), TODAY
    )
    assert (
        rows(graded_df, "cost_30d revenue_30d keyword_grade recommended_action")
        == expected
    )


def test_active_days_counts_distinct_dates(spark):
    records = [stat(days_back, keyword="k") for days_back in (*range(31), 0, 5)]
    assert rows(
        performance.keyword_grades(stats(spark, *records), TODAY), "active_days_30d"
    ) == [31]


@pytest.mark.parametrize(
    ("by_calendar", "changes"), [(False, (-20, -60)), (True, (None, -20))]
)
def test_missing_date_shifts_lag_unless_calendar_based(spark, by_calendar, changes):
    daily_revenue = {9: 200, 8: 100, 7: 100, 6: 100, 5: 100, 4: 100, 3: 100, 1: 80}
    records = [
        stat(days_back, 10, revenue, keyword="k")
        for days_back, revenue in daily_revenue.items()
    ]
    stats_df = stats(spark, *records, stat(1, 9, 9, device="PC"))
    daily_df = trends.search_daily_comparison(stats_df, by_calendar)
    columns = "event_date rev_dod_pct rev_wow_pct alert_status recommended_action"
    assert rows(daily_df, columns)[-1] == (
        days_ago(1),
        *changes,
        "REVENUE_DOWN",
        "CHECK_KEYWORDS",
    )
    series_df = trends.build_keyword_series(stats_df, TODAY, by_calendar=by_calendar)
    assert rows(series_df, "event_date rev_wow_pct")[-1] == (days_ago(1), changes[1])


def test_keyword_windows_include_dates_before_reporting_period(spark):
    records = [
        stat(days_back, 1, 115 if days_back < 37 else 100, keyword="k")
        for days_back in range(30, 44)
    ]
    trend_df = trends.keyword_trend(
        trends.build_keyword_series(stats(spark, *records), TODAY)
    )
    assert rows(trend_df, "event_date rev_7d_avg rev_wow_pct trend_direction") == [
        (days_ago(30), 115, 15, "RISING")
    ]


def test_cost_change_ranking_excludes_campaigns_without_previous_cost(spark):
    stats_df = stats(
        spark,
        stat(1, 10, 90, campaign_name="new"),
        stat(7, 100, 400, campaign_name="cut"),
        stat(6, 50, 250, campaign_name="cut"),
        stat(1, 0, 0, campaign_name="free"),
        stat(0, 999, 999, device="PC"),
    )
    columns = "report_date top_revenue_campaign top_cost_increase_campaign top_cost_decrease_pct revenue_change_pct"
    assert rows(
        trends.search_weekly_insights(stats_df),
        f"{columns} overall_status action_recommendation",
    ) == [(TODAY, "new", "cut", -50, -15, "AT_RISK", "RESTORE_BUDGET")]


def test_campaign_diagnosis_compares_active_dates_not_calendar_weeks(spark):
    defaults = {"clicks": 10, "impressions": 100, "keyword": "k"}
    records = [
        stat(days_back, 1000, 100, conversions=1, **defaults)
        for days_back in range(2, 16, 2)
    ]
    records += [
        stat(days_back, 1000, 200, conversions=2, **defaults)
        for days_back in range(16, 40, 2)
    ]
    stats_df = stats(spark, *records, stat(1, 5, 5, campaign_name="young"))
    changes_df = campaigns.compute_campaign_changes(
        campaigns.campaign_days(stats_df, TODAY)
    )
    diagnosis_df = campaigns.diagnose_campaigns(
        changes_df, performance.keyword_grades(stats_df, TODAY)
    )
    assert rows(
        diagnosis_df, "campaign_name revenue_change_pct trend causes action"
    ) == [
        ("c", -50, "DOWN", ["CVR", "DEAD_KEYWORDS"], "DEFEND"),
        ("young", 0, "FLAT", [], "TUNE"),
    ]


def test_compare_campaigns_accepts_arbitrary_pairs(spark):
    records = [
        stat(1, 100, 500, clicks=10, campaign_name="a"),
        stat(1, 300, 600, clicks=10, campaign_name="b"),
    ]
    rollup_df = campaigns.build_campaign_rollup(
        campaigns.campaign_days(stats(spark, *records), TODAY)
    )
    pairs_df = make_dataframe(
        spark, "campaign_name string, leader_name string", [("b", "a")]
    )
    comparison_df = campaigns.compare_campaigns(rollup_df, pairs_df)
    assert rows(
        comparison_df, "campaign_wins leader_wins move_from projected_gain"
    ) == [(["cost_krw", "revenue"], ["roas", "cpc_krw"], "b", pytest.approx(270))]


def test_keyword_movers_use_weekly_sums_for_sparse_keywords(spark):
    revenue = {
        "new": (0, 1000),
        "tiny": (10, 999),
        "halved": (4000, 2000),
        "steady": (2000, 2100),
    }
    records = [
        stat(days_back, 1, revenue[keyword][week], keyword=keyword)
        for keyword in revenue
        for week, days_back in enumerate((8, 7))
    ]
    movers_df = keywords.find_keyword_movers(
        stats(spark, *records, *(stat(days_back) for days_back in range(1, 15))), TODAY
    )
    assert rows(movers_df, "direction keyword basis change_pct") == [
        ("FALLING", "halved", "sums", -50),
        ("RISING", "new", "sums", 100),
    ]
    assert keywords.find_keyword_movers(stats(spark, *records), TODAY).isEmpty()


def test_search_risks_trigger_only_beyond_thresholds(spark):
    stats_df = stats(
        spark,
        stat(2, 10_000, 1000, keyword="k"),
        stat(1, 13_000, 800, clicks=1, keyword="k"),
    )
    rollup_df = campaigns.build_campaign_rollup(
        campaigns.campaign_days(stats_df, TODAY)
    )
    risks_df = advice.search_risks(
        trends.search_daily_comparison(stats_df),
        performance.keyword_grades(stats_df, TODAY),
        rollup_df,
    )
    assert rows(risks_df, "risk measure fired") == [
        ("CONCENTRATION", 100, True),
        ("COST_OUTRUNS_REVENUE", 30, False),
        ("EXPENSIVE_CLICKS", 1, True),
        ("LOW_ROAS", pytest.approx(800 / 13_000), True),
        ("REVENUE_DROP", -20, False),
        ("WASTED_SPEND", 100, True),
    ]
