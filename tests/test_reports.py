"""End-to-end report tests with hand-computed expected results."""

from tests.builders import (
    make_event,
    make_insight,
    make_social_ads,
    rules,
    make_purchase_insight,
    stat,
    make_theme_rules,
)


def test_low_traffic_pages_count_only_in_overall_score(report):
    page_views = [
        make_event(
            "page_view", session=i, page_location="big", engagement_time_msec=30_000
        )
        for i in range(10)
    ]
    page_views += [
        make_event("page_view", session=i, page_location="second", at=1)
        for i in range(6)
    ]
    page_views += [make_event("page_view", session=99, page_location="small")]
    assert report(
        "landing_scorecard",
        "landing_url sessions engagement_band bounce_band",
        web_events=page_views,
    ) == [
        (None, 11, "WARN", "WARN"),
        ("big", 10, "GOOD", "GOOD"),
    ]


def test_appeal_scorecard_ranks_and_flags(report):
    metrics_by_ad = {
        "loud": (60_000, 90, 6000),
        "fine": (20_000, 50, 5000),
        "rich": (20_000, 10, 40_000),
    }
    metrics_by_ad["tiny"] = (10_000, 99, 0)
    insights = [
        make_insight(ad_id, 1, spend_krw=cost, impressions=100, clicks=clicks)
        for ad_id, (cost, clicks, _) in metrics_by_ad.items()
    ]
    purchases = [
        make_event("purchase", content=ad_id, source="fb", revenue=revenue)
        for ad_id, (*_, revenue) in metrics_by_ad.items()
    ]
    tables = {
        "ad_insights": insights,
        "web_events": purchases,
        "social_ads": make_social_ads(*metrics_by_ad),
    }
    columns = "appeal_tag roas_rank ctr_rank clicks_without_sales retire"
    assert report(
        "appeal_scorecard",
        columns,
        **tables,
        lookup_rules=make_theme_rules(*metrics_by_ad),
    ) == [
        ("fine", 2, 2, False, False),
        ("loud", 3, 1, True, True),
        ("rich", 1, 3, False, False),
        ("tiny", None, None, False, False),
    ]


def test_appeals_are_ranked_by_best_format_not_total(report):
    ads = (
        make_social_ads("split 1", image_url="i")
        + make_social_ads("split 2", video_id="v")
        + make_social_ads("whole")
    )
    insights = [
        make_purchase_insight("split 1", 1, 30, 60),
        make_purchase_insight("split 2", 1, 20, 60),
        make_purchase_insight("whole", 1, 10, 100),
    ]
    tables = {
        "social_ads": ads,
        "ad_insights": insights,
        "lookup_rules": make_theme_rules("split", "whole"),
    }
    assert report(
        "appeal_by_format",
        "place appeal_tag best_format image_roas video_roas",
        **tables,
    ) == [
        (1, "whole", "other", 0, 0),
        (2, "split", "image", 2, 3),
    ]


def test_leaderboard_includes_deleted_top_performers_and_active_ads_without_spend(
    report,
):
    ads = make_social_ads("idle") + make_social_ads(
        "paused", "stopped", status="PAUSED"
    )
    insights = [
        make_purchase_insight("deleted", 7, 10, 30),
        make_purchase_insight("paused", 1, 10, 20),
        make_purchase_insight("idle", 0, 9, 9),
        make_purchase_insight("stopped", 8, 9, 9),
    ]
    tables = {"social_ads": ads, "ad_insights": insights}
    assert report(
        "creative_leaderboard", "ad_id is_active roas_rank spend_krw", **tables
    ) == [
        ("deleted", False, 1, 10),
        ("idle", True, None, 0),
        ("paused", False, 2, 10),
    ]
    overview = report(
        "account_overview", "metric current_value previous_value", **tables
    )
    assert {("roas", 2.5, 1), ("total_ads", 3, None), ("active_ads", 1, None)} < set(
        overview
    )


def test_action_feed_rules_at_threshold_boundaries(report):
    placement = {"breakdown": "placement", "publisher_platform": "net"}
    insights = [
        make_purchase_insight("x", 1, 5000, 999, **placement, platform_position="dead"),
        make_purchase_insight(
            "x", 1, 5000, 1000, **placement, platform_position="spared"
        ),
        make_purchase_insight(
            "x", 1, 100_000, 50_000, 3, **placement, platform_position="good"
        ),
        make_purchase_insight(
            "x", 1, 10_000, 8000, breakdown="demo", age_bracket="25-34"
        ),
        make_purchase_insight("cosy", 1, 100_000, 99_000, 2, impressions=100, clicks=3),
    ]
    tables = {
        "ad_insights": insights,
        "social_ads": make_social_ads("cosy"),
        "lookup_rules": make_theme_rules("cosy"),
    }
    assert report("action_feed", "severity action subject", **tables) == [
        (0, "EXCLUDE_PLACEMENT", "net - dead"),
        (1, "CHECK_LANDING", "cosy"),
        (2, "EXTEND_APPEAL", "cosy"),
        (3, "RAISE_PLACEMENT", "net - good"),
        (3, "WIDEN_AGE", "25-34"),
    ]


def test_discovery_keywords_use_first_matching_rule_per_appeal_with_spend(report):
    lookup_rules = make_theme_rules("discount", "unspent") + make_theme_rules(
        "pillow", "duvet", rule_set="base_keyword"
    )
    lookup_rules += rules(
        "keyword_rule",
        {"COUNT": "wrong case", "count": "pillow, deal", "n": "later rule"},
    )
    tables = {
        "social_ads": make_social_ads("discount", "unspent"),
        "ad_insights": [make_purchase_insight("discount", 30, 1, 0)],
    }
    assert report(
        "discovery_keywords",
        "keyword is_base from_appeal",
        **tables,
        lookup_rules=lookup_rules,
    ) == [
        (" deal", False, True),
        ("duvet", True, False),
        ("pillow", True, True),
    ]


def test_market_summary_counts_rows_but_gaps_count_distinct_ads(report):
    ad_copy = ["hotel"] * 3 + ["price"] * 6 + ["rare"]
    market_ads = [
        {"ad_id": str(i), "body_text": body, "is_active": True, "running_days": 7}
        for i, body in enumerate(ad_copy)
    ]
    market_ads += [market_ads[0] | {"running_days": 30}] * 2
    lookup_rules = make_theme_rules("price", "story", "proof") + make_theme_rules(
        "hotel", "price", "rare", rule_set="market_appeal"
    )
    tables = {
        "market_ads": market_ads,
        "social_ads": make_social_ads("price story proof"),
        "lookup_rules": lookup_rules,
    }
    assert report("market_summary", "section place item ads", **tables) == [
        ("grade", 1, "TESTING", 10),
        ("grade", 2, "WINNER", 2),
        ("underused", 1, "price", 6),
        ("untouched", 1, "hotel", 3),
        ("winner_tag", 1, "hotel", 2),
    ]


def test_keyword_recommendations(report):
    stats = [stat(1, 3000 + i, keyword=f"dead {i}", clicks=51) for i in range(18)]
    stats += [
        stat(1, 100, 500, keyword="star", conversions=2),
        stat(1, 300, 2100, keyword="big star", conversions=2),
    ]
    stats += [
        stat(1, 100, 900, keyword="lucky", conversions=1, campaign_type="SHOPPING")
    ]
    totals = set(
        report("keyword_action_lists", "list_name list_cost", search_stats=stats)
    )
    assert totals == {("STAR", 400), ("DEAD", 15 * 3010), ("LOW_CVR", 18 * 3008.5)}
    budget_shift = report(
        "keyword_budget_shift",
        "dead_keywords star_mean_roas projected_revenue",
        search_stats=stats,
    )
    assert budget_shift == [(17, 6, 17 * 3009 * 6)]
    assert report(
        "search_action_plan", "action subject keywords", search_stats=stats
    ) == [
        ("DEFEND_ROAS", None, None),
        ("DROP_DEAD", None, 17),
        ("SCALE_STARS", None, 2),
        ("SHIFT_TYPE_BUDGET", "SHOPPING", None),
    ]


def test_only_established_campaigns_count_as_declining(report):
    def make_campaign_history(name: str, num_days: int) -> list[dict]:
        return [
            stat(days_back, 100, 5000 if days_back <= 7 else 10_000, campaign_name=name)
            for days_back in range(1, num_days + 1)
        ]

    stats = make_campaign_history("old", 14) + make_campaign_history("young", 13)
    assert report(
        "revenue_decline_causes", "cause subject measure", search_stats=stats
    ) == [
        ("DECLINING_CAMPAIGN", "old", -50),
        ("WEEKLY_DROP", None, -50),
        ("WORST_CAMPAIGN", "old", -35_000),
    ]
