import pytest

from martloom.operators.market import queues, winners
from martloom.operators.social import (
    adsets,
    appeals,
    budget,
    channels,
    delivery,
    fatigue,
)
from martloom.sources.lookups import Rule
from martloom.sources.scratch import materialize
from tests.builders import (
    NOON,
    TODAY,
    days_ago,
    make_event,
    events,
    make_dataframe,
    make_insight,
    rows,
    make_spend,
    table,
)

THEMES = [
    Rule("[0-9]+% off|SALE", "discount"),
    Rule("후기", "reviews"),
    Rule("coupon", "discount"),
]


def compute_creative_performance(spark, insights: list[dict], *web_events: dict):
    return delivery.creative_performance(
        table(spark, "ad_insights", insights), events(spark, *web_events), TODAY
    )


def make_purchase_event(ad_id: str, days_back: int, revenue: float) -> dict:
    return make_event(
        "purchase",
        at=(1 - days_back) * 86400,
        revenue=revenue,
        content=ad_id,
        source="IG",
    )


def test_site_metrics_repeat_for_ad_campaigns_mapped_to_same_site_campaign(spark):
    schema = "event_date date, source string, campaign string, revenue double"
    schema += (
        ", users long, sessions long, add_to_carts long, checkouts long, purchases long"
    )
    site_records = [
        (days_ago(1), source, "always", 300, 1, 1, 1, 1, 1)
        for source in ("facebook", "meta_asc", "m.naver.com")
    ]
    spend_records = [
        make_spend(campaign, 1, utm_campaign=campaign, spend_krw=cost)
        for campaign, cost in {"A": 100, "B": 200, "Idle": 50}.items()
    ]
    rename_rules = [Rule("A", "Always"), Rule("B", "always"), Rule("B", "overruled")]
    mart_df = channels.channel_with_spend(
        make_dataframe(spark, schema, site_records),
        table(spark, "ad_spend", spend_records),
        rename_rules,
        TODAY,
    )
    assert rows(
        mart_df, "utm_source utm_campaign meta_campaign ga_revenue roas cac_krw"
    ) == [
        ("meta", "always", "A", 600, 6, 50),
        ("meta", "always", "B", 600, 3, 100),
        ("meta", "idle", "Idle", None, None, None),
        ("naver", "always", None, 300, None, None),
    ]


def test_creative_ga_purchases_count_distinct_sessions(spark):
    insights = [
        make_insight("a", 1, spend_krw=90),
        make_insight("b", 1),
        make_insight("a", 1, spend_krw=7, breakdown="demo"),
    ]
    mart_df = compute_creative_performance(
        spark,
        insights,
        make_purchase_event("a", 1, 10),
        make_purchase_event("a", 1, 20),
        make_event("purchase", content="b", source="x"),
    )
    assert rows(mart_df, "ad_id spend_krw ga_purchases ga_roas") == [
        ("a", 90, 1, 0.333),
        ("b", 0, None, None),
    ]


def test_appeal_rules_match_lowercased_ad_text(spark):
    ads = [
        ("1", "30% OFF", "고객 후기", "v", "i"),
        ("2", "SALE", None, None, "i"),
        ("3", None, "Coupon", None, None),
    ]
    catalog_df = make_dataframe(
        spark,
        "ad_id string, body_text string, title_text string, video_id string, image_url string",
        ads,
    )
    assert rows(
        appeals.tag_creative_appeals(catalog_df, THEMES),
        "ad_id appeal_tags creative_type",
    ) == [
        ("1", ["discount", "reviews"], "video"),
        ("2", [], "image"),
        ("3", ["discount"], "other"),
    ]
    assert rows(
        appeals.tag_creative_appeals(catalog_df, THEMES, ignore_case=True),
        "appeal_count",
    ) == [1, 1, 2]


def test_each_fatigue_signal_triggers_at_threshold(spark):
    baseline = {"impressions": 300, "clicks": 4, "spend_krw": 10_000, "frequency": 1}
    last_week_overrides = {
        "steady": {},
        "frequent": {"frequency": 3},
        "ctr": {"clicks": 3, "spend_krw": 7500},
        "cpc": {"impressions": 390, "spend_krw": 13_000},
        "cpm": {"spend_krw": 12_500},
        "paused": {"spend_krw": 0},
        "worn": {"frequency": 4, "clicks": 1, "spend_krw": 20_000},
    }
    insights = [
        make_insight(ad_id, 20, **baseline, ad_name="old")
        for ad_id in last_week_overrides
    ]
    insights += [
        make_insight(ad_id, 1, **baseline | overrides, ad_name="new")
        for ad_id, overrides in last_week_overrides.items()
    ]
    insights += [
        make_insight("long", days_back, **baseline | {"frequency": 2.5})
        for days_back in (30, 1)
    ]
    insights += [make_insight("tiny", 1, spend_krw=9999), make_insight("never", 1)]
    mart_df = fatigue.creative_fatigue(
        compute_creative_performance(spark, insights), TODAY
    )
    assert rows(
        mart_df, "ad_id ad_name fatigue_score fatigue_grade estimated_days_remaining"
    ) == [
        ("cpc", "new", 15, "LOW", 41),
        ("cpm", "new", 10, "LOW", None),
        ("ctr", "new", 30, "LOW", 36),
        ("frequent", "new", 25, "LOW", None),
        ("long", None, 20, "LOW", None),
        ("paused", "old", 0, "NO_SPEND", None),
        ("steady", "new", 0, "HEALTHY", None),
        ("tiny", None, 0, "LOW_SPEND", None),
        ("worn", "new", 80, "CRITICAL", 0),
    ]


def test_creatives_are_evaluated_within_adset(spark):
    roas_by_ad = {
        "back": (0.1, 1),
        "tied": (2, 1),
        "faded": (2, 0.25),
        "bad": (0, 0.1),
        "plain": (0, 0.2),
    }
    catalog_records = [(ad_id, "set") for ad_id in roas_by_ad] + [("alone", "solo")]
    roas_by_ad["alone"] = (1, 3)
    weekly_records = [
        (ad_id, days_back, roas)
        for ad_id, weekly_roas in roas_by_ad.items()
        for days_back, roas in zip((8, 1), weekly_roas, strict=True)
    ]
    insights = [
        make_insight(ad_id, days_back, spend_krw=60_000)
        for ad_id, days_back, _ in weekly_records
    ]
    mart_df = compute_creative_performance(
        spark,
        insights,
        *(
            make_purchase_event(ad_id, days_back, 60_000 * roas)
            for ad_id, days_back, roas in weekly_records
        ),
    )
    catalog_df = make_dataframe(spark, "ad_id string, adset_id string", catalog_records)
    rollup_df = materialize(
        adsets.build_creative_rollup(materialize(mart_df), catalog_df)
    )
    assert dict(rows(adsets.build_creative_verdicts(rollup_df), "ad_id verdict")) == {
        "back": "REBOUND",
        "tied": "WINNER",
        "faded": "DECLINING",
        "bad": "LOSER",
        "plain": "MONITOR",
        "alone": None,
    }
    assert rows(adsets.build_adset_findings(rollup_df), "finding ad_id measure") == [
        ("AD_DOWN", "faded", -87.5),
        ("AD_DOWN", "tied", -50),
        ("AD_UP", "back", pytest.approx(900)),
        ("ROAS_GAP", "back", pytest.approx(10)),
        ("SET_DOWN", None, pytest.approx((2.55 / 4.1 - 1) * 100)),
        ("STOP", "bad", 0.1),
        ("UNDERFUNDED", "back", 20),
    ]


def compute_budget_plan(spark, **placements: tuple):
    dimensions = {"breakdown": "placement", "publisher_platform": "net"}
    insights = [
        make_insight(
            "a",
            1,
            **dimensions,
            platform_position=name,
            spend_krw=cost,
            meta_purchases=purchases,
            meta_purchase_value=revenue,
        )
        for name, (cost, purchases, revenue) in placements.items()
    ]
    return budget.build_placement_budget_plan(
        delivery.creative_placement(table(spark, "ad_insights", insights)), TODAY
    )


def test_savings_are_reallocated_to_boosted_placements_even_when_negative(spark):
    plan_df = compute_budget_plan(
        spark,
        dead=(5000, 0, 0),
        weak=(10_000, 1, 2000),
        strong=(100_000, 3, 200_000),
        unknown=(9, 0, 0),
    )
    assert rows(plan_df, "action new_spend new_revenue") == [
        ("BOOST", pytest.approx(110_000), pytest.approx(222_000)),
        ("CUT", 5000, 1000),
        ("EXCLUDE", 0, 0),
    ]
    totals_df = budget.summarize_placement_budget(plan_df)
    assert rows(totals_df, "spend_krw new_spend purchases new_purchases") == [
        (115_000, pytest.approx(115_000), 4, 4)
    ]


def test_savings_are_not_reallocated_without_boosted_placements(spark):
    plan_df = compute_budget_plan(spark, dead=(5000, 0, 0), small=(4999, 0, 0))
    assert rows(plan_df, "action new_spend") == [("EXCLUDE", 0), ("HOLD", 4999)]


def test_market_ad_grade_boundaries(spark):
    expected = [
        (None, 90, "UNKNOWN"),
        (False, 6, "QUICK_KILL"),
        (False, 7, "UNKNOWN"),
        (False, 14, "CONCLUDED"),
        (True, None, "UNKNOWN"),
        (True, 6, "UNKNOWN"),
        (True, 7, "TESTING"),
        (True, 14, "GROWING"),
        (True, 30, "WINNER"),
        (True, 60, "SUPER_WINNER"),
    ]
    ads_df = table(
        spark,
        "market_ads",
        [{"is_active": active, "running_days": days} for active, days, _ in expected],
    )
    assert (
        rows(
            winners.grade_market_ads(ads_df),
            "is_currently_active running_days winner_grade",
        )
        == expected
    )


def test_market_appeal_tags_are_merged_by_ad_id(spark):
    ad_texts = [("1", "coupon"), ("1", "후기"), ("2", None), (None, "coupon")]
    ads_df = table(
        spark,
        "market_ads",
        [{"ad_id": ad_id, "body_text": body} for ad_id, body in ad_texts],
    )
    merged_tags = ["discount", "reviews"]
    tagged_df = winners.build_market_winners(ads_df, THEMES)
    assert rows(tagged_df, "ad_id appeal_tags") == [
        (None, []),
        ("1", merged_tags),
        ("1", merged_tags),
        ("2", []),
    ]
    assert rows(winners.build_market_winners(ads_df, []), "appeal_count") == [0] * 4


def test_appeal_gap_is_null_without_market_ads(spark):
    own_ads_df = make_dataframe(
        spark,
        "ad_id string, appeal_tags array<string>",
        [("1", ["a", "b"]), ("2", ["a"])],
    )
    market_df = winners.build_market_winners(table(spark, "market_ads", []), THEMES)
    gaps_df = winners.appeal_gap(
        own_ads_df,
        table(spark, "ad_insights", [make_insight("1", 1, spend_krw=5)]),
        market_df,
        TODAY,
    )
    assert rows(gaps_df, "appeal_tag own_spend own_share_pct gap_pct gap_status") == [
        ("a", 5, 66.7, None, "BALANCED"),
        ("b", 5, 33.3, None, "BALANCED"),
    ]


def test_capture_queue_excludes_captured_ads_after_applying_limit(spark):
    defaults = {
        "landing_url": "shop.example",
        "snapshot_url": "https://ads.example/1",
        "is_active": True,
    }
    ads_df = table(
        spark,
        "market_ads",
        [
            {"ad_id": str(days), "running_days": days, **defaults}
            for days in (90, 80, 70)
        ],
    )
    file_sizes = {"landings/90.png": 1, "landings/80.png": 0}
    files = [
        {"file_path": path, "size_bytes": size, "modified_at": NOON}
        for path, size in file_sizes.items()
    ]
    queue_df = queues.build_landing_capture_queue(
        winners.grade_market_ads(ads_df), table(spark, "stored_files", files), size=2
    )
    assert rows(queue_df, "place ad_id targets") == [
        (2, "80", ["https://ads.example/1"])
    ]
