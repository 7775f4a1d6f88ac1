"""Tests for the social and market jobs, using hand-computed results and boundary values for each threshold."""

import pytest

from martloom.operators.social import fatigue
from tests.builders import (
    days_ago,
    make_event,
    make_dataframe,
    make_insight,
    make_social_ads,
    rows,
    rules,
    make_purchase_insight,
    make_theme_rules,
)

AD_FATIGUE_SCHEMA = (
    "ad_id string, fatigue_grade string, signal_count int, fatigue_score int, life_spend double, r7_spend double, "
    "ctr_change_pct double, cpc_change_pct double"
)


@pytest.fixture
def worn(spark):
    ads = [
        ("a", "CRITICAL", 4, 80, 90_000, 50_001, -40, 50),
        ("b", "CRITICAL", 4, 80, 90_000, 50_000, -90, 90),
        ("c", "HIGH", 3, 79, 90_000, 60_000, -39.9, 49.9),
        ("d", "LOW_SPEND", 3, 60, 9000, 1, -99, 99),
        ("e", "LOW", 1, 20, 10_000, 2, -99, None),
        ("f", "HEALTHY", 0, 19, 10_001, 3, 5, None),
        ("g", "NO_SPEND", 0, 0, 20_000, None, None, None),
        ("h", "CRITICAL", 5, 100, 10_000, 4, None, None),
        ("i", "CRITICAL", 4, 80, 10_000, 5, None, None),
    ]
    return make_dataframe(spark, AD_FATIGUE_SCHEMA, ads)


def test_fatigue_watchlist_assigns_lists_and_actions(worn):
    watchlist_df = fatigue.fatigue_watchlist(worn)
    ad_ids_by_list = {}
    for list_name, _, ad_id in rows(watchlist_df, "list_name place ad_id"):
        ad_ids_by_list[list_name] = ad_ids_by_list.get(list_name, "") + ad_id
    assert ad_ids_by_list == {
        "critical": "hab",
        "ctr_fall": "a",
        "cpc_rise": "a",
        "worst_ctr": "bacf",
        "top_score": "habicdefg",
    }
    actions = dict(rows(watchlist_df, "ad_id action"))
    assert actions == dict.fromkeys("abchi", "REPLACE") | {
        "d": "ROTATE",
        "e": "WATCH",
        "f": "KEEP",
        "g": "KEEP",
    }


def test_fatigue_summary_includes_all_buckets(worn):
    assert rows(fatigue.fatigue_summary(worn), "bucket ads life_spend r7_spend") == [
        ("0-19", 2, 30_001, 3),
        ("20-39", 1, 10_000, 2),
        ("40-59", 0, 0, 0),
        ("60-79", 2, 99_000, 60_001),
        ("80-100", 4, 200_000, 100_010),
        ("CRITICAL", 4, 200_000, 100_010),
        ("HEALTHY", 1, 10_001, 3),
        ("HIGH", 1, 90_000, 60_000),
        ("LOW", 1, 10_000, 2),
        ("MEDIUM", 0, 0, 0),
        ("NO_SPEND", 2, 29_000, 1),
    ]


def test_fatigue_search_sorts_nulls_as_zero_and_matches_literal_text(worn):
    named_ads_df = worn.selectExpr(
        "*", "decode(ad_id, 'a', 'STILL.', 'h', 'a still.', 'b', 'stills') AS ad_name"
    )

    def search_ad_ids(**criteria: str) -> str:
        ranked_ads = rows(
            fatigue.search_creative_fatigue(
                named_ads_df, fatigue.FatigueSearch(**criteria)
            ),
            "place ad_id",
        )
        assert [rank for rank, _ in ranked_ads] == list(range(1, len(ranked_ads) + 1))
        return "".join(ad_id for _, ad_id in ranked_ads)

    assert search_ad_ids(sort_by="ctr_change_pct") == "debacghif"
    assert search_ad_ids(grade="CRITICAL", sort_by="r7_spend") == "abih"
    assert (search_ad_ids(text="Still."), search_ad_ids(grade="critical")) == ("ha", "")
    with pytest.raises(ValueError, match="sort_by"):
        search_ad_ids(sort_by="ad_name")


def test_only_market_search_is_limited_to_200_rows(report):
    ads = [
        {"id": f"{n:03}", "name": "a STILL", "effective_status": "ACTIVE"}
        for n in range(250)
    ]
    ads += [
        ads[0] | {"id": "clip", "name": "clip"},
        ads[0] | {"id": "off", "effective_status": "PAUSED"},
    ]
    insights = [
        make_purchase_insight(ad["id"], 1, 500 - n // 2, 0) for n, ad in enumerate(ads)
    ]
    expected = [(n + 1, f"{n:03}") for n in range(250)]
    assert (
        report("creative_search", "place ad_id", social_ads=ads, ad_insights=insights)
        == expected
    )
    market_ads = [
        {
            "ad_id": f"{n:03}",
            "body_text": "pillow",
            "is_active": True,
            "running_days": 30,
        }
        for n in range(250)
    ]
    assert (
        report("market_ad_search", "place ad_id", market_ads=market_ads)
        == expected[:200]
    )


def test_creative_gallery_computes_metrics_per_ad(report):
    insights = [
        make_insight(
            "a", 1, spend_krw=100, impressions=300, clicks=3, reach=90, frequency=1
        ),
        make_insight(
            "a", 7, spend_krw=200, impressions=100, clicks=1, reach=70, frequency=5
        ),
        make_insight("a", 8, spend_krw=150, impressions=200, clicks=4, reach=999),
    ]
    purchase = make_event("purchase", content="a", source="fb", revenue=600)
    columns = (
        "ad_id spend_krw ctr_pct roas reach frequency spend_change_pct ctr_change_pct"
    )
    assert report(
        "creative_gallery",
        columns,
        ad_insights=insights,
        web_events=[purchase],
        social_ads=make_social_ads("a", "idle"),
    ) == [
        ("a", 300, 1, 2, 90, 2, 100, -50),
        ("idle", 0, 0, 0, 0, 0, None, None),
    ]


def test_appeal_performance_attributes_full_ad_metrics_to_each_tag(report):
    insights = [
        make_purchase_insight(ad_id, 1, 100, 300, impressions=50, clicks=5)
        for ad_id in ("warm soft", "warm", "plain", "unlisted")
    ]
    tables = {
        "social_ads": make_social_ads("warm soft", "warm", "plain"),
        "lookup_rules": make_theme_rules("warm", "soft"),
    }
    purchase = make_event("purchase", content="warm", source="ig", revenue=50)
    columns = "appeal_tag creative_count spend_krw ctr_pct cpc_krw cpm_krw meta_roas ga_roas ga_cvr_pct ga_cac_krw"
    assert report(
        "appeal_performance",
        columns,
        ad_insights=insights,
        web_events=[purchase],
        **tables,
    ) == [
        ("soft", 1, 100, 10, 20, 2000, 3, None, None, None),
        ("warm", 2, 200, 10, 20, 2000, 3, 0.25, 100, 200),
        ("미분류", 1, 100, 10, 20, 2000, 3, None, None, None),
    ]


def test_null_dimensions_are_grouped_as_unknown_unless_all_are_null(report):
    def make_breakdown_insight(breakdown: str, **dimensions: str) -> dict:
        return make_purchase_insight(
            "a",
            1,
            100,
            250,
            1,
            breakdown=breakdown,
            impressions=200,
            clicks=4,
            **dimensions,
        )

    insights = [
        make_breakdown_insight("demo", gender="f"),
        make_breakdown_insight("demo", gender="f", age_bracket="unknown"),
        make_breakdown_insight("demo"),
    ]
    insights += [
        make_breakdown_insight("region", country="KR"),
        make_breakdown_insight("region", region="unknown", country="JP"),
        make_breakdown_insight("base"),
    ]
    insights += [
        make_insight("a", 1, breakdown="demo", age_bracket="18"),
        make_insight("a", 1, breakdown="region", region="Jeju"),
    ]
    columns = "spend_krw ctr_pct click_cvr_pct roas"
    audience_columns = f"age_bracket gender {columns} cpc_krw cpm_krw cpa_krw"
    assert report("creative_demographics", audience_columns, ad_insights=insights) == [
        ("18", "unknown", 0, None, None, None, None, None, None),
        ("unknown", "f", 200, 2, 25, 2.5, 25, 500, 100),
    ]
    assert report("creative_region", f"region {columns}", ad_insights=insights) == [
        ("Jeju", 0, None, None, None),
        ("unknown", 200, 2, 25, 2.5),
    ]


def test_segment_ranking_requires_minimum_spend_in_last_7_days(report):
    regions = {
        "b": (7, 3000, 30),
        "a": (1, 6000, 60),
        "c": (1, 3000, 31),
        "small": (1, 2999, 99),
    }
    regions |= {"old": (8, 9000, 0), "today": (0, 9000, 0), "": (1, 9000, 0)}
    insights = [
        make_purchase_insight("x", *insight_args, breakdown="region", region=region)
        for region, insight_args in regions.items()
    ]
    insights += [
        make_purchase_insight(
            "x", 1, spend, 0, breakdown="demo", age_bracket=str(spend)
        )
        for spend in (4999, 5000)
    ]
    insights += [
        make_purchase_insight(
            "x", 1, 3000, 0, breakdown="placement", publisher_platform=platform
        )
        for platform in (None, "net")
    ]
    assert report(
        "segment_ranking", "dimension roas_rank segment ctr_pct", ad_insights=insights
    ) == [
        ("age", 1, "5000", 0),
        ("gender", 1, "unknown", 0),
        ("placement", 1, "net - unknown", 0),
        *(("region", rank, region, 0) for rank, region in enumerate("cab", 1)),
    ]


def test_audience_expansion_assigns_proposals_by_roas(report):
    revenue_by_age = {
        "a": 5000,
        "b": 4999,
        "c": 4000,
        "d": 3999,
        "e": 3000,
        **dict.fromkeys("fghijk", 2999),
        "unknown": 9999,
    }
    insights = [
        make_purchase_insight(
            "x",
            7,
            5000,
            revenue_by_age[age],
            breakdown="demo",
            age_bracket=age,
            gender="f",
        )
        for age in revenue_by_age
    ]
    insights += [
        insights[0] | {"gender": "small", "spend_krw": 4999},
        insights[0] | {"gender": ""},
    ]
    assert report(
        "audience_expansion",
        "place age_bracket proposal test_candidate",
        ad_insights=insights,
    ) == [
        (1, "a", "EXPAND", True),
        (2, "b", "KEEP", True),
        (3, "c", "KEEP", True),
        (4, "d", "KEEP", False),
        (5, "e", "KEEP", False),
        *((rank, age, "ISOLATE", False) for rank, age in enumerate("fghij", 6)),
    ]


def test_image_download_queue_treats_empty_and_temp_files_as_missing(report):
    ads = make_social_ads("done", "empty", "draft", image_url="i")
    ads += make_social_ads("thumb", image_url="", thumbnail_url="t") + make_social_ads(
        "none"
    )
    file_sizes = {"done.jpg": 1, "empty.jpg": 0, "draft.jpg.tmp": 9}
    files = [
        {"file_path": f"creatives/{name}", "size_bytes": size}
        for name, size in file_sizes.items()
    ]
    queue = report(
        "image_download_queue",
        "ad_id image_url",
        social_ads=ads * 2,
        stored_files=files,
    )
    assert queue == [("draft", "i"), ("empty", "i"), ("thumb", "t")]


def test_creative_coverage_deduplicates_ads_and_ignores_empty_text(report):
    ads = (
        make_social_ads("a", title="t") * 2
        + make_social_ads("b", title="")
        + make_social_ads("c", body="")
    )
    assert report(
        "creative_coverage",
        "ads with_body with_title with_call_to_action",
        social_ads=ads,
    ) == [(3, 2, 1, 0)]


def test_competitor_winners_assigns_grades_and_appeal_tags(report):
    grade_by_active_days = {
        60: "SUPER_WINNER",
        59: "WINNER",
        30: "WINNER",
        29: "GROWING",
        14: "GROWING",
        13: "MONITORING",
    }
    cases = [
        (days, None, grade)
        for days, grade in (
            grade_by_active_days | {3: "MONITORING", None: "MONITORING"}
        ).items()
    ]
    cases += [
        (6, "2025-07-01", "QUICK_KILL"),
        (7, "2025-07-01", "MONITORING"),
        (90, "2025-07-01", "MONITORING"),
    ]
    base_hit = {"search_kind": "page", "search_term": "p"}
    base_hit |= {"ad_creative_bodies": ["BIG"], "ad_creative_link_titles": ["Sale"]}
    hits = [
        base_hit
        | {
            "hit_id": n,
            "ad_delivery_start_time": days and str(days_ago(days)),
            "ad_delivery_stop_time": stop_time,
        }
        for n, (days, stop_time, _) in enumerate(cases)
    ]
    lookup_rules = rules("competitor_page", {"p": "Rival"})
    lookup_rules += rules(
        "competitor_appeal", {"g s": "z", "sa+le": "a", "big": "a", "BIG": "never"}
    )
    actual = report(
        "competitor_winners",
        "hit_id winner_grade appeal_tags",
        library_hits=hits,
        lookup_rules=lookup_rules,
    )
    assert actual == [(n, grade, ["a", "z"]) for n, (*_, grade) in enumerate(cases)]
