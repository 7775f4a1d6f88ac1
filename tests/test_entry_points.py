"""End-to-end tests of the entry points on a small shop dataset with known results. All reports are synthetic."""

import json
from dataclasses import replace

import pytest

from martloom import Run
from martloom.catalog import get_jobs
from martloom.plans.refresh import daily
from tests.builders import (
    days_ago,
    make_event,
    make_insight,
    make_landed_report,
    make_social_ads,
    rows,
    rules,
    make_spend,
    stat,
    make_theme_rules,
    write_inputs,
)


def make_delivery_payload(ad_id: str, age_days: int, spend: int) -> dict:
    return {
        "ad_id": ad_id,
        "date_start": days_ago(age_days).isoformat(),
        "spend": str(spend),
        "campaign_name": "sale",
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write inputs with one ad fatigued after 40 days, plus reports that restate a day of a second ad and add a third."""
    baseline_insight = make_insight(
        "worn", 40, spend_krw=10_000, impressions=1000, clicks=100, frequency=1
    )
    fatigued_insight = make_insight(
        "worn", 1, spend_krw=20_000, impressions=1000, clicks=10, frequency=4
    )
    insights_to_restate = [make_insight("small", 2, spend_krw=500)] * 2 + [
        make_insight("small", 2, spend_krw=7, breakdown="region")
    ]
    entities = [
        {
            "entity_id": "c1",
            "entity_type": "campaign",
            "brand": "b",
            "name": "c",
            "campaign_type": "WEB_SITE",
        },
        {"entity_id": "g", "entity_type": "adgroup", "parent_id": "c1", "name": "g"},
        *(
            {
                "entity_id": keyword,
                "entity_type": "keyword",
                "parent_id": "g",
                "name": keyword,
            }
            for keyword in ("up", "new")
        ),
    ]
    keyword_total_report = make_landed_report(
        0,
        "keyword_total",
        {"data": [{"salesAmt": 10, "purchaseConvAmt": 50}]},
        period_start=days_ago(7),
    )
    stats_to_replace = [
        stat(7, 10, keyword=keyword, adgroup_name="g") for keyword in ("up", "gone")
    ]
    ad_traffic_fields = {"via": "meta", "tagged": {"name": "sale"}}
    return write_inputs(
        tmp_path_factory.mktemp("shop") / "in",
        ad_insights=[baseline_insight, fatigued_insight, *insights_to_restate],
        ad_spend=[make_spend("worn", 1, spend_krw=1, utm_campaign="sale")],
        social_ads=make_social_ads("worn", image_url="i") + make_social_ads("small"),
        social_reports=[
            *(
                make_landed_report(n, "base", make_delivery_payload("small", 2, 6000))
                for n in (1, 2)
            ),
            make_landed_report(3, "base", make_delivery_payload("added", 3, 5)),
            make_landed_report(
                4, "base", make_delivery_payload("worn", 1, 0) | {"clicks": "n/a"}
            ),
            make_landed_report(5, "spend", make_delivery_payload("worn", 1, 300)),
        ],
        web_events=[
            make_event("session_start", **ad_traffic_fields),
            make_event("purchase", revenue=100, **ad_traffic_fields),
        ],
        search_entities=entities,
        search_reports=[
            keyword_total_report | {"entity_id": keyword} for keyword in ("up", "new")
        ],
        search_stats=[*stats_to_replace, stat(20, 4, keyword="same")],
        market_ads=[
            {"ad_id": "m", "image_url": url, "delivery_start_raw": "May"}
            for url in ("", None)
        ],
        library_hits=[
            {
                "hit_id": 1,
                "id": "x",
                "search_kind": "page",
                "search_term": "p",
                "ad_snapshot_url": "s",
            }
        ],
        lookup_rules=make_theme_rules("worn")
        + rules("competitor_page", {"p": "Rival"}),
    )


@pytest.fixture
def job(spark, shop, tmp_path):
    return lambda name, **options: get_jobs()[name](
        spark, shop, replace(Run(output_dir=str(tmp_path)), **options)
    )


def test_nightly_mart_refresh_row_counts(job):
    counts = dict(rows(job("nightly_mart_refresh"), "table_name row_count"))
    assert len(counts) == 21 and {
        name: count for name, count in counts.items() if count != 1
    } == {
        **{
            "funnel_dropoff": 6,
            "engagement_tiers": 0,
            "interest_affinity": 3,
            "creative_placement": 0,
        },
        **dict.fromkeys(["search_performance", "keyword_grades", "keyword_trend"], 3),
        **dict.fromkeys(
            ["search_brand_summary", "search_daily_comparison", "search_campaign_type"],
            2,
        ),
    }


def test_incremental_load_preserves_history_in_creative_marts(spark, job, tmp_path):
    job("ad_insights_load")
    assert dict(
        rows(
            job("creative_mart_refresh", use_loaded_insights=True),
            "table_name row_count",
        )
    ) == {
        **{
            "creative_catalog_load": 2,
            "creative_performance": 3,
            "appeal_performance": 3,
            "creative_fatigue": 2,
        },
        **{"creative_demographics": 0, "creative_placement": 0, "creative_region": 1},
        **{"landing_performance": 0, "image_download_queue": 1},
    }
    assert rows(
        spark.read.parquet(str(tmp_path / "creative_fatigue")), "fatigue_grade"
    ) == ["CRITICAL", "LOW_SPEND"]


def test_reports_overwrite_only_matching_ad_and_date(spark, job, tmp_path):
    for _ in range(2):
        columns = "ad_id life_spend previous_r7_spend fatigue_grade previous_grade grade_changed"
        assert rows(job("insight_reports_to_fatigue_grades"), columns) == [
            ("added", 5 * 1350, None, "LOW_SPEND", None, True),
            ("small", 12_000 * 1350, 1000, "HEALTHY", "LOW_SPEND", True),
            ("worn", 30_000, 20_000, "CRITICAL", "CRITICAL", False),
        ]
    assert rows(spark.read.parquet(str(tmp_path / "ad_insights")), "breakdown") == [
        "base"
    ] * 5 + ["region"]
    assert [
        job("fatigue_signals", use_loaded_insights=use_loaded).count()
        for use_loaded in (False, True)
    ] == [2, 3]


def test_detects_changed_added_and_removed_keyword_grades(job):
    assert rows(
        job("search_reports_to_keyword_grades"),
        "keyword keyword_grade previous_grade grade_changed",
    ) == [
        ("gone", None, "LOSING", True),
        ("new", "STAR", None, True),
        ("same", "LOSING", "LOSING", False),
        ("up", "STAR", "LOSING", True),
    ]


def test_daily_run_continues_after_failed_load_and_recovers_on_rerun(
    spark, job, tmp_path, monkeypatch
):
    def run_and_collect_costs() -> dict:
        outcomes = rows(
            job("landed_reports_to_dashboards"), "table_name status total_cost"
        )
        return {
            name: cost if status == "OK" else status for name, status, cost in outcomes
        }

    with monkeypatch.context() as patch:
        patch.setitem(daily.LOADS, "ad_spend", lambda _: 1 / 0)
        first_run = run_and_collect_costs()
    assert len(first_run) == 38 and (
        first_run["ad_spend"],
        first_run["channel_with_spend"],
    ) == ("FAILED", 1)
    assert (
        first_run["ad_insights"]
        == first_run["creative_fatigue"]
        == 30_000 + 12_005 * 1350
    )
    assert run_and_collect_costs() == first_run | {
        "ad_spend": 300,
        "channel_with_spend": 300,
    }
    assert len(list(tmp_path.glob("extracts/extract=*"))) == 29
    assert rows(
        spark.read.parquet(str(tmp_path / "channel_with_spend")), "ltv_cac_ratio"
    ) == [0.33]
    assert rows(
        spark.read.parquet(str(tmp_path / "competitor_winners")),
        "snapshot_url delivery_stop",
    ) == [("s", None)]
