"""Tests for the load jobs, from landed payloads to stored tables. All payloads, even malformed ones, are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest

from martloom import Run
from martloom.functions.dates import DateRange
from martloom.operators.ingest import ad_library, creatives, search_reports
from martloom.operators.ingest.social_reports import PIXEL_PURCHASE
from martloom.plans.loads import search, social
from martloom.plans.refresh.restatements import spend_reports_to_channel_returns
from martloom.sources.lookups import Rule
from martloom.sources.warehouse import Warehouse
from tests.builders import (
    days_ago,
    make_landed_report,
    rows,
    make_spend,
    stat,
    table,
    write_inputs,
)

ENTITIES = [
    {
        "entity_id": "c1",
        "entity_type": "campaign",
        "brand": "one",
        "customer_id": "1",
        "campaign_type": "SHOPPING",
    },
    {"entity_id": "c2", "entity_type": "campaign", "brand": "two", "customer_id": "2"},
    {"entity_id": "g", "entity_type": "adgroup", "parent_id": "c1"},
    {"entity_id": "k", "entity_type": "keyword", "parent_id": "g", "name": "pillow"},
    {"entity_id": "orphan", "entity_type": "keyword", "parent_id": "gone"},
]


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(output_dir=str(tmp_path / "warehouse"))


def make_payload(ad_id: str, days_back: int, **extra_fields) -> dict:
    return {
        "ad_id": ad_id,
        "date_start": days_ago(days_back).isoformat(),
        **extra_fields,
    }


def make_actions(*pairs: tuple[str, str]) -> list[dict]:
    return [
        {"action_type": action_type, "value": value} for action_type, value in pairs
    ]


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_utm_map_parses_url_tags(spark):
    tags = [
        "utm_source=a& UTM_Source = B &utm_source",
        "utm_medium=x=y%20&utm_source=",
        "",
        None,
    ]
    ads = [{"id": str(i), "url_tags": url_tags} for i, url_tags in enumerate(tags)]
    ads[2]["creative"] = {"url_tags": "utm_campaign=inner"}
    utm_map = creatives.build_ad_utm_map(table(spark, "social_ads", ads * 2))
    assert rows(utm_map, "ad_id utm_source utm_medium utm_campaign") == [
        ("0", "B", "cpc", ""),
        ("1", "", "x=y%20", ""),
        ("2", "facebook", "cpc", "inner"),
        ("3", "facebook", "cpc", ""),
    ]


def test_creative_catalog_uses_first_non_empty_field_and_is_preserved_on_empty_input(
    spark, tmp_path, run
):
    creative = {
        "body": "",
        "object_story_spec": {
            "link_data": {"message": "", "name": " "},
            "video_data": {"message": "video copy"},
        },
        "asset_feed_spec": {
            "descriptions": [None, {"text": "second"}],
            "call_to_action_types": ["BUY"],
        },
    }
    columns = "body_text title_text description_text call_to_action_type"
    expected = [("video copy", " ", None, "BUY")]
    input_dir = write_inputs(
        tmp_path / "listed", social_ads=[{"id": "a", "creative": creative}]
    )
    assert (
        rows(social.creative_catalog_load(spark, input_dir, run), columns) == expected
    )
    assert (
        rows(
            social.creative_catalog_load(spark, write_inputs(tmp_path / "empty"), run),
            columns,
        )
        == expected
    )


def test_spend_sync(spark, tmp_path, run):
    actions = make_actions(
        ("purchase", "1.9"),
        ("omni_purchase", "1.000000001"),
        (PIXEL_PURCHASE, "n/a"),
        ("like", "5"),
    )
    reports = [
        make_landed_report(
            1,
            "spend",
            make_payload(
                "a", 1, spend="20", clicks="3.7", actions=actions, action_values=actions
            ),
            hour=2,
        ),
        make_landed_report(2, "spend", make_payload("a", 1, spend="10"), hour=1),
        make_landed_report(3, "spend", make_payload("a", 1, spend="n/a"), hour=3),
        make_landed_report(
            4, "spend", make_payload("new", 1, spend="", campaign_name="Summer")
        ),
        make_landed_report(5, "spend", '{"ad_id": "a", "date_st'),
        make_landed_report(6, "spend", make_payload("", 1)),
        make_landed_report(7, "spend", make_payload("a", 1, date_start="2025-06-31")),
        make_landed_report(8, "spend", make_payload("a", 9, spend="99")),
    ]
    existing_spend = [
        make_spend("a", 1, spend_krw=1),
        make_spend("a", 1, spend_krw=2, platform="other"),
        make_spend("a", 9, spend_krw=3),
    ]
    input_dir = write_inputs(
        tmp_path / "in", social_reports=reports, ad_spend=existing_spend
    )
    run = replace(run, load_range=DateRange(days_ago(7)))
    for _ in range(2):
        synced_df = social.ad_spend_sync(spark, input_dir, run)
        assert rows(
            synced_df,
            "spend_krw ad_id clicks platform_conversions platform_revenue utm_campaign",
        ) == [
            (0, "new", 0, 0, 0, "Summer"),
            (2, "a", 0, 0, 0, ""),
            (3, "a", 0, 0, 0, ""),
            (20, "a", 3, 2, Decimal("2.900000001"), ""),
        ]
        assert rows(
            Warehouse(spark, run.output_dir).read(social.SPEND_REJECTS),
            "report_id reject_reason",
        ) == [
            (3, "spend is not a number"),
            (5, "not a complete JSON object"),
            (6, "no ad_id"),
            (7, "no valid date_start"),
        ]

    mtimes_before = get_file_mtimes(tmp_path / "warehouse" / "ad_spend")
    social.ad_spend_sync(spark, write_inputs(tmp_path / "empty"), run)
    assert get_file_mtimes(tmp_path / "warehouse" / "ad_spend") == mtimes_before
    assert not [
        path
        for path in mtimes_before
        if "pending" in path.name or "staging" in path.name
    ]


def test_spend_restatement_is_idempotent(spark, tmp_path, run):
    reports = [
        make_landed_report(
            1, "spend", make_payload("a", 1, spend="7", campaign_name="c")
        )
    ]
    existing_spend = [
        make_spend("a", days_back, spend_krw=5, utm_campaign="c")
        for days_back in (1, 2)
    ]
    input_dir = write_inputs(
        tmp_path / "in", social_reports=reports, ad_spend=existing_spend
    )
    for _ in range(2):
        restated_df = spend_reports_to_channel_returns(spark, input_dir, run)
        assert rows(restated_df, "spend_krw previous_spend_krw") == [(5, 5), (7, 5)]


def test_insight_load(spark, tmp_path, run):
    action_values = make_actions(
        ("onsite_web_purchase", "n/a"), (PIXEL_PURCHASE, "2"), (PIXEL_PURCHASE, "3")
    )
    video_actions = make_actions(("video_view", "1.9"), ("video_view", "2.9"))
    unnamed_ad_payload = make_payload(
        "a",
        1,
        spend="2",
        ad_name="",
        action_values=action_values,
        video_p25_watched_actions=video_actions,
    )
    reports = [
        make_landed_report(1, "base", make_payload("a", 1, spend="9"), hour=1),
        make_landed_report(2, "base", unnamed_ad_payload, hour=2),
        make_landed_report(
            3, "base", make_payload("a", 1, action_values=action_values[:1]), hour=2
        ),
        make_landed_report(
            4, "demo", make_payload("b", 1, spend="2"), hour=1, account_currency="KRW"
        ),
    ]
    input_dir = write_inputs(
        tmp_path / "first",
        social_reports=reports,
        social_ads=[{"id": "a", "name": "Listed"}],
    )
    insights_df = social.ad_insights_load(spark, input_dir, run)
    assert rows(
        insights_df, "report_id ad_name spend_krw meta_purchase_value video_p25"
    ) == [
        (2, "Listed", 2700, 2700, 3),
        (4, None, 2, 0, 0),
    ]
    rejects_df = Warehouse(spark, run.output_dir).read(social.INSIGHT_REJECTS)
    assert rows(rejects_df, "report_id reject_reason") == [
        (3, "meta_purchase_value is not a number")
    ]

    base_only_dir = write_inputs(
        tmp_path / "second",
        social_reports=[make_landed_report(5, "base", make_payload("a", 0))],
    )
    assert rows(
        social.ad_insights_load(spark, base_only_dir, run), "breakdown report_id"
    ) == [("base", 5), ("demo", 4)]


def test_rejects_are_stored_per_fetch_and_match_dry_run(spark, tmp_path, run):
    def load_and_get_rejected_ids(name: str, *reports: dict) -> list:
        input_dir = write_inputs(tmp_path / name, social_reports=list(reports))
        warehouse = Warehouse(spark, run.output_dir)
        social.ad_spend_sync(spark, input_dir, run)
        social.ad_insights_load(spark, input_dir, run)
        return rows(
            warehouse.read(social.SPEND_REJECTS).union(
                warehouse.read(social.INSIGHT_REJECTS)
            ),
            "report_id",
        )

    morning_reports = [
        make_landed_report(1, "spend", '{"ad_id": "a"}] junk', 1),
        make_landed_report(2, "base", "{", 0),
        make_landed_report(3, "base", "{", 1),
    ]
    assert load_and_get_rejected_ids("morning", *morning_reports) == [1, 3]
    assert rows(
        social.rejected_reports(spark, str(tmp_path / "morning")),
        "report_id reject_reason",
    ) == [
        (1, "not a complete JSON object"),
        (3, "not a complete JSON object"),
    ]
    assert load_and_get_rejected_ids(
        "evening",
        make_landed_report(4, "spend", "", 9),
        make_landed_report(5, "base", "", 9),
    ) == [1, 3, 4, 5]
    assert load_and_get_rejected_ids(
        "mended", make_landed_report(1, "spend", make_payload("a", 1), 1)
    ) == [3, 4, 5]


def make_daily_report(
    report_id: int, campaign_id: str, hour: int, costs: dict[int, int]
) -> dict:
    data = [
        {"dateStart": days_ago(days_back).isoformat(), "salesAmt": cost}
        for days_back, cost in costs.items()
    ]
    return make_landed_report(
        report_id, "campaign_daily", {"data": data}, hour, entity_id=campaign_id
    )


def test_search_sync_replaces_ranges_in_fetch_order(spark, tmp_path, run):
    reports = [
        make_daily_report(1, "c1", 2, {3: 23, 1: 21}),
        make_daily_report(2, "c1", 1, {2: 12, 4: 14}),
        make_daily_report(3, "c2", 1, {6: 16}),
        make_landed_report(4, "campaign_daily", {"code": 429}, 3, entity_id="c2"),
    ]
    existing_stats = [
        stat(days_back, brand="one") for days_back in (5, 6, 7, 7, 180, 181)
    ]
    existing_stats += [
        stat(1, brand="two"),
        stat(2, brand="two", device="PC"),
        stat(3, brand="other"),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        search_reports=reports,
        search_entities=ENTITIES,
        search_stats=existing_stats,
    )
    expected_by_brand = {
        "one": [(180, 0), (7, 0), (7, 0), (4, 14), (3, 23), (1, 21)],
        "other": [(3, 0)],
        "two": [(6, 16), (1, 0)],
    }
    expected = [
        (brand, days_ago(days_back), cost)
        for brand, daily_costs in expected_by_brand.items()
        for days_back, cost in daily_costs
    ]
    for _ in range(2):
        assert (
            rows(
                search.search_stats_sync(spark, input_dir, run),
                "brand event_date cost_krw",
            )
            == expected
        )
    warehouse = Warehouse(spark, run.output_dir)
    assert rows(
        warehouse.read(search.UNREADABLE_RESPONSES), "report_id reject_reason"
    ) == [(4, "no data list")]
    assert rows(warehouse.read(search.LOAD_SUMMARY), "brand cost_krw") == [
        ("one", 26),
        ("one", 44),
        ("two", 16),
    ]

    next_day_df = search.search_stats_sync(
        spark, write_inputs(tmp_path / "empty"), replace(run, run_date=days_ago(-1))
    )
    assert rows(next_day_df, "brand event_date cost_krw") == expected[1:]


def test_initial_load_creates_tables_without_history(spark, tmp_path, run):
    landing_tables = {
        "social_reports": [
            make_landed_report(1, "spend", make_payload("a", 1, spend="7"))
        ],
        "search_reports": [make_daily_report(1, "c1", 0, {1: 8})],
        "search_entities": ENTITIES,
    }
    input_dir = write_inputs(
        tmp_path / "in", **landing_tables, ad_spend=None, search_stats=None
    )
    assert rows(social.ad_spend_sync(spark, input_dir, run), "spend_krw") == [7]
    assert rows(search.search_stats_sync(spark, input_dir, run), "cost_krw") == [8]


def make_search_inputs(
    spark, report_type: str, responses: list[tuple[str, object]]
) -> tuple:
    period = {"period_start": days_ago(7), "period_end": days_ago(1)}
    reports = [
        make_landed_report(i, report_type, payload, entity_id=entity_id, **period)
        for i, (entity_id, payload) in enumerate(responses)
    ]
    return table(spark, "search_reports", reports), table(
        spark, "search_entities", ENTITIES
    )


def test_keyword_totals_require_complete_entity_hierarchy(spark):
    payload = {"data": [{"clkCnt": "2.9", "impCnt": "n/a"}]}
    responses = [(entity_id, payload) for entity_id in ("k", "orphan", "c1")]
    parsed_df = search_reports.search_report_rows(
        *make_search_inputs(spark, "keyword_total", responses)
    )
    assert rows(
        parsed_df,
        "event_date campaign_name adgroup_name keyword keyword_status clicks impressions",
    ) == [(days_ago(7), "(unnamed)", "(unnamed)", "pillow", "", 2, 0)]


def test_non_object_elements_do_not_invalidate_data_array(spark):
    payload = {
        "data": [{"impCnt": 1, "keyword": "a"}, "x", [7], {"impCnt": 2, "keyword": "b"}]
    }
    totals_df = search_reports.search_report_rows(
        *make_search_inputs(spark, "keyword_total", [("k", payload)])
    )
    terms_df = search_reports.shopping_search_terms(
        *make_search_inputs(spark, "shopping_terms", [("g", payload)])
    )
    assert (rows(totals_df, "impressions"), rows(terms_df, "impressions")) == (
        [0, 0, 1, 2],
        [1, 2],
    )


def test_shopping_terms_support_both_payload_formats_and_field_aliases(spark):
    terms = [
        {"searchKeyword": "", "keyword": " a", "ccnt": 2},
        {"searchKeyword": "b", "purchaseCcnt": "", "ccnt": 2},
    ]
    responses = [
        ("g", [*terms, {}]),
        ("g", {"data": terms[:1]}),
        ("g", '[{"keyword": "cut"}'),
    ]
    parsed_df = search_reports.shopping_search_terms(
        *make_search_inputs(spark, "shopping_terms", responses)
    )
    assert rows(parsed_df, "report_id keyword conversions") == [
        (0, " a", 2),
        (0, "b", 0),
        (1, " a", 2),
    ]


def test_library_ads(spark):
    stop_before_start = {
        "ad_delivery_start_time": "2025-06-02",
        "ad_delivery_stop_time": "2025-06-02T08:00:00+09:00",
    }
    running = {
        "ad_delivery_start_time": "2025-06-28T00:00:01Z",
        "ad_creative_bodies": ["a", None, "🌙" * 3000],
    }
    invalid_dates = {"ad_delivery_start_time": "soon", "ad_delivery_stop_time": ""}
    hits = [
        ("x", "zebra", stop_before_start),
        ("x", "apple", running),
        ("x", "zebra", running),
        ("y", "zebra", invalid_dates),
    ]

    def make_hits_df(search_kind: str):
        records = [
            {"hit_id": i, "id": ad_id, "search_term": term} | extra_fields
            for i, (ad_id, term, extra_fields) in enumerate(hits)
        ]
        return table(
            spark,
            "library_hits",
            [record | {"search_kind": search_kind} for record in reversed(records)],
        )

    competitor_df = ad_library.build_competitor_ads(
        make_hits_df("page"), [Rule("zebra", "Rival")], Run().start_of_day
    )
    assert rows(competitor_df, "hit_id running_days is_currently_active body_text") == [
        (0, -1, False, ""),
        (2, 2, True, "a | " + "🌙" * 1996),
        (3, None, False, ""),
    ]
    discovered_df = ad_library.build_discovered_ads(
        make_hits_df("keyword"), Run().start_of_day
    )
    assert rows(discovered_df, "ad_id matched_keywords running_days") == [
        ("x", "zebra,apple", 0),
        ("y", "zebra", None),
    ]
