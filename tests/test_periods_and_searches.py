"""Tests for period and search options, and for which events a period includes."""

import pytest

from martloom import cli
from tests.builders import make_event, rows, write_inputs

SECONDS_PER_DAY = 86_400


def test_report_includes_late_arriving_events_and_full_period_of_stale_mart(report):
    late_events = [
        make_event("click", "a"),
        make_event("click", "b", at=-6 * SECONDS_PER_DAY, shard="20250630"),
        make_event("click", "c", at=-7 * SECONDS_PER_DAY),
    ]
    stale_events = [
        make_event("click", user, at=-days_back * SECONDS_PER_DAY)
        for user, days_back in (("a", 3), ("b", 9), ("c", 10))
    ]
    for events in (late_events, stale_events):
        assert set(report("interest_ranking", "users", web_events=events)) == {2}


def test_cli_applies_period_search_and_setting_options(spark, tmp_path, monkeypatch):
    events = [
        make_event("click", gender="now"),
        make_event("click", at=-10 * SECONDS_PER_DAY, gender="then"),
    ]
    events += [
        make_event("click", at=-7200, content="ad", source="fb"),
        make_event("purchase"),
    ]
    ad_copy = {"1": "Pillow", "2": "Warm duvet", "3": "DUVET"}
    ads = [
        {
            "ad_id": ad_id,
            "body_text": ad_copy[ad_id],
            "is_active": True,
            "running_days": 20 * int(ad_id),
        }
        for ad_id in ad_copy
    ]
    input_dir = write_inputs(tmp_path / "in", web_events=events, market_ads=ads)
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_and_read_report(job: str, *flags: str):
        cli.main(
            [
                job,
                "--input",
                input_dir,
                "--output",
                str(tmp_path),
                "--run-date",
                "2025-07-01",
                "--save",
                *flags,
            ]
        )
        return spark.read.parquet(str(tmp_path / "reports" / job))

    earlier_week_df = run_and_read_report(
        "demographic_breakdown", "--period-end", "2025-06-22"
    )
    assert set(rows(earlier_week_df, "gender")) == {None, "then"}
    assert rows(
        run_and_read_report("market_ad_search", "--search", "duvet"), "place ad_id"
    ) == [(1, "3"), (2, "2")]
    assert rows(
        run_and_read_report(
            "market_ad_search", "--search", "duvet", "--where", "winner_grade=WINNER"
        ),
        "ad_id",
    ) == ["2"]
    assert rows(
        run_and_read_report("purchase_ad_delivery", "--set", "touch_hours=1.5"), "ad_id"
    ) == [None]
    for flags in (["--period-days", "3"], ["--search", "x"], ["--set", "run=1"]):
        with pytest.raises(SystemExit):
            run_and_read_report("daily_kpi", *flags)
