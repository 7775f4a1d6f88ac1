import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, ntile, row_number

from martloom.operators.ad_search import AdSearch, search_ads
from martloom.operators.joins import join_lookup
from martloom.operators.metrics import Mean, roll_up_metrics, get_standard_metrics
from martloom.operators.periods import Period, period_compare, period_overlay
from martloom.operators.ranking import (
    TopList,
    top_entry,
    ntile_from_position,
    build_top_lists,
    with_position,
)
from tests.builders import days_ago, make_dataframe, rows


@pytest.mark.parametrize("count", [0, 3, 26, 2000])
def test_positions_and_ntiles_match_unpartitioned_window(spark, count):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(count)
    input_df = make_dataframe(
        session,
        "value int, id int",
        [(rng.choice([1, 1, 1, 2, 9]), id_) for id_ in range(count)],
    )
    numbered_df, row_count = with_position(input_df, ["value", "id"])
    window = Window.orderBy("value", "id")
    expected_df = input_df.withColumns(
        {"position": row_number().over(window) - 1, "tile": ntile(5).over(window)}
    )
    assert row_count == count
    actual_df = numbered_df.withColumn(
        "tile", ntile_from_position(col("position"), row_count, 5)
    )
    assert rows(actual_df, "id position tile") == rows(expected_df, "id position tile")


def test_top_lists_apply_independent_limits_ordering_and_filters(spark):
    scores_df = make_dataframe(
        spark,
        "name string, score int",
        [("b", 5), ("a", 5), ("c", 1), ("d", 9), ("e", None)],
    )
    list_specs = {
        "best": TopList("score", 2, col("score") < 9),
        "worst": TopList("score", 1, lowest=True),
    }
    top_lists_df = build_top_lists(scores_df, list_specs, ["name"])
    assert rows(top_lists_df, "list_name place name") == [
        ("best", 1, "a"),
        ("best", 2, "b"),
        ("worst", 1, "c"),
    ]


def test_top_entry_ignores_nulls_and_breaks_ties_by_name(spark):
    scores_df = make_dataframe(
        spark,
        "name string, score double",
        [("c", 0.1 + 0.2), ("b", 0.3), ("a", None), ("d", -1)],
    )
    top_entries_df = scores_df.agg(
        top_entry("name", "score")["name"],
        top_entry("name", "score", lowest=True)["name"],
    )
    assert top_entries_df.first() == ("b", "d")


def test_join_lookup_is_null_safe(spark):
    facts_df = make_dataframe(spark, "key string", [("a",), (None,), ("b",)])
    lookup_df = make_dataframe(spark, "key string, value int", [("a", 1), (None, 2)])
    assert rows(join_lookup(facts_df, lookup_df, ["key"]), "key value") == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]


def test_rollup_computes_ratios_of_sums(spark):
    mart_df = make_dataframe(
        spark,
        "source string, clicks int, impressions int, rate int",
        [("a", 1, 10, 10), (None, 9, 990, 2)],
    )
    metrics = get_standard_metrics("clicks", "ctr_pct") | {"rate": Mean("rate")}
    rollup_df = roll_up_metrics(mart_df, {"source": ["source"], "total": []}, metrics)
    assert rows(rollup_df.filter("source IS NULL"), "level clicks ctr_pct rate") == [
        ("source", 9, pytest.approx(100 / 110), 2),
        ("total", 10, 1, 6),
    ]


def test_period_verdict_depends_on_preferred_metric_direction(spark):
    records = [("a", days_ago(0), 50, 10, 100, 1), ("a", days_ago(7), 100, 10, 1000, 0)]
    records.append(("gone", days_ago(14), 1, 1, 1, 1))
    mart_df = make_dataframe(
        spark,
        "source string, event_date date, spend_krw int, clicks int, impressions int, users int",
        records,
    )
    comparison_df = period_compare(
        mart_df,
        ["source"],
        get_standard_metrics("spend_krw", "clicks", "cpc", "ctr_pct", "users"),
    )
    assert rows(comparison_df, "metric delta direction verdict") == [
        ("clicks", 0, "FLAT", None),
        ("cpc", -50, "DOWN", "GOOD"),
        ("ctr_pct", 9, "UP", "GOOD"),
        ("spend_krw", -50, "DOWN", "BAD"),
        ("users", None, None, None),
    ]


def test_overlapping_dates_count_in_both_periods(spark):
    mart_df = make_dataframe(
        spark,
        "event_date date, clicks int",
        [(days_ago(days_back), 10**i) for i, days_back in enumerate([0, 1, 8, 15])],
    )
    comparison_df = period_compare(
        mart_df,
        [],
        get_standard_metrics("clicks"),
        Period(days=10, end=days_ago(1), shift=7),
    )
    assert rows(comparison_df, "current_value previous_value") == [(110, 1100)]


def test_period_overlay_aligns_dates_by_position_and_fills_gaps(spark):
    records = [("a", days_ago(0), 1), ("b", days_ago(3), 2), ("a", days_ago(12), 4)]
    overlay_df = period_overlay(
        make_dataframe(spark, "source string, event_date date, n int", records),
        ["source"],
        ["n"],
    )
    assert rows(overlay_df, "source day_index previous_date n previous_n") == [
        ("a", 1, days_ago(12), 0, 4),
        ("a", 2, None, 1, 0),
        ("b", 1, days_ago(12), 2, 0),
        ("b", 2, None, 0, 0),
    ]


def test_ad_search_is_literal_and_case_insensitive(spark):
    ads = [("1", "50% OFF", "x", 2), ("2", "500 off", "x", 1), ("3", "50% off", "y", 1)]
    ads.append(("4", "now 50% Off", "x", None))
    search = AdSearch(["body"], "days", "50% oFF", {"grade": "x"}, descending=False)
    matches_df = search_ads(
        make_dataframe(spark, "ad_id string, body string, grade string, days int", ads),
        search,
    )
    assert rows(matches_df, "place ad_id") == [(1, "1"), (2, "4")]
