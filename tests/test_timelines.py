"""Test the as-of join and run numbering against brute-force results, plus the report built on the as-of join."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, timestamp_seconds

from martloom.operators.timelines import as_of_join, with_run_number
from martloom.plans.social.reports import purchase_ad_delivery
from tests.builders import (
    days_ago,
    make_event,
    make_dataframe,
    make_insight,
    rows,
    write_inputs,
)

HOUR = 3600


@pytest.mark.parametrize(("tolerance", "bucket"), [(None, 7), (12, 1), (0, 1000)])
def test_as_of_join_matches_brute_force_with_ties_nulls_and_duplicates(
    spark, tolerance, bucket
):
    rng = random.Random(bucket)

    def make_random_row() -> tuple:
        return (
            rng.choice(["hot"] * 5 + [*"abcd", None]),
            rng.choice([None, *range(-60, 60)]),
            rng.randrange(3),
        )

    def find_expected_match(key, left_time) -> tuple:
        max_lookback = 999 if tolerance is None else tolerance
        key_matches = [
            row
            for row in right_rows
            if None not in (key, left_time, row[1]) and row[0] == key
        ]
        candidates = [
            (right_time, value)
            for _, right_time, value in key_matches
            if 0 <= left_time - right_time <= max_lookback
        ]
        return min(candidates, key=lambda row: (-row[0], row[1]), default=(None, None))

    left_rows = [make_random_row() for _ in range(300)] * 2
    right_rows = [make_random_row() for _ in range(120)]
    input_dfs = make_dataframe(
        spark, "key string, time long, row int", left_rows
    ), make_dataframe(spark, "key string, at long, offer int", right_rows)
    tolerance_interval = None if tolerance is None else timedelta(seconds=tolerance)
    joined_df = as_of_join(
        *input_dfs,
        ["key"],
        *map(timestamp_seconds, ("time", "at")),
        tolerance_interval,
        timedelta(seconds=bucket),
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (*row, *find_expected_match(*row[:2])) for row in left_rows
    )


def test_as_of_join_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(80_000).select(
        lit("hot").alias("key"), timestamp_seconds(col("id") * 60).alias("asked")
    )
    right_df = session.range(1).select(
        lit("hot").alias("key"), timestamp_seconds("id").alias("offered")
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "asked", "offered")
    matches_per_partition = rows(
        joined_df.groupBy(spark_partition_id()).agg(count("offered").alias("matched")),
        "matched",
    )
    assert sum(matches_per_partition) == 80_000 and max(matches_per_partition) < 15_000
    with pytest.raises(ValueError, match="asked"):
        as_of_join(left_df, left_df, ["key"], "asked", "asked")


@pytest.mark.parametrize("bucket", [1, 9])
def test_runs_are_numbered_across_buckets(spark, bucket):
    rng, expected = random.Random(0), []
    for key in "ab":
        timeline = [
            (time, rng.choice("xxxy"))
            for time in sorted(rng.sample(range(-200, 200), 150))
        ]
        runs = enumerate(groupby(timeline, lambda row: row[1]), 1)
        expected += [
            (key, *row, run_number) for run_number, (_, run) in runs for row in run
        ]
    input_df = make_dataframe(
        spark,
        "key string, second long, state string",
        [row[:3] for row in reversed(expected)],
    )
    timestamped_df = input_df.withColumn("time", timestamp_seconds("second"))
    numbered_df = with_run_number(
        timestamped_df, "key", "time", "state", timedelta(seconds=bucket)
    )
    assert rows(numbered_df, "key second state run") == expected


def test_purchases_match_last_touch_ad_and_delivery_at_lookback_boundaries(
    spark, tmp_path
):
    def make_touchpoint(
        user_id: str | None,
        offset_seconds: int,
        ad_id: str,
        source: str = "IG",
        **overrides,
    ) -> dict:
        return make_event(
            "page_view",
            user_id,
            at=offset_seconds,
            content=ad_id,
            source=source,
            **overrides,
        )

    events = [
        make_event("purchase", user_id)
        for user_id in ("edge", "stale", "tie", "tie", None)
    ]
    events += [
        make_touchpoint("edge", -720 * HOUR, "week"),
        make_touchpoint("edge", 1, "later"),
        make_touchpoint("edge", -5, "search", "google"),
    ]
    events += [
        make_touchpoint("stale", -720 * HOUR - 1, "a"),
        make_touchpoint("stale", -1, "a", shard="intraday_20250630"),
    ]
    events += [
        make_touchpoint("tie", -9, "b"),
        make_touchpoint("tie", -9, "a"),
        make_touchpoint("tie", -1, ""),
        make_touchpoint(None, -1, "a"),
    ]
    events += [
        make_event("purchase", "midnight", at=12 * HOUR, content="week", source="meta")
    ]
    insights = [
        make_insight("week", 8, clicks=8),
        make_insight("a", 1, clicks=100),
        make_insight("a", 2, breakdown="demo"),
    ]
    insights += [
        make_insight("a", 3, clicks=1, frequency=1),
        make_insight("a", 3, clicks=2, frequency=2),
        make_insight("a", 4),
    ]
    inputs = write_inputs(tmp_path / "in", web_events=events, ad_insights=insights)
    assert rows(
        purchase_ad_delivery(spark, inputs),
        "user_pseudo_id ad_id delivery_date clicks frequency",
    ) == [
        (None, None, None, None, None),
        ("edge", "week", days_ago(8), 8, 0),
        ("midnight", "week", None, None, None),
        ("stale", None, None, None, None),
        *[("tie", "a", days_ago(3), 3, 1.5)] * 2,
    ]
    extended_lookback_df = purchase_ad_delivery(
        spark, inputs, touch_hours=721, delivery_days=8
    )
    assert rows(
        extended_lookback_df.filter("user_pseudo_id IN ('midnight', 'stale')"), "clicks"
    ) == [3, 8]
