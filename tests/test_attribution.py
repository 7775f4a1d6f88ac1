import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from martloom.operators.web.attribution import (
    MODELS,
    UNATTRIBUTED,
    compute_multi_touch_attribution,
)
from tests.builders import NOON, make_event, events, rows

CREDIT_COLUMNS = f"source conversions_touched {' '.join(MODELS)}"


def test_attributes_revenue_for_zero_to_four_touches(spark):
    event_rows = [
        make_event("purchase", str(num_touches), revenue=120)
        for num_touches in range(5)
    ]
    for num_touches in range(5):
        event_rows += [
            make_event(
                "session_start",
                str(num_touches),
                at=i - 9,
                via=f"{i + 1} of {num_touches}",
            )
            for i in range(num_touches)
        ]
    assert rows(
        compute_multi_touch_attribution(
            events(spark, *event_rows), keep_unattributed=True
        ),
        CREDIT_COLUMNS,
    ) == [
        (UNATTRIBUTED, 1, 120, 120, 120, 120),
        ("1 of 1", 1, 120, 120, 120, 120),
        ("1 of 2", 1, 120, 0, 60, 60),
        ("1 of 3", 1, 120, 0, 40, 48),
        ("1 of 4", 1, 120, 0, 30, 48),
        ("2 of 2", 1, 0, 120, 60, 60),
        ("2 of 3", 1, 0, 0, 40, 24),
        ("2 of 4", 1, 0, 0, 30, 12),
        ("3 of 3", 1, 0, 120, 40, 48),
        ("3 of 4", 1, 0, 0, 30, 12),
        ("4 of 4", 1, 0, 120, 30, 48),
    ]


def test_lookback_bounds_are_inclusive_to_the_microsecond(spark):
    microsecond = timedelta(microseconds=1)
    window_start = NOON - timedelta(30)
    touches = {
        "too early": window_start - microsecond,
        "first": window_start,
        "last": NOON,
        "too late": NOON + microsecond,
    }
    event_rows = [
        make_event("session_start", at=timestamp, via=source)
        for source, timestamp in touches.items()
    ]
    attribution_df = compute_multi_touch_attribution(
        events(spark, *event_rows, make_event("purchase", revenue=10))
    )
    assert rows(attribution_df, CREDIT_COLUMNS) == [
        ("first", 1, 10, 0, 5, 5),
        ("last", 1, 0, 10, 5, 5),
    ]


def test_touch_can_be_credited_for_only_the_midday_purchase_on_25_hour_dst_day(spark):
    midnight = datetime(2024, 11, 3, 4, tzinfo=UTC)
    touches = [
        ("middle", 20),
        ("both ends", -800),
        ("both ends", 800),
        ("all", -5),
        ("all", 20),
        ("all", 800),
    ]
    event_rows = [
        make_event("session_start", at=midnight + timedelta(minutes=offset), via=source)
        for source, offset in touches
    ]
    event_rows += [
        make_event("purchase", at=midnight + timedelta(minutes=offset), revenue=12)
        for offset in (10, 720, 1490)
    ]
    attribution_df = compute_multi_touch_attribution(
        events(spark, *event_rows, time_zone="America/New_York"), lookback_days=1
    )
    assert rows(attribution_df, CREDIT_COLUMNS) == [
        ("all", 3, 24, 12, 20, 19.2),
        ("both ends", 2, 12, 12, 12, 12),
        ("middle", 1, 0, 12, 4, 4.8),
    ]


def attribute_pairwise(
    touches: list, purchases: list, lookback: timedelta, zone: ZoneInfo
) -> dict:
    credits = defaultdict(lambda: [0.0] * 5)
    for user, purchase_time, revenue in purchases:
        path = [
            source
            for touch_user, touch_time, source in sorted(touches)
            if touch_user == user
            and purchase_time - lookback <= touch_time <= purchase_time
        ]
        for touch_index, source in enumerate(path):
            is_first, is_last = touch_index == 0, touch_index == len(path) - 1
            position_weight = (
                1 / len(path)
                if len(path) <= 2
                else 0.4 if is_first or is_last else 0.2 / (len(path) - 2)
            )
            model_credits = [
                revenue * weight
                for weight in (is_first, is_last, 1 / len(path), position_weight)
            ]
            for metric_index, value in enumerate(
                [path.index(source) == touch_index, *model_credits]
            ):
                credits[purchase_time.astimezone(zone).date(), source][
                    metric_index
                ] += value
    return credits


def sample_uniform_offset(chance: random.Random) -> timedelta:
    return timedelta(minutes=15 * chance.randrange(1000))


def sample_bursty_offset(chance: random.Random) -> timedelta:
    days, hours, minutes = (chance.randrange(3) for _ in range(3))
    return timedelta(
        days, hours=hours, minutes=minutes, seconds=chance.randrange(6) / 2
    )


@pytest.mark.parametrize(
    ("age", "lookback_days", "zone", "max_block_rows"),
    [
        (sample_uniform_offset, 1, "Asia/Seoul", 1000),
        (sample_uniform_offset, 3, "Asia/Kolkata", 1000),
        (sample_uniform_offset, 8, "UTC", 1000),
        (sample_bursty_offset, 2, "UTC", 60),
        (sample_bursty_offset, 1, "UTC", 1),
    ],
)
def test_dense_histories_with_ties_and_duplicates_match_brute_force(
    spark, age, lookback_days, zone, max_block_rows
):
    rng = random.Random(lookback_days)

    def sample_events(count: int, values: list) -> list[tuple]:
        timestamps = (NOON - age(rng) for _ in range(count))
        samples = [
            (rng.choice("hhhhhhabc"), timestamp, rng.choice(values))
            for timestamp in timestamps
        ]
        return samples + samples[: count // 5]

    touches = sample_events(900, list("aaaaaaaaaabcdefghijklmnop"))
    purchases = sample_events(400, [0, 10, 250, 999])
    event_rows = [
        make_event("session_start", user, at=timestamp, via=source)
        for user, timestamp, source in touches
    ]
    event_rows += [
        make_event("purchase", user, at=timestamp, revenue=revenue)
        for user, timestamp, revenue in purchases
    ]
    events_df = events(spark, *event_rows, time_zone=zone)
    attribution_df = compute_multi_touch_attribution(
        events_df, lookback_days, max_block_rows=max_block_rows
    )
    expected = attribute_pairwise(
        touches, purchases, timedelta(lookback_days), ZoneInfo(zone)
    )
    assert {
        (day, source): credits
        for day, source, *credits in rows(
            attribution_df, f"event_date {CREDIT_COLUMNS}"
        )
    } == {key: pytest.approx(credits, abs=0.00501) for key, credits in expected.items()}
