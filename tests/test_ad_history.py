"""Tests for third-party ad history with late, replayed and interrupted batches, and for new ad counts."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_micros

from martloom.plans.loads.ad_library import (
    AD_HISTORY,
    LIBRARY_SNAPSHOTS,
    merge_into_history,
)
from martloom.sources.warehouse import Warehouse
from tests.builders import NOON, to_epoch_micros, rows, table


def make_search_hit(
    hit_id: int, ad_id: str, day_offset: int, *bodies: str | None, **overrides
) -> dict:
    """Build a search result fetched ``day_offset`` days after noon yesterday."""
    return {
        "hit_id": hit_id,
        "id": ad_id,
        "fetched_at": NOON + timedelta(day_offset),
        "ad_creative_bodies": bodies,
    } | overrides


def read_ad_versions(warehouse: Warehouse) -> list[tuple]:
    timestamp_columns = "valid_from", "valid_to", "last_seen_at"
    day_offsets = {
        name: (unix_micros(name) - to_epoch_micros(NOON)) / 86_400e6
        for name in timestamp_columns
    }
    return rows(
        warehouse.read(AD_HISTORY).withColumns(day_offsets),
        f"ad_id version {' '.join(timestamp_columns)} sightings bodies",
    )


def test_history_merge_handles_late_replayed_and_interrupted_batches(
    spark, tmp_path, monkeypatch
):
    def merge_batch(*hits: dict) -> None:
        merge_into_history(warehouse, table(spark, "library_hits", list(hits)))

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    def read_spy(self, source_table, partitions=None, original_read=Warehouse.read):
        if source_table == LIBRARY_SNAPSHOTS:
            partitions_read.update(partitions)
        return original_read(self, source_table, partitions)

    warehouse = Warehouse(spark, str(tmp_path))
    partitions_read = set()
    initial_hits = [
        make_search_hit(10 + day, "a", day, body)
        for day, body in [(0, "old"), (1, "x"), (3, "x"), (5, "x"), (6, "X")]
    ]
    merge_batch(
        *initial_hits,
        make_search_hit(20, "b", 3, None),
        make_search_hit(21, "b", 4),
        make_search_hit(22, "b", 5, None),
        make_search_hit(23, "b", 5, "second hit"),
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("library_ad_history/*2025-07-01/*")
    }

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "read", read_spy)
        merge_batch(make_search_hit(30, "a", 7, "X"))
    assert partitions_read == {"2025-07-07"}

    # One late hit splits a version. Another, received earlier than a stored hit, merges three versions into one.
    late_hits = [
        make_search_hit(40, "a", 4, "y"),
        make_search_hit(1, "b", 4, None),
        make_search_hit(41, "c", 2),
        *initial_hits,
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "upsert", raise_interrupted)
        merge_batch(*late_hits)
    for hits in (late_hits, late_hits, []):
        merge_batch(*hits)
        assert read_ad_versions(warehouse) == [
            ("a", 1, 0, 1, 0, 1, ["old"]),
            ("a", 2, 1, 4, 3, 2, ["x"]),
            ("a", 3, 4, 5, 4, 1, ["y"]),
            ("a", 4, 5, 6, 5, 1, ["x"]),
            ("a", 5, 6, None, 7, 2, ["X"]),
            ("b", 1, 3, None, 5, 3, [None]),
            ("c", 1, 2, None, 2, 1, []),
        ]
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_ad_is_new_by_earliest_known_date_and_active_by_latest_hit(report):
    def make_hit_with_start(
        hit_id: int, ad_id: str, start_time: str | None, **overrides
    ) -> dict:
        return (
            make_search_hit(
                hit_id, ad_id, 1, ad_delivery_start_time=start_time, page_id="p"
            )
            | overrides
        )

    hits = [
        make_hit_with_start(1, "midnight", "2025-06-30T15:00:00Z"),
        make_hit_with_start(2, "eve", "2025-06-30T23:59:59+09:00"),
    ]
    hits += [
        make_hit_with_start(3, "week", "2025-06-25"),
        make_hit_with_start(4, "old", "2025-06-24"),
        make_hit_with_start(5, "old", None),
    ]
    hits += [
        make_hit_with_start(6, "unreadable", "2025-02-30", page_id=None),
        make_hit_with_start(7, "future", "2026-01-01", page_id=None),
    ]
    hits += [
        make_hit_with_start(9, "moved", ""),
        make_hit_with_start(8, "moved", "", page_id="q", ad_delivery_stop_time=""),
    ]
    hits += [
        make_hit_with_start(0, "moved", "", fetched_at=datetime(2025, 6, 1, tzinfo=UTC))
    ]
    columns = "level page_id ads active_ads stopped_ads new_today new_this_week"
    assert report("new_ad_counts", columns, library_hits=hits * 2) == [
        ("market", None, 7, 6, 1, 3, 5),
        ("page", None, 2, 2, 0, 2, 2),
        ("page", "p", 4, 4, 0, 1, 3),
        ("page", "q", 1, 0, 1, 0, 0),
    ]
