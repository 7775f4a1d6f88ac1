"""Copies of the sample tables with edge cases injected. All injected values are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martloom.sources.schemas import INPUT_TABLES

EDGE_CASE_TEXTS = [None, "", " ", "unknown", "Mixed CASE ", "한글 🌙", "two\nlines"]
EDGE_CASE_NUMBERS = [None, "", "n/a", "3.7", "-2", "1e3", " 5", "0"]
EDGE_CASE_URLS = [
    None,
    "",
    "?only=query",
    "shop.example/no-scheme",
    "https://shop.example?x=/y",
    "https://shop.example/a\nb",
]
EDGE_CASE_PAYLOADS = [
    "[]",
    "null",
    "{}",
    '{"data": null}',
    '{"data": [{}]}',
    '{"data": [{"salesAmt": 12345678.5}]}',
]
EDGE_CASE_TAGS = [
    None,
    "",
    "=",
    "utm_source",
    "\tUTM_SOURCE = a=b \n&&utm_source",
    "utm_campaign=x&utm_campaign=",
]
MICROS_PER_HOUR = 3_600_000_000


class EdgeCaseInjector:
    """Mutates rows in place to add a hot key per table, tied and boundary values, and unusual strings."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def sometimes(
        self, record: dict | None, fields: str, values: list, probability: float = 0.05
    ) -> None:
        for field in fields.split():
            if record is not None and self.random.random() < probability:
                record[field] = self.random.choice(values)

    def web_events(self, row: dict) -> None:
        self.sometimes(row, "user_pseudo_id", ["hot"], 0.35)
        self.sometimes(row, "user_pseudo_id", [None, ""])
        self.sometimes(row, "event_name", ["purchase"])
        self.sometimes(
            row,
            "event_timestamp",
            [row["event_timestamp"] // MICROS_PER_HOUR * MICROS_PER_HOUR],
            0.5,
        )
        if row["event_name"] == "purchase":
            row["ecommerce"] = {}
            self.sometimes(
                row["ecommerce"],
                "purchase_revenue",
                [0.0, 10_000.0, 50_000.0, -10_000.0],
                0.9,
            )
            self.sometimes(
                row["ecommerce"],
                "purchase_revenue_in_usd",
                [0.0, 0.1, 10.005, 30.0, -5.0],
                0.9,
            )
        self.sometimes(row["traffic_source"], "source medium name", EDGE_CASE_TEXTS)
        self.sometimes(row["device"], "category", EDGE_CASE_TEXTS)
        for entries in filter(None, (row["event_params"], row["user_properties"])):
            for entry in filter(None, entries):
                replacements = (
                    EDGE_CASE_URLS
                    if entry["key"] == "page_location"
                    else EDGE_CASE_TEXTS
                )
                self.sometimes(entry["value"], "string_value", replacements)
                self.sometimes(entry, "key value", [None], 0.02)
            entries.insert(self.random.randrange(len(entries)), None)

    def social_ads(self, row: dict) -> None:
        self.random.seed(f"{row['id']}")
        self.sometimes(row, "url_tags", EDGE_CASE_TAGS, 0.5)
        self.sometimes(
            row["creative"],
            "body title image_url thumbnail_url video_id",
            EDGE_CASE_TEXTS,
            0.2,
        )

    def _payload(self, row: dict, mutate_body) -> None:
        try:
            body = json.loads(row["payload"])
        except (TypeError, ValueError):
            return
        mutate_body(body)
        payload_json = row["payload"] = json.dumps(body)
        self.sometimes(
            row,
            "payload",
            [
                *EDGE_CASE_PAYLOADS,
                f"{payload_json} x",
                f"[{payload_json}]",
                f" {payload_json}\n",
            ],
        )

    def social_reports(self, row: dict) -> None:
        def mutate_body(body: dict) -> None:
            self.sometimes(body, "spend clicks reach", EDGE_CASE_NUMBERS)
            self.sometimes(
                body,
                "date_start",
                ["2025-6-30", "2025-02-29", "2025-06-30 ", "2025-06-30"],
            )
            self.sometimes(body, "ad_id ad_name campaign_name", EDGE_CASE_TEXTS)
            for actions in (
                value for value in body.values() if isinstance(value, list)
            ):
                for action in actions:
                    self.sometimes(action, "value", EDGE_CASE_NUMBERS)

        self._payload(row, mutate_body)

    def search_reports(self, row: dict) -> None:
        def mutate_body(body: dict | list) -> None:
            for item in body if isinstance(body, list) else body.get("data", []):
                self.sometimes(
                    item,
                    "impCnt salesAmt purchaseCcnt ccnt",
                    [*EDGE_CASE_NUMBERS, 2.9, -1.5, True],
                )

        self._payload(row, mutate_body)

    def ad_insights(self, row: dict) -> None:
        self.sometimes(
            row, "spend_krw meta_purchase_value", [0.0, 1000.0, 5000.0, 10_000.0], 1
        )
        self.sometimes(row, "impressions", [0, 300, 300, 600], 1)
        self.sometimes(row, "clicks", [0, 3, 4, 12, 30], 1)
        self.sometimes(row, "frequency", [2.5, 3.0, 3.5], 1)
        self.sometimes(
            row,
            "ad_name age_bracket gender publisher_platform platform_position region",
            EDGE_CASE_TEXTS,
        )

    def search_stats(self, row: dict) -> None:
        self.sometimes(row, "cost_krw", [0.0, 3000.0, 10_000.0], 1)
        self.sometimes(row, "conversion_value", [0.0, 10_000.0, 20_000.0, 50_000.0], 1)
        self.sometimes(row, "campaign_name", ["hot"], 0.33)
        self.sometimes(row, "campaign_name campaign_type", EDGE_CASE_TEXTS[1:])
        self.sometimes(row, "keyword keyword_id adgroup_name device", EDGE_CASE_TEXTS)

    def library_hits(self, row: dict) -> None:
        self.sometimes(row, "id", ["hot"], 0.33)
        timestamps = [
            None,
            "",
            "2025-02-30",
            "2025-06-24T00:00:01Z",
            "2025-06-16T19:00:00-05:00",
            "2025-06-01",
        ]
        self.sometimes(
            row, "ad_delivery_start_time ad_delivery_stop_time", timestamps, 0.3
        )
        self.sometimes(
            row,
            "ad_creative_bodies ad_creative_link_captions",
            [[], [None], EDGE_CASE_TEXTS, ["🌙" * 2100]],
            0.2,
        )

    def market_ads(self, row: dict) -> None:
        self.sometimes(row, "ad_id", ["hot", "hot", None], 0.4)
        self.sometimes(row, "running_days", [None, 6, 7, 13, 14, 29, 30, 59, 60], 0.5)
        self.sometimes(row, "landing_url snapshot_url", EDGE_CASE_URLS, 0.3)


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if inject_edge_cases := getattr(EdgeCaseInjector(seed), name, None):
            rows = table.to_pylist()
            for row in rows:
                inject_edge_cases(row)
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
