"""Tests for JSON Lines loads, schema drift and spend reconciliation. All reports, even malformed ones, are synthetic."""

import gzip
import json
import os
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martloom import Run
from martloom.plans.loads.report_files import (
    BROKEN_LINES,
    REJECTED_LINES,
    report_files_load,
    report_schema_drift,
)
from martloom.plans.loads.social import AD_SPEND, LATEST_INSIGHTS
from martloom.plans.social.reports import ad_spend_reconciliation
from martloom.sources.schemas import REPORT_FIELDS
from martloom.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import (
    days_ago,
    make_insight,
    make_landed_report,
    rows,
    make_spend,
    write_inputs,
)

LINE_SUMMARY_COLUMNS = (
    "report line_count broken_lines rejected_lines accepted_lines stored_rows spend_krw"
)
JSON_TYPES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    str: "string",
}


def make_report_line(
    report_id: int, ad_id: str, spend: str, currency: str = "KRW"
) -> str:
    record = {
        "ad_id": ad_id,
        "date_start": "2025-06-30",
        "spend": spend,
        "ad_name": "베개 😀\n",
    }
    return json.dumps(
        {"report_id": report_id, "account_currency": currency, "record": record},
        ensure_ascii=False,
    )


def write_report_file(
    input_dir: str, report_type: str, hour: str, filename: str, *lines: str
) -> None:
    partition_dir = Path(
        input_dir,
        "social_reports",
        f"report={report_type}",
        f"fetched_at=2025-07-01T{hour}%3A00%3A00Z",
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_text("\n".join(lines), "utf-8")


def test_load_counts_every_line_and_reloads_corrected_file_without_duplicates(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "in",
        social_reports=None,
        ad_spend=[make_spend("a", 1), make_spend("kept", 1)],
    )
    run = Run(output_dir=str(tmp_path / "out"))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    double_encoded = json.dumps(
        {"record": json.dumps({"ad_id": "q", "date_start": "2025-06-30"})}
    )
    malformed_lines = [
        make_report_line(1, "cut", "1")[:-1],
        "",
        make_report_line(2, "tail", "1") + "}",
        double_encoded,
        '{"record":[{}]}',
        '{"record":null}',
    ]
    write_report_file(
        input_dir,
        "spend",
        "01",
        "one.jsonl",
        *malformed_lines,
        make_report_line(3, "a", "10"),
        make_report_line(4, "b", "20"),
    )
    write_report_file(
        input_dir,
        "spend",
        "02",
        "two.jsonl",
        make_report_line(5, "a", "30"),
        make_report_line(6, "c", "n/a"),
    )
    write_report_file(
        input_dir,
        "base",
        "01",
        "three.jsonl",
        make_report_line(7, "a", "1"),
        '{"report_id":8,"record":{}}',
    )
    write_report_file(
        input_dir, "base", "02", "four.jsonl", make_report_line(9, "a", "2", "USD")
    )
    write_report_file(
        input_dir, "demo", "99", "five.jsonl", make_report_line(10, "a", "1")
    )
    write_report_file(
        input_dir, "clicks", "01", "six.jsonl", make_report_line(11, "a", "1")
    )
    assert rows(report_files_load(spark, input_dir, run), LINE_SUMMARY_COLUMNS) == [
        ("base", 1, 0, 0, 1, 1, 2700),
        ("base", 2, 0, 1, 1, 0, 0),
        ("clicks", 1, 0, 1, 0, 0, 0),
        ("demo", 1, 0, 1, 0, 0, 0),
        ("spend", 2, 0, 1, 1, 1, 30),
        ("spend", 8, 6, 0, 2, 1, 20),
    ]

    def read_quarantined(table, column: str) -> list[tuple]:
        return [
            (value, Path(file).name)
            for value, file in rows(warehouse.read(table), f"{column} file")
        ]

    assert read_quarantined(BROKEN_LINES, "broken_line") == [
        (line, "one.jsonl") for line in sorted(malformed_lines)
    ]
    assert read_quarantined(REJECTED_LINES, "reject_reason") == [
        ("no ad_id", "three.jsonl"),
        ("no valid fetched_at", "five.jsonl"),
        ("spend is not a number", "two.jsonl"),
        ("unknown report", "six.jsonl"),
    ]

    write_report_file(
        input_dir,
        "spend",
        "01",
        "one.jsonl",
        make_report_line(1, "cut", "1"),
        make_report_line(3, "a", "10"),
        make_report_line(4, "b", "20"),
    )
    write_report_file(input_dir, "base", "03", "seven.jsonl", "<html>")
    assert ("base", 1, 1, 0, 0, 0, 0) in rows(
        report_files_load(spark, input_dir, run), LINE_SUMMARY_COLUMNS
    )
    assert read_quarantined(BROKEN_LINES, "broken_line") == [("<html>", "seven.jsonl")]
    assert rows(warehouse.read(AD_SPEND), "ad_id spend_krw") == [
        ("a", 30),
        ("b", 20),
        ("cut", 1),
        ("kept", 0),
    ]
    assert rows(warehouse.read(LATEST_INSIGHTS), "report_id ad_name") == [
        (9, "베개 😀\n")
    ]


def test_load_is_incremental_and_older_fetch_never_overwrites_newer(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", social_reports=None)
    landing_dir = str(tmp_path / "elsewhere")
    run = Run(output_dir=str(tmp_path / "out"))
    write_report_file(input_dir, "base", "02", "new.jsonl.gz")
    (gzip_path,) = Path(input_dir).rglob("*.gz")
    gzip_path.write_bytes(gzip.compress(make_report_line(1, "a", "2", "USD").encode()))
    assert rows(
        report_files_load(spark, input_dir, replace(run, exchange_rate=1000.0)),
        "spend_krw",
    ) == [2000]
    assert rows(report_files_load(spark, input_dir, run), "spend_krw") == [2700]

    # Zero-fill the file, preserving size and mtime: it looks unchanged in a listing but fails any load that reads it.
    original_stat = gzip_path.stat()
    gzip_path.write_bytes(bytes(original_stat.st_size))
    os.utime(gzip_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_report_file(
        input_dir, "base", "01", "old.jsonl", make_report_line(2, "a", "5")
    )
    newer_fetch_summary = ("base", 1, 0, 0, 1, 1, 2700)
    assert rows(report_files_load(spark, input_dir, run), LINE_SUMMARY_COLUMNS) == [
        ("base", 1, 0, 0, 1, 0, 0),
        newer_fetch_summary,
    ]

    output_paths = set(Path(run.output_dir).rglob("*"))
    report_files_load(spark, input_dir, run)
    assert set(Path(run.output_dir).rglob("*")) == output_paths

    write_report_file(
        landing_dir,
        "base",
        "01",
        "old.jsonl",
        make_report_line(2, "a", "5"),
        make_report_line(3, "b", "7"),
    )
    summary_df = report_files_load(
        spark, input_dir, replace(run, landing_dir=landing_dir)
    )
    assert rows(summary_df, LINE_SUMMARY_COLUMNS) == [
        newer_fetch_summary,
        ("base", 2, 0, 0, 2, 0, 0),
    ]


def test_empty_directory_loads_no_rows(report):
    assert report("report_files_load", LINE_SUMMARY_COLUMNS) == []


def parse_payload_records(payload: str | None, expect_list: bool) -> list[dict]:
    try:
        document = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return []
    if expect_list:
        document = document.get("data") if isinstance(document, dict) else document
    records = document if expect_list else [document]
    return (
        [record for record in records if isinstance(record, dict)]
        if isinstance(records, list)
        else []
    )


def compute_reference_drift(input_dir: Path) -> list[tuple]:
    record_counts = Counter()
    field_counts = defaultdict(Counter)
    field_types = defaultdict(set)
    for table_name in ("social_reports", "search_reports"):
        for row in pq.read_table(input_dir / f"{table_name}.parquet").to_pylist():
            fetch_key = row["report"], row["fetched_at"].replace(tzinfo=None)
            for record in parse_payload_records(
                row["payload"], table_name == "search_reports"
            ):
                field_values = list(record.items())
                for key, value in record.items():
                    nested_objects = (
                        [item for item in value if isinstance(item, dict)]
                        if isinstance(value, list)
                        else []
                    )
                    field_values += [
                        (f"{key}[].{nested_key}", item[nested_key])
                        for item in nested_objects
                        for nested_key in item
                    ]
                record_counts[fetch_key] += 1
                field_counts[fetch_key].update({field for field, _ in field_values})
                for field, value in field_values:
                    field_types[fetch_key, field] |= {JSON_TYPES.get(type(value))} - {
                        None
                    }
    drift_rows = []
    for fetch_key, record_count in record_counts.items():
        declared_fields = REPORT_FIELDS.get(fetch_key[0], {})
        for field in {*declared_fields, *field_counts[fetch_key]}:
            declared_type = declared_fields.get(field)
            observed_types = field_types[fetch_key, field]
            present_count = field_counts[fetch_key][field]
            status = (
                "ADDED"
                if not declared_type
                else (
                    "LOST"
                    if not present_count
                    else "TYPE_CHANGED" if observed_types - {declared_type} else "OK"
                )
            )
            drift_rows.append(
                (
                    *fetch_key,
                    field,
                    declared_type,
                    sorted(observed_types),
                    record_count,
                    present_count,
                    status,
                )
            )
    return sorted(drift_rows)


@pytest.mark.parametrize("tables", ["awkward", "hostile"])
def test_schema_drift_matches_python_reference(spark, data_root, tmp_path, tables):
    if tables == "awkward":
        write_edge_case_tables(data_root / "sf0.001", input_dir := tmp_path)
    else:
        payloads = [
            '{"spend":1,"spend":"2","Spend":1e999,"clicks":null,"":"","a\\"\\\\":"\\"","\\u0061d_id":true}'
        ]
        payloads += [
            '{"actions":[{"value":1,"value":{}},null,3,[{"x":1}],{"z":[]}],"actions[].z":false}',
            "{}",
        ]
        payloads += [
            '{"data":[{"ctr":"1"},7,{}],"data":[{"cpc":-1}]}',
            '[{"ctr":0.5},"x"]',
            '{"data":"[{}]"}',
        ]
        payloads += [
            '{},"end"',
            '{"a":1}]',
            '{"a":"cut',
            '{"a":NaN}',
            "{'a':1}",
            '"{}"',
            "",
            None,
        ]
        reports = [
            make_landed_report(0, report_type, payload, hour)
            for report_type in ("spend", "other")
            for hour, payload in enumerate(payloads)
        ]
        responses = [
            make_landed_report(0, "keyword_total", payload) for payload in payloads * 2
        ]
        write_inputs(
            input_dir := tmp_path / "in",
            social_reports=reports,
            search_reports=responses,
        )
    actual = report_schema_drift(spark, str(input_dir)).toArrow().to_pylist()
    actual = [
        tuple((row | {"fetched_at": row["fetched_at"].replace(tzinfo=None)}).values())
        for row in actual
    ]
    assert sorted(actual) == compute_reference_drift(input_dir)
    assert {row[-1] for row in actual} >= {"OK", "ADDED", "TYPE_CHANGED"}


def test_spend_reconciliation_compares_overlapping_days_within_tolerance(
    spark, tmp_path
):
    base_rows = [
        make_insight(ad_id, 2, spend_krw=0.1) for ad_id in ("edge", "over", "lonely")
    ] * 3 + [make_insight("early", 3)]
    demo_spend = {"edge": 0.303, "over": 0.3031, "extra": 0}
    view_rows = [
        make_insight(ad_id, 2, breakdown="demo", spend_krw=spend)
        for ad_id, spend in demo_spend.items()
    ]
    view_rows.append(make_insight("after", 1, breakdown="demo"))
    spend_rows = [make_spend("early", 3), make_spend("elsewhere", 2, platform="other")]
    input_dir = write_inputs(
        tmp_path / "in", ad_insights=base_rows + view_rows, ad_spend=spend_rows
    )
    assert rows(
        ad_spend_reconciliation(spark, input_dir),
        "view_name event_date ad_id base_rows view_rows status",
    ) == [
        ("demo", days_ago(2), "edge", 3, 1, "MATCH"),
        ("demo", days_ago(2), "extra", 0, 1, "MISSING_IN_BASE"),
        ("demo", days_ago(2), "lonely", 3, 0, "MISSING_IN_VIEW"),
        ("demo", days_ago(2), "over", 3, 1, "DIFFERENT"),
        ("spend", days_ago(3), "early", 1, 1, "MATCH"),
    ]
    assert "DIFFERENT" not in rows(
        ad_spend_reconciliation(spark, input_dir, allowed_pct=2), "status"
    )
