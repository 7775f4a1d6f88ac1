"""Builders for small test input tables. All ids, names, addresses and numbers used in tests are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from martloom.operators.ingest.events import USER_PROPERTIES, flatten_events
from martloom.sources.schemas import INPUT_TABLES

TODAY = date(2025, 7, 1)
NOON = datetime(2025, 6, 30, 3, tzinfo=UTC)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def to_epoch_micros(timestamp: datetime | None) -> int | None:
    return timestamp and (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(
        microseconds=1
    )


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[name]))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Columns missing from a record are null."""
    return spark.createDataFrame(make_arrow_table(name, records), INPUT_TABLES[name])


def make_dataframe(
    spark: SparkSession, schema_ddl: str, data: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, values, strict=True)) for values in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_inputs(input_dir: Path, **records: list[dict] | None) -> str:
    """Write the input tables and return their directory. Omitted tables are empty; those passed as None are skipped."""
    input_dir.mkdir(parents=True)
    for name in INPUT_TABLES:
        if (table_records := records.get(name, [])) is not None:
            pq.write_table(
                make_arrow_table(name, table_records), input_dir / f"{name}.parquet"
            )
    return str(input_dir)


def rows(df: DataFrame, columns: str) -> list:
    """Collect the named columns as sorted tuples, or as scalars for a single column. Nulls sort first."""
    tuples = map(tuple, df.select(*columns.split()).collect())
    sorted_rows = sorted(
        tuples, key=lambda values: [(value is not None, value) for value in values]
    )
    return sorted_rows if " " in columns else [value for (value,) in sorted_rows]


def _to_key_value_entries(values: dict) -> list[dict]:
    return [
        {
            "key": key,
            "value": {"int_value" if isinstance(value, int) else "string_value": value},
        }
        for key, value in values.items()
        if value is not None
    ]


def make_event(
    name: str,
    user: str | None = "u",
    session: int | None = 1,
    at: datetime | int = NOON,
    **fields,
) -> dict:
    """Build a nested event. An int ``at`` is seconds after noon yesterday in Seoul. Extra kwargs become event params."""
    at = NOON + timedelta(seconds=at) if isinstance(at, int) else at
    event_date = f"{at + timedelta(hours=9):%Y%m%d}"
    revenue = fields.pop("revenue", None)
    return {
        "shard": fields.pop("shard", event_date),
        "event_date": event_date,
        "event_timestamp": to_epoch_micros(at),
        "event_name": name,
        "user_pseudo_id": user,
        "user_first_touch_timestamp": to_epoch_micros(fields.pop("first_touch", None)),
        "traffic_source": {
            "source": fields.pop("via", None),
            **fields.pop("tagged", {}),
        },
        "geo": fields.pop("geo", None),
        "device": {"category": fields.pop("device", None)},
        "ecommerce": {"purchase_revenue": revenue, "purchase_revenue_in_usd": revenue},
        "user_properties": _to_key_value_entries(
            {key: fields.pop(key, None) for key in USER_PROPERTIES}
        ),
        "event_params": _to_key_value_entries({"ga_session_id": session, **fields}),
    }


def events(spark: SparkSession, *raw_events: dict, **options) -> DataFrame:
    return flatten_events(table(spark, "web_events", list(raw_events)), **options)


def _get_numeric_defaults(name: str) -> dict:
    return {
        field.name: 0
        for field in INPUT_TABLES[name]
        if isinstance(field.dataType, NumericType)
    }


def make_insight(ad: str, age: int, **overrides) -> dict:
    return (
        _get_numeric_defaults("ad_insights")
        | {"breakdown": "base", "ad_id": ad, "event_date": days_ago(age)}
        | overrides
    )


def make_spend(ad: str, age: int, **overrides) -> dict:
    key = {"platform": "meta", "ad_id": ad, "event_date": days_ago(age)}
    return (
        _get_numeric_defaults("ad_spend")
        | key
        | {"utm_campaign": "", "loaded_at": NOON}
        | overrides
    )


def stat(age: int, cost: float = 0, revenue: float = 0, **overrides) -> dict:
    dimensions = {
        "brand": "b",
        "campaign_id": "c1",
        "campaign_name": "c",
        "campaign_type": "WEB_SITE",
    }
    daily_metrics = {
        "event_date": days_ago(age),
        "cost_krw": cost,
        "conversion_value": revenue,
    }
    return (
        _get_numeric_defaults("search_stats") | dimensions | daily_metrics | overrides
    )


def make_landed_report(
    number: int, report: str, payload: object, hour: int = 0, **overrides
) -> dict:
    """Build a raw social or search report fetched at ``hour``. String payloads are stored without JSON encoding."""
    raw_payload = payload if isinstance(payload, str | None) else json.dumps(payload)
    fetched_at = datetime(2025, 7, 1, hour, tzinfo=UTC)
    return {
        "report_id": number,
        "fetched_at": fetched_at,
        "report": report,
        "payload": raw_payload,
    } | overrides


def make_social_ads(
    *ad_ids: str, status: str = "ACTIVE", **creative: str
) -> list[dict]:
    """Build ad records, using each ad's id as its creative body."""
    return [
        {
            "id": ad_id,
            "effective_status": status,
            "creative": {"body": ad_id, **creative},
        }
        for ad_id in ad_ids
    ]


def rules(rule_set: str, labels: dict[str, str]) -> list[dict]:
    return [
        {
            "rule_id": i,
            "rule_set": rule_set,
            "pattern": pattern,
            "label": labels[pattern],
        }
        for i, pattern in enumerate(labels)
    ]


def make_theme_rules(*names: str, rule_set: str = "own_appeal") -> list[dict]:
    return rules(rule_set, {name: name for name in names})


def make_purchase_insight(
    ad: str, age: int, spend: float, revenue: float, purchases: int = 0, **overrides
) -> dict:
    return make_insight(
        ad,
        age,
        spend_krw=spend,
        meta_purchase_value=revenue,
        meta_purchases=purchases,
        **overrides,
    )
