"""Tests for physical plan properties that matter at scale but do not show up in results on small inputs."""

import re
from concurrent.futures import ThreadPoolExecutor
from threading import local

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, spark_partition_id

from martloom.catalog import get_jobs
from martloom.functions.dates import DateRange
from martloom.operators.joins import (
    join_lookup,
    broadcast_if_small,
    with_group_aggregates,
)
from martloom.operators.ranking import get_top_n
from martloom.sources.scratch import shared_folder
from martloom.sources.tables import scan_events
from martloom.sources.warehouse import Warehouse
from tests.builders import make_arrow_table, days_ago, make_event, rows

JOBS = (
    get_jobs("Site")
    | get_jobs("Social ads")
    | get_jobs("Search ads")
    | get_jobs("Market")
)
BRIEFING_JOBS = (
    "search_weekly_insights",
    "search_summary",
    "search_action_plan",
    "search_risks",
    "revenue_decline_causes",
)
# Jobs with an unpartitioned window over a small table: one row per day, weekday or theme in the lookup rules.
SMALL_WINDOW_JOBS = {
    *(
        "search_daily_comparison",
        "search_summary",
        "search_risks",
        "search_action_plan",
        "revenue_decline_causes",
    ),
    *("weekday_roas", "appeal_scorecard", "appeal_gap", "market_summary"),
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_session_with_settings(spark, **sql_settings):
    session = spark.newSession()
    for name, value in sql_settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


@pytest.fixture(scope="module")
def plans(spark, data_root) -> dict[str, str]:
    """Map each job name to the physical plans of its result and of every DataFrame it checkpoints or writes."""
    session = create_session_with_settings(spark, maxMetadataStringLength=10_000)
    thread_state = local()
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        thread_state.plans.append(get_physical_plan(df))
        return df

    def collect_job_plans(job) -> str:
        thread_state.plans = []
        record_plan(job(session, str(data_root / "sf0.001")))
        return "\n".join(thread_state.plans)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        patch.setattr(Warehouse, "replace", lambda _warehouse, _table, df: df)
        return dict(zip(JOBS, pool.map(collect_job_plans, JOBS.values()), strict=True))


def find_jobs_matching(plans: dict[str, str], pattern: str) -> set[str]:
    return {name for name, plan in plans.items() if re.search(pattern, plan)}


def test_jobs_avoid_cross_joins_and_unexpected_python_udfs(plans):
    assert not find_jobs_matching(
        plans, "CartesianProduct|BroadcastNestedLoopJoin|InPandas"
    )
    # Rule patterns are the only data passed to a Python UDF.
    udf_calls = {
        call
        for plan in plans.values()
        for call in re.findall(r"EvalPython \[(\w+\(\w+)", plan)
    }
    assert udf_calls == {"literals_of(pattern"} and find_jobs_matching(
        plans, "EvalPython"
    ) == {"market_rule_matches"}


def test_only_bounded_tables_use_unpartitioned_windows(plans):
    assert (
        find_jobs_matching(
            plans, r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
        )
        == SMALL_WINDOW_JOBS
    )


def test_no_job_scans_events_twice(plans):
    assert not find_jobs_matching(
        plans, r"(?s)web_events\.parquet.*web_events\.parquet"
    )


def test_event_scans_use_column_pruning_and_predicate_pushdown(plans):
    assert "int_value:bigint" in plans["daily_kpi"]
    assert "string_value:string" not in plans["daily_kpi"]
    assert "event_params" not in plans["cohort_retention"]
    assert "EqualTo(event_name,purchase)" in plans["user_rfm"]
    assert "GreaterThanOrEqual(shard,20250630)" in plans["engagement_tiers"]
    assert "GreaterThanOrEqual(event_date,20250624)" in plans["landing_scorecard"]


def test_lookback_reports_push_down_literal_date_bounds(plans):
    for name in ("daily_kpi_rollup", "period_overlay", "visitor_mix"):
        assert re.search(
            r"GreaterThanOrEqual\(event_timestamp,17[45]\d{13}\)", plans[name]
        ), name
    assert "GreaterThanOrEqual(event_date,20250624)" in plans["landing_scroll_funnel"]
    scans_by_job = {
        name: re.findall(r"search_stats\.parquet.*", plans[name])
        for name in BRIEFING_JOBS
    }
    start_months = {
        name: sorted(
            "".join(re.findall(r"GreaterThanOrEqual\(event_date,2025-(..)", scan)[:1])
            for scan in scans
        )
        for name, scans in scans_by_job.items()
    }
    # A briefing scans campaigns and keywords once each. Only the action plan's campaign type comparison is unbounded.
    assert start_months == {
        "search_weekly_insights": ["06"],
        "search_summary": ["06", "06"],
        "search_action_plan": ["", "06"],
        "search_risks": ["04", "06"],
        "revenue_decline_causes": ["04", "06"],
    }


def test_period_reports_scan_only_events_in_period(plans):
    two_week_jobs = "creative_rollup creative_verdicts adset_findings creative_gallery creative_search ad_daily_overlay"
    start_dates = dict.fromkeys(
        [*two_week_jobs.split(), "period_compare"], "20250617"
    ) | {"appeal_scorecard": "20250601"}
    for name, start_date in (
        start_dates
        | dict.fromkeys(["demographic_breakdown", "interest_ranking"], "20250624")
    ).items():
        assert f"GreaterThanOrEqual(event_date,{start_date})" in plans[name], name


def test_nightly_refresh_scans_events_seven_times(spark, data_root, monkeypatch):
    session = create_session_with_settings(spark, maxMetadataStringLength=10_000)
    dataframe_cls = type(spark.range(0))
    recorded_plans = []

    def record_and_checkpoint(
        df: DataFrame, checkpoint=dataframe_cls.checkpoint
    ) -> DataFrame:
        recorded_plans.append(get_physical_plan(df))
        return checkpoint(df)

    shared_folder(session)
    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    monkeypatch.setattr(
        Warehouse, "replace", lambda _warehouse, _table, df: record_and_checkpoint(df)
    )
    assert set(
        rows(
            get_jobs()["nightly_mart_refresh"](session, str(data_root / "sf0.001")),
            "status",
        )
    ) == {"OK"}
    assert "".join(recorded_plans).count("web_events.parquet") == 7


def test_reports_without_site_metrics_do_not_scan_events(plans):
    platform_only_jobs = {
        "action_feed",
        "appeal_by_format",
        "fatigue_summary",
        "fatigue_watchlist",
    }
    assert not platform_only_jobs & find_jobs_matching(plans, r"web_events\.parquet")


@pytest.mark.parametrize(
    "name", ["rejected_reports", "search_report_rows", "shopping_search_terms"]
)
def test_payload_is_parsed_once_regardless_of_fields_checked(spark, data_root, name):
    """Expect two from_json calls per job: for spend and delivery records, or for a response and its elements."""
    result_df = get_jobs()[name](
        create_session_with_settings(spark, debug_maxToStringFields=1000),
        str(data_root / "sf0.001"),
    )
    assert get_physical_plan(result_df).count("from_json(") == 2


def test_event_scan_prunes_shard_partitions(spark, tmp_path):
    shards = ["20250628", "20250629", "20250630", "intraday_20250630"]
    events = make_arrow_table(
        "web_events", [make_event("page_view", shard=shard) for shard in shards]
    )
    pq.write_to_dataset(
        events, tmp_path / "web_events.parquet", partition_cols=["shard"]
    )
    assert rows(scan_events(spark, str(tmp_path)), "shard") == shards[:3]
    assert (
        rows(scan_events(spark, str(tmp_path), DateRange(days_ago(2))), "shard")
        == shards[1:3]
    )
    single_day_df = scan_events(spark, str(tmp_path), days_ago(2))
    assert rows(single_day_df, "shard") == shards[1:2]
    assert re.search(
        r"PartitionFilters: \[[^]]*20250629", get_physical_plan(single_day_df)
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 300,000 rows, a third of which share one key, in a session with automatic broadcast joins disabled."""
    session = create_session_with_settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_advisoryPartitionSizeInBytes="20k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="20k",
        shuffle_partitions=40,
    )
    return session.range(300_000, numPartitions=20).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 5000)")
    )


def get_max_hot_key_rows_per_task(df: DataFrame) -> int:
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0), *map(F.max, df.columns)
    )
    return max(hot_key_count for _, hot_key_count, *_ in partition_stats_df.collect())


def test_lookup_join_splits_hot_key_across_tasks(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert (
        get_max_hot_key_rows_per_task(skewed.join(key_counts_df, "key", "left"))
        >= 100_000
    )
    assert (
        get_max_hot_key_rows_per_task(join_lookup(skewed, key_counts_df, ["key"]))
        < 20_000
    )


def test_group_aggregates_split_duplicate_rows_across_tasks(skewed):
    result_df = with_group_aggregates(
        skewed.select("key"), ["key"], [count("*").alias("size")], hot_rows=10_000
    )
    assert get_max_hot_key_rows_per_task(result_df) < 20_000


@pytest.mark.parametrize("hot_rows", [1, 10_000, 1_000_000])
def test_group_aggregates_match_window_for_any_hot_key_threshold(skewed, hot_rows):
    facts_df = skewed.withColumn("key", expr("nullif(key, 0)"))
    expected_df = facts_df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    result_df = with_group_aggregates(
        facts_df, ["key"], [F.sum("id").alias("total")], hot_rows
    )
    assert (
        result_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_top_n_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        get_top_n(
            spark.range(9).withColumn("key", col("id") % 2), ["id"], 3, within=["key"]
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_broadcast_if_small_respects_row_and_byte_limits(spark):
    session = create_session_with_settings(spark, autoBroadcastJoinThreshold=-1)
    for num_rows, strategy in ((5, "BroadcastHashJoin"), (6, "SortMergeJoin")):
        assert strategy in get_physical_plan(
            session.range(99).join(
                broadcast_if_small(session.range(num_rows), max_rows=5), "id"
            )
        )
    wide_df = session.range(2).withColumn("text", lit("x" * 600))
    assert "SortMergeJoin" in get_physical_plan(
        session.range(99).join(broadcast_if_small(wide_df, max_bytes=1000), "id")
    )
