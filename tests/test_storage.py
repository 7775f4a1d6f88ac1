"""Tests for warehouse tables, extracts and mart refreshes, focusing on failures and interrupted writes."""

import json
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit, raise_error

from martloom import Run
from martloom.plans.refresh.marts import refresh_marts
from martloom.plans.workspace import Mart, Workspace
from martloom.sources.extracts import publish_extract
from martloom.sources.files import HadoopFileSystem
from martloom.sources.lookups import load_rule_sets
from martloom.sources.warehouse import Table, Warehouse
from tests.builders import make_dataframe, rows, stat, table

NUMBERS_TABLE = Table("numbers", ("part",), cluster_by=("value",))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def make_numbers_df(spark, *pairs: tuple[int, int]) -> DataFrame:
    return make_dataframe(spark, "part int, value int", list(pairs))


def make_failing_df(spark) -> DataFrame:
    return spark.range(9).select(
        lit(1).alias("part"), raise_error("boom").cast("int").alias("value")
    )


def test_replace_drops_old_partitions_and_preserves_schema_when_empty(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1), (2, 2)))
    assert rows(
        warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (2, 3))), "part value"
    ) == [(2, 3)]
    empty_df = warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark))
    assert empty_df.isEmpty()
    assert empty_df.columns == ["part", "value"]


def test_files_are_partitioned_and_sorted_as_declared(spark, warehouse, tmp_path):
    warehouse.replace(
        NUMBERS_TABLE,
        spark.range(3000).selectExpr("int(id % 3) AS part", "hash(id) AS value"),
    )
    files = list((tmp_path / "numbers").glob("*/*.parquet"))
    assert {file.parent.name for file in files} == {"part=0", "part=1", "part=2"}
    for file in files:
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert values == sorted(values)


def test_query_failure_preserves_existing_table(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1)))
    with pytest.raises(PySparkException, match="boom"):
        warehouse.replace(NUMBERS_TABLE, make_failing_df(spark))
    assert rows(warehouse.read(NUMBERS_TABLE), "value") == [1]


@pytest.mark.parametrize("step", ["_schema.json", "numbers"])
def test_failure_after_staging_preserves_existing_table(
    spark, warehouse, monkeypatch, step
):
    def fail_staged_move(
        fs: HadoopFileSystem,
        source: str,
        target: str,
        original_move=HadoopFileSystem.move,
    ) -> None:
        if "_incoming" in source and target.endswith(step):
            raise OSError("disk full")
        original_move(fs, source, target)

    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1)))
    monkeypatch.setattr(HadoopFileSystem, "move", fail_staged_move)
    with pytest.raises(OSError, match="disk full"):
        warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (2, 2)))
    assert rows(warehouse.read(NUMBERS_TABLE), "value") == [1]


@pytest.mark.parametrize(
    ("fatal_move", "in_force"), [("/numbers", [1]), ("/_replaced", [2])]
)
def test_load_after_interrupted_table_swap_preserves_existing_rows(
    spark, warehouse, monkeypatch, fatal_move, in_force
):
    def crash_on_move(
        fs: HadoopFileSystem,
        source: str,
        target: str,
        original_move=HadoopFileSystem.move,
    ) -> None:
        if target.startswith(warehouse.root + fatal_move):
            raise SystemExit
        original_move(fs, source, target)

    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1)))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(HadoopFileSystem, "move", crash_on_move)
        warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 2)))
    assert (
        warehouse.exists(NUMBERS_TABLE)
        and rows(warehouse.read(NUMBERS_TABLE, ["1"]), "value") == in_force
    )
    warehouse.overwrite_partitions(NUMBERS_TABLE, make_numbers_df(spark, (3, 3)))
    assert rows(spark.read.parquet(warehouse.path(NUMBERS_TABLE)), "value") == [
        *in_force,
        3,
    ]
    assert not HadoopFileSystem(spark).exists(f"{warehouse.root}/_outgoing/numbers")


def test_replace_writes_once_and_archives_previous_version(spark, warehouse, tmp_path):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1)))
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (2, 2)))
    (archived_path,) = (tmp_path / "_replaced" / "numbers").iterdir()
    assert write_spy.call_count == 1
    assert rows(spark.read.parquet(str(archived_path)), "value") == [1]


def test_replace_retains_only_latest_versions_despite_failed_run(
    spark, warehouse, tmp_path
):
    for value in range(6):
        warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (value, value)))
        if value == 3:
            with pytest.raises(PySparkException, match="boom"):
                warehouse.replace(NUMBERS_TABLE, make_failing_df(spark))
        assert rows(warehouse.read(NUMBERS_TABLE), "value") == [value]
    retained_versions = sorted((tmp_path / "_replaced" / "numbers").iterdir())
    assert [
        rows(spark.read.parquet(str(version)), "value") for version in retained_versions
    ] == [[3], [4]]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_replace_rejects_unmanaged_directory_and_never_exposes_partial_write(
    spark, warehouse, tmp_path
):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.replace(Table("notes"), make_numbers_df(spark, (1, 1)))
    assert (tmp_path / "notes" / "mine.txt").read_text() == "keep"

    with pytest.raises(PySparkException, match="boom"):
        warehouse.replace(Table("new"), make_failing_df(spark))
    assert not (tmp_path / "new").exists()
    assert rows(
        warehouse.replace(Table("new"), make_numbers_df(spark, (1, 1))), "value"
    ) == [1]


def test_upsert_leaves_other_partitions_untouched(spark, warehouse, tmp_path):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1), (2, 2)))
    files_before = set((tmp_path / "numbers" / "part=1").iterdir())
    warehouse.upsert(
        NUMBERS_TABLE, {"2", "3"}, make_numbers_df(spark, (2, 3), (3, 4)).unionByName
    )
    assert rows(warehouse.read(NUMBERS_TABLE), "value") == [1, 2, 3, 4]
    assert set((tmp_path / "numbers" / "part=1").iterdir()) == files_before


def test_upsert_recovers_from_interrupted_partition_overwrite_without_data_loss(
    spark, warehouse, tmp_path, monkeypatch
):
    def upsert_value(value: int) -> None:
        warehouse.upsert(
            NUMBERS_TABLE,
            {"1"},
            lambda existing_df: existing_df.unionByName(
                make_numbers_df(spark, (1, value))
            ).distinct(),
        )

    def truncate_partition_and_fail(*_):
        make_numbers_df(spark).drop("part").write.mode("overwrite").parquet(
            str(tmp_path / "numbers" / "part=1")
        )
        raise InterruptedError

    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, (1, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "overwrite_partitions", truncate_partition_and_fail)
        upsert_value(2)
    assert warehouse.read(NUMBERS_TABLE).isEmpty()
    with pytest.raises(RuntimeError, match="run it again"):
        Workspace(spark, "unused", Run(output_dir=warehouse.root)).current("numbers")

    for value in (2, 3):
        upsert_value(value)
    warehouse.recover(NUMBERS_TABLE)
    assert rows(warehouse.read(NUMBERS_TABLE), "value") == [1, 2, 3]


def read_extract(root, name: str) -> list[dict]:
    part_files = sorted((root / f"extract={name}").glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def test_extracts_are_sorted_across_files_and_preserve_null_fields(spark, tmp_path):
    df = spark.range(50_000).select(
        F.hash("id").alias("value"), lit(None).cast("int").alias("missing")
    )
    publish_extract(df, str(tmp_path), "whole", [desc("value")])
    publish_extract(df, str(tmp_path), "first", [desc("value")], limit=100)
    expected = [
        {"value": value, "missing": None} for value in reversed(rows(df, "value"))
    ]
    assert len(list((tmp_path / "extract=whole").glob("part-*"))) > 1
    assert read_extract(tmp_path, "whole") == expected
    assert read_extract(tmp_path, "first") == expected[:100]


def test_failed_export_preserves_previous_extract_and_empty_export_clears_it(
    spark, tmp_path
):
    def publish(df: DataFrame) -> None:
        publish_extract(df, str(tmp_path), "x", [asc("value")], limit=5)

    publish(make_numbers_df(spark, (1, 1)))
    with pytest.raises(PySparkException, match="boom"):
        publish(make_failing_df(spark))
    assert read_extract(tmp_path, "x") == [{"part": 1, "value": 1}]
    publish(make_numbers_df(spark))
    assert read_extract(tmp_path, "x") == []


def test_refresh_continues_after_failure_and_never_reads_stale_mart(spark, warehouse):
    failing_mart = Mart(Table("broken"), lambda ws: make_failing_df(spark))
    healthy_mart = Mart(
        Table("sound"), lambda ws: make_numbers_df(spark, (1, 1), (1, 2))
    )
    downstream_marts = [
        Mart(Table(f"after {mart.table.name}"), lambda ws, mart=mart: ws.rows(mart))
        for mart in (failing_mart, healthy_mart)
    ]
    warehouse.replace(failing_mart.table, make_numbers_df(spark, (1, 7)))
    run = Run(output_dir=warehouse.root, use_stored_marts=True)
    status_df = refresh_marts(
        Workspace(spark, "unused", run),
        [[failing_mart, healthy_mart], downstream_marts],
    )
    assert rows(status_df, "table_name status row_count") == [
        ("after broken", "FAILED", None),
        ("after sound", "OK", 2),
        ("broken", "FAILED", None),
        ("sound", "OK", 2),
    ]
    assert rows(warehouse.read(failing_mart.table), "value") == [7]


def test_load_rule_sets_enforces_max_rules(spark):
    rules_df = table(
        spark,
        "lookup_rules",
        [{"rule_id": -n, "rule_set": "s", "pattern": str(n)} for n in range(3)],
    )
    assert [rule.pattern for rule in load_rule_sets(rules_df, max_rules=3)["s"]] == [
        "2",
        "1",
        "0",
    ]
    with pytest.raises(ValueError, match="more than 2 rules"):
        load_rule_sets(rules_df, max_rules=2)
