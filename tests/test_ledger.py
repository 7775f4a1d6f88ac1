import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martloom.sources.files import HadoopFileSystem
from martloom.sources.ledger import SegmentedTable
from martloom.sources.warehouse import Table, Warehouse
from tests.builders import rows

TOTALS = SegmentedTable(
    Table("totals", cluster_by=("id",)),
    lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
)


def make_unit_counts_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=1).withColumn("n", lit(1).cast("long"))


def test_compacts_small_batches_without_rewriting_large_segment(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    TOTALS.add(warehouse, make_unit_counts_df(spark, 100_000), 0)
    large_segment_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for batch_id in range(1, 33):
        TOTALS.add(warehouse, make_unit_counts_df(spark, 10 * batch_id), batch_id)
    file_stats = {path: path.stat() for path in tmp_path.rglob("*.parquet")}
    assert {
        path: file_stats.pop(path).st_mtime_ns for path in large_segment_mtimes
    } == large_segment_mtimes
    assert (
        sum(stat.st_size for stat in file_stats.values())
        < sum(path.stat().st_size for path in large_segment_mtimes) / 10
    )
    assert len(list((tmp_path / "totals").iterdir())) <= 7
    raw_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "totals")
    )
    assert raw_df.filter("id = 0").agg(F.sum("n")).first()[0] == 33
    assert rows(TOTALS.read(warehouse).filter("id IN (0, 319, 320)"), "id n") == [
        (0, 33),
        (319, 2),
        (320, 1),
    ]


def test_applies_interrupted_and_replayed_batches_exactly_once(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    warehouse = Warehouse(spark, str(tmp_path))
    TOTALS.add(warehouse, make_unit_counts_df(spark, 1), 0)
    for batch_id in range(1, 6):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "create_text", raise_interrupted)
            TOTALS.add(warehouse, make_unit_counts_df(spark, 1), batch_id)
        assert rows(TOTALS.read(warehouse), "n") == [batch_id]
        for _ in range(2):
            TOTALS.add(warehouse, make_unit_counts_df(spark, 1), batch_id)
    assert rows(TOTALS.read(warehouse), "n") == [6]
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        TOTALS.add(warehouse, make_unit_counts_df(spark, 1), 0)
