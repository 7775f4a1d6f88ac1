"""Warehouse tables stored as plain Parquet directories, overwritten in full or by partition."""

import json
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martloom.settings import RETAINED_VERSIONS
from martloom.sources.files import HadoopFileSystem

BY_DAY = ("event_date",)

# Spark ignores names that start with an underscore when it reads a table directory.
_SCHEMA_FILE = "_schema.json"
_PENDING_PREFIX = "_pending-"
_VERSION_PATTERN = re.compile(r"\d{8}T\d{6}\.\d{6}")


@dataclass(frozen=True)
class Table:
    """Name and layout of a stored table. Partition columns should be low-cardinality, such as dates or hash buckets."""

    name: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct values of the first partition column, formatted as in directory names."""
        values_df = rows.select(self.partition_by[0]).distinct()
        return {
            value
            for (value,) in values_df.select(
                col(self.partition_by[0]).cast("string")
            ).collect()
        }


class Warehouse:
    """Manages the tables under a root directory and their recent versions. Supports one writer per table at a time."""

    def __init__(
        self, spark: SparkSession, root: str, kept_versions: int = RETAINED_VERSIONS
    ) -> None:
        if kept_versions < 1:
            raise ValueError("at least one earlier version of a table is kept")
        self.kept_versions = kept_versions
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table is fully written, based on its schema file, which is written last."""
        return self._files.exists(f"{self._live_path(table)}/{_SCHEMA_FILE}")

    def claim(self, table: Table) -> str:
        """Register the table and return its path. Raise if an unmanaged directory is already there."""
        path = self.path(table)
        marker_path = f"{self.root}/_tables/{table.name}"
        if not self._files.exists(marker_path):
            if self._files.exists(path) and not self.exists(table):
                raise FileExistsError(
                    f"{path} was not written by these jobs; move it or choose another output folder"
                )
            self._files.create_text(marker_path, "")
        return path

    def publish(self, table: Table, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to overwrite a staging directory, then swap that directory in as the live table.

        The data is written once, and a failure at any point leaves the previous version live. That version is moved
        to ``_outgoing`` during the swap, where it stays readable even if the process is killed, and is then archived
        under ``_replaced``. Once the archive holds ``kept_versions``, the oldest is reused for staging to cap its size.
        """
        path = self.claim(table)
        fs = self._files
        archive_path = self._archive_path(table)
        self._end_switch(table)
        versions = list(filter(_VERSION_PATTERN.fullmatch, fs.names(archive_path, "")))
        with fs.work_folder(f"{self.root}/_incoming", "") as work_dir:
            staging_dir = (
                f"{archive_path}/{min(versions)}"
                if len(versions) >= self.kept_versions
                else f"{work_dir}/new"
            )
            write_fn(staging_dir)
            if fs.exists(path):
                fs.move(path, self._outgoing_path(table))
            try:
                fs.move(staging_dir, path)
            finally:
                self._end_switch(table)
        return path

    def partitions(self, table: Table) -> set[str]:
        """Return the stored values of the first partition column, parsed from directory names."""
        prefix = f"{table.partition_by[0]}="
        return {
            name.removeprefix(prefix)
            for name in self._files.names(self._live_path(table), prefix)
        }

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        path = self._live_path(table)
        schema = StructType.fromJson(
            json.loads(self._files.read_text(f"{path}/{_SCHEMA_FILE}"))
        )
        read_paths = (
            [path] if partitions is None else self._partition_folders(table, partitions)
        )
        df = (
            self.spark.read.schema(schema).option("basePath", path).parquet(*read_paths)
        )
        return df.select(*schema.names) if df.columns != schema.names else df

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` via ``publish`` and return the newly stored table."""

        def write_table(path: str) -> None:
            self._writer(table, rows, "static").parquet(path)
            self._files.create_text(f"{path}/{_SCHEMA_FILE}", rows.schema.json())

        self.publish(table, write_table)
        return self.read(table)

    def overwrite_partitions(
        self, table: Table, rows: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, truncate those in ``emptied`` and leave the rest unchanged.

        Use this for rows that a rerun can recompute. Use ``rewrite`` for rows merged from the table itself.
        """
        self._end_switch(table)
        if not self.exists(table):
            self.replace(table, rows)
            return
        self._writer(table, rows, "dynamic").parquet(self.path(table))
        for partition_dir in self._partition_folders(table, emptied):
            rows.limit(0).drop(*table.partition_by).write.mode("overwrite").parquet(
                partition_dir
            )

    def upsert(
        self,
        table: Table,
        partitions: Collection[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``merge_fn`` to their rows. Others are neither read nor written."""
        self.recover(table)
        if partitions:
            self.rewrite(table, merge_fn(self.read(table, partitions)))

    def recover(self, table: Table) -> None:
        """Recover from an interrupted version swap or ``rewrite``. Call this before reading rows to rewrite them."""
        self._end_switch(table)
        for staging_dir in self.unfinished_rewrites(table):
            self._apply(table, staging_dir)
            self._files.create_text(f"{staging_dir}/applied", "")

    def unfinished_rewrites(self, table: Table) -> list[str]:
        """Return the fully written staging directories whose partitions may not all have been swapped in."""
        exists = self._files.exists
        staging_dirs = (
            f"{self.path(table)}/{name}"
            for name in self._files.names(self.path(table), _PENDING_PREFIX)
        )
        return [
            path
            for path in staging_dirs
            if exists(f"{path}/emptied.json") and not exists(f"{path}/applied")
        ]

    def rewrite(
        self, table: Table, rows: DataFrame, may_empty: Collection[str] = ()
    ) -> None:
        """Overwrite partitions with rows merged from their current contents.

        Swapping partitions is not atomic, so an interruption could lose rows that are no longer in any input.
        The rows are staged first so that ``recover`` can retry the swap. Partitions listed in ``may_empty`` are
        truncated if ``rows`` has no data for them.
        """
        with self._files.work_folder(
            self.path(table), _PENDING_PREFIX, keep_on_error=True
        ) as staging_dir:
            rows.write.parquet(f"{staging_dir}/rows")
            staged_df = self.spark.read.schema(rows.schema).parquet(
                f"{staging_dir}/rows"
            )
            empty_partitions = (
                set(may_empty) - table.partitions_of(staged_df) if may_empty else ()
            )
            self._files.create_text(
                f"{staging_dir}/emptied.json", json.dumps(sorted(empty_partitions))
            )
            self._apply(table, staging_dir)

    def _outgoing_path(self, table: Table) -> str:
        return f"{self.root}/_outgoing/{table.name}"

    def _archive_path(self, table: Table) -> str:
        return f"{self.root}/_replaced/{table.name}"

    def _live_path(self, table: Table) -> str:
        """Return the path of the live version: the table path, or the outgoing path if a swap is incomplete."""
        path = self.path(table)
        outgoing_path = self._outgoing_path(table)
        return (
            outgoing_path
            if self._files.exists(outgoing_path) and not self._files.exists(path)
            else path
        )

    def _end_switch(self, table: Table) -> None:
        """Archive the outgoing version if the new version is in place; otherwise roll back to it."""
        path = self.path(table)
        outgoing_path = self._outgoing_path(table)
        if self._files.exists(outgoing_path):
            version_path = (
                f"{self._archive_path(table)}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
            self._files.move(
                outgoing_path, version_path if self._files.exists(path) else path
            )

    def _apply(self, table: Table, staging_dir: str) -> None:
        df = self.spark.read.schema(self.read(table, partitions=()).schema).parquet(
            f"{staging_dir}/rows"
        )
        self.overwrite_partitions(
            table, df, json.loads(self._files.read_text(f"{staging_dir}/emptied.json"))
        )

    def _partition_folders(
        self, table: Table, partitions: Collection[str]
    ) -> list[str]:
        path = self._live_path(table)
        return list(
            filter(
                self._files.exists,
                (f"{path}/{table.partition_by[0]}={value}" for value in partitions),
            )
        )

    @staticmethod
    def _writer(table: Table, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        """Build the table's writer. Rebalancing gives small partitions one file each and splits skewed ones."""
        sort_columns = (*table.partition_by, *table.cluster_by)
        if table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        return writer.partitionBy(*table.partition_by)
