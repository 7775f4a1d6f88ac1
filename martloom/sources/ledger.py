"""Log-structured tables for streaming appends, whose write cost scales with the batch rather than the table.

Each batch is written as a segment, and segments are merged on read. An old segment is compacted into a new one only
once the segments after it are at least as large in total. Segment sizes therefore double towards the oldest, so both
the number of segments and the number of times a row is rewritten are logarithmic in the size of the table.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martloom.sources.files import HadoopFileSystem
from martloom.sources.warehouse import Table, Warehouse

_MANIFEST_FILE = "_manifest.json"
_SEGMENT_PREFIX = "segment-"
# Parquet readers skip files and directories whose names start with an underscore.
_HIDDEN_PREFIX = "_"


def _hide_unused_segments(
    fs: HadoopFileSystem, path: str, active_segments: Collection[str]
) -> None:
    for name in set(fs.names(path, _SEGMENT_PREFIX)).difference(active_segments):
        fs.move(f"{path}/{name}", f"{path}/{_HIDDEN_PREFIX}{name}")


@dataclass(frozen=True)
class SegmentedTable:
    """A merge-on-read table. ``merge`` reduces rows to one per key, regardless of how they were split or merged before.

    Each segment is committed with a manifest listing the active segments, and the manifest with the highest batch ID
    is authoritative. A batch writes to an inactive directory, so an interrupted write leaves the table unchanged.
    Inactive directories are hidden, so external readers see exactly the rows that ``merge`` has to reduce.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def manifest(self, warehouse: Warehouse) -> dict | None:
        fs = HadoopFileSystem(warehouse.spark)
        path = warehouse.path(self.table)
        files = filter(
            fs.exists,
            (
                f"{path}/{name}/{_MANIFEST_FILE}"
                for name in fs.names(path, _SEGMENT_PREFIX)
            ),
        )
        return max(
            (json.loads(fs.read_text(file)) for file in files),
            key=lambda m: m["batch_id"],
            default=None,
        )

    def entries(
        self, warehouse: Warehouse, segments: list[str] | None = None
    ) -> DataFrame:
        """Read the unmerged rows of the given segments, or of all active segments by default."""
        manifest = self.manifest(warehouse)
        segment_paths = (
            f"{warehouse.path(self.table)}/{name}"
            for name in segments or manifest["bytes"]
        )
        return warehouse.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(*segment_paths)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the merged table. Filters on its key are pushed down to the file scan."""
        return self.merge(self.entries(warehouse))

    def add(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting segments as needed. Replaying the latest batch is idempotent."""
        fs = HadoopFileSystem(warehouse.spark)
        path = warehouse.claim(self.table)
        manifest = self.manifest(warehouse)
        if manifest and batch_id < manifest["batch_id"]:
            raise RuntimeError(
                f"{path} is ahead of its stream; it only fits the checkpoint that it was made with"
            )
        sizes = manifest["bytes"] if manifest else {}
        _hide_unused_segments(fs, path, sizes)
        if manifest and batch_id == manifest["batch_id"]:
            return
        names = list(sizes)
        compactable_indices = (
            i
            for i, name in enumerate(names)
            if sizes[name] <= sum(map(sizes.get, names[i + 1 :]))
        )
        retained_segments = names[: next(compactable_indices, len(names))]
        if segments_to_compact := names[len(retained_segments) :]:
            df = self.merge(
                df.unionByName(self.entries(warehouse, segments_to_compact))
            )

        new_segment = min(
            {f"{_SEGMENT_PREFIX}{number:02}" for number in range(len(names) + 1)}
            - set(names)
        )
        staging_path = f"{path}/{_HIDDEN_PREFIX}{new_segment}"
        df.sortWithinPartitions(*self.table.cluster_by).write.mode("overwrite").parquet(
            staging_path
        )
        active_sizes = {name: sizes[name] for name in retained_segments} | {
            new_segment: fs.size(staging_path)
        }
        new_manifest = {
            "batch_id": batch_id,
            "bytes": active_sizes,
            "schema": df.schema.jsonValue(),
        }
        fs.create_text(f"{staging_path}/{_MANIFEST_FILE}", json.dumps(new_manifest))
        fs.move(staging_path, f"{path}/{new_segment}")
        _hide_unused_segments(fs, path, active_sizes)
