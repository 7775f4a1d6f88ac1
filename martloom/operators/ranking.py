"""Top-N lists and exact global row numbers, computed without sorting a large group in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from martloom.functions.columns import ColumnOrName, as_column
from martloom.functions.ratios import round_for_comparison
from martloom.functions.rules import struct_if, explode_non_null
from martloom.sources.scratch import materialize

# monotonically_increasing_id stores the per-partition row number in the low bits and the partition ID in the high bits.
_ROW_BITS = 33


def desc_rounded(value: ColumnOrName) -> Column:
    """Return a descending sort expression that treats values differing only by floating-point error as ties."""
    return round_for_comparison(value).desc()


def top_entry(name: ColumnOrName, value: ColumnOrName, lowest: bool = False) -> Column:
    """Aggregate to the (name, value) with the highest or lowest non-null value, breaking ties by smallest name."""
    value = as_column(value)
    sort_key = round_for_comparison(value) if lowest else -round_for_comparison(value)
    return F.min(
        when(
            value.isNotNull(),
            struct(sort_key, as_column(name).alias("name"), value.alias("value")),
        )
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows, overall or per group, with a 1-based rank in ``place``.

    In both cases, each task limits its rows to ``n`` per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if not within:
        return df.orderBy(*order_by).limit(n).withColumn("place", row_number)
    return df.withColumn("place", row_number).filter(col("place") <= n)


@dataclass(frozen=True)
class TopList:
    """Specification of a top-N list: the ``size`` ``eligible`` rows with the highest (or ``lowest``) measure."""

    measure: str
    size: int
    eligible: Column | bool = True
    lowest: bool = False


def build_top_lists(
    df: DataFrame, list_specs: Mapping[str, TopList], tiebreakers: Sequence[str]
) -> DataFrame:
    """Build several top-N lists in one pass, adding ``list_name``, ``measure`` and ``place`` to the selected rows.

    A row can appear in multiple lists. It is excluded from any list whose measure is null for that row.
    """
    entries = []
    for name, spec in list_specs.items():
        measure = col(spec.measure).cast("double")
        sort_key = (
            round_for_comparison(measure)
            if spec.lowest
            else -round_for_comparison(measure)
        )
        is_eligible = measure.isNotNull() & spec.eligible
        entries.append(
            struct_if(
                is_eligible,
                list_name=name,
                measure=measure,
                _order=sort_key,
                _size=spec.size,
            )
        )
    max_size = max(spec.size for spec in list_specs.values())
    ranked = get_top_n(
        df.select("*", explode_non_null(*entries)),
        ["_order", *tiebreakers],
        max_size,
        within=["list_name"],
    )
    return ranked.filter(col("place") <= col("_size")).drop("_order", "_size")


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Add a 0-based global ``position`` and also return the row count. An empty ``order_by`` keeps the input order.

    The sort is distributed across range partitions. Checkpointing keeps the sampled bounds and row numbers stable,
    even if an executor is lost later. Only one count per partition is collected, to compute the partition offsets.
    """
    ordered = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    numbered = materialize(ordered.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
        ),
    ]
    position = get(lit(offsets), partition_id) + col("_id") % (1 << _ROW_BITS)
    return numbered.withColumn("position", position).drop("_id"), offsets[-1]


def ntile_from_position(position: Column, num_rows: int, num_tiles: int) -> Column:
    """Compute ``ntile`` from a 0-based position. Tile sizes differ by at most one, with larger tiles first."""
    tile_size, remainder = divmod(num_rows, num_tiles)
    tile_starts = (
        index * tile_size + min(index, remainder) for index in range(1, num_tiles)
    )
    return sum(((position >= start).cast("int") for start in tile_starts), lit(1))
