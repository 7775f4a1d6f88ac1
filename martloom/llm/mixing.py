"""Sample a corpus to target mixture weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight, capped at the
capacity of each child's subtree. A child's unused share is redistributed to its siblings, and spills over to the
parent's siblings only once the parent's whole subtree is exhausted. Each leaf then samples its documents epoch by
epoch, with a different seeded order per epoch, until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from martloom.functions.columns import ColumnOrName, as_column
from martloom.llm.frames import (
    WORD_PATTERN,
    document_key,
    pack_rows,
    unpack_rows,
    with_preceding_total,
)
from martloom.operators.joins import join_lookup, broadcast_if_small
from martloom.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column or expression that names its nodes, and their weights among siblings.

    Unlisted and null names get the ``default`` weight. A weight of 0 excludes the node and its subtree.
    """

    names: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, name: Column) -> Column:
        weight_map = create_map(
            *(
                lit(item)
                for key, weight in self.weights.items()
                for item in (key, float(weight))
            )
        )
        return coalesce(
            weight_map.cast("map<string, double>")[name], lit(float(self.default))
        )


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Return (path, budget) for nodes with ``parent``, ``weight``, ``capacity`` and the parent's ``available`` tokens.

    Uses water-filling: every child gets the same tokens per unit of weight, capped at its capacity. With children
    sorted by capacity per weight, assuming that any prefix is saturated gives a lower bound on this rate, so the true
    rate is the maximum over all prefixes. Budgets are rounded to integers with the largest remainder method.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_per_weight = col("capacity") / col("weight")
    saturated_capacity = F.sum("capacity").over(
        sibling_window.orderBy(capacity_per_weight, "path")
    ) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(capacity_per_weight.desc(), desc("path"))
    )
    rates_df = nodes.withColumn(
        "rate", (col("available") - saturated_capacity) / remaining_weight
    )
    quotas_df = rates_df.withColumn(
        "exact",
        least(col("weight") * F.max("rate").over(sibling_window), col("capacity")),
    )
    floor_quota = floor("exact")
    leftover_tokens = col("available") - F.sum(floor_quota).over(sibling_window)
    remainder_rank = row_number().over(
        sibling_window.orderBy(
            floor_quota >= col("capacity"), floor_quota - col("exact"), "path"
        )
    )
    budget = least(
        floor_quota + (remainder_rank <= leftover_tokens).cast("long"), col("capacity")
    )
    return quotas_df.select("path", budget.alias("budget"))


def allocate_leaf_budgets(
    supply: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: float,
) -> DataFrame:
    """Add ``budget`` to rows of (path, supply), which hold each leaf's path from the root and its token count.

    Budgets sum to ``total_tokens``, or to the maximum that ``max_epochs`` allows if that is less. Each window
    partition holds one row per child of a node, never document rows.
    """
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    is_included = array_min(array(*weights)) > 0
    leaves = supply.filter(is_included).withColumn(
        "capacity", floor(col("supply") * max_epochs)
    )
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets is None:
            with_parent_budget = nodes.withColumn("available", lit(total_tokens))
        else:
            with_parent_budget = nodes.join(
                budgets.toDF("parent", "available"), "parent"
            )
        budgets = _allocate_child_budgets(with_parent_budget)
    return supply.join(budgets, "path", "left").fillna({"budget": 0})


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = 2,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of the mixture with ``n_tokens``, once for each zero-based ``epoch`` that samples them.

    ``total_tokens`` defaults to the corpus size, and ``tokens`` to the word count of ``text``; pass a column of actual
    token counts if available. No leaf is sampled for more than ``max_epochs`` epochs. Documents are never split: the
    last epoch ends at the document boundary nearest to the budget. ``draw_key`` orders rows within a leaf's epoch.

    Null is a valid node name. Rows without tokens, such as null and blank texts, are never sampled. Duplicate rows all
    count and are sampled together. Ids may be null or non-unique. Other columns pass through, and empty input gives
    empty output. Results are deterministic for a given seed, regardless of partitioning. Texts are shuffled at most
    once, by document.
    """
    if not levels or max_epochs <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, a positive max_epochs and a budget that is not negative"
        )
    path = array(*(as_column(level.names).cast("string") for level in levels))
    unit_key = struct(document_key().alias("document"), path.alias("path"))
    tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    token_counts = docs.select(
        unit_key.alias("unit"), tokens.cast("long").alias("n_tokens")
    )
    sampling_units = token_counts.groupBy("unit").agg(
        F.sum("n_tokens").alias("tokens"), F.max("n_tokens").alias("n_tokens")
    )
    sampling_units = materialize(sampling_units.filter(col("tokens") > 0)).withColumn(
        "path", col("unit.path")
    )

    supply = materialize(
        sampling_units.groupBy("path").agg(F.sum("tokens").alias("supply"))
    )
    if total_tokens is None:
        total_tokens = supply.agg(F.sum("supply")).first()[0] or 0
    budgets = allocate_leaf_budgets(supply, levels, total_tokens, max_epochs)
    epoch_plan = budgets.selectExpr(
        "path", "int(budget div supply) AS full_epochs", "budget % supply AS rest"
    )

    def build_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(seed), epoch_col, "unit")

    # Full epochs include every document, so only the final partial epoch needs sorting.
    keyed_df = join_lookup(
        sampling_units, broadcast_if_small(epoch_plan), ["path"]
    ).withColumn("lot", build_sort_key("full_epochs"))
    running_totals = with_preceding_total(keyed_df, "path", col("tokens"), "unit")
    in_partial_epoch = 2 * col("preceding") + col("tokens") <= 2 * col("rest")
    epoch_counts = running_totals.select(
        "unit",
        "n_tokens",
        (col("full_epochs") + in_partial_epoch.cast("int")).alias("epochs"),
    )
    sampled_df = pack_rows(docs, unit=unit_key).join(
        epoch_counts.filter(col("epochs") > 0), "unit"
    )
    exploded_df = sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    return unpack_rows(
        exploded_df,
        n_tokens=col("n_tokens"),
        epoch=col("epoch"),
        draw_key=build_sort_key("epoch"),
    )
