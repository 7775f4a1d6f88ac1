import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from martloom.llm import jobs
from martloom.llm.frames import with_preceding_total
from martloom.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_to_weights
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    to_multiset,
    make_document,
    make_documents_df,
    collect_records,
    spark_xxhash64,
    table,
    with_conflicting_columns,
)

LEVELS = [
    MixtureLevel("domain", {"web": 3, "banned": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source"),
]


def compute_budgets(spark, supply, total_tokens, max_epochs=1, levels=LEVELS):
    leaves = [(path.split("/"), tokens) for path, tokens in supply.items()]
    supply_df = table(spark, leaves, "path array<string>, supply long")
    return {
        "/".join(row["path"]): row["budget"]
        for row in collect_records(
            allocate_leaf_budgets(supply_df, levels, total_tokens, max_epochs)
        )
    }


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ((999, 999, 999, 999), (150, 150, 300, 200)),
        ((50, 999, 999, 999), (50, 250, 300, 200)),
        ((50, 100, 999, 999), (50, 100, 450, 200)),
        ((50, 100, 150, 999), (50, 100, 150, 500)),
        ((50, 100, 150, 70), (50, 100, 150, 70)),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_higher_levels(
    spark, supply, expected
):
    leaves = "web/en/a", "web/en/b", "web/de/c", "books/en/d"
    supply_by_leaf = dict(zip(leaves, supply)) | {"banned/en/e": 999}
    assert compute_budgets(spark, supply_by_leaf, 800) == dict(
        zip(leaves, expected)
    ) | {"banned/en/e": 0}


def test_integer_budgets_sum_to_total_and_match_iterative_redistribution(spark):
    rng = random.Random(3)
    supply = {f"s{n}": rng.randint(1, 400) for n in range(40)}
    weights = {name: rng.randint(1, 9) for name in supply}
    capacity = {name: tokens * 3 // 2 for name, tokens in supply.items()}
    exact_budgets = dict.fromkeys(supply, Fraction(0))
    while remaining := 8001 - sum(exact_budgets.values()):
        rate = remaining / sum(
            weights[name] for name in supply if exact_budgets[name] < capacity[name]
        )
        exact_budgets = {
            name: min(exact_budgets[name] + rate * weights[name], capacity[name])
            for name in supply
        }
    budgets = compute_budgets(
        spark, supply, 8001, 1.5, [MixtureLevel("source", weights)]
    )
    assert sum(budgets.values()) == 8001 and all(
        abs(budgets[name] - exact_budgets[name]) < 1 for name in supply
    )


def test_preceding_totals_match_single_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 9, 2), 0) AS kind", "xxhash64(id div 2) AS lot"
    )
    window_sum = expr(
        "sum(id % 7) OVER (PARTITION BY kind ORDER BY lot, id) - id % 7 AS preceding"
    )
    totals_df = with_preceding_total(df, "kind", col("id") % 7, "id")
    assert to_multiset(totals_df, "id", "preceding") == to_multiset(
        df.select("id", window_sum), "id", "preceding"
    )


def test_each_leaf_samples_epoch_ordered_prefix_closest_to_budget(spark):
    rows = [
        make_document(n, "word " * (1 + n % 9), source="small" if n < 40 else "large")
        for n in range(400)
    ]
    docs_df = make_documents_df(spark, rows)
    levels = [MixtureLevel("source")]
    ordered_rows = sorted(
        collect_records(mix_to_weights(docs_df, levels, 10**9, 3)),
        key=lambda row: (row["epoch"], row["draw_key"]),
    )
    mixed_df = mix_to_weights(docs_df.repartition(5), levels, 900, 3)
    expected = []
    for source in ("small", "large"):
        source_rows = [row for row in ordered_rows if row["source"] == source]
        prefix_sums = [
            sum(row["n_tokens"] for row in source_rows[:count])
            for count in range(len(source_rows) + 1)
        ]
        expected += source_rows[
            : min(
                range(len(prefix_sums)),
                key=lambda count: (abs(prefix_sums[count] - 450), -count),
            )
        ]
    assert to_multiset(mixed_df, "doc_id", "epoch") == to_multiset(
        expected, "doc_id", "epoch"
    )
    assert set(to_multiset(expected, "source", "epoch")) == {
        ("small", 0),
        ("small", 1),
        ("small", 2),
        ("large", 0),
    }
    assert [row["doc_id"] for row in ordered_rows[:400]] != [
        row["doc_id"] for row in ordered_rows[400:800]
    ]
    assert to_multiset(
        mix_to_weights(docs_df, levels, 900, 3, seed=1), "doc_id"
    ) != to_multiset(expected, "doc_id")


def test_mixing_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    rows = collect_records(
        mix_to_weights(docs_df, [MixtureLevel("lang"), MixtureLevel("source")], 10**9)
    )
    assert to_multiset(rows, "doc_id", "text") == Counter(
        2 * [row[:2] for row in make_edge_case_rows() if (row[1] or "").strip()]
    )
    assert_extra_columns_preserved(rows)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_to_weights(
            make_documents_df(spark, []),
            [MixtureLevel("source")],
            tokens=col("n_chars"),
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("source", {"a": -1})


def compute_reference_budgets(capacities, weights, total_budget, depth=0):
    """Return per-leaf token budgets: repeatedly split the remainder among children below capacity, then recurse."""
    if depth == len(weights):
        return dict.fromkeys(capacities, total_budget)
    children = defaultdict(dict)
    for path in sorted(capacities):
        children[path[depth]][path] = capacities[path]
    child_capacities = {name: sum(leaves.values()) for name, leaves in children.items()}
    child_weights = {name: Fraction(weights[depth].get(name, 1)) for name in children}
    exact_budgets = dict.fromkeys(children, Fraction(0))
    while remaining := total_budget - sum(exact_budgets.values()):
        rate = remaining / sum(
            child_weights[name]
            for name in children
            if exact_budgets[name] < child_capacities[name]
        )
        exact_budgets = {
            name: min(
                exact_budgets[name] + rate * child_weights[name], child_capacities[name]
            )
            for name in children
        }
    rounded_up = sorted(children, key=lambda name: -(exact_budgets[name] % 1))[
        : total_budget - sum(map(int, exact_budgets.values()))
    ]
    leaf_budgets = {}
    for name, leaves in children.items():
        leaf_budgets |= compute_reference_budgets(
            leaves, weights, int(exact_budgets[name]) + (name in rounded_up), depth + 1
        )
    return leaf_budgets


def test_job_sample_matches_brute_force_across_all_three_levels(spark, data_root):
    domain_by_source = {
        source: domain
        for domain, sources in jobs.DOMAIN_SOURCES.items()
        for source in sources
    }
    docs_by_leaf = defaultdict(list)
    for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        if n_tokens := len((row["text"] or "").encode().split()):
            path = (
                domain_by_source.get(row["source"], "web"),
                row["lang"],
                row["source"],
            )
            docs_by_leaf[path].append(
                (row["doc_id"], spark_xxhash64(row["text"]), n_tokens)
            )
    capacities = {
        path: 2 * sum(n_tokens for *_, n_tokens in docs)
        for path, docs in docs_by_leaf.items()
    }
    weights = jobs.DOMAIN_WEIGHTS, jobs.LANGUAGE_WEIGHTS, {}
    budgets = compute_reference_budgets(
        capacities, weights, sum(capacities.values()) // 2
    )
    assert any(
        budgets[path] == capacities[path] for path in docs_by_leaf
    ), "no leaf runs short"

    expected = Counter()
    for path, docs in docs_by_leaf.items():
        ordered_rows = sorted(
            (
                epoch,
                spark_xxhash64(np.int32(0), np.int32(epoch), doc_id, text_hash, *path),
                doc_id,
                n_tokens,
            )
            for epoch in range(2)
            for doc_id, text_hash, n_tokens in docs
        )
        prefix_sums = np.cumsum([0, *(n_tokens for *_, n_tokens in ordered_rows)])
        prefix_length = min(
            range(len(prefix_sums)),
            key=lambda count: (abs(prefix_sums[count] - budgets[path]), -count),
        )
        expected.update(
            (doc_id, epoch, n_tokens)
            for epoch, _, doc_id, n_tokens in ordered_rows[:prefix_length]
        )
    assert (
        to_multiset(
            jobs.run_document_mixing(spark, str(data_root / "sf0.01")),
            "doc_id",
            "epoch",
            "n_tokens",
        )
        == expected
    )


def test_job_token_shares_match_domain_weights(spark, data_root):
    tokens_by_domain = dict(
        jobs.run_document_mixing(spark, str(data_root / "sf0.1"))
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.005)
