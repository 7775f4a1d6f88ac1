import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from martloom.llm import jobs
from martloom.llm.components import find_connected_components
from martloom.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    to_multiset,
    make_document,
    make_documents_df,
    generate_text,
    collect_records,
    table,
    with_conflicting_columns,
)

MASK_64_BITS = 2**64 - 1


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    while pending := [(src, dst) for src, dst in edges if roots[src] != roots[dst]]:
        for src, dst in pending:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def compute_reference_groups(texts):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 2
    ]
    return fingerprints, smallest_reachable(fingerprints, edges)


def test_fingerprints_match_reference_implementation():
    for text in (
        "",
        " \n",
        "One",
        "ÉÀ B\x1cc\x0bD",
        "a b c",
        "a b c d",
        "a b a b a b a",
        generate_text(1, 70_000),
    ):
        assert compute_simhash(
            text.encode()
        ) & MASK_64_BITS == compute_reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 32), (2, 32), (2, 2), (3, 16), (4, 8)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, MASK_64_BITS, 2**63, *(rng.getrandbits(64) for _ in range(12))]
    bit_positions = [0, 1, 2, 3, 17, 30, 31, 32, 33, 60, 61, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for _ in range(40)
    ]
    fingerprints = sorted(
        {
            ((centre ^ mask) + 2**63) % 2**64 - 2**63
            for centre in centres
            for mask in flip_masks
        }
    )
    pairs_df = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint long"), distance, segments
    )
    all_pairs = combinations(fingerprints, 2)
    assert set(to_multiset(pairs_df, "low", "high")) == {
        (a, b) for a, b in all_pairs if ((a ^ b) & MASK_64_BITS).bit_count() <= distance
    }


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 999) for leaf in range(500, 999))]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    roots_df = find_connected_components(
        table(spark, map(sorted, edges + edges[:9]), "low long, high long")
    )
    assert to_multiset(roots_df, "node", "root") == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_incrementally_edited_texts_transitively(spark):
    words, texts = generate_text(1, 1500).split(), {}
    for doc_id in random.Random(1).sample(range(100), 100):
        words[15 * doc_id] = "changed"
        texts[doc_id] = " ".join(words)
    fingerprints, expected = compute_reference_groups(texts)
    assert (
        max(
            (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count()
            for doc_id, root_id in expected.items()
        )
        > 2
    )
    docs_df = make_documents_df(spark, [make_document(*item) for item in texts.items()])
    assert to_multiset(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == Counter(expected.items())
    assert to_multiset(drop_near_duplicates(docs_df), "doc_id") == Counter(
        zip(set(expected.values()))
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), make_document(0, generate_text(7).upper())]
        )
    )
    expected_groups = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        (None, None),
        (6, 6),
        (6, 6),
        (7, 0),
        (7, 7),
        (9, 9),
        (10, 10),
    ]
    assert to_multiset(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == Counter([*expected_groups, (0, 0)])
    deduplicated_rows = collect_records(drop_near_duplicates(docs_df))
    assert to_multiset(deduplicated_rows, "doc_id") == Counter(
        zip([0, 1, 4, None, 6, 7, 9, 10])
    )
    assert [row["lang"] for row in deduplicated_rows if row["doc_id"] == 7] == ["fr"]
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_clustering_job_matches_brute_force(spark, data_root):
    source_rows = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    fingerprints, groups = compute_reference_groups(
        {row["doc_id"]: row["text"] for row in source_rows}
    )
    result = to_multiset(
        jobs.run_simhash_clustering(spark, str(data_root / "sf0.01")),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert result == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )
