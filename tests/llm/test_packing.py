import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martloom.llm import jobs
from martloom.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_best_fit,
    plan_best_fit,
)
from martloom.llm.tokens import TokenEncoder
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    collect_records,
    table,
    with_conflicting_columns,
)

CHUNK_SCHEMA = "doc_id long, length long"


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_token_ids(texts, name=jobs.TOKENIZER_FILE):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def pack_best_fit_decreasing(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in fill_sizes if size + length <= capacity]:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(placements):
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 20)))
def test_histogram_plan_matches_per_chunk_best_fit(histogram):
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_best_fit(histogram, 24)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_fill_sizes(placements) == pack_best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　\x00aA1٣½!é한😀́",
        "'s",
        "'LL",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += [
        "a" * 50_001,
        "ab" * 50_000,
        "!" * 9999,
        " " * 1_100_000 + "x",
        "\n \t" * 400_000,
    ]
    encode = TokenEncoder(get_tokenizer_path(name)).start()
    assert [encode(text).tolist() for text in texts] == compute_reference_token_ids(
        texts, name
    )


def test_token_ids_match_tokenizers_library_across_code_points():
    chars = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
        )
    ]
    samples = [f"a{char}'s 1{char}1" for char in chars]
    texts = [
        "".join(samples[start : start + 16]) for start in range(0, len(samples), 16)
    ]
    encode = TokenEncoder(get_tokenizer_path()).start()
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, compute_reference_token_ids(texts))
        if encode(text).tolist() != ids
    ] == []


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    packed_df = pack_best_fit(
        split_into_chunks(docs_df, TokenEncoder(get_tokenizer_path()), 100, end_id=7),
        100,
    )
    sequence_rows = collect_records(assemble_sequences(packed_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["token_ids"], "<u4")
        for row in sequence_rows
    }
    assert max(map(len, sequences.values())) == 100
    unpacked_tokens = Counter(
        (
            row["doc_id"],
            row["start"] + i,
            int(sequences[row["sequence_id"]][row["offset"] + i]),
        )
        for row in collect_records(packed_df)
        for i in range(row["length"])
    )
    tokenized_rows = zip(
        make_edge_case_rows(),
        compute_reference_token_ids([row[1] or "" for row in make_edge_case_rows()]),
    )
    assert unpacked_tokens == Counter(
        (row[0], position, token)
        for row, token_ids in tokenized_rows
        for position, token in enumerate([*token_ids, 7])
    )


def test_placements_are_partition_independent_and_distinct_for_duplicate_rows(spark):
    rows = [(n % 150, 1 + n % 150 * 7 % 50) for n in range(400)] + [(None, 50)]
    chunks_df = with_conflicting_columns(table(spark, rows, CHUNK_SCHEMA))
    packed_rows = collect_records(pack_best_fit(chunks_df, 50))
    fill_sizes = get_contiguous_fill_sizes(
        to_multiset(packed_rows, "sequence_id", "offset", "length").elements()
    )
    assert fill_sizes == pack_best_fit_decreasing([length for _, length in rows], 50)
    columns = "doc_id", "sequence_id", "offset"
    assert to_multiset(
        pack_best_fit(chunks_df.repartition(7), 50), *columns
    ) == to_multiset(packed_rows, *columns)
    assert_extra_columns_preserved(packed_rows)


def test_duplicates_are_numbered_and_shuffled_and_sequence_ids_are_independent_of_length(
    spark,
):
    rows = [(n, 100 if n % 2 else 1 + n % 97) for n in range(3000)]
    packed_rows = collect_records(
        pack_best_fit(table(spark, rows * 2, CHUNK_SCHEMA), 100)
    )
    sequence_by_copy = {
        (row["doc_id"], row["copy_number"]): row["sequence_id"] for row in packed_rows
    }
    assert (
        sum(abs(sequence_by_copy[n, 0] - sequence_by_copy[n, 1]) <= 1 for n, _ in rows)
        < 30
    )
    full_chunk_sequences = {
        row["sequence_id"] for row in packed_rows if row["length"] == 100
    }
    assert len(full_chunk_sequences & set(range(500))) / 500 == pytest.approx(
        len(full_chunk_sequences) / len(set(sequence_by_copy.values())), abs=0.05
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        pack_best_fit(
            jobs.tokenize_documents(make_documents_df(spark, [])), 1024
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(
            table(spark, [(1, 0), (2, 9), (3, None), (4, 8)], CHUNK_SCHEMA), 8
        )


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    token_ids_by_doc = {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in zip(
            docs["doc_id"], compute_reference_token_ids(docs["text"])
        )
    }
    manifest = collect_records(
        jobs.build_packing_manifest(spark, str(data_root / "sf0.01"))
    )
    for row in manifest:
        assert row["ids_crc32"] == zlib.crc32(
            np.array(
                token_ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]], "<u4"
            )
        )
        assert row["piece"] == 0 or row["length"] == 1024
    fill_sizes = get_contiguous_fill_sizes(
        to_multiset(manifest, "sequence_id", "offset", "length").elements()
    )
    assert (
        sum(fill_sizes) == sum(map(len, token_ids_by_doc.values()))
        and len(fill_sizes) < 1.02 * sum(fill_sizes) / 1024
    )
