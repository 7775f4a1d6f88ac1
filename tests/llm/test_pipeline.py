from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from martloom.llm.language import train_identifier
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    to_multiset,
    make_document,
    make_documents_df,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
FOOTER = "Whing shea thinly."


def test_stages_consume_upstream_output_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    def run_with_failing_stages(*stage_names: str):
        def raise_interrupt(*_):
            raise InterruptedError

        stages = [
            (name, raise_interrupt if name in stage_names else stage)
            for name, stage in corpus_pipeline.STAGES
        ]
        with monkeypatch.context() as patch:
            patch.setattr(corpus_pipeline, "STAGES", stages)
            return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    bodies = {n: generate_text(n, lang=LANGUAGES[n % 4]) for n in range(120)}
    rows = [
        make_document(n, f"{body}\n{FOOTER}", LANGUAGES[n % 4], f"site{n % 11}")
        for n, body in bodies.items()
    ]
    rows += [
        make_document(200, "12345 !!!"),
        make_document(201, None),
        make_document(202, generate_text(202, lang="fr"), None),
    ]
    rows += [make_document(300, bodies[4].upper()), make_document(301, bodies[8])]
    rows += [
        make_document(400 + n, generate_text(400), source=f"mirror{n}")
        for n in range(12)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(InterruptedError):
        run_with_failing_stages("simhash_near_dedup")
    packed_df = run_with_failing_stages("language_id", "line_dedup")
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs
    )
    identified, cleaned, deduplicated = (
        {row["doc_id"]: row for row in collect_records(df)} for df in stage_outputs[:3]
    )

    assert (
        set(identified) == {row[0] for row in rows} - {200, 201}
        and identified[202]["lang"] == "fr"
    )
    assert set(identified) - set(cleaned) == set(range(401, 412)) and cleaned[400][
        "text"
    ] == generate_text(400)
    assert all(
        (cleaned[n]["text"], cleaned[n]["n_chars"]) == (bodies[n], len(bodies[n]))
        for n in range(1, 120)
    )
    assert set(cleaned) - set(deduplicated) == {300, 301}
    mixed_rows = collect_records(stage_outputs[3])
    assert (
        0.4 < Counter(row["lang"] for row in mixed_rows)["en"] / len(mixed_rows) < 0.6
    )
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        mixed_rows, "doc_id"
    )
    assert set(to_multiset(packed_df, "doc_id", "copy_number", "piece").values()) == {1}

    make_documents_df(spark, rows[:1]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(ValueError, match="another folder"):
        run_with_failing_stages()


def test_mixture_byte_shares_match_language_weights(spark):
    docs_df = make_documents_df(
        spark,
        [
            make_document(
                n, generate_text(n, 20 + n % 50, LANGUAGES[n % 4]), LANGUAGES[n % 4]
            )
            for n in range(600)
        ],
    )
    extra_english_df = make_documents_df(
        spark, [make_document(n, generate_text(n)) for n in range(600, 700)]
    )
    bytes_by_lang = Counter()
    for row in collect_records(
        corpus_pipeline.mix_sources(spark, docs_df.union(extra_english_df), "")
    ):
        bytes_by_lang[row["lang"]] += len(row["text"].encode())
    assert [
        bytes_by_lang[lang] / bytes_by_lang.total() for lang in LANGUAGES
    ] == pytest.approx([3 / 6, *[1 / 6] * 3], abs=0.01)


def test_unlabelled_corpus_retains_texts_and_can_use_saved_identifier(spark, tmp_path):
    texts = [generate_text(0, lang="fr"), "지어낸 문장입니다", "123"]
    docs_df = make_documents_df(
        spark, [make_document(n, text, None) for n, text in enumerate(texts)]
    ).drop("n_chars")
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, str(tmp_path)
    )
    assert set(to_multiset(filtered_df, "doc_id", "lang")) == {(0, "und"), (1, "und")}
    assert (
        corpus_pipeline.strip_boilerplate(spark, docs_df, "").columns == docs_df.columns
    )

    labelled_df = make_documents_df(
        spark,
        [make_document(n, generate_text(n, lang="fr"), "fr") for n in range(1, 20)],
    )
    train_identifier(labelled_df).save(
        spark, str(tmp_path / corpus_pipeline.LANGUAGE_MODEL)
    )
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, str(tmp_path)
    )
    assert set(to_multiset(filtered_df, "doc_id", "lang")) == {(0, "fr")}


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [4, None, 6, 6, 7, 7, 9, 10]),
        ("line_dedup", [1, 2, 3, 4, None, None, 6, 6, 7, 7, 9, 10]),
        ("simhash_near_dedup", [1, 4, None, 6, 7, 7, 9, 10]),
        ("source_mixing", None),
    ],
)
def test_stages_preserve_columns_on_edge_case_rows(spark, name, ids):
    conflicting_columns = {
        column: lit("mine")
        for column in ("score", "family", "lang_pred", "n_removed", "n_tokens", "epoch")
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumns(conflicting_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    rows = collect_records(result_df)
    assert result_df.columns == docs_df.columns and set(
        to_multiset(rows, *conflicting_columns)
    ) == {("mine",) * len(conflicting_columns)}
    assert_extra_columns_preserved(rows)
    assert (
        to_multiset(rows, "doc_id") == Counter(zip(ids))
        if ids
        else all(row["text"].strip() for row in rows)
    )


def test_packing_stage_handles_edge_case_rows(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark,
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        "",
    )
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == Counter(
        row[:1] for row in make_edge_case_rows()
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
