import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from martloom.llm import jobs
from martloom.llm.language import (
    LanguageIdentifier,
    fit_svm,
    identify_languages,
    train_identifier,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    to_multiset,
    make_document,
    make_documents_df,
    get_physical_plan,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
LABELLED_DOCUMENTS = [
    make_document(n, generate_text(n, lang=LANGUAGES[n % 4]), LANGUAGES[n % 4])
    for n in range(160)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        with_conflicting_columns(
            make_documents_df(spark, LABELLED_DOCUMENTS + make_edge_case_rows())
        )
    )


def test_related_languages_share_family_and_pairwise_classifier(identifier):
    assert [
        (family.name, family.languages, family.duels.shape[1])
        for family in identifier.families
    ] == [
        ("germanic", ("de", "en"), 1),
        ("romance", ("es", "fr"), 1),
    ]


def test_unseen_short_texts_are_identified(identifier):
    is_correct = [
        identifier.predict(generate_text(n, 5, lang).encode())[0] == lang
        for n in range(500, 600)
        for lang in LANGUAGES
    ]
    assert np.mean(is_correct) > 0.99


def test_prediction_uses_full_text_and_unknown_script_scores_low(identifier):
    assert (
        identifier.predict(
            f"{generate_text(1, 3000, 'en')} {generate_text(1, 20_000, 'es')}".encode()
        )[0]
        == "es"
    )
    assert (
        identifier.predict(
            "이 문장은 시험을 위해 지어낸 것이며 배운 적이 없는 글자로 쓰였다".encode()
        )[2]
        < 0.35
    )


@pytest.mark.parametrize("known", [["en"], ["en", "fr"]])
def test_unknown_script_scores_low_with_few_training_languages(spark, known):
    model = train_identifier(
        make_documents_df(spark, [row for row in LABELLED_DOCUMENTS if row[2] in known])
    )
    for text in (
        "이 문장은 시험을 위해 지어낸 것이다",
        "Это предложение придумано для проверки",
    ):
        assert model.predict(text.encode())[2] < 0.35
    assert model.predict(generate_text(999, 10).encode())[2] > 0.9


def test_training_ignores_many_rare_noisy_labels(spark):
    mislabelled_rows = [
        make_document(
            1000 + n, generate_text(1000 + n, lang=LANGUAGES[n % 4]), f"stray{n % 300}"
        )
        for n in range(450)
    ]
    model = train_identifier(
        make_documents_df(spark, LABELLED_DOCUMENTS + mislabelled_rows)
    )
    assert sorted(
        language for family in model.families for language in family.languages
    ) == sorted(LANGUAGES)
    assert all(
        model.predict(generate_text(n, 10, lang).encode())[0] == lang
        for n in range(500, 550)
        for lang in LANGUAGES
    )


def test_svm_converges_to_newton_method_solution():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 100)
    features = rng.normal(size=(200, 12)) + 0.4 * labels[:, None]
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    expected = np.zeros(12)
    signed_features = features * labels[:, None]
    for _ in range(20):
        support_vectors = signed_features[signed_features @ expected < 1]
        expected = np.linalg.solve(
            np.eye(12) / 2 + support_vectors.T @ support_vectors,
            support_vectors.sum(axis=0),
        )
    examples = [(np.arange(12), vector.astype(np.float32)) for vector in features]
    assert np.linalg.norm(
        fit_svm(examples[:100], examples[100:])[:12] - expected
    ) < 0.03 * np.linalg.norm(expected)


def test_exact_ties_resolve_to_first_language(identifier):
    zeroed_families = tuple(
        replace(family, duels=0 * family.duels) for family in identifier.families
    )
    assert (
        LanguageIdentifier(zeroed_families, 0 * identifier.weights).predict(
            generate_text(1, lang="fr").encode()
        )[0]
        == "de"
    )


def test_save_load_round_trip_preserves_predictions(spark, identifier, tmp_path):
    identifier.save(spark, str(tmp_path / "model"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    texts = [
        generate_text(n, 3, lang).encode() for n in range(20) for lang in LANGUAGES
    ]
    assert list(map(loaded.predict, texts)) == list(map(identifier.predict, texts))


def test_pairwise_classifiers_for_three_language_family_and_ungrouped_language(spark):
    model = train_identifier(
        make_documents_df(spark, LABELLED_DOCUMENTS),
        families={"west": ("de", "en", "fr")},
    )
    assert [(family.name, family.duels.shape[1]) for family in model.families] == [
        ("west", 3),
        ("es", 0),
    ]
    assert [
        model.predict(generate_text(900, 20, lang).encode())[0] for lang in LANGUAGES
    ] == LANGUAGES


def test_small_sample_keeps_rare_languages_and_is_independent_of_partitioning_and_duplicates(
    spark,
):
    rows = [
        *(make_document(n, generate_text(n, 30)) for n in range(400)),
        make_document(400, generate_text(0, lang="fr"), "fr"),
    ]
    baseline_model = train_identifier(make_documents_df(spark, rows), sample_size=10)
    shuffled_model = train_identifier(
        make_documents_df(spark, rows[::-1] + rows[:50] * 5).repartition(5),
        sample_size=10,
    )
    assert len(baseline_model.families) == 2 and np.array_equal(
        baseline_model.weights, shuffled_model.weights
    )


def test_identification_handles_edge_case_rows(spark, identifier):
    input_rows = [*make_edge_case_rows(), make_document(30, "12 + ½ = ²😀!")]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, input_rows)), identifier
    )
    rows = collect_records(predictions_df)
    undetermined = to_multiset(
        [row for row in rows if row["lang_pred"] == "und"], "doc_id", "family", "score"
    )
    assert set(undetermined) == {(doc_id, None, 0.0) for doc_id in (1, 2, 3, None, 30)}
    identified = [row for row in rows if row["lang_pred"] != "und"]
    assert len(identified) == 8
    assert all(
        row["lang_pred"] == (row["lang"] or "en") and 0.9 < row["score"] <= 1
        for row in identified
    )
    assert_extra_columns_preserved(rows)
    assert (
        get_physical_plan(predictions_df.filter("score > 0.5")).count("ArrowEvalPython")
        == 1
    )


def test_handles_empty_training_set_single_language_and_empty_input(spark, identifier):
    assert train_identifier(make_documents_df(spark, [])).predict(b"words") == (
        "und",
        None,
        0.0,
    )
    assert train_identifier(make_documents_df(spark, LABELLED_DOCUMENTS[:1])).predict(
        generate_text(1).encode()
    ) == ("en", "germanic", 1.0)
    assert identify_languages(make_documents_df(spark, []), identifier).count() == 0


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = jobs.run_language_identification(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {n for n in range(160) if zlib.crc32(str(n).encode()) % 4 == 2}
    rows = [
        make_document(n, text, "xx" if n in held_out_ids else lang)
        for n, text, lang, *_ in LABELLED_DOCUMENTS
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = to_multiset(
        jobs.run_language_identification(spark, str(tmp_path)),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert set(predictions) == {
        (n, n in held_out_ids, lang) for n, _, lang, *_ in LABELLED_DOCUMENTS
    }
