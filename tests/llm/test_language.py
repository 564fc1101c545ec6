"""Test language identification for held-out accuracy and edge cases."""

import pytest

from skyledger.llm import language, queries
from skyledger.llm.language import PairwiseClassifier
from tests.llm.corpus import (
    SYLLABLES,
    make_docs_df,
    write_data_dir,
    in_order,
    make_edge_case_rows,
    prose,
    read_rows,
)

TRAINING_ROWS = [
    (i, prose(i, 150, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        make_docs_df(
            spark,
            [
                *TRAINING_ROWS,
                *make_edge_case_rows(),
                (99, None, "xx"),
                (98, "123", "yy"),
            ],
        )
    )


def test_classifies_by_family_then_by_language(model):
    assert model.machines == [
        PairwiseClassifier(None, "germanic languages", "romance languages"),
        PairwiseClassifier("germanic languages", "de", "en"),
        PairwiseClassifier("romance languages", "es", "fr"),
    ]


def test_predicts_unseen_documents_from_text_only(spark, model):
    langs = list(SYLLABLES) * 25
    rows = [(i, prose(1000 + i, 5 + i, lang), "wrong") for i, lang in enumerate(langs)]
    predictions = in_order(
        language.identify_languages(make_docs_df(spark, rows), model)
    )
    assert [predicted for _, predicted, _ in predictions] == langs
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text(spark, model):
    docs = make_docs_df(
        spark, [(1, f"{prose(1, 3000, 'en')} {prose(2, 20_000, 'fr')}")]
    )
    assert language.identify_languages(docs, model).first().lang_pred == "fr"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = in_order(
        language.identify_languages(make_docs_df(spark, make_edge_case_rows()), model)
    )
    assert len(predictions) == len(make_edge_case_rows())
    assert [row for row in predictions if row[1] not in SYLLABLES] == [
        (n, "und", 0) for n in (None, 900, 901, 902, 906)
    ]


def test_drops_texts_without_letters_or_in_unknown_languages(spark, model):
    known = [
        (1, prose(1, 30, "de")),
        (2, " ".join(prose(2, 30, lang) for lang in SYLLABLES)),
    ]
    unknown = [
        (3, None),
        (4, "12 34"),
        (5, "Съешь же ещё этих мягких французских булок"),
        (6, "日本語のテキスト"),
    ]
    identified_df = language.drop_unidentified(
        make_docs_df(spark, known + unknown), model
    )
    assert in_order(identified_df) == in_order(make_docs_df(spark, known))


def test_three_language_family_uses_one_vs_one_classifiers(spark):
    family_model = language.train(
        make_docs_df(spark, TRAINING_ROWS), {"western": ["de", "en", "fr"]}
    )
    assert len(family_model.machines) == 4
    predictions_df = language.identify_languages(
        make_docs_df(spark, TRAINING_ROWS), family_model
    ).select("doc_id", "lang_pred")
    assert in_order(predictions_df) == [
        (doc_id, lang) for doc_id, _, lang in TRAINING_ROWS
    ]


@pytest.mark.parametrize(
    "training, expected", [([], (1, "und", 0)), (TRAINING_ROWS[:1], (1, "en", 1))]
)
def test_handles_models_with_fewer_than_two_languages(spark, training, expected):
    docs = make_docs_df(spark, [(1, "words")])
    degenerate_model = language.train(make_docs_df(spark, training))
    assert in_order(language.identify_languages(docs, degenerate_model)) == [expected]
    assert language.drop_unidentified(docs, degenerate_model).count() == 1


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(read_rows(data_dir, columns=["doc_id", "lang"]))
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in queries.languages(spark, data_dir).collect()
        if row.held_out
    ]
    assert len(correct) > 150 and sum(correct) >= 0.98 * len(correct)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.languages(spark, write_data_dir(tmp_path, [])).collect() == []
