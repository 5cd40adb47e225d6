"""Tests for language identification on held-out documents and edge cases."""

import zlib

from pyspark.sql.functions import col

from termlens.llm import queries
from termlens.llm.language import (
    drop_unidentified,
    fit_language_model,
    predict_language,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = "text string, lang string"


def test_identifies_language_of_held_out_documents(spark, term_dir):
    rows = (
        queries.language_id(spark, term_dir)
        .join(queries.read_documents(spark, term_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, vocabulary
):
    syllables_by_lang = {"latin": "ka lo mi ren tu", "cyrillic": "ка ло ми рен ту"}
    examples = [
        (generate_text(seed, 40, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for seed in range(30)
    ]
    training_df = create_df(
        spark,
        [*examples, (None, "none"), ("123", "digits"), ("abc", None)],
        LABELLED_SCHEMA,
    )
    model = fit_language_model(
        training_df, vocabulary, texts_per_language=15, iterations=2
    )
    assert model.languages == ["cyrillic", "latin"]

    rows = [
        *generate_edge_case_rows(),
        (
            50,
            generate_text(1, 2000, syllables_by_lang["latin"])
            + generate_text(2, 20_000, syllables_by_lang["cyrillic"]).upper(),
        ),
    ]
    docs = documents(spark, rows, ("lang", "score", "language"))
    predictions = dict(docs.select("doc_id", predict_language("text", model)).collect())
    assert {
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    } == {0, 1, 2, 5}
    assert (predictions[8], predictions[50]) == (("latin", 1), ("cyrillic", 1))
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] not in (0, 1, 2, 5)],
    )


def test_rejects_unseen_language_but_tolerates_a_few_foreign_words(spark, vocabulary):
    syllables_by_lang = {"first": "ka lo mi ren tu", "second": "sha ve on ith ul"}
    examples = [
        (generate_text(seed, 40, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for seed in range(30)
    ]
    model = fit_language_model(
        create_df(spark, examples, LABELLED_SCHEMA), vocabulary, iterations=2
    )

    known_text = generate_text(99, 10, syllables_by_lang["first"])
    foreign_text = generate_text(98, 5, "ка ло ми рен ту")
    rows = [
        (1, known_text),
        (2, foreign_text),
        (3, known_text + foreign_text),
        (4, known_text + "abba" * 60),
        (5, "漢字の文章"),
    ]
    filtered_df = drop_unidentified(documents(spark, rows), model, min_familiarity=0.5)
    assert_same_rows(
        filtered_df.select("doc_id", predict_language("text", model)["lang"]),
        [(doc_id, "first") for doc_id in (1, 3, 4)],
    )


def test_breaks_language_ties_alphabetically(spark, vocabulary):
    model = fit_language_model(
        create_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA),
        vocabulary,
        iterations=1,
    )
    assert documents(spark, [(1, "same")]).select(
        predict_language("text", model)
    ).first()[0] == ("a", 0.5)


def test_model_without_training_data_rejects_only_texts_without_letters(
    spark, vocabulary
):
    model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA), vocabulary)
    docs = documents(spark, [(1, "a"), (2, "1")])
    assert_same_rows(
        docs.select(predict_language(col("text"), model)["lang"]), [("und",), ("und",)]
    )
    assert_same_rows(drop_unidentified(docs, model), [(1, "a")])
