"""Test the language classifier's held-out accuracy, calibration and rejection on synthetic languages."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deskledger.llm.language import (
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    has_own_columns,
    collect_dicts,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_PLAN = TrainingConfig(max_documents=400, min_steps=400)
TRAINING_ROWS = [
    (generate_text(seed, 80, language), language)
    for language in SYLLABLES
    for seed in range(150)
]
TRAINING_ROWS += [
    (None, "aa"),
    ("", "bb"),
    ("123", "digits"),
    (generate_text(0, 9, "cc"), None),
    TRAINING_ROWS[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), TRAINING_PLAN
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    cases = [
        (n_words, language, seed)
        for n_words in (1, 12)
        for language in SYLLABLES
        for seed in range(1000, 1100)
    ]
    docs_df = make_documents(
        spark,
        [generate_text(seed, n_words, language) for n_words, language, seed in cases],
    )
    predictions = collect_by_id(identify_language(docs_df, model))
    is_correct = np.array(
        [
            predictions[doc_id]["lang_pred"] == case[1]
            for doc_id, case in enumerate(cases)
        ]
    )
    scores = np.array([predictions[doc_id]["score"] for doc_id in range(len(cases))])
    assert is_correct[400:].all() and not any(
        predictions[doc_id]["rejected"] for doc_id in range(400, 800)
    )
    assert scores[:400].mean() < scores[400:].mean() <= 1
    assert is_correct[:400].mean() > 0.95 and scores[:400].mean() == pytest.approx(
        is_correct[:400].mean(), abs=0.05
    )


def test_handles_edge_case_texts(spark, model):
    mostly_bb = f"{generate_text(1, 2_000, 'aa')} {generate_text(1, 100_000, 'bb')}"
    texts = [
        None,
        "",
        "12 !? 😀",
        "これは別の文字で書かれた文章です",
        mostly_bb,
        generate_text(2, 20, "cc").upper(),
        (5, "ZZ"),
        (None, "ka"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "score", lit("replaced")
    )
    rows = collect_dicts(identify_language(docs_df, model))
    predictions = {
        row["text"]: (row["lang_pred"], row["score"], row["rejected"]) for row in rows
    }
    assert len(rows) == len(texts) and all(map(has_own_columns, rows))
    assert (
        predictions[None]
        == predictions[""]
        == predictions[texts[2]]
        == ("und", 0.0, True)
    )
    assert predictions[texts[3]][0] in SYLLABLES and predictions[texts[3]][2]
    assert predictions[mostly_bb][::2] == ("bb", False) and predictions[texts[5]][
        ::2
    ] == ("cc", False)


def test_rejects_indistinguishable_languages(spark):
    rows = [
        (generate_text(seed, 80, "aa"), f"aa{seed % 2}") for seed in range(300)
    ] + TRAINING_ROWS[150:300]
    ambiguous_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), TRAINING_PLAN
    )
    texts = [
        generate_text(seed, 20, language)
        for language in ("aa", "bb")
        for seed in range(1000, 1050)
    ]
    predictions = collect_by_id(
        identify_language(make_documents(spark, texts), ambiguous_model)
    )
    assert sum(predictions[doc_id]["rejected"] for doc_id in range(50)) >= 45
    assert not any(predictions[doc_id]["rejected"] for doc_id in range(50, 100))


def test_accepts_clean_texts_despite_label_noise(spark):
    rows = [
        (text, "aa" if i % 12 == 0 else label)
        for i, (text, label) in enumerate(TRAINING_ROWS)
    ]
    noisy_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), TRAINING_PLAN
    )
    texts = [
        generate_text(seed, 8, language)
        for language in SYLLABLES
        for seed in range(1000, 1050)
    ]
    assert (
        identify_language(make_documents(spark, texts), noisy_model)
        .filter("rejected")
        .isEmpty()
    )


def test_supports_more_languages_than_embedding_dimensions(spark):
    low_dim_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS),
        replace(TRAINING_PLAN, dimensions=3),
    )
    predictions = collect_by_id(
        identify_language(
            make_documents(
                spark, [generate_text(1000, 30, language) for language in SYLLABLES]
            ),
            low_dim_model,
        )
    )
    assert [
        predictions[doc_id]["lang_pred"] for doc_id in range(len(SYLLABLES))
    ] == list(SYLLABLES)


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1]).repartition(5),
        TRAINING_PLAN,
    )
    assert retrained_model.languages == tuple(SYLLABLES) and np.array_equal(
        retrained_model.embeddings, model.embeddings
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", True)), ([("kalo", "aa")], ("aa", False))]
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    minimal_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), TRAINING_PLAN
    )
    [row] = collect_dicts(
        identify_language(make_documents(spark, ["kalo"]), minimal_model)
    )
    assert (row["lang_pred"], row["rejected"]) == expected
    assert identify_language(make_documents(spark, []), minimal_model).isEmpty()


def test_raises_when_label_cardinality_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            spark.range(600).selectExpr("'text' AS text", "id AS lang")
        )
