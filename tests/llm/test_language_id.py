from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_dicts, collect_tuples
from tillwatch.llm.language_id import identify_language, train_language_model


def make_labelled_docs(seeds: range) -> list[dict]:
    return [
        {"text": generate_text(seed, 12, lang), "lang": lang}
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_docs(range(20)), *make_edge_case_rows(), {"lang": "no text"}]
    return train_language_model(documents(spark, rows))


def test_identifies_language_of_unseen_texts_case_insensitively(spark, model):
    docs = documents(spark, make_labelled_docs(range(20, 60))).selectExpr(
        "upper(text) AS text", "lang"
    )
    assert model.languages == ["de", "en", "ru"]
    assert (
        identify_language(docs, model)
        .filter("lang_pred != lang OR score < 0.9")
        .isEmpty()
    )


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text: str) -> list[str]:
        return [
            f" {text} "[i : i + n] for n in (1, 2) for i in range(len(text) + 3 - n)
        ]

    texts_by_lang = {"a": ["abba", "b"], "b": ["cab"]}
    joint_scores = {}
    for lang, texts in texts_by_lang.items():
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        likelihoods = (
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**16)
            for ngram in extract_ngrams("bc")
        )
        joint_scores[lang] = len(texts) * math.prod(likelihoods)
    rows = [
        {"lang": lang, "text": text}
        for lang, texts in texts_by_lang.items()
        for text in texts
    ]
    bigram_model = train_language_model(
        documents(spark, rows).coalesce(1), max_order=2, smoothing=0.5
    )
    (prediction,) = collect_dicts(
        identify_language(documents(spark, ["bc"]), bigram_model)
    )
    assert prediction["lang_pred"] == max(joint_scores, key=joint_scores.get)
    assert prediction["score"] == pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 30_000, 'en')} {generate_text(0, 90_000, 'ru')}"
    assert collect_tuples(
        identify_language(documents(spark, [text]), model), "lang_pred"
    ) == [("ru",)]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_extra_columns(
        documents(spark, make_edge_case_rows()), "guess", "score", "lang_pred"
    )
    predictions_df = identify_language(docs, model)
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert collect_tuples(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(doc_id, 0.0) for doc_id in (None, 1000, 1001, 1002, 1005)]
    assert_extra_columns_preserved(predictions_df, "guess")


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [{"text": "same", "lang": lang} for lang in ("b", "a")])
    predictions_df = identify_language(docs, train_language_model(docs))
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_handles_empty_input(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    predictions_df = identify_language(documents(spark, ["text"]), untrained_model)
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert collect_dicts(identify_language(documents(spark, []), model)) == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(documents(spark, make_labelled_docs(range(1))), bits=23)
