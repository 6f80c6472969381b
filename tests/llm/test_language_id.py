"""Tests for language identification against a reference implementation and on held-out text."""

import math
import random
import re
from collections import Counter
from statistics import mean

import pytest

from playlog.llm.language_id import (
    filter_known_languages,
    detect_language,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import make_df, in_order, get_physical_plan

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri",
    "bb": "ka lo sch ung ei ber ü",
    "cc": "ne su да ло ми не ç",
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, lang string", rows))


def predictions(spark, model, texts):
    result_df = documents(spark, enumerate(texts)).select(
        detect_language(spark, "text", model).alias("found")
    )
    return in_order(result_df.select("found.*"))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (generate_text(rng, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_cases = [examples[0], (None, "aa"), ("", "bb"), ("unlabelled words", None)]
    return train_language_model(
        make_labelled_df(spark, examples + edge_cases), max_order=4
    )


def features(word: str, order: int) -> list[str]:
    if order < 2:
        return list(word) if order else [word]
    return [
        f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
    ]


def reference_prediction(examples: list[tuple], text: str) -> tuple[str, float]:
    def count_features(lang, order):
        words = (
            word
            for example, label in examples
            if label == lang
            for word in example.split()
        )
        return Counter(feature for word in words for feature in features(word, order))

    tables = {
        order: {lang: count_features(lang, order) for lang in SYLLABLES}
        for order in (0, 4, 3, 2, 1)
    }

    def log_frequency(word, lang):
        for order, table in tables.items():
            if known := [
                ngram
                for ngram in features(word, order)
                if any(ngram in counts for counts in table.values())
            ]:
                return mean(
                    math.log(table[lang][ngram] / table[lang].total() or 1e-6)
                    for ngram in known
                )
        return math.log(1e-6)

    words = re.findall(r"[^\W\d_]+", text.lower())
    likelihoods = {
        lang: math.exp(mean(log_frequency(word, lang) for word in words))
        for lang in SYLLABLES
    }
    best_lang = max(likelihoods, key=likelihoods.get)
    return best_lang, pytest.approx(
        likelihoods[best_lang] / (sum(likelihoods.values()) + 1e-6), rel=1e-5
    )


def test_prefers_known_words_and_backs_off_to_ngrams(spark, examples, model):
    texts = [
        "Ka",
        "kalomikalomi, BERÜBERÜBER!",
        "qüq",
        "да 42 xçx zzz",
        "東京",
        examples[12][0],
    ]
    assert predictions(spark, model, texts) == [
        reference_prediction(examples, text) for text in texts
    ]


def test_accuracy_on_held_out_texts(spark, model):
    rng = random.Random(1)
    labels = rng.choices(list(SYLLABLES), k=300)
    actual = predictions(
        spark, model, [generate_text(rng, 6, SYLLABLES[lang]) for lang in labels]
    )
    assert (
        mean(lang == predicted for lang, (predicted, _) in zip(labels, actual)) >= 0.98
    )


def test_scores_full_text_and_handles_edge_cases(spark, model):
    long_text = "mita " * 200_000 + "schung " * 400_000
    *edge_cases, emoji_result, long_result = predictions(
        spark, model, [*EDGE_CASE_TEXTS, "❤️", long_text]
    )
    assert [
        edge_cases[0],
        edge_cases[1],
        edge_cases[2],
        edge_cases[4],
        emoji_result,
    ] == [("und", 0.0)] * 5
    assert all(lang in SYLLABLES and 0 < score < 1 for lang, score in edge_cases[5:])
    assert long_result[0] == "bb"


def test_unknown_script_scores_all_languages_equally(spark, model):
    assert predictions(spark, model, ["東京 大阪"]) == [("aa", 0.25)]


def test_filter_keeps_valid_rows_unchanged_without_shuffle(spark, examples, model):
    corpus_df = documents(spark, enumerate([examples[0][0], None, "123", "東京"]))
    assert in_order(filter_known_languages(corpus_df, model)) == in_order(corpus_df)[:1]
    assert "Exchange" not in get_physical_plan(filter_known_languages(corpus_df, model))


def test_per_language_sample_limit_preserves_rare_languages(spark, examples):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, 10, SYLLABLES["aa"]), "aa") for _ in range(2000)
    ] + examples[10:12]
    sampled_model = train_language_model(
        make_labelled_df(spark, rows), max_documents_per_language=10, max_order=0
    )
    assert len(sampled_model.features) < 300
    assert predictions(spark, sampled_model, [examples[10][0]])[0][0] == "bb"


def test_duplicates_do_not_shrink_language_sample(spark, examples):
    baseline_model, model_with_duplicates = (
        train_language_model(
            make_labelled_df(spark, rows), max_documents_per_language=10, max_order=0
        )
        for rows in (examples, examples + [examples[10]] * 2000)
    )
    assert model_with_duplicates.features.tolist() == baseline_model.features.tolist()
    assert model_with_duplicates.gains.tolist() == baseline_model.gains.tolist()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert predictions(spark, empty_model, ["words", None]) == [("und", 0.0)] * 2
    assert predictions(spark, empty_model, []) == []
    assert in_order(
        filter_known_languages(
            documents(spark, enumerate(["words", "1"])), empty_model
        ),
        "doc_id",
    ) == [0]
