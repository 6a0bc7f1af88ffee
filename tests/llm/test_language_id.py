"""Tests for Kneser-Ney models and language identification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from martkit.llm import jobs
from martkit.llm.buffers import Texts
from martkit.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, ngrams
from martkit.llm.language_id import (
    _fit_character_models,
    _sample_per_language,
    drop_rejected,
    identify_languages,
    load_language_model,
    save_language_model,
    train_language_model,
)
from tests.comparing import rows_of, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Syllable sets for synthetic languages.
SYLLABLES = {
    "aa": "ta re mi no ku sel var din",
    "bb": "sch ung ei lich ü ber ta no",
    "cc": "жи ло ва",
}


def extract_ngram_strings(
    texts: list[str], order: int, window_bytes: int
) -> list[list[str]]:
    ngrams_per_text = [[] for _ in texts]
    for window in ngrams(Texts.of(pa.array(texts)), order, window_bytes):
        ngram_strings = [
            "".join(map(chr, ngram)).translate({1: "^", 2: "_"})
            for ngram in window.distinct
        ]
        for row_index, ngram_indices in enumerate(
            np.split(window.which, window.bounds[1:-1]), window.first_row
        ):
            ngrams_per_text[row_index] += [ngram_strings[i] for i in ngram_indices]
    return ngrams_per_text


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    invalid_rows = [(None, "aa"), ("12", "dd"), ("x", None)]
    return table(spark, "text string, lang string", rows + invalid_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(with_conflicting_columns(labelled))


@pytest.mark.parametrize("window_bytes", [1, 2, 5, 1 << 20])
def test_ngrams_normalize_case_and_separators_and_respect_text_boundaries(window_bytes):
    assert extract_ngram_strings(
        ["", "!Ab, 1 Ç.", "", "...", "e\u0301", ""], 3, window_bytes
    ) == [
        [],
        ["^^a", "^ab", "ab_", "b_ç", "_ç_"],
        [],
        [],
        ["^^e", "^e\u0301"],
        [],
    ]


def test_probabilities_match_reference_kneser_ney_and_sum_to_one():
    code_points = [*map(ord, generate_text(0, 300))]
    counts = {3: Counter(zip(code_points, code_points[1:], code_points[2:]))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_reference_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            count
            for observed, count in ngram_counts.items()
            if observed[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_reference_probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        discounted_count = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted_count
            + discount
            * len(successor_counts)
            * compute_reference_probability(ngram[1:])
        ) / sum(successor_counts)

    fitted_model = CharacterModel.estimate(
        np.uint32([*counts[3]]), np.array([*counts[3].values()])
    )
    for context in ("ta", "qa", "qq"):
        query_ngrams = np.uint32(
            [
                (*map(ord, context), code_point)
                for code_point in range(1, ALPHABET_SIZE + 1)
            ]
        )
        probabilities = fitted_model.probabilities(query_ngrams)
        assert probabilities.sum() == pytest.approx(1)
        assert probabilities[:128] == pytest.approx(
            [
                compute_reference_probability(tuple(ngram))
                for ngram in query_ngrams[:128].tolist()
            ]
        )


def test_held_out_predictions_have_high_accuracy_and_low_rejection_rate(
    spark, larger_dir
):
    labels = jobs.read_corpus_table(spark, larger_dir).select("doc_id", "lang")
    predictions = (
        jobs.predict_languages(spark, larger_dir)
        .join(labels, "doc_id")
        .toArrow()
        .to_pandas()
    )
    held_out = predictions[predictions["held_out"]]
    assert (
        len(predictions) == labels.count()
        and 0.18 < len(held_out) / len(predictions) < 0.22
    )
    accuracy = (held_out["lang"] == held_out["lang_pred"]).mean()
    assert accuracy > 0.98 and abs(held_out["score"].mean() - accuracy) < 0.01
    assert (
        held_out["rejected"].mean() < 0.005 and predictions["score"].between(0, 1).all()
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    baseline = jobs.predict_languages(spark, sample_dir)
    splits = baseline.select("doc_id", "held_out")
    documents = jobs.read_corpus_table(spark, sample_dir).join(splits, "doc_id")
    relabelled = documents.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(jobs.predict_languages(spark, str(tmp_path))) == rows_of(baseline)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, model):
    known_texts = [
        generate_text(99, num_words, SYLLABLES["bb"]).upper()
        for num_words in (3, 50, 300_000)
    ]
    unknown_texts = [
        generate_text(1, 60, "αβ γο λυ"),
        generate_text(1, 60, "qz xw jy fp"),
    ]
    documents = make_documents(
        spark, [*known_texts, *unknown_texts, None, "", "12 + 3 \u0301"]
    )
    predictions = identify_languages(documents, model)
    assert list(model.models) == ["aa", "bb", "cc"]
    accepted = rows_of(predictions.where("NOT rejected"), "doc_id", "lang_pred")
    assert accepted == [(0, "bb"), (1, "bb"), (2, "bb")]
    assert rows_of(predictions.where("lang_pred = 'und'"), "doc_id", "score") == [
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    wide_documents = with_conflicting_columns(documents)
    assert rows_of(drop_rejected(wide_documents, model)) == rows_of(
        wide_documents.where("doc_id < 3")
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = (
        generate_text(1, 200_000, SYLLABLES["aa"])
        + " "
        + generate_text(1, 400_000, SYLLABLES["cc"])
    )
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_duplicate_texts_with_null_ids_get_identical_predictions(spark, model):
    documents = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None] * (2 * len(EDGE_CASE_TEXTS))
    )
    prediction_counts = Counter(identify_languages(documents, model).collect())
    assert prediction_counts.total() == 2 * len(EDGE_CASE_TEXTS) and not any(
        n % 2 for n in prediction_counts.values()
    )


def test_tied_languages_split_probability_and_resolve_alphabetically(spark):
    identical_texts = table(
        spark, "text string, lang string", [("abc", "y"), ("abc", "x")]
    )
    tied_model = train_language_model(identical_texts)
    predictions = identify_languages(make_documents(spark, ["abc"]), tied_model)
    assert rows_of(predictions, "lang_pred", "score", "rejected") == [("x", 0.5, False)]


def test_heavily_duplicated_text_does_not_affect_training(spark, labelled):
    duplicate_text = lit(generate_text(0, 80, SYLLABLES["cc"]))
    with_duplicates = labelled.union(
        spark.range(100_000).select(duplicate_text, lit("cc"))
    )
    actual, expected = (
        train_language_model(df, sample_rows=50) for df in (with_duplicates, labelled)
    )
    assert list(actual.models) == ["aa", "bb", "cc"]
    assert actual.models["cc"].to_table() == expected.models["cc"].to_table()
    assert actual.usual_bits == expected.usual_bits


def test_samples_distinct_texts_up_to_limit_per_language(spark):
    texts = [(f"l{size}", f"text {n}") for size in range(1, 41) for n in range(size)]
    numeric_texts = spark.range(10_000).selectExpr("'l20'", "string(id)")
    documents = table(spark, "lang string, text string", texts * 2).union(numeric_texts)
    sample = rows_of(_sample_per_language(documents, 10), "lang", "text")
    assert len(sample) == len(set(sample) & set(texts)) == 355
    assert Counter(lang for lang, _ in sample) == {
        f"l{n}": min(n, 10) for n in range(1, 41)
    }


def test_model_respects_max_ngrams(labelled):
    pruned_model = train_language_model(labelled, sample_rows=10, max_ngrams=60)
    assert [
        len(char_model.shares[-1].hashes) for char_model in pruned_model.models.values()
    ] == [20] * 3


@pytest.mark.parametrize(("order", "kept"), [(2, 20), (4, 0), (4, 20), (4, 10_000)])
def test_pruning_only_redistributes_rare_ngram_mass_to_lower_orders(spark, order, kept):
    texts = {
        lang: generate_text(0, 300, syllables) + " qz"
        for lang, syllables in SYLLABLES.items()
    }
    documents = table(spark, "lang string, text string", [*texts.items()])
    models = _fit_character_models(documents, order, kept * len(texts))
    for lang, text in texts.items():
        (window,) = ngrams(Texts.of(pa.array([text])), order)
        counts = np.bincount(window.which)
        pruned_model = models[lang]
        full_model = CharacterModel.estimate(window.distinct, counts)
        assert len(pruned_model.shares[0].hashes) == len(set(text))
        assert (
            pruned_model.to_table()[: order - 1] == full_model.to_table()[: order - 1]
        )
        if kept >= len(counts):
            assert pruned_model.to_table() == full_model.to_table()
        elif kept:
            highest_order = pruned_model.shares[order - 1]
            assert highest_order.values == pytest.approx(
                full_model.shares[-1].get(highest_order.hashes, 0.0)
            )
        for ngram in window.distinct[[counts.argmax(), counts.argmin()]]:
            query_ngrams = np.tile(ngram, (ALPHABET_SIZE, 1))
            query_ngrams[:, -1] = np.arange(1, ALPHABET_SIZE + 1)
            assert pruned_model.probabilities(query_ngrams).sum() == pytest.approx(1)


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    empty_model = train_language_model(make_documents(spark, []))
    predictions = identify_languages(make_documents(spark, ["words", "1"]), empty_model)
    assert rows_of(predictions, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(make_documents(spark, []), empty_model).isEmpty()


@pytest.mark.parametrize("languages_known", [True, False])
def test_save_load_round_trip_preserves_predictions(
    spark, labelled, model, location, languages_known
):
    model = (
        model
        if languages_known
        else train_language_model(labelled.where("lang IS NULL"))
    )
    save_language_model(spark, model, location)
    documents = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *[generate_text(99, 50, syllables) for syllables in SYLLABLES.values()],
        ],
    )
    predictions = identify_languages(documents, load_language_model(spark, location))
    assert rows_of(predictions) == rows_of(identify_languages(documents, model))
