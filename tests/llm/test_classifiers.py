"""Tests for the quality, toxicity and language models. All insults are invented nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_id, quality_classifier, toxicity
from shelfcast.llm.samples import Sample
from tests.helpers import make_df
from tests.llm.helpers import (
    LABELS_SCHEMA,
    LONG_TEXT,
    SYLLABLES,
    assert_input_preserved,
    documents,
    junk,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)

INSULTS = ["grobnik", "grobnika", "grobnikov", "fumpkin", "vazzock", "quoxbag"]


def insulting(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labelled_documents(spark, texts_and_labels):
    """Build the documents and labels DataFrames, both with extra conflicting columns."""
    texts, labels = zip(*texts_and_labels)
    labels_df = make_df(
        spark,
        [(doc_id, label, label) for doc_id, label in enumerate(labels)],
        LABELS_SCHEMA,
    )
    return with_conflicting_columns(
        make_numbered_documents(spark, texts)
    ), with_conflicting_columns(labels_df)


def scores(model, texts) -> np.ndarray:
    return model.score(pa.array(texts))["score"]


def assert_gradients(
    logits_fn, labels, params: np.ndarray, gradient: np.ndarray
) -> None:
    """Check the log-loss gradient against finite differences along a random direction."""
    direction = np.random.default_rng(0).normal(size=params.shape) * (gradient != 0)
    losses = []
    for step in (1e-6, -2e-6, 1e-6):
        params += step * direction
        losses.append(np.mean(np.logaddexp(0, logits_fn()) - labels * logits_fn()))
    assert direction.any()
    assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
        np.sum(gradient * direction), rel=1e-4
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    """Train a model on negatives with a single low-quality span, which needs attention to find."""
    positives = [(prose(seed, 60 + 2 * seed), 1) for seed in range(150)]
    negatives = [
        (f"{prose(seed, 2 * seed)} {junk(seed)} {prose(-seed)}", 0)
        for seed in range(90)
    ]
    return quality_classifier.train_quality_model(
        *make_labelled_documents(spark, positives + negatives)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    examples = [(prose(n), 0) if n % 4 else (insulting(n), 1) for n in range(400)]
    return toxicity.train_toxicity_model(*make_labelled_documents(spark, examples))


@pytest.fixture(scope="module")
def language_model(spark):
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 10
    rows = [(n, prose(n, 60, lang), lang) for n, lang in enumerate(languages)]
    invalid_rows = [(-1, "123", "digits"), (-2, None, "none"), (-3, prose(1), None)]
    docs_df = with_conflicting_columns(documents(spark, rows + invalid_rows))
    return language_id.train_language_model(docs_df, landmarks=30)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = quality_classifier.PassageBags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    weights = {
        name: 10 * w for name, w in quality_classifier.initial_weights(5, rng).items()
    }
    labels = np.array([1, 0, 1])

    def forward():
        return quality_classifier.AttentionPass(weights, bags)

    for name, gradient in forward().gradients(labels).items():
        assert_gradients(lambda: forward().logits, labels, weights[name], gradient)


def test_quality_model_generalizes_and_attends_to_low_quality_passage(quality_model):
    assert (
        scores(quality_model, [prose(seed, 300) for seed in range(900, 930)]).min()
        > 0.7
    )
    noisy_texts = [
        f"{prose(n, 320)} {junk(n, 64)} {prose(-n, 256)}" for n in range(900, 930)
    ]
    predictions = quality_model.score(pa.array(noisy_texts))
    attention = np.array(predictions["attention"].to_pylist())
    assert predictions["score"].max() < 0.3
    assert attention.sum(axis=1) == pytest.approx(1) and set(
        attention.argmax(axis=1)
    ) == {5}


def test_score_quality_handles_edge_cases(spark, quality_model):
    scored_df = quality_classifier.score_quality(
        make_edge_case_documents(spark), quality_model
    )
    for row in assert_input_preserved(scored_df, ["score", "attention"]):
        num_words = len(words_of(row["text"]))
        (unbatched_score,) = scores(quality_model, [row["text"] or ""])
        assert row["score"] == pytest.approx(unbatched_score, abs=1e-8)
        assert 0 <= row["score"] <= min(num_words, 1)
        assert len(row["attention"]) == max(
            1, -(-num_words // quality_classifier.PASSAGE_WORDS)
        )


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in toxicity.initial_weights(rng).items()
    }
    embeddings = rng.normal(0, 0.3, size=(20, 12))
    labels = np.array([1, 0])
    token_ids = [np.arange(1, 12), np.arange(8, 20)]

    def forward():
        return toxicity.ConvolutionPass(embeddings, weights, token_ids)

    weight_grads, word_grads = forward().gradients(labels)
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, forward().windows, word_grads)
    assert_gradients(lambda: forward().logits, labels, embeddings, embedding_grads)
    for name, gradient in weight_grads.items():
        assert_gradients(lambda: forward().logits, labels, weights[name], gradient)


def test_detects_unseen_insults_regardless_of_case_inflection_or_position(
    toxicity_model,
):
    assert scores(toxicity_model, [LONG_TEXT, *map(prose, range(900, 950))]).max() < 0.3
    variants = ["FUMPKIN!", "you,vazzock", "«Quoxbag»", "grobnikesque"]
    toxic_texts = [
        *map(insulting, range(900, 950)),
        *(insulting(1, [word]) for word in variants),
    ]
    assert scores(toxicity_model, [*toxic_texts, f"{LONG_TEXT} fumpkin"]).min() > 0.3


def test_wider_filters_learn_toxic_phrase_made_of_benign_words():
    def make_example(seed: int) -> str:
        return (
            f"{prose(seed, 8)} {'go jump' if seed % 2 else 'jump go'} {prose(-seed, 8)}"
        )

    texts = pa.array(map(make_example, range(400)))
    labels = np.arange(400) % 2
    model = toxicity.fit_toxicity_model(Sample(texts, labels, {0: 200, 1: 200}))
    assert (scores(model, list(map(make_example, range(900, 940)))) > 0.5).tolist() == [
        False,
        True,
    ] * 20


def test_thresholds_are_tuned_per_language_with_default_fallback(spark):
    scores_by_lang = {
        "high": (0.555, 0.9),
        "low": (0.01, 0.125),
        None: (0.1, 0.8),
        "rare": (0.6, 0.7),
    }
    rows = [
        (lang, scores_by_lang[lang][toxic], toxic)
        for lang in scores_by_lang
        for toxic in [0, 1] * (4 if lang == "rare" else 5)
    ]
    schema = "doc_id bigint, lang string, score double, toxic int"
    scored_df = with_conflicting_columns(
        make_df(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    )
    result_rows = toxicity.flag_toxic(
        scored_df, toxicity.language_thresholds(scored_df, scored_df)
    ).collect()
    thresholds = {row.lang: row.threshold for row in result_rows}
    assert thresholds == {"high": 0.56, "low": 0.12, None: 0.3, "rare": 0.3}
    assert len(result_rows) == len(rows)
    assert all(
        row.flagged == (row.toxic == 1 or row.lang == "rare") for row in result_rows
    )


def test_score_toxicity_handles_edge_cases(spark, toxicity_model):
    scored_df = toxicity.score_toxicity(make_edge_case_documents(spark), toxicity_model)
    for row in assert_input_preserved(scored_df, ["score"]):
        assert row["score"] == scores(toxicity_model, [row["text"] or ""])[0] < 0.3
        assert (row["score"] > 0) == bool(words_of(row["text"]))


@pytest.mark.parametrize(
    "marks, quality, toxic", [([], 1, 0), ([0], 0, 0), ([1, 1], 1, 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(marks, quality, toxic):
    sample = Sample(
        pa.array(["word"] * len(marks), pa.string()), np.array(marks, int), {}
    )
    assert scores(quality_classifier.fit_quality_model(sample), ["a", ""]).tolist() == [
        quality,
        0,
    ]
    assert scores(toxicity.fit_toxicity_model(sample), ["a", ""]).tolist() == [toxic, 0]


def test_models_fit_when_all_texts_are_blank():
    sample = Sample(pa.array(["", " "]), np.array([0, 1]), {0: 1, 1: 1})
    for fit in (quality_classifier.fit_quality_model, toxicity.fit_toxicity_model):
        assert 0 <= scores(fit(sample), ["some words"])[0] <= 1


def test_identifies_language_of_unseen_short_and_long_texts(language_model):
    assert language_model.languages == tuple(SYLLABLES)
    for lang in SYLLABLES:
        predictions = language_model.predict(
            pa.array([prose(n, n, lang) for n in range(6, 600, 20)])
        )
        assert (
            set(predictions["lang_pred"].to_pylist()) == {lang}
            and predictions["score"].min() > 0.6
        )


def test_language_prediction_uses_full_text_not_prefix(language_model):
    mixed_text = f"{' '.join([prose(1, 5)] * 5_000)} {prose(2, 500, 'bb')}"
    assert language_model.predict(pa.array([mixed_text]))["lang_pred"].to_pylist() == [
        "bb"
    ]


def test_model_matches_exact_kernel_ridge_when_all_texts_are_landmarks():
    def kernel(left, right):
        def char_ngrams(text):
            text = f" {text.lower()} "
            return {
                text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)
            }

        pairs = [[(char_ngrams(a), char_ngrams(b)) for b in right] for a in left]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    languages = np.array(["aa", "bb"] * 5, object)
    train_texts = [prose(n, 12, lang) for n, lang in enumerate(languages)]
    query_texts = [f"{prose(50, n)} {prose(51, 8, 'bb')}" for n in (4, 8, 16)]
    weights = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(10), np.eye(2)[[0, 1] * 5]
    )
    outputs = kernel(query_texts, train_texts) @ weights
    model = language_id.fit_language_model(
        Sample(pa.array(train_texts), languages, {}), 10, ridge=0.1
    )
    predictions = model.predict(pa.array(query_texts))
    assert (
        predictions["lang_pred"].to_pylist()
        == languages[outputs.argmax(axis=1)].tolist()
    )
    assert predictions["score"] == pytest.approx(
        outputs.max(axis=1) / outputs.sum(axis=1), abs=0.01
    )


def test_identify_languages_handles_edge_cases(spark, language_model):
    predictions_df = language_id.identify_languages(
        make_edge_case_documents(spark), language_model
    )
    for row in assert_input_preserved(predictions_df, ["lang_pred", "score"]):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_predicts_first_language_on_tie_and_und_without_languages():
    weights = np.ones((2**16, 2))
    for languages, expected in ((("aa", "bb"), ("aa", 0.5)), ((), ("und", 0))):
        predictions = language_id.LanguageModel(languages, weights).predict(
            pa.array(["word"])
        )
        assert (
            predictions["lang_pred"][0].as_py(),
            predictions["score"][0],
        ) == expected
