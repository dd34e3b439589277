"""Tests for language identification on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    make_df,
    numbered,
    stored,
    with_conflicting_columns,
    words,
)
from tickloom.llm import language_id, runs
from tickloom.llm.language_id import identify_languages, train_language_model

TO_GREEK = str.maketrans("ghijklmnop", "".join(chr(0x3B1 + n) for n in range(10)))


def make_latin_text(num_words, seed):
    return " ".join(words(num_words, seed))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(make_latin_text(30, n), "la") for n in range(200)] + [
        (make_latin_text(30, n).translate(TO_GREEK), "gr") for n in range(8)
    ]
    rows += [(None, "none"), ("123", "digits"), ("unlabelled", None)]
    return with_conflicting_columns(make_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_docs=20)


def test_run_is_accurate_on_held_out_documents(spark, medium_dataset):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(medium_dataset, "documents")}
    predictions = runs.predicted_languages(spark, medium_dataset).collect()
    assert sorted(row[:2] for row in predictions) == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(labels)
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, model):
    expected = {
        None: "und",
        "": "und",
        "12 + \U0001f600": "und",
        make_latin_text(5, 900).upper(): "la",
    }
    expected[
        make_latin_text(20_000, 901) + make_latin_text(50_000, 902).translate(TO_GREEK)
    ] = "gr"
    expected["αβ"] = "gr"
    rows = numbered(list(expected))
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ("gr", "la")
    assert Counter(row[:2] for row in predictions) == Counter(
        (doc_id, expected[text]) for doc_id, text in rows
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(7), sample_docs=20)
    assert all(
        np.array_equal(a, b)
        for a, b in zip(model.weights, retrained.weights, strict=True)
    )


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", ("und", 0)), ("lang = 'la'", ("la", 1))]
)
def test_training_with_zero_or_one_language(spark, labelled, condition, expected):
    model = train_language_model(labelled.filter(condition))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first()[1:]
        == expected
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    weights = language_id.Weights(*(param.astype(float) / 3 for param in model.weights))
    batch = rng.integers(256, size=(4, language_id.WINDOW)), np.array([0, 1, 1, 0])
    loss, gradients = language_id.compute_loss_and_gradients(weights, *batch)
    for name, gradient in gradients._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (getattr(weights, name) != 0)
        perturbed_loss, _ = language_id.compute_loss_and_gradients(
            weights._replace(**{name: getattr(weights, name) + step}), *batch
        )
        assert perturbed_loss - loss == pytest.approx((gradient * step).sum(), rel=1e-3)
