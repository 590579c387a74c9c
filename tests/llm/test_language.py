"""Tests for the language model's gradients and its accuracy on unseen texts."""

import zlib

import numpy as np
import pytest

from litrank.llm import gru
from litrank.llm.jobs import predict_languages, read_table
from litrank.llm.language import fit_language_model, identify_languages
from tests.expected import create_df
from tests.llm.rows import collect_by_id, create_documents_df, random_text

LANGUAGES = ("xa", "xb", "xc")


def labelled(spark):
    rows = [
        (doc_id, random_text(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 20)
    ]
    return create_df(spark, "doc_id long, text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark), docs_per_language=10, n_steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(values.astype(float) for values in gru.init_weights(4, 3, rng))
    )
    symbols = rng.integers(0, 6, (7, 5))
    labels = np.array([0, 1, 2, 0, 1])
    symbols[4:, 1] = gru.PAD

    def compute_loss(perturbed_weights):
        true_label_probs = gru.predict_label_probabilities(perturbed_weights, symbols)[
            labels, :, np.arange(5)
        ].T
        return -np.log(true_label_probs[symbols != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, symbols, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        if name == "inputs":
            delta[:, :, gru.PAD] = 0
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.init_weights(4, 3, np.random.default_rng(1))

    def predict_middle(*symbols):
        return gru.predict_label_probabilities(weights, np.array(symbols)[:, None])[
            :, 1, 0
        ]

    assert predict_middle(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_middle(1, 2, 3)
    )
    assert predict_middle(9, 2, 3) != pytest.approx(
        predict_middle(1, 2, 3)
    ) and predict_middle(1, 2, 9) != pytest.approx(predict_middle(1, 2, 3))


def test_identifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    texts = [random_text(1000 + i, 5, lang) for i, lang in enumerate(LANGUAGES * 10)]
    predicted = collect_by_id(
        identify_languages(create_documents_df(spark, [*texts, "12 - 3 …"]), model),
        "lang_pred",
    )
    assert predicted == [*LANGUAGES * 10, "und"]


def test_language_shares_of_mixed_text_match_byte_proportions(spark, model):
    head = random_text(1, 3000, "xa")
    tail = random_text(2, 6000, "xb")
    row = identify_languages(
        create_documents_df(spark, [f"{head} {tail}"]), model
    ).first()
    assert row.lang_pred == "xb" and row.score == row.lang_shares["xb"]
    assert row.lang_shares["xa"] == pytest.approx(
        len(head) / len(f"{head} {tail}".encode()), abs=0.03
    )


def test_training_is_independent_of_row_order(spark, model):
    shuffled_model = fit_language_model(
        labelled(spark).repartition(3), docs_per_language=10, n_steps=60
    )
    assert shuffled_model.languages == LANGUAGES and all(
        map(np.array_equal, shuffled_model.weights, model.weights)
    )


def test_model_without_languages_predicts_undetermined(spark):
    empty_model = fit_language_model(labelled(spark).limit(0))
    assert collect_by_id(
        identify_languages(create_documents_df(spark, ["word"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = (
        predict_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98
