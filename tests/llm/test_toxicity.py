"""Test training and scoring of the toxicity classifier chain. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.samples import collect_by_id, make_corpus, random_text
from tests.support import get_data_dir, make_df, read_rows
from tillbook.llm import toxicity
from tillbook.llm.queries import read_table

CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def examples(spark):
    rng, texts, labels = random.Random(1), {}, []
    for doc_id in range(400):
        insult = int(doc_id % 10 == 0)
        threat = int(doc_id % 15 == 0)
        texts[doc_id] = (
            f"{random_text(rng, 20)} {'Grumblewort!' * insult} {'zap' * threat} {random_text(rng, 20)}"
        )
        labels.append((doc_id, insult, threat, insult | threat))
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    texts |= {
        doc_id: f"zap my harmless little garden gnome {'x ' * 5}"
        for doc_id in range(400, 430)
    }
    labels += [(doc_id, 0, 1, 1) for doc_id in range(400, 430)]
    labels += [labels[0], (None, 1, 1, 1), (9999, 1, 1, 1), (500, None, None, None)]
    schema = "doc_id long, insult int, threat int, toxic int"
    return make_corpus(spark, texts | {500: "zap"}), make_df(spark, labels, schema)


def test_detects_single_toxic_word_regardless_of_text_length(spark, examples):
    chain = toxicity.fit_chain(*examples, CATEGORIES)
    assert chain.accuracy == (1, 1, 1)
    long_text = random_text(random.Random(2), 200_000)
    texts = [
        f"{long_text} grumblewort",
        "ZAP.",
        long_text,
        "my harmless little garden gnome",
        None,
        "",
    ]
    docs = make_corpus(spark, dict(enumerate(texts)))
    scores = collect_by_id(toxicity.score_toxicity(docs, chain))
    predictions = [
        [scores[doc_id][f"p_{category}"] > 0.5 for category in CATEGORIES]
        for doc_id in range(6)
    ]
    assert predictions == [[True, False, True], [False, True, True], *[[False] * 3] * 4]
    filtered_df = toxicity.drop_toxic(docs, chain)
    assert (
        sorted(collect_by_id(filtered_df)) == [2, 3, 4, 5]
        and filtered_df.columns == docs.columns
    )


def test_downstream_models_train_on_out_of_fold_probabilities(examples, monkeypatch):
    fit_calls = []
    original_fit = toxicity.fit_logistic

    def fit_spy(inputs, labels):
        fit_calls.append((inputs, original_fit(inputs, labels)))
        return fit_calls[-1][1]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    toxicity.fit_chain(*examples, ["insult", "toxic"], max_examples=300, folds=2)
    (
        (_, even_holdout_weights),
        (_, odd_holdout_weights),
        (first_inputs, first_weights),
        *_,
        (second_inputs, second_weights),
    ) = fit_calls
    chained_probs = second_inputs.dense[:, 1]
    assert 250 < len(chained_probs) <= 300 and second_weights[-1] != 0
    assert np.allclose(
        chained_probs[::2], first_inputs.probabilities(even_holdout_weights)[::2]
    )
    assert np.allclose(
        chained_probs[1::2], first_inputs.probabilities(odd_holdout_weights)[1::2]
    )
    assert not np.allclose(chained_probs, first_inputs.probabilities(first_weights))


def test_chain_trained_without_labels_predicts_non_toxic(spark):
    docs = make_corpus(spark, {1: "zap"})
    chain = toxicity.fit_chain(docs, make_df(spark, [], "doc_id long, toxic int"))
    assert not collect_by_id(toxicity.score_toxicity(docs, chain))[1]["toxic"]


def test_accuracy_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = toxicity.fit_chain(docs, labels.filter("doc_id % 5 > 0"))
    scores = collect_by_id(toxicity.score_toxicity(docs, chain))
    held_out = [row for row in read_rows(data_dir, "labels") if row["doc_id"] % 5 == 0]
    predictions = np.array([scores[row["doc_id"]]["toxic"] for row in held_out])
    is_toxic = np.array([row["toxic"] == 1 for row in held_out])
    assert predictions[is_toxic].mean() > 0.85 and predictions[~is_toxic].mean() < 0.01
