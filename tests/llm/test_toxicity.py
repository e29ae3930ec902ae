"""Test the toxicity classifier's gradients, full-text coverage and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from starworks.llm import toxicity
from starworks.llm.corpus import fold
from starworks.llm.queries import train_toxicity_model, toxicity_scores
from starworks.llm.recurrent import ForwardPass, initialize_weights
from starworks.llm.toxicity import fit_toxicity, score_toxicity, remove_toxic_docs
from starworks.llm.window_classifier import ClassifierSettings
from tests.helpers import multiset, make_df, collect_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnick", "zwexpot", "quarlump"]


def make_labelled_documents(spark):
    """Return document and label DataFrames in which every third text has two toxic words."""
    rng, rows = random.Random(1), []
    for doc_id in range(150):
        words = generate_text(doc_id, rng.randint(5, 150)).split()
        for _ in range(2 * (doc_id % 3 == 0)):
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(160)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1)]
    rows += [rows[3], (150, None), (151, "")]
    return make_documents_df(spark, rows), make_df(
        spark, "doc_id long, toxic int", labels
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        *make_labelled_documents(spark), settings=ClassifierSettings(epochs=2)
    )


@pytest.fixture
def returning_the_sample(monkeypatch):
    """Stub the classifier so that training returns the sampled texts and labels."""
    monkeypatch.setattr(
        toxicity, "WindowClassifier", lambda texts, labels, _: (texts, labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: weight.astype(float)
        for name, weight in initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    pairs = [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]
    for values, gradient in pairs:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            after = ForwardPass(weights, inputs, mask).logits @ logit_grads
            assert gradient[index] == pytest.approx((after - before) / 1e-7, abs=1e-4)


def test_detects_toxic_words_regardless_of_position_case_and_punctuation(model):
    words = generate_text(500, 100).split()
    texts = [
        " ".join([*words[:i], "GROBNICK!!", "zwexpot", *words[i:]]) for i in range(101)
    ]
    texts.append(f"{generate_text(501, 50_000)} grobnick quarlump")
    assert model.scores(pa.array(texts)).min() >= 0.7


def test_character_features_generalize_to_unseen_spellings(model):
    clean_text = generate_text(502, 20)
    clean_score, misspelled_score = model.scores(
        pa.array([clean_text, f"{clean_text} grobnickz xzwexpot"])
    )
    assert misspelled_score > 10 * clean_score


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_edge_case_rows_are_scored_and_retained(spark, model, rows):
    docs_df = make_documents_df(spark, rows)
    scored_df = score_toxicity(docs_df, model)
    assert collect_rows(scored_df, "doc_id", "predicted") == multiset(
        *((row[0], 0) for row in rows)
    )
    assert scored_df.filter("doc_id < 3 AND score != 0").isEmpty()
    filtered_df = remove_toxic_docs(
        docs_df.union(make_documents_df(spark, [(99, "you grobnick zwexpot")])), model
    )
    assert collect_rows(filtered_df) == collect_rows(docs_df)


@pytest.mark.parametrize("condition", ["toxic = 0", "false"])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, condition):
    docs_df, labels_df = make_labelled_documents(spark)
    model = fit_toxicity(docs_df, labels_df.filter(condition))
    assert score_toxicity(docs_df, model).filter("score != 0").isEmpty()


@pytest.mark.usefixtures("returning_the_sample")
def test_training_sample_respects_row_and_byte_limits(spark):
    _, labels = fit_toxicity(*make_labelled_documents(spark), texts_per_class=10)
    assert np.bincount(labels).tolist() == [10, 10]
    texts, _ = fit_toxicity(*make_labelled_documents(spark), bytes_per_class=2000)
    assert 3000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 4000


@pytest.mark.usefixtures("returning_the_sample")
def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs_df, labels_df = make_labelled_documents(spark)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    texts, _ = train_toxicity_model(docs_df, str(tmp_path))
    held_out = docs_df.filter((fold(3) == 1) & (length("text") > 0)).collect()
    assert held_out and len(texts)
    assert {row.text for row in held_out}.isdisjoint(texts.to_pylist())


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    scored = toxicity_scores(spark, large_dir).filter("held_out").toArrow()
    scored = scored.join(
        pq.read_table(f"{large_dir}/labels.parquet"), "doc_id", join_type="inner"
    )
    predicted = scored["predicted"].to_numpy()
    is_toxic = scored["toxic"].to_numpy() == 1
    assert predicted[is_toxic].mean() > 0.85
    assert predicted[~is_toxic].mean() < 0.02
