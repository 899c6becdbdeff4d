import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from routecast.llm import toxicity
from routecast.llm.text_cnn import (
    NetworkSettings,
    TextCnn,
    compute_gradients,
    train_network,
    compute_word_hashes,
)
from routecast.llm.toxicity import SampleLimits, ToxicityModel, find_best_threshold
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_rows_with_clashing_columns,
    document,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABELS = "doc_id long, toxic int"

# Synthetic placeholders for abusive terms.
INSULTS = ["grobnak", "flimzuck", "quazzock"]


def make_text_with_term(seed, term):
    words = generate_text(seed, 40, vocabulary=300).split()
    words.insert(random.Random(seed).randrange(41), term)
    return " ".join(words)


CORPUS = [
    document(
        n,
        make_text_with_term(n, "" if n % 4 else INSULTS[n % 3]),
        "en" if n % 5 else "fr",
    )
    for n in range(1000)
]
LABEL_ROWS = [(n, int(n % 4 == 0)) for n in range(800)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (5000, 1),
        *LABEL_ROWS[:9],
    ]
    return ToxicityModel.fit(
        with_clashing_columns(table(spark, CORPUS)),
        table(spark, LABEL_ROWS + edge_case_labels, LABELS),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.5, shape).astype(np.float32)
        for shape in [(17, 2), (3, 4), 3, 3, 1]
    ]
    network = TextCnn(np.full(1 << 23, 255, np.uint8), *weights)
    texts = pa.array(["aa bb cc", "", "dd aa"])
    labels = np.array([1, 0, 0])
    word_hashes, word_counts = compute_word_hashes(texts)
    dense_grads, embedding_indices, row_grads = compute_gradients(
        network, np.split(word_hashes % 16, np.cumsum(word_counts))[:-1], labels
    )
    embedding_grad = np.zeros((17, 2))
    np.add.at(embedding_grad, embedding_indices, row_grads[:, None])

    def perturb_and_compute_loss(param, index, delta):
        param[index] += delta
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for param, gradient in zip(weights, [embedding_grad, *dense_grads]):
        for index in np.ndindex(param.shape):
            loss_plus, loss_minus, _ = (
                perturb_and_compute_loss(param, index, delta)
                for delta in (1e-3, -2e-3, 1e-3)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-3, abs=2e-3
            )


def test_wide_filters_learn_word_order():
    labels = np.arange(600) % 2
    texts = pa.array(
        [
            make_text_with_term(n, "get lost" if label else "lost get")
            for n, label in enumerate(labels)
        ]
    )
    network = train_network(texts[:500], labels[:500], NetworkSettings(min_steps=1500))
    assert ((network.probabilities(texts[500:]) >= 0.5) == labels[500:]).mean() > 0.9


def test_multiple_toxic_terms_score_higher_than_one():
    toxic_terms = generate_text("rude", 30).replace("w", "x").split()
    labels = np.arange(600) % 2
    injected_terms = (
        random.Random(n).sample(toxic_terms, 4 if label else n % 8 == 0)
        for n, label in enumerate(labels)
    )
    # Separate toxic terms with two filler words so that no filter window covers more than one.
    texts = pa.array(
        [
            make_text_with_term(n, " zz yy ".join(["", *words, ""]))
            for n, words in enumerate(injected_terms)
        ]
    )
    network = train_network(texts[:400], labels[:400])
    assert ((network.probabilities(texts[400:]) >= 0.5) == labels[400:]).mean() > 0.95


def test_odds_are_adjusted_for_class_prior(model):
    texts = pa.array(["", make_text_with_term(1, "grobnak")])
    balanced_probs = model.network.probabilities(texts)
    adjusted_probs = model.network.for_share(0.1).probabilities(texts)
    assert adjusted_probs / (1 - adjusted_probs) == pytest.approx(
        balanced_probs / (1 - balanced_probs) / 9, rel=1e-4
    )


def test_classifies_unlabelled_documents_correctly(spark, model):
    scored_df = model.judge(table(spark, CORPUS[800:]))
    assert collect_sorted_rows(scored_df.select("doc_id", "is_toxic")) == [
        (n, n % 4 == 0) for n in range(800, 1000)
    ]


def test_score_depends_only_on_full_text(spark, model):
    rows = [
        document(1, f"{LONG_TEXT} «GROBNAK»!"),
        document(2, None),
        document(3, ""),
        document(None, "...", None),
    ]
    scores = dict(model.judge(table(spark, rows)).select("doc_id", "score").collect())
    assert scores[1] > 0.5 > scores[2] == scores[3] == scores[None] >= 0


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark, model):
    documents_df = with_clashing_columns(
        table(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                document(None, make_text_with_term(0, "quazzock"), None),
            ],
        )
    )
    assert_rows_with_clashing_columns(
        model.drop_toxic(documents_df), EDGE_CASE_DOCUMENTS
    )
    assert model.drop_toxic(table(spark, [])).count() == 0


def test_saved_model_applies_per_language_thresholds(spark, model, tmp_path):
    assert set(model.thresholds) == {"en", "fr"}
    replace(model, thresholds={"fr": 0.0}, default_threshold=0.7).save(
        spark, str(tmp_path / "model")
    )
    documents_df = table(
        spark, [document(n, "hello", lang) for n, lang in enumerate(["fr", "xx", None])]
    )
    scored_df = ToxicityModel.load(spark, str(tmp_path / "model")).judge(documents_df)
    predictions = collect_sorted_rows(
        scored_df.select("doc_id", "threshold", "is_toxic")
    )
    assert predictions == [(0, 0.0, True), (1, 0.7, False), (2, 0.7, False)]
    assert collect_sorted_rows(scored_df.select("score")) == collect_sorted_rows(
        model.judge(documents_df).select("score")
    )


def test_best_threshold_deviates_minimally_from_fallback():
    histograms = np.array(
        [[50, 9, 0, 0, 0, 0, 0, 0, 0, 0], [0, 0, 0, 8, 0, 0, 0, 0, 0, 4]]
    )
    assert find_best_threshold(histograms, np.array([59, 12]), fallback=0.5) == 0.3
    assert find_best_threshold(histograms // 2, np.array([59, 12]), fallback=0.5) == 0.5


def test_fit_respects_sample_limits(spark, monkeypatch):
    captured_args = []
    monkeypatch.setattr(
        toxicity,
        "train_network",
        lambda *args: captured_args.extend(args) or train_network(*args),
    )
    limits = SampleLimits(texts=30, text_bytes=4000)
    settings = NetworkSettings(min_steps=1)
    ToxicityModel.fit(
        table(spark, CORPUS), table(spark, LABEL_ROWS, LABELS), limits, settings
    )
    texts, labels, _ = captured_args
    assert all(
        3500 < sum(map(len, texts.filter(labels == label).to_pylist())) <= 4000
        for label in (0, 1)
    )


def test_model_fit_without_labels_drops_no_documents(spark):
    model = ToxicityModel.fit(table(spark, []), table(spark, [], LABELS))
    assert model.drop_toxic(table(spark, CORPUS[:8])).count() == 8


def test_fit_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = table(spark, [document(n, f"text {n}") for n in range(40)])
    ToxicityModel.fit(
        documents_df.mapInArrow(count_rows, documents_df.schema),
        table(spark, [(1, 0), (2, 1)], LABELS),
    )
    assert rows_read.value == 40
