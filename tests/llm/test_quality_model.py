import zlib

import numpy as np
import pytest

from tests.llm.samples import collect_by_id, documents, create_df, prose
from tractile.llm import jobs
from tractile.llm.gated_attention import GatedAttention
from tractile.llm.quality_model import PASSAGE_WORDS, score_quality, train_quality_model

LABELS_SCHEMA = "doc_id bigint, label int"


def make_text_with_junk_passage(seed: int, junk_index: int | None) -> str:
    """Generate ten passages of text, corrupting the one at ``junk_index`` if given."""
    words = prose(seed, 10 * PASSAGE_WORDS).split()
    return " ".join(
        f"{word}###" if i // PASSAGE_WORDS == junk_index else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark,
        [
            make_text_with_junk_passage(seed, None if seed % 2 else seed // 2 % 10)
            for seed in range(200)
        ],
    )
    return docs, create_df(
        spark,
        [(seed, seed % 2) for seed in range(200)]
        + [(1, 1), (None, 0), (3, None), (999, 0)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = GatedAttention.untrained(3, rng).weights
    network = GatedAttention(
        {
            name: rng.normal(0, 0.5, value.shape)
            for name, value in initial_weights.items()
        }
    )
    instances = rng.normal(size=(9, 3))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = (
            GatedAttention(network.weights | {name: network.weights[name] + delta})
            .forward(instances, offsets)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(instances, offsets, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_junk_passage_from_document_labels(spark, model):
    junk_indices = [*range(10), *[None] * 10]
    results = sorted(
        score_quality(
            documents(
                spark,
                [
                    make_text_with_junk_passage(1000 + i, index)
                    for i, index in enumerate(junk_indices)
                ],
            ),
            model,
        ).collect()
    )
    assert [row.score > 0.7 for row in results] == [
        index is None for index in junk_indices
    ]
    assert [row.decisive_passage for row in results[:10]] == junk_indices[:10]


def test_training_is_independent_of_partitioning(training, model):
    retrained = train_quality_model(
        training[0].repartition(5), training[1].repartition(3)
    )
    assert all(
        np.array_equal(value, retrained.network.weights[name])
        for name, value in model.network.weights.items()
    )


def test_scoring_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a"),
            (4, prose(1, 100_000)),
            (None, "a"),
            (3, "a"),
            (5, "x" * 10**6),
        ],
    )
    results = score_quality(docs, model).collect()
    assert [row.n_passages for row in results] == [1, 1, 1, 3125, 1, 1, 1] and all(
        0 <= row.score <= 1 for row in results
    )
    assert (
        results[0][1:] == results[1][1:]
        and results[2] == results[5]
        and score_quality(docs.limit(0), model).collect() == []
    )


def test_scores_default_to_half_with_no_labels_or_low_passage_limit(spark, training):
    docs, labels = training
    for model in (
        train_quality_model(docs, labels.limit(0)),
        train_quality_model(docs, labels, max_passages=5),
    ):
        assert {row.score for row in score_quality(docs, model).collect()} == {0.5}


def test_job_accuracy_on_held_out_documents(spark, corpus_dir, corpus_rows):
    results = collect_by_id(jobs.quality_scores(spark, corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results.items()
    )
    labelled_rows = [
        (results[label["doc_id"]], label["quality"]) for label in corpus_rows("labels")
    ]
    assert (
        np.mean(
            [row.predicted == quality for row, quality in labelled_rows if row.held_out]
        )
        >= 0.97
    )
