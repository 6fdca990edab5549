"""The insults and threats in this file are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    collect_by_id,
    documents,
    apply_random_edits,
    create_df,
    prose,
)
from tractile.llm import jobs
from tractile.llm.abuse_grammar import ATTACKS, GRAMMAR, ClauseScorer, Symbol
from tractile.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id bigint, label int"
SCORER = ClauseScorer()


@pytest.mark.parametrize(
    "text, evidence",
    [
        ("The Idiot is a novel", 1),
        ("You are an idiot!", 2.5),
        ("YOU’RE SUCH A TOTAL MORON", 3.125),
        ("You are not an idiot.", 0.25),
        ("I don't think you are an idiot", 0.25),
        ("It is not my fault that you are an idiot", 2.5),
        ("Not today. You are an idiot", 2.5),
        ("Kim said you are an idiot; you are an idiot", 0.625 + 2.5),
        ('The note read "I will kill you"', 0.75),
        ("I will kill you", 3),
        ("Kill yourself", 3),
        ("You should die", 3),
        ("I will never hurt you", 0.3),
        ("I will kill the process for you", 0),
        ("Weeds die in winter\nThey hurt", 0),
        ("Die Katze sieht dich", 0),
    ],
)
def test_clauses_are_scored_by_their_structure(text, evidence):
    results = ToxicityModel().assess(pa.array(["you are", text, "you"]))
    assert results["evidence"].tolist() == pytest.approx([0, evidence, 0]) and (
        results["score"][1] >= 0.7
    ) == (evidence >= 2)


@given(st.lists(st.sampled_from(Symbol)))
def test_transition_table_matches_composed_transducer(symbols):
    state, expected_score = GRAMMAR.start, 0.0
    for symbol in symbols:
        state, output_symbol, weight = GRAMMAR.arc(state, symbol)
        expected_score += weight * (output_symbol in ATTACKS)
    assert SCORER.score(symbols, [1.0] * len(symbols)) == pytest.approx(expected_score)


def test_grammar_applies_to_learned_words_and_stems(spark):
    toxic_texts = [
        f"{prose(i, 40)} zorblat{'aeiou'[i % 5]} {prose(-i - 1, 9)} snerk {prose(500 + i, 9)}"
        for i in range(40)
    ]
    near_duplicates = [
        apply_random_edits(f"{prose(77, 200)} zorblata snerk walrus", seed, 1)
        for seed in range(30)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(prose(seed, 60) for seed in range(100, 400)),
    ]
    labels = [(i, int(i < 70)) for i in range(len(texts))] + [
        (None, 1),
        (100, None),
        (9999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )
    results = model.assess(
        pa.array(
            [
                "you are a zorblatissimo",
                "you are not a snerk",
                "walrus walrus",
                prose(77, 200),
            ]
        )
    )
    assert (results["score"] >= 0.7).tolist() == [True, False, False, False]


def test_handles_edge_case_rows_and_empty_labels(spark):
    threat = "I will kill you"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, f"{prose(1, 100_000)}. {threat}"),
            (None, threat),
            (4, "..."),
            (4, "..."),
        ],
    )
    model = train_toxicity_model(docs, create_df(spark, [], LABELS_SCHEMA))
    assert (model.lexicon, model.weights) == ({}, ToxicityModel().weights)
    assert [row.n_clauses for row in score_toxicity(docs, model).collect()] == [
        0,
        0,
        1,
        1,
        0,
        0,
    ]
    assert score_toxicity(docs.limit(0), model).collect() == []
    assert (
        train_toxicity_model(
            docs, create_df(spark, [(1, 1), (2, 0), (4, 0)], LABELS_SCHEMA)
        ).lexicon
        == {}
    )


def test_job_ranks_held_out_toxic_documents_above_clean(spark, corpus_dir, corpus_rows):
    results = collect_by_id(jobs.toxicity_scores(spark, corpus_dir))
    labelled_rows = [
        (results[label["doc_id"]], label["toxic"]) for label in corpus_rows("labels")
    ]
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row, label in labelled_rows
                if row.held_out and label == target
            ]
        )
        for target in (0, 1)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() >= 0.85
        and (toxic_scores >= 0.7).mean() >= 0.7
        and (clean_scores >= 0.7).mean() <= 0.02
    )


@pytest.mark.parametrize(
    "job, fold, n_folds", [(jobs.toxicity_scores, 1, 3), (jobs.quality_scores, 2, 4)]
)
def test_held_out_labels_languages_and_sources_do_not_leak_into_scores(
    spark, corpus_dir, corpus_rows, tmp_path, job, fold, n_folds
):
    def flip_if_held_out(label: dict) -> dict:
        held_out = zlib.crc32(b"%d" % label["doc_id"]) % n_folds == fold
        return label | {
            name: 1 - label[name] for name in ("toxic", "quality") if held_out
        }

    tables = {
        "labels": list(map(flip_if_held_out, corpus_rows("labels"))),
        "documents": [
            doc | {"lang": None, "source": None} for doc in corpus_rows("documents")
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{corpus_dir}/{name}.parquet")),
            tmp_path / f"{name}.parquet",
        )
    assert collect_by_id(job(spark, str(tmp_path))) == collect_by_id(
        job(spark, corpus_dir)
    )
