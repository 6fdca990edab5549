import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import documents, apply_random_edits, create_df, prose
from tractile.llm.corpus import SCHEMAS
from tractile.llm.jobs import default_tokenizer_file

# Fake password for testing.
SECRET = "password=qu7Zr1madeUp"
ROWS = [
    (1, prose(1), "en", "a", len(prose(1))),
    (1, prose(1), "en", "a", len(prose(1))),
    (2, apply_random_edits(prose(1), 1, 1), "en", "b", None),
    (3, f"{prose(3)} {prose(100, 30)}", "en", None, 0),
    (
        4,
        f"{prose(4, lang='de')} {SECRET}",
        "de",
        "a",
        len(f"{prose(4, lang='de')} {SECRET}"),
    ),
    (5, None, "en", "a", None),
    (6, "", None, "a", 0),
    (7, "12345 67890", None, "a", 11),
    (8, prose(8, 30_000), None, None, None),
    (None, prose(9), "en", "b", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    create_df(spark, [(1, prose(100, 30))], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs, doc_ids_by_stage = documents(spark, ROWS), []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 8],
        [0, 1, 3, 4, 8],
        [0, 1, 4, 8],
        [0, 1, 4, 8],
    ]
    redacted_row = docs.filter("doc_id = 4").first()
    assert redacted_row.text.endswith(
        "password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_pipeline_packs_exactly_the_retained_documents(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    pieces = corpus_pipeline.run(spark, folder).orderBy("piece").collect()
    expected_texts = {
        1: prose(1),
        4: f"{prose(4, lang='de')} password=[REDACTED]",
        8: prose(8, 30_000),
        None: prose(9),
    }
    assert {piece.doc_id for piece in pieces} == set(expected_texts)
    for doc_id, text in expected_texts.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == [], name
