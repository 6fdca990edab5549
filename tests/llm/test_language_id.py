import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import SYLLABLES, collect_by_id, documents, create_df, prose
from tractile.llm import jobs, web
from tractile.llm.language_id import (
    DECLARATION_TRUST,
    PRIOR_STRENGTH,
    drop_unidentified,
    identify_languages,
    train_language_model,
)

TEXTS_SCHEMA = (
    "doc_id bigint, text string, host string, declared string, likelihood string"
)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model in which the word 'ok' is about equally frequent in all three languages."""
    rows = [
        (seed, f"{prose(seed, 200, lang)[:900]} ok", lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return train_language_model(
        documents(spark, [*rows, (None, None, "en"), (1, "unlabelled", None)])
    )


def test_context_determines_language_only_for_short_texts(spark, model):
    host_languages = {
        "shop.example.de": "de",
        "a.example.com": "es",
        "b.example.com": "es",
        "one.org": "en",
        "two.org": "en",
    }
    context_rows = [
        (prose(seed, 40, lang), host, lang)
        for host, lang in host_languages.items()
        for seed in range(30)
    ]
    context_rows += [
        (prose(seed, 40, "en"), "english.example.de", "en") for seed in range(8)
    ]
    cases = {
        ("ok", "shop.example.de", None): "de",
        ("ok", "english.example.de", None): "en",
        ("ok", "new.example.com", None): "es",
        ("ok", "unseen.de", None): "de",
        ("ok", None, "de"): "de",
        (prose(99, 60, "es"), "shop.example.de", "de"): "es",
    }
    rows = [(doc_id, *row) for doc_id, row in enumerate([*cases, *context_rows])]
    actual = collect_by_id(
        identify_languages(create_df(spark, rows, TEXTS_SCHEMA), model)
    )
    assert {case: actual[doc_id].language for doc_id, case in enumerate(cases)} == cases


def test_posterior_matches_direct_computation(spark, model, either_join):
    rng = np.random.default_rng(1)
    hosts = ["a.x.de", "a.x.de", "b.x.de", "c.y.de", "d.z.com"]
    texts = [prose(seed, 1, rng.choice(list(SYLLABLES)))[:3] for seed in range(60)] + [
        "ok"
    ] * 20
    rows = [
        (i, text, str(rng.choice(hosts)), rng.choice(["en", "de", "xx", None]))
        for i, text in enumerate(texts)
    ]
    likelihoods = model.likelihoods(pa.array(texts))
    languages = np.array(model.languages)
    actual = collect_by_id(
        identify_languages(create_df(spark, rows, TEXTS_SCHEMA), model)
    )
    for i, _, host, declared in rows:
        other_rows = [row for row in rows if row[0] != i]
        posterior = np.full(len(languages), 1 / len(languages))
        for depth in range(4):
            level_ids = [
                row[0]
                for row in other_rows
                if sum(a == b for a, b in zip(row[2].split("."), host.split(".")))
                == depth
            ]
            posterior = (
                PRIOR_STRENGTH * posterior + likelihoods[level_ids].sum(axis=0)
            ) / (PRIOR_STRENGTH + len(level_ids))
        if declared:
            declared_prior = np.where(
                languages == declared,
                DECLARATION_TRUST,
                (1 - DECLARATION_TRUST) / len(languages),
            )
            same_code_counts, any_code_counts = (
                likelihoods[[row[0] for row in other_rows if row[3] in codes]].sum(
                    axis=0
                )
                for codes in ([declared], ["en", "de", "xx"])
            )
            posterior *= (same_code_counts + PRIOR_STRENGTH * declared_prior) / (
                any_code_counts + PRIOR_STRENGTH
            )
        posterior *= likelihoods[i]
        assert actual[i][1:3] == (
            languages[posterior.argmax()],
            pytest.approx(posterior.max() / posterior.sum(), rel=1e-4),
        )


def test_drops_only_texts_with_unidentified_language(spark, model):
    valid_rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2, 9, "de")),
        (2, prose(3, 100_000, "es")),
    ]
    docs = documents(
        spark,
        [
            *valid_rows,
            (3, None),
            (4, ""),
            (None, "12 345 !?"),
            (1, "Съешь ещё этих мягких булок"),
        ],
    )
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.text for row in filtered_df.collect()
    ) == sorted(text for _, text in valid_rows)
    assert drop_unidentified(docs.limit(0), model).collect() == []


def test_model_trained_without_labels_identifies_no_language(spark):
    docs = documents(spark, [prose(1)])
    model = train_language_model(docs)
    assert (
        model.languages == ("und",) and drop_unidentified(docs, model).collect() == []
    )


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = {
        '<HTML class="a" xml:lang=\'de-AT\'><script>if (a<b) "</p>"</script><nav>x</nav>a&amp;<b>b<!-- c': (
            ["a", "b"],
            "de",
        ),
        '<html data-lang="fr"><p lang="fr">1 < 2': (["1", "<", "2"], None),
        "<script>" * 50_000: ([], None),
    }
    pages_df = create_df(spark, [(page,) for page in pages], "html string")
    html_col = col("html")
    actual = pages_df.select(
        web.extract_visible_text(html_col), web.extract_declared_language(html_col)
    ).collect()
    assert [(text.split(), declared) for text, declared in actual] == list(
        pages.values()
    )


def test_model_trained_on_small_sample_classifies_held_out_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    model = train_language_model(docs.filter("doc_id % 2 = 0"), texts_per_language=20)
    held_out_df = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang", "text", "source AS host", "string(NULL) AS declared"
    )
    assert (
        np.mean(
            [
                row.lang == row.language and row.kept
                for row in identify_languages(held_out_df, model, ["lang"]).collect()
            ]
        )
        >= 0.99
    )


def test_job_classifies_documents_and_pages(spark, corpus_dir, corpus_rows):
    actual = {
        row[:2]: row.language
        for row in jobs.corpus_languages(spark, corpus_dir).collect()
    }
    expected = {(doc["doc_id"], None): doc["lang"] for doc in corpus_rows("documents")}
    expected |= {
        (None, page["page_id"]): page["url"].split("/")[3]
        for page in corpus_rows("pages")
    }
    assert (
        actual.keys() == expected.keys()
        and np.mean([actual[key] == expected[key] for key in actual]) >= 0.99
    )
