"""All credentials in this file are fake test data and grant no access."""

import hashlib
import random
import re

from tests.llm.samples import collect_by_id, documents, prose
from tractile.llm import jobs
from tractile.llm.secret_scan import redact_secrets, scan_secrets

FAKE_HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
FAKE_AWS_ACCESS_KEY = "AKIA" + FAKE_HEX_DIGEST[:16].upper()
FAKE_GITHUB_TOKEN = "ghp_" + "madeUp0Token1For2Tests"
HIGH_ENTROPY_TOKEN = "Zq8Lw3Xv7Ny1Kp5Rt9Gm2Hs6Ju4Bo0Ci"


def base_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "Passwd",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\t",
        "😀",
        "abc",
        "12345",
        FAKE_HEX_DIGEST[:12],
        FAKE_AWS_ACCESS_KEY[:19],
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        None,
        "",
        f"{prose(1, 100_000)} {FAKE_HEX_DIGEST}",
        "a" * 10**6,
    ]
    results = sorted(scan_secrets(documents(spark, texts)).collect())
    assert [
        [finding[:3] for finding in row.findings if finding.base] for row in results
    ] == list(map(base_spans, texts))


def test_ownership_distinguishes_examples_from_live_credentials(spark, either_join):
    owners_by_text = {
        f"token={FAKE_HEX_DIGEST[:20]} {FAKE_GITHUB_TOKEN}": ["a", "b", "c", "c", "c"],
        f"key {FAKE_AWS_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}": ["a"] * 300,
        f"db://admin:{FAKE_HEX_DIGEST[20:]}@host 4111111111111112": [
            "a",
            "b",
            "c",
            "d",
        ],
        "password: changeme": ["a"],
        f"{FAKE_HEX_DIGEST[::-1]} 4123456789012349": [None] * 6,
    }
    rows = [
        (text, None, owner)
        for text, owners in owners_by_text.items()
        for owner in owners
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)] * 2)
    results = scan_secrets(docs).collect()
    assert len(results) == 2 * len(rows)
    findings_by_text = {
        rows[row.doc_id][0]: [(finding.kind, *finding[4:]) for finding in row.findings]
        for row in results
    }
    assert [findings_by_text[text] for text in owners_by_text] == [
        [("assign", "example", 3, 5)],
        [("access", "live", 1, 300), ("random", "live", 1, 300)],
        [("address", "shared", 4, 4)],
        [("assign", "placeholder", 1, 1)],
        [("hex", "live", 1, 6), ("card", "live", 1, 6)],
    ]


def test_redaction_replaces_only_secrets(spark):
    expected_by_text = {
        f'é😀 token = "{FAKE_HEX_DIGEST}" and {FAKE_GITHUB_TOKEN}.': 'é😀 token = "[REDACTED]" and [REDACTED].',
        f"secret=xyz{FAKE_HEX_DIGEST}xyz{FAKE_AWS_ACCESS_KEY}": "secret=[REDACTED]",
        "password: changeme": "password: changeme",
        "": "",
        None: None,
    }
    docs = documents(spark, [(None, text) for text in expected_by_text] * 2)
    redacted_df = redact_secrets(docs)
    assert (
        redacted_df.columns == docs.columns
        and redacted_df.drop("text").collect() == docs.drop("text").collect()
    )
    assert sorted(str(row.text) for row in redacted_df.collect()) == sorted(
        map(str, [*expected_by_text.values()] * 2)
    )
    assert scan_secrets(docs.limit(0)).collect() == []


def test_job_reports_base_spans(spark, corpus_dir, corpus_rows):
    results = collect_by_id(jobs.secret_report(spark, corpus_dir))
    for doc in corpus_rows("documents"):
        row, spans = results[doc["doc_id"]], base_spans(doc["text"])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert any(row.n_live for row in results.values())


def test_assignment_span_includes_name_and_is_classified_by_value(spark, tmp_path):
    texts = [
        f'😀 Token = "{FAKE_HEX_DIGEST}" passwd: short',
        f"api_key:{FAKE_AWS_ACCESS_KEY}",
        f"secret={FAKE_HEX_DIGEST}",
    ]
    docs = documents(
        spark,
        [(doc_id, text, None, f"owner{doc_id}") for doc_id, text in enumerate(texts)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    results = sorted(jobs.secret_report(spark, str(tmp_path)).collect())
    expected_spans = [
        "assign:2:51,hex:11:51",
        "assign:0:28,access:8:28",
        "assign:0:47,hex:7:47",
    ]
    assert [row.spans for row in results] == expected_spans
    assert [row.base_sha256 for row in results] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert [(row.n_live, row.n_shared) for row in results] == [(0, 2), (2, 0), (0, 2)]
