import random
import re
from collections import Counter

from tests.llm.samples import collect_by_id, documents, prose
from tractile.llm import jobs
from tractile.llm.quality_rules import QualityRule, apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab😀#<  \n\n\r\t\x0b\x0c\x85\xa0 ", k=rng.randrange(60)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "x\nx\r\nx",
        prose(1, 100_000),
        "go " * 100_000,
    ]
    assert [
        row[1:6] for row in sorted(apply_rules(documents(spark, texts)).collect())
    ] == list(map(counts, texts))


def test_each_rule_flags_only_its_own_violation(spark):
    words = prose(1).split()
    lines = [prose(seed, 12) for seed in range(10)]
    violations = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " ".join(f"{word}#" if len(word) > 3 else word for word in words),
        "exclamations": " ".join(
            f"{word}!!" if len(word) > 3 else word for word in words
        ),
        "letterless_words": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "... \r\n".join(lines),
    }
    results = sorted(
        apply_rules(
            documents(
                spark, [*violations.values(), " ".join(words[:50]), prose(2, lang="de")]
            )
        ).collect()
    )
    assert [(row.broken_rules, row.kept) for row in results] == [
        ([name], False) for name in violations
    ] + [([], True)] * 2


def test_custom_rules_have_inclusive_bounds(spark):
    docs = documents(
        spark, [(1, "# b c d"), (1, "# b c d"), (2, "# b c"), (None, None)]
    )
    results = apply_rules(
        docs, [QualityRule("hashes", "n_symbols", "n_words", most=0.25)]
    ).collect()
    assert [(row.doc_id, row.kept) for row in results] == [
        (1, True),
        (1, True),
        (2, False),
        (None, True),
    ]
    assert (
        all(row.kept for row in apply_rules(docs, []).collect())
        and apply_rules(docs.limit(0)).collect() == []
    )


def test_job_runs_in_one_stage_and_matches_quality_labels(
    spark, corpus_dir, corpus_rows, capsys
):
    report_df = jobs.quality_rule_report(spark, corpus_dir)
    report_df.explain("formatted")
    assert set(
        re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    ) == {"Scan", "ColumnarToRow", "Project"}
    results = collect_by_id(report_df)
    for doc in corpus_rows("documents"):
        expected = counts(doc["text"])
        assert results[doc["doc_id"]][1:7] == (
            *expected,
            expected[0] < 50 or 2 * expected[4] > expected[0],
        )
    labelled_rows = [
        (results[label["doc_id"]], label["quality"]) for label in corpus_rows("labels")
    ]
    matches_label = [
        row.kept == quality for row, quality in labelled_rows if not row.base_failed
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label) and not any(
        row.kept and row.base_failed for row in results.values()
    )
