import pytest

from tests.llm.samples import collect_by_id, documents, create_df, prose
from tractile.llm import jobs
from tractile.llm.corpus import SCHEMAS
from tractile.llm.decontamination import drop_contaminated, find_contamination

# Synthetic benchmark question for testing.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then {1} carries the basket {3} {5} back home. "
    "How much farther did {6} walk than the friend who carried it?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ann", "Bob", 12, 5, "km", "km", "Ann")


@pytest.fixture
def benchmark(spark):
    items = [
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, prose(9, 30)),
        (5, None),
        (6, ""),
        (7, "too short to tell"),
    ]
    numeric_item = (8, "Sort 4 8 15 16 23 42 7 9 11 3 5 6 1 2")
    return create_df(spark, [*items, numeric_item], SCHEMAS["benchmark"])


def test_flags_contamination_only_for_consistent_slot_substitutions(
    spark, benchmark, either_join
):
    contaminated_cases = {
        "verbatim": BENCHMARK_ITEM,
        "new values": QUESTION_TEMPLATE.format(
            "Zoë", "Dan", "1,200.5", 7, "miles", "miles", "Zoë"
        ),
        "lower case": BENCHMARK_ITEM.lower().replace(" ", "\n  "),
        "upper case": BENCHMARK_ITEM.upper(),
        "one half": " ".join(BENCHMARK_ITEM.split()[:14]),
        "insertion": BENCHMARK_ITEM.replace("basket", "heavy basket"),
        "twice": f"{BENCHMARK_ITEM} {QUESTION_TEMPLATE.format('Eve', 'Dan', 1, 2, 'miles', 'miles', 'Eve')}",
        "numbers": "Sort 4 8 15 16 23 42 7 9 11 3 5 6 1 2",
        "short item": "too short to tell",
    }
    clean_cases = {
        "one name becomes two": QUESTION_TEMPLATE.format(
            "Eve", "Dan", 12, 5, "km", "km", "Kim"
        ),
        "two names become one": QUESTION_TEMPLATE.format(
            "Eve", "Eve", 12, 5, "km", "km", "Eve"
        ),
        "one unit becomes two": QUESTION_TEMPLATE.format(
            "Ann", "Bob", 12, 5, "km", "hours", "Ann"
        ),
        "stock phrase": " ".join(BENCHMARK_ITEM.split()[:12]),
        "other numbers": "Total 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
        "part of a short item": "too short to",
    }
    cases = contaminated_cases | clean_cases
    docs = documents(
        spark, [f"{prose(1, 40)} {text} {prose(2, 40)}" for text in cases.values()]
    )
    actual = dict(zip(cases, sorted(find_contamination(docs, benchmark).collect())))
    assert {name for name, row in actual.items() if row.contaminated} == set(
        contaminated_cases
    )
    assert actual["verbatim"][2:] == (2, 2, len(BENCHMARK_ITEM.split()), 1.0, 0)
    assert (actual["new values"].coverage, actual["new values"].changed_slots) == (
        1.0,
        5,
    )
    assert actual["one half"].matched_tokens == 14 and actual["stock phrase"][2:] == (
        0,
        None,
        0,
        0.0,
        0,
    )


def test_items_shorter_than_window_require_full_match(spark, either_join):
    # Synthetic benchmark questions for testing.
    words = "Name the 3 longest rivers of Peru".split()
    items = [(n, " ".join(words[-n:])) for n in range(1, 8)]
    benchmark = create_df(
        spark, [*items, items[0], (8, "?!"), (9, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
    )
    clean_texts = ["Name the 4 longest rivers of Chile", "Perusal?!", "", None]
    contaminated_texts = [text for _, text in items] + [
        f"{prose(1)} NAME, the 3\nLongest rivers of peru? " * 2,
        f"Peru {BENCHMARK_ITEM}",
    ]
    docs = documents(spark, contaminated_texts + clean_texts)
    actual = [row[1:] for row in sorted(find_contamination(docs, benchmark).collect())]
    assert actual[:8] == [(True, n, n, n, 1.0, 0) for n in (*range(1, 8), 7)]
    assert actual[8:] == [(True, 2, 9, len(BENCHMARK_ITEM.split()), 1.0, 0)] + [
        (False, 0, None, 0, 0.0, 0)
    ] * len(clean_texts)
    assert {row.text for row in drop_contaminated(docs, benchmark).collect()} == set(
        clean_texts
    )


def test_handles_edge_case_rows(spark, benchmark):
    long_text = f"{prose(3, 80_000)} {BENCHMARK_ITEM}"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (None, BENCHMARK_ITEM),
            (None, "fine"),
            (4, prose(9, 30)),
        ]
        + [(5, BENCHMARK_ITEM)] * 2,
    )
    actual = sorted(
        (row.doc_id or 0, row.contaminated)
        for row in find_contamination(docs, benchmark).collect()
    )
    assert actual == [
        (0, False),
        (0, True),
        (1, False),
        (2, False),
        (3, True),
        (4, True),
        (5, True),
        (5, True),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and {
        row.text for row in clean_df.collect()
    } == {None, "", "fine"}


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        not find_contamination(documents(spark, [BENCHMARK_ITEM]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_job_flags_all_verbatim_matches_with_few_false_positives(
    spark, corpus_dir, corpus_rows
):
    items = [item["text"] for item in corpus_rows("benchmark")]
    verbatim_ids = {
        doc["doc_id"]
        for doc in corpus_rows("documents")
        if any(item in doc["text"] for item in items)
    }
    actual = collect_by_id(jobs.benchmark_contamination(spark, corpus_dir))
    flagged_ids = {doc_id for doc_id, row in actual.items() if row.contaminated}
    assert (
        len(actual) == len(corpus_rows("documents"))
        and verbatim_ids
        and verbatim_ids <= flagged_ids
    )
    assert len(flagged_ids) <= 1.1 * len(verbatim_ids)
