import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import collect_by_id, create_df
from tractile.llm import web
from tractile.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals

CHANGES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp, pattern string, entry string"
)


def day(offset: float | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2021, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def run_url_filter(spark, captures: list[tuple], changes: list[tuple]):
    changes = create_df(
        spark,
        [(*change[:3], day(change[3]), day(change[4])) for change in changes],
        CHANGES_SCHEMA,
    )
    return apply_url_lists(
        create_df(
            spark,
            [(*capture[:2], day(capture[2])) for capture in captures],
            CAPTURES_SCHEMA,
        ),
        build_validity_intervals(changes),
    )


def test_entries_apply_within_half_open_validity_intervals(spark):
    changes = [
        ("spam", "bad.example", "block", 10, None),
        ("spam", "bad.example", "block", 10, None),
        ("spam", "BAD.example.", "remove", 20, None),
        ("spam", "https://bad.example/", "block", 30, 40),
        ("review", "bad.example/news", "allow", 0, None),
        ("review", "tie.example", "allow", 5, None),
        ("spam", "*.tie.example", "block", 5, None),
        (None, "old.example", "block", None, None),
        ("spam", None, "block", 0, None),
        ("spam", "good.example", None, 0, None),
    ]
    expected_kept = {
        ("http://bad.example/a", 9.999): True,
        ("http://bad.example/a", 10): False,
        ("http://bad.example/a", 20): True,
        ("http://bad.example/a", 39.999): False,
        ("http://bad.example/a", 40): True,
        ("HTTPS://user@www.Bad.example.:8080?q=/news", 15): False,
        ("http://notbad.example/", 15): True,
        ("http://bad.example@good.example/bad.example", 15): True,
        ("http://bad.example/%6Eews/1", 15): True,
        ("http://bad.example/newsletter", 15): False,
        ("http://bad.example/news/../shop", 15): False,
        ("http://bad.example/" + "a/" * 3000, 15): False,
        ("tie.example", 5): False,
        ("//old.example", -9000): False,
        ("http://bad.example/", None): True,
        (None, 15): True,
        ("", 15): True,
    }
    results = collect_by_id(
        run_url_filter(
            spark,
            [(page_id, *capture) for page_id, capture in enumerate(expected_kept)],
            changes,
        ),
        "page_id",
    )
    assert {
        capture: results[page_id].kept for page_id, capture in enumerate(expected_kept)
    } == expected_kept
    assert results[8][4:8] == (2, "review", "bad.example/news", "allow")
    assert results[1].valid_to - results[1].valid_from == timedelta(days=10)


def test_long_histories_and_skewed_host_match_changelog_replay(spark, either_join):
    rng = random.Random(1)
    patterns = [
        "x.example",
        "a.x.example",
        "x.example/p",
        "a.x.example/p/q",
        "y.example",
    ]
    changes = [
        (
            rng.choice("lm"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start, start + 3]),
        )
        for start in rng.choices(range(100), k=300)
    ]
    urls = ["a.x.example/p/q/r"] * 3 + [
        "x.example/p",
        "b.x.example",
        "y.example/p",
        "z.example",
    ]
    captures = [
        (page_id, rng.choice(urls), rng.randrange(-2, 105)) for page_id in range(600)
    ]

    def replay_changes(url: str, fetched_at: int) -> tuple:
        (host, _, path), latest_entries = url.partition("/"), {}
        for change in sorted(
            changes,
            key=lambda row: (row[3], ACTIONS.index(row[2]), row[4] is None, row[4]),
        ):
            domain, _, prefix = change[1].partition("/")
            if (
                change[3] <= fetched_at
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                latest_entries[change[:2]] = (
                    -domain.count("."),
                    -len(prefix),
                    change[2] != "block",
                    *change,
                )
        active = sorted(
            entry
            for entry in latest_entries.values()
            if entry[5] != "remove" and (entry[7] is None or fetched_at < entry[7])
        )
        return (
            (active[0][2], len(active), *active[0][3:6])
            if active
            else (True, 0, None, None, None)
        )

    results = collect_by_id(run_url_filter(spark, captures, changes), "page_id")
    assert [results[page_id][3:8] for page_id, _, _ in captures] == [
        replay_changes(url, fetched_at) for _, url, fetched_at in captures
    ]


@pytest.mark.parametrize("n_captures, n_changes", [(3, 2), (3, 0), (0, 2)])
def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, n_captures, n_changes):
    result_df = run_url_filter(
        spark,
        [(None, "x.example", 1)] * n_captures,
        [("l", "x.example", "block", 0, None)] * n_changes,
    )
    assert [(row.kept, row.n_entries) for row in result_df.collect()] == [
        (not n_changes, min(n_changes, 1))
    ] * n_captures


def test_extracts_public_suffix_and_registered_domain(spark):
    expected = {
        "a.b.example.co.uk": ("co.uk", "example.co.uk"),
        "www.example.de": ("de", "example.de"),
    }
    expected |= {"192.0.2.1": ("", "192.0.2.1"), "src1": ("", "src1"), "": ("", "")}
    hosts_df = create_df(spark, [(name,) for name in expected], "host string")
    host = col("host")
    assert {
        row[0]: row[1:]
        for row in hosts_df.select(
            host, web.extract_public_suffix(host), web.extract_registered_domain(host)
        ).collect()
    } == expected
