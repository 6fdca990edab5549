import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests import exact
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    run_sql,
)
from tractile.kernels import ragged
from tractile.llm import hyperminhash, jobs
from tractile.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    pairs_across_components,
)
from tractile.statements import build_statement


def shingles(text: str | None, width: int = 5) -> set:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    texts: list, config: SimilarityConfig = SimilarityConfig()
) -> set:
    shingle_sets = enumerate(shingles(text, config.shingle_words) for text in texts)
    return {
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    }


def assert_matches_brute_force(
    spark, texts: list, config: SimilarityConfig = SimilarityConfig(), **options
) -> None:
    components = exact.connected_components(brute_force_similar_pairs(texts, config))
    canonical_ids = [min(components.get(i, {i})) for i in range(len(texts))]
    expected = [
        (
            i,
            len(shingles(text, config.shingle_words)),
            canonical_ids[i],
            canonical_ids[i] == i,
        )
        for i, text in enumerate(texts)
    ]
    assert (
        sorted(
            find_near_duplicates(documents(spark, texts), config, **options).collect()
        )
        == expected
    )


def build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.compute_registers(
        np.concatenate(hash_sets),
        ragged.counts_to_offsets([len(hashes) for hashes in hash_sets]),
    )


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    words = prose(1, 400).split()
    long_text = prose(2, 60_000)
    chain = [" ".join(words[start : start + 104]) for start in range(0, 100, 10)]
    at_threshold = prose(3, 104).split()
    below_threshold = prose(4, 104).split()
    boundary_cases = [
        " ".join(part)
        for part in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        None,
        "a b",
        "A\x0bB",
        "a b c",
        "É x",
        "é x",
        "a\xa0b",
        "x " * 50,
        "x x x x x",
        "x x x x",
    ]
    assert_matches_brute_force(
        spark,
        [
            *chain[::-1],
            *boundary_cases,
            *edge_cases,
            long_text,
            apply_random_edits(long_text, 1, 500),
        ],
    )


def test_handles_many_variants_and_shared_footers(spark, either_join):
    original = prose(1, 150)
    footer = prose(2, 90)
    rng = random.Random(3)
    variants = [
        apply_random_edits(original, seed, rng.randint(1, 7)) for seed in range(150)
    ]
    variants += [
        apply_random_edits(text, 1000 + seed, 2)
        for seed, text in enumerate(variants[:30])
    ]
    texts_with_footer = [
        f"{prose(10 + seed, rng.randint(8, 60))} {footer}" for seed in range(150)
    ]
    assert_matches_brute_force(
        spark, [*variants, *texts_with_footer, *[variants[0]] * 200]
    )


def test_supports_custom_similarity_config(spark):
    texts = [
        apply_random_edits(prose(seed % 5, 60), seed, seed % 14) for seed in range(60)
    ]
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(percent=50, shingle_words=3), crowded_bucket=1
    )


def test_prefix_filter_has_full_recall_with_few_candidate_pairs(spark):
    footer, rng = prose(2, 90), random.Random(3)
    texts = [f"{prose(10 + seed, rng.randint(8, 200))} {footer}" for seed in range(300)]
    singletons_df = documents(spark, texts).selectExpr(
        "doc_id", "doc_id AS component", "text"
    )
    candidate_pairs = set(
        map(tuple, pairs_across_components(singletons_df, SimilarityConfig()).collect())
    )
    true_pairs = brute_force_similar_pairs(texts)
    assert (
        true_pairs
        and true_pairs <= candidate_pairs
        and len(candidate_pairs) <= 2 * len(true_pairs)
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text, other_text = prose(1), prose(2)
    docs = documents(
        spark,
        [
            (5, text),
            (5, text),
            (7, apply_random_edits(text, 1, 1)),
            (None, text),
            (None, text),
            (9, other_text),
            (11, None),
        ],
    )
    assert {row[::2] for row in find_near_duplicates(docs).collect()} == {
        (5, 5),
        (7, 5),
        (None, None),
        (9, 9),
        (11, 11),
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        row.doc_id or 0 for row in deduplicated_df.collect()
    ) == [0, 0, 5, 9, 11]


def test_empty_input_returns_no_rows(spark):
    assert collect_by_id(find_near_duplicates(documents(spark, []))) == {}


def test_job_matches_reference_sql(spark, corpus_dir):
    actual = jobs.near_duplicate_groups(spark, corpus_dir).toArrow()
    assert not all(actual["kept"].to_pylist())
    assert_same_rows(
        actual, run_sql(build_statement("near_duplicate_groups"), corpus_dir)
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    value = 0b1_1010101010 << (hyperminhash.VALUE_BITS - 3 - 11)
    registers = build_sketches(
        np.array([7 << 56 | value, 7 << 56 | 2 * value], np.uint64)
    )[0]
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [300, 20_000])
def test_expected_collisions_match_observed_for_disjoint_sets(size):
    registers = build_sketches(
        *np.random.default_rng(1).integers(2**64, size=(200, size), dtype=np.uint64)
    )
    observed = np.mean(
        [np.count_nonzero((a == b) & (a != 0)) for a, b in combinations(registers, 2)]
    )
    assert hyperminhash.expected_collisions(np.array([size]), np.array([size]))[
        0
    ] == pytest.approx(observed, rel=0.15)


@pytest.mark.parametrize("size", [7, 70, 700, 7000])
def test_pairs_at_threshold_have_unbiased_jaccard_estimate_and_share_lsh_band(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(500, size * 8 // 7), dtype=np.uint64
    )
    sketches_a = build_sketches(*hashes[:, :size])
    sketches_b = build_sketches(*hashes[:, -size:])
    sizes = np.full(500, size)
    assert hyperminhash.estimate_jaccard(
        sketches_a, sketches_b, sizes, sizes
    ).mean() == pytest.approx(0.75, abs=0.01)
    width = SimilarityConfig().band_width
    assert (
        (
            hyperminhash.band_keys(sketches_a, width)
            == hyperminhash.band_keys(sketches_b, width)
        )
        .any(axis=1)
        .all()
    )


def test_shingles_are_independent_of_other_texts_in_batch():
    batch_shingles, offsets = hyperminhash.compute_shingle_sets(
        pa.array(["a b", "", prose(1), "c"]), 5
    )
    assert np.array_equal(
        batch_shingles[offsets[2] : offsets[3]],
        hyperminhash.compute_shingle_sets(pa.array([prose(1)]), 5)[0],
    )
