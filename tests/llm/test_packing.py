import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, create_df, prose
from tractile.llm import jobs, tokenization
from tractile.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tractile.llm.tokenization import TextEncoder, split_into_pieces


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in remaining[:]:
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_capacity = capacity - sum(sequence[:-1])
        candidate_pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_capacity
        ]
        if len(sequence) > 1 and candidate_pairs:
            pair = max(
                candidate_pairs, key=lambda candidate: (sum(candidate), candidate[1])
            )
            remaining = sorted(
                (Counter([*remaining, sequence[-1]]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence[-1:] = pair
        sequences.append(sequence)
    return sequences


def assert_contiguous(pieces: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=8))
@settings(deadline=None, max_examples=300)
def test_histogram_plan_matches_reference_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    actual = [
        sequence
        for sequence, n_repeats in best_two_fit(Counter(lengths), 30)
        for _ in range(n_repeats)
    ]
    assert actual == reference_packing(lengths, 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(10**9, size=2048)
    assert len(list(best_two_fit(dict(enumerate(counts.tolist(), 1)), 2048))) < 3 * 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.ignores_white_space == name.startswith("word")
    edge_cases = st.sampled_from(
        [" ", "\n", "\x0b", "\x1c", "\xa0", "'s", "Σ", "́", "<|endoftext|>", "the"]
    )

    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=3)).map("".join), min_size=1)
    )
    @settings(deadline=None, max_examples=200)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "a " * 127,
        prose(0, 20_000),
        *(prose(seed, seed % 25) for seed in range(90)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, texts), jobs.default_tokenizer_file(), 64, 0
        ),
        64,
    )
    assert_contiguous(packed_df.collect(), 64)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length
        for offset, length, doc_id, piece_idx in sequence.pieces:
            pieces_by_doc[doc_id][piece_idx] = ids[offset : offset + length]
    for doc_id, ids in enumerate(map(ids_of, texts)):
        assert pieces_by_doc[doc_id] == {
            start // 64: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    pieces_df = create_df(
        spark,
        [(1, 0, 4, "r", "p", 9)] * 500 + [(None, 0, 2, "r", "p", 9)] * 250,
        "doc_id long, piece int, length long, rank string, preceding string, offset int",
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert assert_contiguous(packed_rows, 10) == 250 and {
        (row.rank, row.preceding) for row in packed_rows
    } == {("r", "p")}


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), jobs.default_tokenizer_file(), 8, 0
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark,
                [(1, 0, n) for n in (0, 5, 11, None)],
                "doc_id long, piece int, length long",
            ),
            10,
        )


def test_job_packs_corpus_near_optimally(spark, corpus_dir, corpus_rows, ids_of):
    pieces = jobs.packing_manifest(spark, corpus_dir).collect()
    expected = []
    for doc in corpus_rows("documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        for piece_idx, part in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (
                    doc["doc_id"],
                    piece_idx,
                    piece_idx * 2048,
                    len(part),
                    zlib.crc32(part.tobytes()),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert assert_contiguous(pieces, 2048) <= math.ceil(
        1.002 * sum(piece.length for piece in pieces) / 2048
    )
