"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of a text, and a chunk starts at each word where the hash is
a local maximum (Xia et al., 2014; Bjorner, Blass and Gurevich, 2010). A boundary depends on a few dozen
surrounding bytes and not on earlier boundaries, so a passage is chunked the same way regardless of its
position or the preceding text. Regions without such a peak are split by winnowing (Schleimer, Wilkerson and
Aiken, 2003), which is also local and bounds the chunk size. Chunks are then deduplicated by digest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from tractile.kernels import ragged
from tractile.llm.texts import SOURCE_ROW, Columns, map_texts, mix_hashes, utf8_bytes
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.skew import salted_join
from tractile.workspace import materialize_as_parquet

HORIZON = 20
MIN_PASSAGE_BYTES = 128
PASSAGE_WORDS = 51
GEAR_WINDOW = 16
MAX_CHUNK_HORIZONS = 3

_CHARACTER_RANK, _CUT_RANK = 2**30, 2**32 - 1
_GEAR_TABLE = (mix_hashes(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)
_RESULT_SCHEMA = """struct<n_chunks: bigint, n_removed_chars: bigint,
    removed_spans: array<struct<start: bigint, end: bigint>>, text: string>"""


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling ``hash = (hash << 2) + GEAR[byte]`` at every byte, spanning ``GEAR_WINDOW`` bytes.

    The recurrence is a sum of shifted terms, so it is vectorized over all positions by doubling the window.
    """
    hashes, width = _GEAR_TABLE[data], 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << (2 * width)
        width *= 2
    return hashes


def _find_local_maxima(
    starts: np.ndarray, hashes: np.ndarray, horizon: int
) -> np.ndarray:
    """Return the starts with the highest hash within ``horizon`` bytes. Keep ties, as a repeated word only has ties."""
    is_max = np.ones(len(starts), bool)
    for step in range(1, horizon):
        beyond_horizon = starts[step:] - starts[:-step] > horizon
        if beyond_horizon.all():
            break
        is_max[step:] &= beyond_horizon | (hashes[step:] >= hashes[:-step])
        is_max[:-step] &= beyond_horizon | (hashes[:-step] >= hashes[step:])
    return starts[is_max]


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum or minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_chunk_boundaries(
    data: np.ndarray, is_padding: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunk start offsets outside the padding between texts, and the subset that are hash peaks.

    Characters of three or more bytes count as words, since their scripts often have no spaces. Every
    window of the maximum chunk size that has no peak is split at its highest hash: at the start of a word
    if it contains one, and otherwise at a character boundary.
    """
    word_starts = (
        np.flatnonzero((data[:-1] <= 0x20) & (data[1:] > 0x20) | (data[1:] >= 0xE0)) + 1
    )
    hashes = np.roll(gear_hashes(data), 1)
    width = MAX_CHUNK_HORIZONS * horizon
    peaks = _find_local_maxima(word_starts, hashes[word_starts], horizon)
    rank = (hashes >> 2 | _CHARACTER_RANK) * (data & 0xC0 != 0x80)
    rank[word_starts] += _CHARACTER_RANK
    rank[peaks] = rank[is_padding | np.roll(is_padding, 1)] = _CUT_RANK
    window_max = _sliding_extremum(
        np.maximum, np.pad(rank, width - 1, constant_values=_CUT_RANK), width
    )
    return (
        np.flatnonzero(
            (rank == _sliding_extremum(np.minimum, window_max, width))
            & (rank > 0)
            & ~is_padding
        ),
        peaks,
    )


def _find_low_overlap_windows(
    is_blank: np.ndarray, peaks: np.ndarray, horizon: int, min_bytes: int
) -> list[np.ndarray]:
    """Return starts and ends of ``PASSAGE_WORDS``-word windows whose copies may share under ``min_bytes`` of chunks.

    All copies of a window are chunked identically between the outermost peaks that depend only on bytes inside it.
    """
    word_bounds = np.flatnonzero(np.diff(is_blank, prepend=True, append=True))
    end = word_bounds[2 * PASSAGE_WORDS - 1 :: 2]
    start = word_bounds[: 2 * len(end) : 2]
    peaks = np.r_[0, peaks, len(is_blank)]
    first_peak = peaks[np.searchsorted(peaks[:-1], start + GEAR_WINDOW + horizon)]
    last_peak = peaks[np.searchsorted(peaks[1:], end - horizon)]
    return [bound[last_peak - first_peak < min_bytes] for bound in (start, end)]


@dataclass(frozen=True)
class Chunks:
    """Ordered chunks or windows of a batch of texts, each with a text index, byte range and 64-bit digest."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, horizon: int = HORIZON) -> "Chunks":
        return cls.with_windows(texts, horizon)[0]

    @classmethod
    def with_windows(
        cls, texts: pa.Array, horizon: int = HORIZON, min_bytes: int = MIN_PASSAGE_BYTES
    ) -> tuple["Chunks", "Chunks"]:
        """Return the chunks that partition the texts, and overlapping word windows for duplicates chunks could miss."""
        data, offsets = utf8_bytes(texts)
        # Pad between texts so that one text cannot affect the chunk boundaries of the next.
        pad_width = GEAR_WINDOW + horizon
        data = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
        text_starts = offsets[:-1] + pad_width * np.arange(1, len(offsets))
        sizes = np.diff(offsets)
        is_padding = np.zeros(len(data), bool)
        encoded = data.tobytes()
        is_padding[text_starts[:, None] - np.arange(1, pad_width + 1)] = True

        def hash_ranges(start: np.ndarray, end: np.ndarray) -> "Chunks":
            text_idx = np.searchsorted(text_starts, start, side="right") - 1
            end = np.minimum(end, (text_starts + sizes)[text_idx])
            chunks = map(encoded.__getitem__, map(slice, start.tolist(), end.tolist()))
            digest = np.fromiter(
                map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(start)
            ).view(np.int64)
            return cls(
                text_idx,
                start - text_starts[text_idx],
                end - text_starts[text_idx],
                digest,
            )

        bounds, peaks = _find_chunk_boundaries(data, is_padding, horizon)
        is_blank = is_padding | (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
        start, end = _find_low_overlap_windows(is_blank, peaks, horizon, min_bytes)
        same_text = np.searchsorted(
            text_starts, start, side="right"
        ) == np.searchsorted(text_starts, end)
        return hash_ranges(bounds, np.append(bounds, len(data))[1:]), hash_ranges(
            start[same_text], end[same_text]
        )

    def is_repeat(self, known_digests: pa.Array | None = None) -> np.ndarray:
        """Return a mask of the chunks that occur earlier in their text or in its list of ``known_digests``."""
        text_idx, digest = self.text, self.digest
        if known_digests is not None:
            flat_digests, offsets = ragged.unnest(known_digests)
            text_idx = np.append(ragged.owners(offsets), text_idx)
            digest = np.append(flat_digests.to_numpy(), digest)
        is_dup = np.ones(len(text_idx), bool)
        is_dup[
            np.unique(
                digest.view(np.uint64) + mix_hashes(text_idx.astype(np.uint64)),
                return_index=True,
            )[1]
        ] = False
        return is_dup[len(text_idx) - len(self.text) :]

    def runs(
        self, mask: np.ndarray, min_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each run of selected chunks spanning at least ``min_bytes``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1] & (self.text[1:] == self.text[:-1])
        first = np.flatnonzero(mask & ~continues_run[:-1])
        last = np.flatnonzero(mask & ~continues_run[1:])
        long_enough = self.end[last] - self.start[first] >= min_bytes
        return (
            self.text[first[long_enough]],
            self.start[first[long_enough]],
            self.end[last[long_enough]],
        )


def _merge_ranges(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges within each text, and return their text indices and bounds."""
    text_idx = np.tile(text_idx, 2)
    bound = np.append(start, end)
    delta = np.repeat([1, -1], len(start))
    order = np.lexsort((-delta, bound, text_idx))
    depth = np.cumsum(delta[order])
    first = order[depth == delta[order]]
    last = order[depth == 0]
    return text_idx[first], np.column_stack([bound[first], bound[last]])


def _remove_byte_ranges(text: str, bounds: list[int]) -> tuple[str, list[dict]]:
    """Remove byte ranges given as alternating starts and ends; return the text and the removed spans in code points."""
    encoded = text.encode()
    parts = [
        encoded[start:end].decode() for start, end in zip([0, *bounds], [*bounds, None])
    ]
    ends = np.cumsum([len(part) for part in parts]).tolist()
    return "".join(parts[::2]), [
        {"start": start, "end": end} for start, end in zip(ends[::2], ends[1::2])
    ]


def _find_duplicate_chunks(docs: DataFrame, horizon: int, min_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``borrowed``, the digests that also occur in a document with a smaller id."""

    def get_distinct_digests(texts: pa.Array) -> Columns:
        parts = [
            (part, ~part.is_repeat())
            for part in Chunks.with_windows(texts, horizon, min_bytes)
        ]
        return {
            SOURCE_ROW: np.concatenate(
                [part.text[is_first] for part, is_first in parts]
            ),
            "digest": np.concatenate(
                [part.digest[is_first] for part, is_first in parts]
            ),
        }

    chunks = materialize_as_parquet(
        map_texts(
            docs.filter("doc_id IS NOT NULL"), get_distinct_digests, "digest bigint"
        )
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        expr("min(doc_id) AS owner"), expr("max(doc_id) AS last")
    )
    shared_digests = materialize_as_parquet(
        doc_id_ranges.filter("owner < last").drop("last")
    )
    duplicates = salted_join(chunks, shared_digests, ["digest"]).filter(
        "doc_id > owner"
    )
    return duplicates.groupBy("doc_id").agg(collect_set("digest").alias("borrowed"))


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES, horizon: int = HORIZON
) -> DataFrame:
    """Remove duplicate passages within and across documents.

    Returns ``doc_id``, ``n_chunks``, ``n_removed_chars``, ``removed_spans`` and the remaining ``text`` for
    each row. Spans are in code points, with exclusive ends.

    A chunk is a duplicate if it occurs in a document with a smaller id, or earlier in the same text.
    Runs of duplicates spanning at least ``min_bytes`` are removed, so common phrases and single lines are kept.
    Chunks have at most three times ``horizon`` bytes, and about one at each end of a passage differs between
    copies and is kept. Where that could hide a passage of over fifty words, for example one of very short words,
    whole 51-word windows are compared, so no later copy of such a passage is left intact. A long run of the
    same word duplicates itself, so it is truncated even in the first document.

    Null and empty texts are returned unchanged. Rows that share an id are not deduplicated against each
    other. A row with a null id is compared only with itself.
    """

    def deduplicate_batch(texts: pa.Array, known_digests: pa.Array) -> pa.Array:
        chunks, windows = Chunks.with_windows(texts.fill_null(""), horizon, min_bytes)
        runs = chunks.runs(chunks.is_repeat(known_digests), min_bytes)
        is_dup = windows.is_repeat(known_digests)
        row, bounds = _merge_ranges(
            *map(
                np.append,
                runs,
                (windows.text[is_dup], windows.start[is_dup], windows.end[is_dup]),
            )
        )
        offsets = ragged.owners_to_offsets(row, len(texts))
        deduped = texts.to_pylist()
        spans = [[]] * len(texts)
        for i in set(row.tolist()):
            deduped[i], spans[i] = _remove_byte_ranges(
                deduped[i], bounds[offsets[i] : offsets[i + 1]].ravel().tolist()
            )
        return ragged.struct(
            n_chunks=np.bincount(chunks.text, minlength=len(texts)),
            n_removed_chars=[
                sum(span["end"] - span["start"] for span in doc_spans)
                for doc_spans in spans
            ],
            removed_spans=pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
            text=pa.array(deduped, texts.type),
        )

    docs = docs.select("doc_id", "text")
    # Use a sort-merge join, not a broadcast: most documents share some chunk, so these lists grow with the corpus.
    joined = salted_join(
        docs,
        _find_duplicate_chunks(docs, horizon, min_bytes).hint("merge"),
        ["doc_id"],
        "left",
    )
    return joined.select(
        "doc_id",
        apply_arrow_udf(deduplicate_batch, _RESULT_SCHEMA, "text", "borrowed").alias(
            "left"
        ),
    ).select("doc_id", "left.*")
