"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Shingles are hashed into 256 buckets. Each bucket stores its minimum hash as a 16-bit register: the
leading zero count and the ten bits after the first set bit. A register is a quarter of the size of a
plain MinHash value, at the cost of random collisions, which the similarity estimate corrects for.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractile.kernels import ragged
from tractile.llm.texts import Words, mix_hashes

BUCKET_BITS, MANTISSA_BITS, VALUE_BITS = 8, 10, 52
N_BUCKETS = 2**BUCKET_BITS
EMPTY_REGISTER = 0


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[ragged.expand_ranges(starts, n_words)[1]] = words.hashes()
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = mix_hashes(hashes) + padded[offset : offset - width]
    hashes = mix_hashes(hashes)

    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = [np.sort(hashes[start:end]) for start, end in zip(starts, ends)]
    shingle_sets = [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in sorted_hashes
    ]
    return np.concatenate(shingle_sets), ragged.counts_to_offsets(
        np.array([len(values) for values in shingle_sets])
    )


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set of hashes."""
    register_indices = ragged.owners(offsets) * N_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_hashes = np.ones((len(offsets) - 1) * N_BUCKETS)
    np.minimum.at(
        min_hashes,
        register_indices,
        ((hashes & (2**VALUE_BITS - 1)) + 0.5) / 2**VALUE_BITS,
    )
    fraction, exponent = np.frexp(min_hashes)
    # Empty buckets keep their initial value of 1.0, which encodes to rank 0 and mantissa 0.
    rank = 1 - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (rank << MANTISSA_BITS | mantissa).astype("<u2").reshape(-1, N_BUCKETS)


def serialize_sketches(registers: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in registers], pa.binary())


def deserialize_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, N_BUCKETS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones (Shrivastava, 2017).

    Each bucket has its own probe sequence, which is the same for all sets.
    """
    buckets = np.arange(N_BUCKETS, dtype=np.uint64)
    tagged = buckets << 16 | registers
    probe_order = np.argsort(
        mix_hashes(buckets[:, None] * N_BUCKETS + buckets + 1), axis=0
    )
    row, bucket = np.nonzero(registers == EMPTY_REGISTER)
    for probe in probe_order:
        if not len(row):
            break
        can_fill = registers[row, probe[bucket]] != EMPTY_REGISTER
        tagged[row[can_fill], bucket[can_fill]] = tagged[
            row[can_fill], probe[bucket[can_fill]]
        ]
        row, bucket = row[~can_fill], bucket[~can_fill]
    return tagged


def miss_probability(similarity: float, band_width: int) -> float:
    """Return the probability that two sets with the given similarity match in no LSH band."""
    return (1 - similarity**band_width) ** (N_BUCKETS // band_width)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a signed 64-bit LSH key for every band of ``band_width`` registers in each sketch."""
    n_bands = N_BUCKETS // band_width
    bands = _densify(registers)[:, : n_bands * band_width].reshape(
        len(registers), n_bands, band_width
    )
    keys = mix_hashes(np.arange(1, n_bands + 1, dtype=np.uint64))
    for position in range(band_width):
        keys = mix_hashes(keys + bands[:, :, position])
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponential, with a rate of set size divided by bucket count. The result
    sums, over all ranks, the mantissa step width times the joint density of both minima within that rank.
    """
    left_rate = left_sizes[:, None] / N_BUCKETS
    right_rate = right_sizes[:, None] / N_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, VALUE_BITS)
    total_rate = left_rate + right_rate
    density = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * lower_bounds) - np.exp(-2 * total_rate * lower_bounds))
    )
    return N_BUCKETS * (lower_bounds / 2**MANTISSA_BITS * density).sum(axis=1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate collision-corrected Jaccard similarity for pairs of non-empty sets from their registers and sizes."""
    n_equal = np.count_nonzero((left == right) & (left != EMPTY_REGISTER), axis=1)
    n_occupied = np.count_nonzero(
        (left != EMPTY_REGISTER) | (right != EMPTY_REGISTER), axis=1
    )
    return (
        np.maximum(n_equal - expected_collisions(left_sizes, right_sizes), 0)
        / n_occupied
    )
