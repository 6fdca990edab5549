"""Utilities for applying NumPy transforms to batches of whole texts and tokenizing them into words."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tractile.kernels import ragged
from tractile.operators.batches import (
    SLICE_BYTES,
    configure_arrow_batch_size,
    release_memory,
)

Columns = dict[str, np.ndarray | pa.Array]

# Transforms that do not return one row per text put each output row's input index in this column.
SOURCE_ROW = "source_row"


def map_texts(
    docs: DataFrame,
    transform: Callable[[pa.Array], Columns],
    added_schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to ``text``, returning the ``keep`` columns followed by those in the DDL ``added_schema``.

    Each call receives about ``slice_bytes`` of text, or a single longer text. Nulls are passed as empty strings.
    """
    added_fields = StructType.fromDDL(added_schema).fields
    added_names = [field.name for field in added_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Add a fixed overhead, since transforms need memory for each row regardless of text length.
            row_bytes = pc.binary_length(batch["text"]).to_numpy() + 256
            for chunk in (
                batch[row_slice]
                for row_slice in ragged.batch_slices(row_bytes, slice_bytes)
            ):
                columns = transform(chunk["text"])
                passthrough = chunk.select(list(keep))
                if SOURCE_ROW in columns:
                    passthrough = passthrough.take(columns[SOURCE_ROW])
                yield pa.record_batch(
                    [*passthrough.columns, *map(columns.get, added_names)],
                    [*keep, *added_names],
                )
        release_memory()

    configure_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(*keep, coalesce("text", lit("")).alias("text"))
    return input_df.mapInArrow(
        process_batches, StructType(input_df.schema.fields[:-1] + added_fields)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets of each text."""
    offsets = ragged.counts_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8),
        offsets,
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return totals


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace and dictionary-encoded.

    Word ``i`` is ``vocabulary[codes[i]]``, so expensive operations run once per distinct word. Text
    ``t`` has the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        words, offsets = ragged.unnest(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def bare_vocabulary(self) -> pa.Array:
        """Return the vocabulary in lowercase, with leading and trailing punctuation stripped."""
        return pc.utf8_trim(
            pc.utf8_lower(self.vocabulary),
            "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…",
        )
