"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tractile.kernels import ragged
from tractile.llm.texts import SOURCE_ROW, Columns, Words, map_texts

MAX_REMEMBERED_BYTES = 64 * 2**20

# A tokenizer is assumed to ignore whitespace if it encodes this text the same way whole and word by word.
_WHITESPACE_PROBE_TEXT = " It's  12.5%,\tsaid\nthe (Élan)\r\n\x0b\x0ćx ' s 中 文 "


class TextEncoder:
    """Encodes texts with a tokenizer in the JSON format of the ``tokenizers`` library.

    If the tokenizer ignores whitespace, texts can be encoded word by word. Each distinct word is
    then encoded once and cached, which avoids nearly all of the work on natural-language text.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def ignores_white_space(self) -> bool:
        return (
            self._encode(pa.array([_WHITESPACE_PROBE_TEXT])).flatten()
            == self._encode(pa.array(_WHITESPACE_PROBE_TEXT.split())).flatten()
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        batches = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in ragged.batch_slices(pc.binary_length(texts).to_numpy() + 16):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], batches[0].type)
            )
        return pa.concat_arrays(batches)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(words.take(cache_misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets. No special tokens are added."""
        if not self.ignores_white_space:
            ids, offsets = ragged.unnest(self._encode(texts))
            return ids.to_numpy(), offsets
        words = Words.of(texts.cast(pa.string()))
        ids, word_offsets = ragged.unnest(
            self._ids_of_words(words.vocabulary).take(words.codes)
        )
        return ids.to_numpy(), word_offsets[words.offsets]


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``max_length``; the last may be shorter.

    Each row has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids``, packed as little-endian uint32. A null or empty text yields one chunk containing
    only ``eos_id``. Duplicate rows and rows with a null id each produce their own chunks.

    The tokenizer file is read once, on the driver. A broadcast value lives as long as a Python worker,
    so later tasks reuse the word cache populated by earlier ones.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_and_chunk(texts: pa.Array) -> Columns:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        n_tokens = np.diff(offsets) + 1
        source_rows, chunk_indices = ragged.expand_ranges(
            np.zeros_like(n_tokens), -(-n_tokens // max_length)
        )
        lengths = np.minimum(
            n_tokens[source_rows] - chunk_indices * max_length, max_length
        )
        byte_offsets = (ragged.counts_to_offsets(lengths) * ids.itemsize).astype(
            np.int32
        )
        return {
            SOURCE_ROW: source_rows,
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, *map(pa.py_buffer, (byte_offsets, ids))],
            ),
        }

    return map_texts(
        docs,
        tokenize_and_chunk,
        "piece int, start bigint, length bigint, ids binary",
        slice_bytes=4 * 2**20,
    )
