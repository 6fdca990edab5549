"""A multiple-instance quality classifier that learns passage weights from document-level labels.

A document is a bag of short passages. Each passage is represented by word shape and repetition features,
which generalize across languages and topics. A gated attention network weights the passages and
scores their weighted sum, so one low-quality paragraph is not averaged away in a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tractile.kernels import ragged
from tractile.llm import gated_attention
from tractile.llm.corpus import sample_by_label
from tractile.llm.texts import (
    Columns,
    Words,
    map_texts,
    mix_hashes,
    segment_sums,
    utf8_bytes,
)
from tractile.llm.word_lists import STOP_WORDS
from tractile.workspace import materialize

PASSAGE_WORDS = 32
TEXTS_PER_LABEL = 10_000
MAX_TRAINING_PASSAGES = 500_000

_CHARACTER_CLASSES = (
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".",
    b",;:",
    b"\"'()[]",
    b"=_/\\@{}+^~",
)


def _word_shape_features(words: Words) -> list[np.ndarray]:
    """Compute length, casing, stop word and character class features for each vocabulary word."""
    vocabulary = words.vocabulary
    normalized = words.bare_vocabulary()
    data, offsets = utf8_bytes(vocabulary)
    length = pc.utf8_length(normalized).to_numpy()
    flags = (
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_alpha(normalized),
        pc.is_in(normalized, pa.array(sorted(STOP_WORDS), normalized.type)),
    )
    has_class = (
        segment_sums(np.isin(data, list(char_class)), offsets)
        for char_class in _CHARACTER_CLASSES
    )
    return [
        np.log1p(length),
        length <= 2,
        length >= 15,
        *map(ragged.numbers, flags),
        *has_class,
    ]


def _repetition_features(words: Words) -> list[np.ndarray]:
    """Flag words that repeat the previous word, repeat one of the last eight, or end a trigram seen in their text."""
    word_hashes = mix_hashes(
        ragged.owners(words.offsets).astype(np.uint64) << 32
        | words.codes.astype(np.uint64)
    )
    lag_matches = np.zeros((8, len(word_hashes)), bool)
    for lag, matches in enumerate(lag_matches, 1):
        matches[lag:] = word_hashes[lag:] == word_hashes[:-lag]
    trigram_hashes = (
        mix_hashes(mix_hashes(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    is_repeated_trigram = np.arange(len(word_hashes)) >= 2
    is_repeated_trigram[np.unique(trigram_hashes, return_index=True)[1] + 2] = False
    return [lag_matches[0], lag_matches.any(axis=0), is_repeated_trigram]


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Texts are split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words gets one zero row.
    """
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_idx, passage_idx = ragged.expand_ranges(np.zeros_like(n_words), n_passages)
    bounds = np.append(
        words.offsets[text_idx]
        + passage_idx * n_words[text_idx] // n_passages[text_idx],
        len(words.codes),
    )
    sizes = np.diff(bounds)
    word_features = [
        *(
            feature.astype(np.float32)[words.codes]
            for feature in _word_shape_features(words)
        ),
        *_repetition_features(words),
    ]
    means = [
        segment_sums(values.astype(np.float32, copy=False), bounds)
        / np.maximum(sizes, 1)
        for values in word_features
    ]
    features = np.column_stack([*means, sizes / PASSAGE_WORDS]).astype(np.float32)
    return features, ragged.counts_to_offsets(n_passages)


@dataclass(frozen=True)
class QualityModel:
    """A gated attention network with the per-feature mean and scale used to standardize its inputs."""

    network: gated_attention.GatedAttention
    centre: np.ndarray
    scale: np.ndarray

    def assess(self, texts: pa.Array) -> Columns:
        features, offsets = extract_passage_features(texts)
        result = self.network.forward((features - self.centre) / self.scale, offsets)
        top_passage_idx = ragged.argmax(result.attention, offsets)
        return {
            "score": result.scores,
            "n_passages": np.diff(offsets),
            "decisive_passage": top_passage_idx - offsets[:-1],
            "decisive_attention": result.attention[top_passage_idx],
        }


def _collect_training_bags(sample: DataFrame, max_passages: int) -> pa.Table:
    """Collect ``label``, ``weight``, ``n_passages`` and ``features`` of whole texts, up to ``max_passages`` total."""

    def featurize(texts: pa.Array) -> Columns:
        features, offsets = extract_passage_features(texts)
        return {
            "n_passages": np.diff(offsets),
            "features": ragged.nest(
                pa.array(features.ravel()), offsets * features.shape[1]
            ),
        }

    sample = sample.withColumn("draw", xxhash64("doc_id", "text"))
    bags = map_texts(
        sample,
        featurize,
        "n_passages bigint, features array<float>",
        keep=["draw", "label", "weight"],
    )
    bags = materialize(
        bags.filter(f"n_passages <= {max_passages}").dropDuplicates(["draw"])
    )
    bag_sizes = bags.select("draw", "n_passages").toArrow().sort_by("draw")
    n_selected = np.searchsorted(
        np.cumsum(bag_sizes["n_passages"].to_numpy()), max_passages, side="right"
    )
    if n_selected < len(bag_sizes):
        bags = bags.filter(col("draw") < bag_sizes["draw"][n_selected].as_py())
    return bags.toArrow().sort_by("draw")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> QualityModel:
    """Train on whole texts, using at most ``texts_per_label`` per label and ``max_passages`` passages in total.

    ``labels`` has ``doc_id`` and ``label``, where 1 means good quality. Null labels and labels of unknown
    documents are ignored, and duplicate rows count once. Training is deterministic regardless of
    partitioning. Without any labels, every text scores 0.5.
    """
    bags = _collect_training_bags(
        sample_by_label(docs, labels, texts_per_label), max_passages
    )
    empty_text_features = extract_passage_features(pa.array([""]))[0]
    features = (
        bags["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, empty_text_features.shape[1])
    )
    scaling_sample = features if len(features) else empty_text_features
    mean = scaling_sample.mean(axis=0)
    scale = np.maximum(scaling_sample.std(axis=0), 0.1)
    offsets = ragged.counts_to_offsets(bags["n_passages"].to_numpy())
    network = gated_attention.fit(
        (features - mean) / scale,
        offsets,
        bags["label"].to_numpy(),
        bags["weight"].to_numpy(),
    )
    return QualityModel(network, mean, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_passages``, and the highest-attention passage for each row.

    ``decisive_passage`` is that passage's 0-based index (the first on ties), and ``decisive_attention`` is its weight.
    Each row is scored independently on all its passages, without a shuffle, so duplicate rows and null ids
    are preserved. A null or empty text is scored as one empty passage.
    """
    added_schema = "score double, n_passages bigint, decisive_passage bigint, decisive_attention double"
    return map_texts(docs, model.assess, added_schema)
