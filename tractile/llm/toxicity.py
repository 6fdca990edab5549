"""Toxicity scoring based on the grammar in :mod:`tractile.llm.abuse_grammar`.

Labels are used to learn a corpus-specific lexicon of additional abusive words and stems, and to
calibrate the mapping from a text's total attack weight to a probability.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tractile.kernels import ragged
from tractile.llm.abuse_grammar import WORD_CLASSES, ClauseScorer, Symbol
from tractile.llm.corpus import sample_by_label
from tractile.llm.hyperminhash import compute_shingle_sets
from tractile.llm.texts import Columns, Words, map_texts, segment_sums
from tractile.workspace import materialize, spread

TEXTS_PER_LABEL = 5000
MAX_TERMS = 50_000
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum lift (toxic vs. non-toxic document frequency) and G-test statistic for a candidate term.
MIN_LIFT, MIN_SIGNIFICANCE = 10.0, 11.0
# Each toxic text votes for its most significant candidates. Terms with enough votes enter the lexicon.
BLAMED_PER_TEXT, MIN_BLAME = 6, 2

_BREAK, _QUOTE = "\x1e", "\x1f"


def _tokenize_clauses(texts: pa.Array) -> Words:
    """Split texts into words, with control characters as sentinel tokens for clause ends and opening quotes."""
    for pattern, sentinel in ((r'(?:^|[\s:(])["“„«]', _QUOTE), (r"[.!?;\n]+", _BREAK)):
        texts = pc.replace_substring_regex(texts, pattern, f" {sentinel} ")
    return Words.of(pc.replace_substring(texts, "’", "'"))


def _expand_word_terms(words: Words) -> list[pa.Array]:
    """Return the terms for each vocabulary word, from the word itself down to its shortest stem, e.g. 'abcd*'."""
    bare_words = words.bare_vocabulary()

    def truncate_to_stems(length: int) -> pa.Array:
        is_long_enough = pc.greater_equal(pc.utf8_length(bare_words), length)
        return pc.if_else(
            is_long_enough,
            pc.utf8_replace_slice(bare_words, length, 2**31, "*"),
            bare_words,
        )

    return [bare_words, *map(truncate_to_stems, reversed(STEM_LENGTHS))]


def _select_best_terms(
    words: Words, term_scores: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each vocabulary word's highest-scoring term. The score is 0 if none matches."""
    known_terms = pa.array(list(term_scores), words.vocabulary.type)
    indices = np.array(
        [
            pc.index_in(terms, known_terms).fill_null(-1).to_numpy()
            for terms in _expand_word_terms(words)
        ]
    )
    scores = np.array([*term_scores.values(), 0.0])[indices]
    return np.take_along_axis(indices, scores.argmax(axis=0)[None], axis=0)[
        0
    ], scores.max(axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned abusive terms and strengths, with logistic weights for intercept, log(1 + evidence) and log(1 + words).

    The untrained model classifies a text as toxic if it contains a single personal insult or threat.
    """

    lexicon: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (-5.0, 5.5, 0.0)
    scorer: ClauseScorer = field(default_factory=ClauseScorer)

    def _classes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the grammar symbol and strength of each vocabulary word."""
        symbol_by_word = {
            word: symbol
            for symbol, members in WORD_CLASSES.items()
            for word in members.split()
        }
        symbol_by_word[_QUOTE] = Symbol.REPORT
        indices = pc.index_in(
            words.bare_vocabulary(),
            pa.array(list(symbol_by_word), words.vocabulary.type),
        )
        symbols = np.array([*symbol_by_word.values(), Symbol.WORD], np.int8)[
            indices.fill_null(-1).to_numpy()
        ]
        strengths = _select_best_terms(words, self.lexicon)[1]
        is_learned = (symbols == Symbol.WORD) & (strengths > 0)
        return np.where(is_learned, np.int8(Symbol.ABUSE), symbols), np.where(
            is_learned, strengths, 1.0
        )

    def assess(self, texts: pa.Array) -> Columns:
        """Score full texts. Clauses without an abusive or violent word cannot contain an attack and are not parsed."""
        words = _tokenize_clauses(texts)
        symbols, strengths = self._classes(words)
        is_break = ragged.numbers(pc.equal(words.vocabulary, _BREAK))[words.codes]
        bounds = np.union1d(np.flatnonzero(is_break) + 1, words.offsets)
        triggers = np.flatnonzero(
            np.isin(symbols, (Symbol.ABUSE, Symbol.HARM, Symbol.SUFFERING))[words.codes]
        )
        clause_indices = np.unique(np.searchsorted(bounds, triggers, side="right") - 1)
        clauses = (words.codes[bounds[i] : bounds[i + 1]] for i in clause_indices)
        scores = np.array(
            [
                self.scorer.score(symbols[codes].tolist(), strengths[codes].tolist())
                for codes in clauses
            ]
        )

        offsets = np.searchsorted(bounds[clause_indices], words.offsets)
        evidence = segment_sums(scores, offsets)
        n_words = segment_sums((~is_break).astype(np.int64), words.offsets)
        return {
            "score": _sigmoid(_build_features(evidence, n_words) @ self.weights),
            "evidence": evidence,
            "n_clauses": segment_sums((scores > 0).astype(np.int64), offsets),
            "n_words": n_words,
        }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words)]
    )


def _count_terms(texts: pa.Array) -> Columns:
    """Return the document frequency of each term in the batch."""
    words = _tokenize_clauses(texts)
    variants = _expand_word_terms(words)
    vocab_size = max(len(words.vocabulary), 1)
    terms = pa.concat_arrays(variants).dictionary_encode()
    text_ids, word_ids = np.divmod(
        np.unique(ragged.owners(words.offsets) * vocab_size + words.codes), vocab_size
    )
    term_ids = (
        terms.indices.to_numpy()
        .reshape(len(variants), len(words.vocabulary))
        .astype(np.int64)
    )
    doc_term_ids = np.unique(term_ids[:, word_ids] * len(texts) + text_ids) // len(
        texts
    )
    return {
        "term": terms.dictionary,
        "n": np.bincount(doc_term_ids, minlength=len(terms.dictionary)),
    }


def _select_candidate_terms(sample: DataFrame) -> list[tuple[str, float, float]]:
    """Return (term, significance, strength) for up to ``MAX_TERMS`` terms most associated with toxic texts."""
    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return []
    toxic_df, clean_df = (
        map_texts(
            sample.filter(f"label = {label}"), _count_terms, "term string, n bigint", []
        )
        for label in (1, 0)
    )
    counts = toxic_df.selectExpr("term", "n AS toxic", "0L AS clean").union(
        clean_df.selectExpr("term", "0L", "n")
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_share = class_sizes[1] / (class_sizes[0] + class_sizes[1])
    g_test_term = "coalesce({0} * ln({0} / (toxic + clean) / {1}D), 0)".format
    term_stats = counts.selectExpr(
        "term",
        f"2 * ({g_test_term('toxic', toxic_share)} + {g_test_term('clean', 1 - toxic_share)}) AS significance",
        f"toxic / (clean + 0.5D) * {class_sizes[0] / class_sizes[1]}D AS lift",
    )
    candidates = term_stats.filter(
        f"significance >= {MIN_SIGNIFICANCE} AND lift >= {MIN_LIFT}"
    )
    top_terms = candidates.orderBy(desc("significance"), "term").limit(MAX_TERMS)
    return [
        (term, significance, lift / (lift + MIN_LIFT))
        for term, significance, lift in top_terms.collect()
    ]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates: texts with the same label that share their minimum or maximum shingle hash.

    Otherwise, rare words in a heavily duplicated toxic text would be learned as abusive.
    """

    def compute_min_max_hashes(texts: pa.Array) -> Columns:
        hashes, offsets = compute_shingle_sets(texts, 3)
        hashes = np.append(hashes.view(np.int64), 0)
        has_hashes = np.diff(offsets) > 0
        return {
            "low": hashes[offsets[:-1]] * has_hashes,
            "high": hashes[offsets[1:] - 1] * has_hashes,
            "text": texts,
        }

    df = map_texts(
        sample,
        compute_min_max_hashes,
        "text string, low bigint, high bigint",
        keep=["label"],
    )
    for hash_col in ("low", "high"):
        df = (
            df.groupBy("label", hash_col)
            .agg(expr("min(struct(text, label, low, high)) AS first"))
            .select("first.*")
        )
    return materialize(spread(df, "low"))


def _learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Return the strength of each candidate with enough votes, dropping terms that only co-occur with abusive ones."""
    candidates = _select_candidate_terms(sample)
    significance = {term: value for term, value, _ in candidates}

    def vote_for_top_terms(texts: pa.Array) -> Columns:
        words = _tokenize_clauses(texts)
        term_ids, scores = (
            column[words.codes] for column in _select_best_terms(words, significance)
        )
        text_ids, term_ids = np.divmod(
            np.unique(
                (ragged.owners(words.offsets) * MAX_TERMS + term_ids)[scores > 0]
            ),
            MAX_TERMS,
        )
        return {
            "number": term_ids[
                np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
                < BLAMED_PER_TEXT
            ]
        }

    votes = (
        map_texts(sample.filter("label = 1"), vote_for_top_terms, "number bigint", [])
        .groupBy("number")
        .count()
    )
    selected_ids = sorted(
        row.number for row in votes.filter(f"count >= {MIN_BLAME}").collect()
    )
    return {
        term: strength
        for term, _, strength in (candidates[term_id] for term_id in selected_ids)
    }


def _calibrate(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with a unit Gaussian prior centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = prior
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (sample_weights * (probs - labels)) + weights - prior
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL
) -> ToxicityModel:
    """Train a toxicity model on at most ``texts_per_label`` full texts from each class.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic. Null labels and labels of unknown documents are
    ignored. The lexicon is learned only if both classes are present. With no labels, the untrained model is returned.
    """
    sample = materialize(
        spread(sample_by_label(docs, labels, texts_per_label), "doc_id").distinct()
    )
    model = ToxicityModel(_learn_lexicon(_deduplicate_sample(sample)))
    scored = map_texts(
        sample,
        model.assess,
        "evidence double, n_words bigint",
        keep=["doc_id", "label", "weight"],
    )
    scored = scored.toArrow().sort_by([(name, "ascending") for name in scored.columns])
    evidence, n_words, label, weight = (
        scored[name].to_numpy() for name in ("evidence", "n_words", "label", "weight")
    )
    return replace(
        model,
        weights=tuple(
            _calibrate(
                _build_features(evidence, n_words),
                label,
                weight,
                np.array(model.weights),
            )
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``evidence`` and ``n_clauses`` (clauses with evidence).

    Each row is scored independently on its full text, without a shuffle, so duplicate rows and null ids
    are preserved. A null or empty text has zero evidence.
    """
    return map_texts(
        docs, model.assess, "score double, evidence double, n_clauses bigint"
    )
