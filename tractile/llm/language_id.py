"""Bayesian language identification from text content and source metadata.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from the corpus
by summing normalized text likelihoods as soft votes: the reliability of each declared language code, and
a hierarchical prior over corpus, public suffix, domain and host. The text likelihood dominates for long
texts, while short texts rely more on the declared language and the host prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tractile.kernels import ragged
from tractile.llm.corpus import unique_column_name, row_key
from tractile.llm.expressions import bind
from tractile.llm.texts import SOURCE_ROW, Columns, map_texts, segment_sums, utf8_bytes
from tractile.llm.web import extract_registered_domain, extract_public_suffix
from tractile.operators.skew import LookupTable
from tractile.workspace import materialize, materialize_as_parquet

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 200
MIN_CONFIDENCE = 0.5
# Weight of a prior relative to the observed votes, as a pseudocount of texts.
PRIOR_STRENGTH = 5.0
# Prior probability that a declared language code is correct.
DECLARATION_TRUST = 0.8

_GRAM_BITS = 17
_hash_trigrams = 0.02
_LETTER_OR_BLANK = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the trigrams centered on each letter byte, with per-text offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    padded = _LETTER_OR_BLANK[np.insert(data, offsets, 0)]
    is_letter = padded[1:-1] != 0
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[is_letter]
    n_trigrams = segment_sums(
        (padded != 0).astype(np.int32), offsets + np.arange(len(offsets))
    )
    return trigrams * np.uint32(0x9E3779B1) >> (
        32 - _GRAM_BITS
    ), ragged.counts_to_offsets(n_trigrams)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities per language. The last language is 'und', which has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language likelihoods, normalized to sum to 1, or all zeros if it has no letters."""
        trigrams, offsets = _trigrams(texts)
        trigrams = trigrams.astype(np.intp)
        # Divide by 3 because each byte appears in three trigrams but should count only once.
        log_likelihoods = (
            np.column_stack(
                [
                    segment_sums(log_probs[trigrams], offsets)
                    for log_probs in self.log_probabilities
                ]
            ).astype(float)
            / 3
        )
        scaled = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        return (
            scaled / scaled.sum(axis=1, keepdims=True) * (np.diff(offsets) > 0)[:, None]
        )


def train_language_model(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a trigram model on a sample of about ``texts_per_language`` full texts per ``lang`` label.

    Rows with no language or text are ignored. If no rows remain, the model contains only 'und'.
    """
    labeled_docs = docs.filter(col("lang") != UNDETERMINED).select(
        "doc_id", "lang", "text"
    )
    doc_counts = dict(
        labeled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    trigram_counts = np.zeros((len(languages) + 1, 2**_GRAM_BITS), np.float32)

    def count_trigrams(texts: pa.Array) -> Columns:
        trigrams, offsets = _trigrams(texts)
        keys, n = np.unique(
            ragged.owners(offsets) << _GRAM_BITS | trigrams, return_counts=True
        )
        return {SOURCE_ROW: keys >> _GRAM_BITS, "gram": keys % 2**_GRAM_BITS, "n": n}

    if languages:
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        n_docs = lit([float(doc_counts[language]) for language in languages])[
            lang_index
        ].cast("bigint")
        sample = labeled_docs.filter(
            pmod(xxhash64("doc_id", "text"), n_docs) < texts_per_language
        )
        trigrams = map_texts(
            sample.withColumn("index", lang_index),
            count_trigrams,
            "gram bigint, n bigint",
            keep=["index"],
        )
        totals = trigrams.groupBy("index", "gram").agg(F.sum("n").alias("n")).toArrow()
        trigram_counts[totals["index"].to_numpy(), totals["gram"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    trigram_counts[-1] = 1
    frequencies = trigram_counts / np.maximum(
        trigram_counts.sum(axis=1, keepdims=True), 1
    )
    return LanguageModel(
        (*languages, UNDETERMINED),
        np.log((1 - _hash_trigrams) * frequencies + _hash_trigrams / 2**_GRAM_BITS),
    )


def _vector_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _subtract_votes(total_votes: Column | str, excluded_votes: Column | str) -> Column:
    return zip_with(
        total_votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )


def _normalize(vector: Column) -> Column:
    return bind(
        vector,
        lambda values: bind(
            _vector_sum(values),
            lambda total: transform(values, lambda value: value / total),
        ),
    )


def _posterior_mean(prior: Column, votes: Column) -> Column:
    """Return the Dirichlet posterior mean, given the prior mean ``prior`` and the observed ``votes``."""
    return _normalize(
        zip_with(prior, votes, lambda prob, count: PRIOR_STRENGTH * prob + count)
    )


def _aggregate_votes(votes_col: str, n_languages: int) -> Column:
    return array(
        *(coalesce(F.sum(col(votes_col)[k]), lit(0.0)) for k in range(n_languages))
    )


def _compute_host_priors(scored: DataFrame, n_languages: int) -> DataFrame:
    """Return each ``host`` with its texts' ``host_votes`` and the ``inherited`` prior estimated from all other hosts.

    Each level of the hierarchy excludes the votes of its child level to avoid double counting.
    """
    hosts = scored.groupBy("host").agg(
        _aggregate_votes("likelihood", n_languages).alias("host_votes")
    )
    hosts = materialize(
        hosts.withColumns(
            {
                "domain": extract_registered_domain(col("host")),
                "suffix": extract_public_suffix(col("host")),
            }
        )
    )
    level_votes = _aggregate_votes("host_votes", n_languages)
    parent_votes = lit(hosts.agg(level_votes).first()[0])
    prior = lit([1 / n_languages] * n_languages)
    joined = hosts
    for level in ("suffix", "domain", "host"):
        votes_col = f"{level}_votes"
        if level != "host":
            joined = LookupTable(
                hosts.groupBy(level).agg(level_votes.alias(votes_col)), [level]
            ).join(joined)
        parent_votes, prior = col(votes_col), _posterior_mean(
            prior, _subtract_votes(parent_votes, votes_col)
        )
    return joined.select("host", "host_votes", prior.alias("inherited"))


def _with_declaration_likelihood(
    scored: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Add ``declaration``: leave-one-out estimates of P(declared | language) over texts with a declared code."""
    votes = _aggregate_votes("likelihood", len(languages)).alias("declared_votes")
    declared_lookup = LookupTable(
        scored.filter("declared IS NOT NULL").groupBy("declared").agg(votes),
        ["declared"],
    )
    total_votes = lit(
        declared_lookup.table.agg(
            _aggregate_votes("declared_votes", len(languages))
        ).first()[0]
    )

    def estimate_likelihood(language: Column, k: Column) -> Column:
        prior = when(language == col("declared"), DECLARATION_TRUST).otherwise(
            (1 - DECLARATION_TRUST) / len(languages)
        )
        row_vote = col("likelihood")[k]
        prob = (col("declared_votes")[k] - row_vote + PRIOR_STRENGTH * prior) / (
            total_votes[k] - row_vote + PRIOR_STRENGTH
        )
        return coalesce(prob, lit(1.0))

    return declared_lookup.join(scored, "left").withColumn(
        "declaration", transform(lit(list(languages)), estimate_likelihood)
    )


def identify_languages(
    texts: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's ``keep`` columns along with ``language``, ``confidence``, ``text_language`` and ``kept``.

    Input rows need a ``text``, a ``host`` (or any source identifier; nulls form one group) and a nullable
    ``declared`` language code. ``language`` has the highest posterior probability, reported as ``confidence``,
    with ties broken alphabetically by code. ``text_language`` is the prediction from the text alone.
    ``kept`` is true if the language is known and its confidence is at least ``min_confidence``.

    Texts with no letters, including null and empty texts, are 'und' with a confidence of 0. Texts unlike any
    known language are 'und' with nonzero confidence. Duplicate rows are each counted and returned.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    n_languages = len(model.languages)

    def score_batch(batch: pa.Array) -> Columns:
        likelihoods = broadcast_model.value.likelihoods(batch)
        return {
            "likelihood": ragged.nest(
                pa.array(likelihoods.ravel()), np.arange(len(batch) + 1) * n_languages
            )
        }

    inputs = texts.select(
        struct(*keep).alias("row"),
        expr("lower(coalesce(host, '')) AS host"),
        "declared",
        "text",
    )
    scored = materialize_as_parquet(
        map_texts(
            inputs,
            score_batch,
            "likelihood array<double>",
            keep=["row", "host", "declared"],
        )
    )
    scored_with_priors = LookupTable(
        _compute_host_priors(scored, n_languages), ["host"]
    ).join(_with_declaration_likelihood(scored, model.languages))

    prior = _posterior_mean(
        col("inherited"), _subtract_votes("host_votes", "likelihood")
    )
    joint = transform(
        prior, lambda prob, k: prob * col("likelihood")[k] * col("declaration")[k]
    )

    def predict_language(scores_col: str) -> Column:
        top_language = element_at(
            lit(list(model.languages)),
            array_position(scores_col, array_max(scores_col)).cast("int"),
        )
        return when(array_max(scores_col) > 0, top_language).otherwise(UNDETERMINED)

    predictions = scored_with_priors.withColumn("joint", joint).select(
        "row",
        predict_language("joint").alias("language"),
        coalesce(
            try_divide(array_max("joint"), _vector_sum(col("joint"))), lit(0.0)
        ).alias("confidence"),
        predict_language("likelihood").alias("text_language"),
    )
    is_identified = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return predictions.select(
        "row.*", "language", "confidence", "text_language", is_identified.alias("kept")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop documents rejected by :func:`identify_languages`, preserving all columns. Uses ``source`` as the host."""
    join_key = unique_column_name(docs, "key")
    key_expr = struct(row_key().alias("row"), "source")
    texts = docs.select(
        key_expr.alias(join_key),
        "text",
        col("source").alias("host"),
        expr("string(NULL) AS declared"),
    )
    rejected_keys = (
        identify_languages(texts, model, [join_key], min_confidence)
        .filter("NOT kept")
        .select(join_key)
        .distinct()
    )
    return (
        LookupTable(rejected_keys, [join_key])
        .join(docs.withColumn(join_key, key_expr), "left_anti")
        .drop(join_key)
    )
