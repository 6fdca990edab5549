"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tractile.llm.expressions import (
    WORD,
    bind,
    covered_positions,
    window_at,
    window_starts,
)
from tractile.llm.word_lists import STOP_WORDS

REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """Requires ``count``, or ``count / per`` if ``per`` is set, to be between ``least`` and ``most`` inclusive.

    ``count`` and ``per`` name count columns returned by :func:`apply_rules`. A zero denominator passes the rule.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


# Texts that fail these rules are unusable regardless of language or genre.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)

# Heuristics for natural-language prose, based on Rae et al. (2021), appendix A.1.
PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", most=0.2),
    QualityRule("letterless_words", "n_letterless_words", "n_words", most=0.2),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        match_indices = F.filter(
            window_starts(sorted_ngrams, 2),
            lambda i: sorted_ngrams[i]["phrase"] == sorted_ngrams[i + 1]["phrase"],
        )
        return flatten(
            transform(
                match_indices,
                lambda i: array(
                    sorted_ngrams[i]["start"], sorted_ngrams[i + 1]["start"]
                ),
            )
        )

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(" ", *window_at(words, start, REPEAT_WINDOW))
        return struct(phrase.alias("phrase"), start.alias("start"))

    sorted_ngrams = sort_array(
        transform(window_starts(words, REPEAT_WINDOW), build_ngram)
    )
    return size(
        covered_positions(bind(sorted_ngrams, find_duplicate_starts), REPEAT_WINDOW)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference."""

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]

        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        # Most words start with a lowercase letter, so a cheap range check short-circuits the regex.
        non_alpha_words = F.filter(
            words, lambda word: ~word.between("a", "zz") & ~word.rlike(r"\p{L}")
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_letterless_words": size(non_alpha_words),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•·‣◦]\s"),
            "n_ellipsis_lines": size(
                F.filter(
                    transform(lines, lambda line: rtrim(line, lit(" \t\r"))),
                    lambda line: line.endswith("...") | line.endswith("…"),
                )
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = BASE_RULES + PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, text counts, the names of failed rules (``broken_rules``), and ``kept`` for each row.

    Words are delimited by ASCII whitespace, and lines without words are ignored. The counts are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line),
    ``n_repeat_words`` (words in trigrams that occur more than once), ``n_lines``, ``n_stop_words``,
    ``n_letterless_words``, ``n_exclamations``, ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Each row is evaluated independently, so there is no shuffle, streaming DataFrames are supported, and
    duplicate rows and null ids are preserved. A null or empty text has counts of zero. A text of n words
    takes O(n log n) time.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failed_rules).alias("broken_rules")
        )

    result = bind(text_counts(coalesce("text", lit("")), stop_words), evaluate_rules)
    return docs.select("doc_id", result.alias("verdict")).selectExpr(
        "doc_id",
        "verdict.counts.*",
        "verdict.broken_rules",
        "size(verdict.broken_rules) = 0 AS kept",
    )
