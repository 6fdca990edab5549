"""Secret scanning that uses corpus-wide ownership counts to distinguish live credentials from examples.

Regex detectors find candidates. A value shared by many unrelated owners is treated as a documentation
example regardless of its entropy; a value with a single owner is probably a real credential. Values are
compared by hash, and extracted plaintext values are never stored or shuffled separately from their text.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tractile.llm.corpus import unique_column_name, row_key
from tractile.llm.texts import SOURCE_ROW, Columns, map_texts
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.skew import LookupTable
from tractile.workspace import materialize_as_parquet

Span = tuple[int, int]

REDACTED = "[REDACTED]"
MIN_BITS_PER_CHARACTER = 2.0

_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|password|redacted|your[_-]|xxxx",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Detector:
    """Extracts the last group (or whole match) of each leftmost match of ``pattern``, if it passes ``accepts``.

    The pattern must be valid for both Python and RE2. Findings of a ``base`` detector are always reported.
    Other findings are reported only if they look live and are not examples. A base finding spans the
    whole match, such as a variable name and its assigned value; other findings span only the value.
    """

    kind: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    base: bool = False

    def spans(self, text: str) -> Iterator[tuple[Span, Span]]:
        """Yield the finding span and the value span of each accepted match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if self.accepts(match[match.re.groups]):
                yield match.span(0 if self.base else match.re.groups), match.span(
                    match.re.groups
                )


def _passes_luhn_check(number: str) -> bool:
    """Check whether a payment card number has a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _is_high_entropy(value: str) -> bool:
    return (
        all(re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]"))
        and _entropy(value) >= 4.2
    )


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", "[0-9a-f]{24,}", base=True),
    # Documented token prefixes of well-known services.
    Detector(
        "service", r"\b(?:gh[opsu]_|glpat-|xox[abps]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    Detector("address", r"://[^\s/:@]+:([^\s/@]{6,})@"),
    Detector("card", r"\b[3-6][0-9]{14,15}\b", _passes_luhn_check),
    Detector("random", "[A-Za-z0-9+/_-]{32,}", _is_high_entropy),
)


@dataclass(frozen=True)
class ExampleThresholds:
    """The minimum owner and repository counts that a value must both reach to be classified as an example."""

    owners: int = 3
    repositories: int = 5


def _detect_candidates(texts: pa.Array) -> Columns:
    """Return candidates from all detectors. A much cheaper RE2 prefilter first skips texts with no match."""
    candidates, seen_spans = [], set()
    for detector_idx, detector in enumerate(DETECTORS):
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).tolist():
            text = texts[row_idx].as_py()
            for span, (start, end) in detector.spans(text):
                if detector.base or (row_idx, start, end) not in seen_spans:
                    seen_spans.add((row_idx, start, end))
                    value = text[start:end]
                    looks_live = _entropy(
                        value
                    ) >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(
                        value
                    )
                    digest = hashlib.sha256(value.encode()).digest()[:16]
                    candidates.append(
                        (row_idx, *span, start, end, detector_idx, digest, looks_live)
                    )
    column_types = {
        SOURCE_ROW: "int64",
        "start": "int64",
        "end": "int64",
        "value_start": "int64",
        "value_end": "int64",
        "detector": "int32",
        "hash": "binary",
        "looks_live": "bool",
    }
    return {
        name: pa.array([row[i] for row in candidates], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }


def _classify_findings(
    docs: DataFrame, owner_col: str, repo_col: str, thresholds: ExampleThresholds
) -> DataFrame:
    """Return one row per finding, with its document ``key`` and the classification of its value in ``verdict``."""
    keyed_docs = docs.select(
        row_key().alias("key"),
        docs[owner_col].alias("owner"),
        docs[repo_col].alias("repository"),
        "text",
    )
    span_schema = "start bigint, end bigint, value_start bigint, value_end bigint"
    added_schema = f"{span_schema}, detector int, hash binary, looks_live boolean"
    candidates = materialize_as_parquet(
        map_texts(
            keyed_docs,
            _detect_candidates,
            added_schema,
            keep=["key", "owner", "repository"],
        )
    )

    # Each step is partially aggregated before its shuffle, so a hot key never sends all its rows to one task.
    repo_counts = (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    ownership = repo_counts.groupBy("hash").agg(
        expr("count(*) AS n_owners"), expr("sum(count) AS n_repositories")
    )
    verdict_sql = f"""CASE
        WHEN n_owners >= {thresholds.owners} AND n_repositories >= {thresholds.repositories} THEN 'example'
        WHEN NOT looks_live THEN 'placeholder'
        WHEN n_owners = 1 THEN 'live'
        ELSE 'shared' END"""
    classified = (
        LookupTable(ownership, ["hash"])
        .join(candidates)
        .withColumns(
            {
                "verdict": expr(verdict_sql),
                "kind": lit([detector.kind for detector in DETECTORS])[col("detector")],
                "base": lit([detector.base for detector in DETECTORS])[col("detector")],
            }
        )
    )
    return classified.filter("base OR verdict IN ('live', 'shared')")


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start and then ``DETECTORS`` order.

    A finding has its ``kind``, the ``start`` and exclusive ``end`` of its span in code points, whether a
    ``base`` detector found it, the value's ``n_owners`` and ``n_repositories`` in the corpus, and a ``verdict``:

    - 'example' if the value meets both ``thresholds``;
    - 'placeholder' if it has low entropy or contains a placeholder keyword;
    - 'live' if it has exactly one owner, in any number of repositories, and 'shared' otherwise.

    A null in ``owner_col`` or ``repo_col`` counts as just one additional owner or repository, so that
    missing data never causes a credential to be classified as an example. Duplicate rows do not affect the
    counts and are preserved, as are rows with a null id. A null or empty text has no findings.
    """
    finding_sql = (
        "struct(kind, start, end, base, verdict, n_owners, n_repositories) AS finding"
    )
    sorted_findings = expr(
        f"sort_array(collect_set(struct(start, detector, {finding_sql}))).finding AS findings"
    )
    findings_lookup = LookupTable(
        _classify_findings(docs, owner_col, repo_col, thresholds)
        .groupBy("key")
        .agg(sorted_findings),
        ["key"],
    )
    return findings_lookup.join(docs.select(row_key().alias("key")), "left").selectExpr(
        "key.doc_id", "coalesce(findings, array()) AS findings"
    )


def _redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    has_findings = findings.is_valid()
    redacted = []
    for text, spans in zip(
        texts.filter(has_findings).to_pylist(), findings.drop_null().to_pylist()
    ):
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], REDACTED]
            cursor = max(cursor, span["end"])
        redacted.append("".join([*parts, text[cursor:]]))
    return pc.replace_with_mask(texts, has_findings, pa.array(redacted, texts.type))


def redact_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Redact the live and shared findings of :func:`scan_secrets` in ``text``, preserving all rows and columns.

    Only the values are replaced, and overlapping spans are merged into one marker. Examples and
    placeholders are left intact because documentation needs them.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    secrets = _classify_findings(docs, owner_col, repo_col, thresholds).filter(
        "verdict IN ('live', 'shared')"
    )
    value_spans = expr(
        f"sort_array(collect_set(struct(value_start AS start, value_end AS end))) AS {spans_col}"
    )
    spans_by_doc = secrets.groupBy(col("key").alias(key_col)).agg(value_spans)
    joined = LookupTable(spans_by_doc, [key_col]).join(
        docs.withColumn(key_col, row_key()), "left"
    )
    return joined.withColumn(
        "text", apply_arrow_udf(_redact, "string", "text", spans_col)
    ).drop(key_col, spans_col)
