"""Jobs that run each operator with production settings on the full tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, expr, lit

from tractile.llm import web
from tractile.llm.chunk_dedup import remove_repeated_passages
from tractile.llm.corpus import read_table
from tractile.llm.decontamination import find_contamination
from tractile.llm.language_id import identify_languages, train_language_model
from tractile.llm.near_duplicates import find_near_duplicates
from tractile.llm.packing import pack_pieces
from tractile.llm.quality_model import score_quality, train_quality_model
from tractile.llm.quality_rules import BASE_RULES, apply_rules
from tractile.llm.secret_scan import scan_secrets
from tractile.llm.tokenization import split_into_pieces
from tractile.llm.toxicity import score_toxicity, train_toxicity_model

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
DECISION_THRESHOLD = 0.7


def default_tokenizer_file() -> str:
    """Return the path to the word-level BPE vocabulary, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, either verbatim or with substituted values."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs,
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing long passages that appear earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and rule violations. ``base_failed`` flags the most severe violations."""
    report = apply_rules(read_table(spark, data_dir, "documents"))
    report = report.withColumn(
        "base_failed",
        arrays_overlap("broken_rules", lit([rule.name for rule in BASE_RULES])),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *leading_cols, *(name for name in report.columns if name not in leading_cols)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label).alias("label"))
    )


def _with_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        *scores.drop("doc_id", "score").columns,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. A quarter of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _with_predictions(score_quality(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score every document. A third of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _with_predictions(score_toxicity(docs, model), held_out)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate secrets, treating each document as a repository and its source as the owner.

    ``spans`` lists all findings as 'kind:start:end'. ``base_sha256`` hashes the same list for the base
    detectors only. It depends only on the text, so it is comparable across runs.
    """

    def build_spans_sql(condition: str) -> str:
        spans = f"transform(filter(findings, f -> {condition}), f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    def build_count_sql(field: str, value: str) -> str:
        return (
            f"bigint(size(filter(findings, f -> f.{field} = '{value}'))) AS n_{value}"
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(build_count_sql("kind", kind) for kind in ("assign", "access", "hex")),
        f"sha2({build_spans_sql('f.base')}, 256) AS base_sha256",
        f"{build_spans_sql('true')} AS spans",
        *(
            build_count_sql("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    Pages use their declared language and URL host as additional signals; documents use their source.
    """
    docs = read_table(spark, data_dir, "documents")
    html = col("html")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web.extract_visible_text(html).alias("text"),
        web.extract_host(col("url")).alias("host"),
        web.extract_declared_language(html).alias("declared"),
    )
    texts = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(
        texts, train_language_model(docs), keep=["doc_id", "page_id"]
    )
