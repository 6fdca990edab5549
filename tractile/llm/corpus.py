"""Corpus table schemas, and helpers for referencing documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{data_dir.rstrip('/')}/{table}.parquet"
    )


def row_key() -> Column:
    """Return a non-null join key that identifies a row by its ``doc_id`` and a hash of its ``text``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_per_label`` documents for each of the labels 0 and 1.

    The result has ``doc_id``, ``text``, ``label`` and ``weight``, the number of documents each sampled one
    represents. Sampling uses a hash of the id, so it is deterministic. Null labels are ignored, and a
    document with both labels counts as 1.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(expr("int(max(label)) AS label"))
    label_counts = dict(doc_labels.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        sampled = (
            doc_labels.filter(f"label = {label}")
            .orderBy(xxhash64("doc_id"))
            .limit(max_per_label)
        )
        return sampled.withColumn(
            "weight", lit(max(1.0, label_counts.get(label, 0) / max_per_label))
        )

    return docs.select("doc_id", "text").join(
        broadcast(sample_label(0).union(sample_label(1))), "doc_id"
    )
