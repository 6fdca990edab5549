"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its result
is checkpointed to shared storage, so losing an executor never triggers recomputation of an earlier stage.
Every stage except the last preserves its input columns, and every stage returns no rows for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, length

from tractile.llm.corpus import unique_column_name, read_table
from tractile.llm.decontamination import drop_contaminated
from tractile.llm.jobs import END_OF_DOCUMENT, SEQUENCE_LENGTH, default_tokenizer_file
from tractile.llm.language_id import drop_unidentified, train_language_model
from tractile.llm.near_duplicates import drop_near_duplicates
from tractile.llm.packing import pack_pieces
from tractile.llm.secret_scan import redact_secrets
from tractile.llm.tokenization import split_into_pieces
from tractile.workspace import IterationCheckpointer, get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including null and empty texts."""
    return drop_unidentified(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row with the lowest ID per near-duplicate group. Null IDs and empty texts are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials and adjust ``n_chars`` by the length change. All rows and nulls are preserved."""
    length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_secrets(docs.withColumn(length_col, length("text")))
    return redacted_df.withColumn(
        "n_chars", expr(f"n_chars + coalesce(length(text) - {length_col}, 0)")
    ).drop(length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces and assign their sequence positions. Null or empty text yields only the end token."""
    pieces_df = split_into_pieces(
        docs, default_tokenizer_file(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_pieces(pieces_df, SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, stage in PIPELINE_STAGES:
        docs, metrics = checkpointer.advance(
            stage(spark, docs, sf_dir), n_rows=count("*")
        )
        logging.getLogger(__name__).info("%s left %d rows", name, metrics["n_rows"])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    run(get_session(), options.corpus).write.parquet(options.output)
