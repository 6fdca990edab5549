"""Helpers for generating synthetic text and small test DataFrames."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractile.llm.corpus import SCHEMAS

SYLLABLES = {
    "en": "th er on an re he in ed nd ha wh ing".split(),
    "de": "sch ung keit ein ge ach lich ü ö pf tz ver".split(),
    "es": "ción os ado ñ que ll rr ue í ja ez mente".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to".split(),
    "de": "der und von mit".split(),
    "es": "el de y los".split(),
}

# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMN_NAMES = "key row hash start end label score kept length ids sketch digest spans findings tokens host index".split()


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no long passages in common."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = (
            rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.25 else synthetic_word
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.1))
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_df(spark, rows: list, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, rows: list) -> DataFrame:
    """Create a documents DataFrame from tuples or texts (IDs start at 0), adding columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    conflicting_cols = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", *conflicting_cols
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def run_sql(sql: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return pa.table(conn.sql(sql))
