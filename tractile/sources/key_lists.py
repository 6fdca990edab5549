"""Area requests: lists of whitespace-separated keys, one list per ``path``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tractile.functions import text
from tractile.sources.files import read_binary_files

# Lookup table and key column for each type of key list.
KEY_COLUMNS = {"state": ("state_areas", "stusps"), "zip": ("zip_areas", "zcta5ce20")}


def read_key_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the relative ``path`` and text ``content`` of every file under a folder."""
    return read_binary_files(spark, folder).selectExpr(
        "path", "make_valid_utf8(string(content)) AS content"
    )


def create_key_request(
    spark: SparkSession, keys: Sequence[str], path: str = "selection"
) -> DataFrame:
    """Create a single-row request DataFrame from the given keys."""
    return spark.range(1, numPartitions=1).select(
        lit(path).alias("path"), lit(" ".join(keys)).alias("content")
    )


def parse_request_keys(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct ``area_key``, with its occurrence count in ``n_listed``.

    Keys are treated as literals: case, leading zeros, commas and quotes are all preserved.
    """
    request_columns = [name for name in requests.columns if name != "content"]
    keys = requests.select(
        *request_columns, explode(text.words("content")).alias("area_key")
    )
    return keys.groupBy(*request_columns, "area_key").agg(expr("count(*) AS n_listed"))
