"""Read and write court filings as CSV files (RFC 4180) that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "case_id bigint, defendant_address string, x double, y double, filing_date date, "
    "court_county string, plaintiff string, received_at timestamp"
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
# nullValue is set to a sentinel that never occurs in the data.
_NULL_SENTINEL = "\x00null\x00"


def write_filing_files(filings: DataFrame, folder: str) -> None:
    """Append filings to a folder as CSV files with the columns of ``SCHEMA``."""
    options = _CSV_OPTIONS | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    filings.write.mode("append").options(**options).csv(folder)


def stream_filing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV files in a folder. Rows that do not match ``SCHEMA`` keep their raw text in ``unparsed``."""
    reader = spark.readStream.schema(f"{SCHEMA}, unparsed string").options(
        **_CSV_OPTIONS
    )
    return reader.csv(
        folder,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        columnNameOfCorruptRecord="unparsed",
    )
