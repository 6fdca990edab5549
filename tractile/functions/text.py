"""Helpers for identifiers, free-form text and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a data-derived column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def block_group_name(tract: str = "tractce", block_group: str = "blkgrpce") -> Column:
    """Strip the tract code's leading zeros and append the block group digit. Unique only within a county."""
    return expr(f"concat(trim(LEADING '0' FROM {tract}), {block_group})")


def block_group_id(tract: str = "tractce", block_group: str = "blkgrpce") -> Column:
    """Like :func:`block_group_name`, but strip zeros after concatenating, so all-zero codes return ''."""
    return expr(f"trim(LEADING '0' FROM concat({tract}, {block_group}))")


def normalize_text(text: str) -> Column:
    """Lowercase the text, collapse ASCII whitespace to single spaces and trim. Blank values become null."""
    return expr(
        rf"nullif(trim(regexp_replace(lower({text}), r'\s{{2,}}|[\t-\r]', ' ')), '')"
    )


def words(text: str) -> Column:
    """Tokenize on ASCII whitespace without normalizing the tokens."""
    return expr(rf"regexp_extract_all({text}, r'\S+', 0)")


def extract_zip_code(address: str) -> Column:
    """Extract and uppercase the trailing ZIP code (a letter or digit, then four digits). Null if absent."""
    reversed_zip = (
        rf"regexp_extract(reverse({address}), r'^\s*+([0-9]{{4}}\S)(?!\S)', 1)"
    )
    return expr(
        f"regexp_substr(upper(reverse({reversed_zip})), '^[A-Z0-9][0-9]{{4}}$')"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def in_years(date: str, years: range) -> Column:
    """Check whether a date falls in a range of calendar years. Supports Parquet predicate pushdown."""
    if years.step != 1 or not years:
        raise ValueError(f"years must be consecutive and not empty, got {years}")
    return expr(
        f"{date} >= DATE '{years[0]:04d}-01-01' AND {date} <= DATE '{years[-1]:04d}-12-31'"
    )
