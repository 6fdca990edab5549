"""Published rate metrics. Filing rates round half up; renter rates round half to even."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def filing_rate_sql(
    filings: str = "n_filings", renters: str = "renter_count", places: int = 2
) -> str:
    """Build the SQL for :func:`filing_rate`, for use inside a larger expression."""
    scaled_rate = f"({200 * 10**places}L * {filings} + {renters}) DIV (2 * {renters})"
    rate = f"IF({filings} = 0 OR {renters} = 0, 0L, {scaled_rate})"
    return (
        f"CAST({rate} * {10**-places:.{places}f}BD AS decimal(18, {places}))"
        if places
        else rate
    )


def filing_rate(
    filings: str = "n_filings", renters: str = "renter_count", places: int = 2
) -> Column:
    """Compute filings per 100 renter households, as an integer if ``places`` is 0 and a decimal otherwise.

    Returns 0 if either count is 0, otherwise null if the renter count is null. The rate may exceed 100.
    Uses integer division because with doubles 23 out of 160 rounds to 14.37 instead of 14.38.
    """
    return expr(filing_rate_sql(filings, renters, places))


def yearly_metrics(
    years: range, yearly_filings: str = "yearly", renters: str = "renter_count"
) -> Column:
    """Convert an array of yearly filings to a map from year string to ``n_filings`` and integer ``filing_rate``."""
    metrics = f"named_struct('n_filings', n, 'filing_rate', {filing_rate_sql('n', renters, places=0)})"
    return expr(
        f"map_from_entries(transform({yearly_filings}, (n, i) -> struct(string(i + {years[0]}), {metrics})))"
    )


def n_households(owners: str = "owner_count", renters: str = "renter_count") -> Column:
    """Return the sum of owner and renter households, or null if either count is null."""
    return expr(f"{owners} + {renters}")


def is_inhabited(owners: str = "owner_count", renters: str = "renter_count") -> Column:
    """Return true if either household count is positive, even if the other is null."""
    return expr(f"{owners} > 0 OR {renters} > 0")


def renter_rate_sql(owners: str = "owner_count", renters: str = "renter_count") -> str:
    """Build the SQL for :func:`renter_rate`, for use inside a larger expression."""
    percentage = f"bigint(rint({renters} / ({owners} + {renters}) * 100))"
    return f"IF(0 IN ({owners}, {renters}), IF({renters} > 0, 100L, 0L), {percentage})"


def renter_rate(owners: str = "owner_count", renters: str = "renter_count") -> Column:
    """Compute renters as an integer percentage of households.

    Divides before scaling, in double precision, so 23 out of 40 gives 57 and 1 out of 8 gives 12.
    If either count is zero, the rate is 0 or 100 even when the other count is null.
    """
    return expr(renter_rate_sql(owners, renters))


def renter_share(owners: str = "owner_count", renters: str = "renter_count") -> Column:
    """Compute renters as an unrounded fraction of households, or null if the total is zero or null."""
    return expr(f"try_divide({renters}, {owners} + {renters})")
