"""Join block groups to census household counts using a tract crosswalk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

COUNTY_KEY = ("statefp", "countyfp")
TRACT_KEY = (*COUNTY_KEY, "tractce")
BLOCK_GROUP_KEY = (*TRACT_KEY, "blkgrpce")
TENURE_COLUMNS = ("owner_count", "renter_count")


def resolve_census_keys(tracts: DataFrame, housing: DataFrame) -> DataFrame:
    """Add the block group join keys ``tractce`` and ``blkgrpce`` to the census rows.

    The census identifies a tract by its display number and a block group by an integer. Both are matched
    as exact strings within the county, so '17.1' does not match '17.10'.
    """
    tract_codes = tracts.selectExpr(*TRACT_KEY, "name AS tract")
    return housing.join(tract_codes, [*COUNTY_KEY, "tract"]).selectExpr(
        "*", "string(block_group) AS blkgrpce"
    )


def join_census(
    block_groups: DataFrame,
    tracts: DataFrame,
    housing: DataFrame,
    columns: Sequence[str] = TENURE_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Join the census ``columns`` to each block group; ``how="left"`` keeps unmatched block groups."""
    census = resolve_census_keys(tracts, housing).selectExpr(*BLOCK_GROUP_KEY, *columns)
    return block_groups.join(census, list(BLOCK_GROUP_KEY), how)
