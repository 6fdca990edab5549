"""Loaders, filters and transformations shared across jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tractile.operators import census, counts, shape_join
from tractile.operators.counts import REPORTING_YEARS
from tractile.sources.documents import write_documents
from tractile.sources.inputs import BOUNDARY_LAYERS, InputTables
from tractile.workspace import materialize

# County code of the metropolitan county in each state.
METRO_COUNTY = "025"
# A block group belongs to a council district that covers strictly more than this percentage of its area.
CITY_MIN_PCT = 20.0
# Mean annual rates (filings per 100 renter households) strictly above this threshold are flagged as high.
HIGH_RATE_THRESHOLD = 3

# Path of a county's document, relative to the export directory.
COUNTY_PATH_SQL = "concat(statefp, '/', countyfp)"
HOUSING_COLUMNS = (*census.TENURE_COLUMNS, "vacant_count", "median_rent")


def filter_by_county(
    areas: DataFrame, state: str | None, county: str | None
) -> DataFrame:
    """Filter areas by optional state and county codes. A county code alone matches in every state."""
    for column, code in zip(census.COUNTY_KEY, (state, county)):
        areas = areas if code is None else areas.filter(col(column) == code)
    return areas


def load_county_block_groups(
    inputs: InputTables, county: str, state: str | None = None
) -> DataFrame:
    """Load the block groups matching a county code, optionally restricted to one state."""
    return filter_by_county(inputs["block_groups"], state, county)


def load_city_block_groups(
    inputs: InputTables, min_pct: float = CITY_MIN_PCT
) -> DataFrame:
    """Load the block groups that belong to any council district. Overlap is not summed across districts."""
    return shape_join.filter_areas_by_overlap(
        inputs["block_groups"], inputs["council_districts"], min_pct
    )


def load_boundary_layers(
    inputs: InputTables, layer_names: Sequence[str] = BOUNDARY_LAYERS
) -> DataFrame:
    """Union the given boundary tables into one DataFrame of ``layer``, ``gid`` and ``geom``."""
    return reduce(
        DataFrame.union,
        (
            inputs[name].selectExpr(f"'{name}' AS layer", "gid", "geom")
            for name in layer_names
        ),
    )


def with_census(
    inputs: InputTables,
    areas: DataFrame,
    columns: Sequence[str] = census.TENURE_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Join the given census ``columns`` to block groups."""
    return census.join_census(
        areas, inputs["tracts"], inputs["housing_census"], columns, how
    )


def with_census_and_filings(
    inputs: InputTables,
    areas: DataFrame,
    years: range,
    columns: Sequence[str] = census.TENURE_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Join the given census ``columns`` and ``yearly``, the filing counts per year, to block groups."""
    yearly_counts = counts.count_filings_by_year(areas, inputs["eviction_cases"], years)
    return counts.join_yearly_counts(
        with_census(inputs, areas, columns, how), yearly_counts, years
    )


def load_areas_with_renters(
    inputs: InputTables, years: range = REPORTING_YEARS
) -> DataFrame:
    """Load the block groups with a defined filing rate: those with a geometry and renter households.

    Adds the census columns, ``yearly`` filing counts, their total ``n``, the mean annual ``rate`` per 100
    renter households, and ``is_high``, which is evaluated with integer arithmetic.
    """
    areas = with_census_and_filings(
        inputs,
        inputs["block_groups"].filter("geom IS NOT NULL"),
        years,
        HOUSING_COLUMNS,
    )
    return areas.filter("renter_count > 0").selectExpr(
        "*",
        f"{' + '.join(f'yearly[{i}]' for i in range(len(years)))} AS n",
        f"100 * n / ({len(years)} * renter_count) AS rate",
        f"100 * n > {HIGH_RATE_THRESHOLD * len(years)} * renter_count AS is_high",
    )


def build_adjacency_edges(areas: DataFrame) -> DataFrame:
    """Return one undirected edge (gids ``a`` and ``b``) per pair of areas that share at least one point."""
    return shape_join.find_neighbouring_pairs(areas, measured=False).selectExpr(
        "gid_a AS a", "gid_b AS b"
    )


def publish_feature_collections(
    features: DataFrame,
    output_dir: str,
    path_sql: str,
    also_empty: DataFrame | None = None,
) -> DataFrame:
    """Write one FeatureCollection per value of ``path_sql`` and return the features, materialized to avoid recomputation.

    Rows in ``also_empty`` produce a document even if they have no features.
    """
    features = materialize(features)
    document_rows = (
        features
        if also_empty is None
        else features.unionByName(also_empty, allowMissingColumns=True)
    )
    write_documents(document_rows, output_dir, path_sql)
    return features
