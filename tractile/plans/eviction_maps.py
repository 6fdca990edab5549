"""Map-ready exports of tenure and yearly eviction filings per block group."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tractile.functions import geojson, geometry, rates, text
from tractile.operators import counts, repair
from tractile.operators.census import COUNTY_KEY, TENURE_COLUMNS
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.simplify import simplify
from tractile.plans.common import (
    CITY_MIN_PCT,
    COUNTY_PATH_SQL,
    METRO_COUNTY,
    load_city_block_groups,
    load_county_block_groups,
    filter_by_county,
    with_census,
    with_census_and_filings,
)
from tractile.sources.documents import FEATURE_COLLECTION, RECORD_ARRAY, write_documents
from tractile.sources.files import Folder, encode_file_name, list_files
from tractile.sources.inputs import InputTables, read_table_or_parquet
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path

# The map client's region label and the id prefixes of its two layers.
REGION = "Block Group"
TENURE_PREFIX, EVICTION_PREFIX = "d_", "e_"
# The atlas is published in batches of states to limit the work lost if a run is interrupted.
AREAS_PER_BATCH = 5_000_000
# Sort polygons before points.
MAP_ORDER = "section, id"

_YEARLY_FIELDS = (
    "filing_year",
    "id",
    "geog_name",
    "n_filings",
    "filing_rate",
    *TENURE_COLUMNS,
)
_RECORD_ORDER = "id, gid, filing_year"
_TENURE_FIELDS = (*TENURE_COLUMNS, "n_households", "renter_rate")


def _build_yearly_records(
    inputs: InputTables, areas: DataFrame, years: range
) -> DataFrame:
    """Return one row per year for each area with census data, with ``geog_name``, ``centre`` and ``n_filings``."""
    enriched = areas.withColumns(
        {"geog_name": text.block_group_name(), "centre": geometry.centroid()}
    )
    return counts.explode_yearly_counts(
        with_census_and_filings(inputs, enriched, years), years
    )


def build_panel_records(
    inputs: InputTables,
    panel: DataFrame,
    state: str | None = None,
    county: str | None = None,
) -> DataFrame:
    """Build yearly filing records from a panel, using the panel's own names and geometries.

    ``gid``, numeric or string, is the join key to the block group, which supplies the county and census columns.
    """
    areas = with_census(inputs, filter_by_county(inputs["block_groups"], state, county))
    areas = areas.selectExpr(
        "string(gid) AS member", "gid", *COUNTY_KEY, *TENURE_COLUMNS
    )
    records = (
        panel.withColumn("member", expr("string(gid)"))
        .drop("gid", *COUNTY_KEY, *TENURE_COLUMNS)
        .join(areas, "member")
    )
    records = records.withColumns(
        {"geog_name": col("block_group_name"), "centre": geometry.centroid()}
    )
    return counts.count_panel_filings(materialize(records), inputs["eviction_cases"])


def _with_id_and_rate(records: DataFrame, places: int) -> DataFrame:
    return records.withColumns(
        {
            "id": expr("concat(filing_year, geog_name)"),
            "filing_rate": rates.filing_rate(places=places),
        }
    )


def export_points(records: DataFrame, folder: str) -> DataFrame:
    """Write yearly records as GeoJSON points with whole-number rates, one document per state, and return them."""
    labels = {
        "filing_year": expr("string(filing_year)"),
        "geog_name": expr(f"concat('{REGION} ', geog_name)"),
    }
    records = _with_id_and_rate(records, places=0).withColumns(labels)
    records = materialize(
        records.selectExpr("gid", *_YEARLY_FIELDS, "centre.*", "statefp")
    )
    feature_cols = {
        "geometry": geojson.point_to_geojson(),
        "properties": geojson.record_to_json(_YEARLY_FIELDS),
    }
    features = records.withColumns(feature_cols).withColumn(
        "feature", geojson.feature_to_geojson("id", *feature_cols)
    )
    write_documents(features, folder, "statefp", order=_RECORD_ORDER)
    return records.drop("statefp")


def export_records(records: DataFrame, folder: str) -> DataFrame:
    """Write yearly records as one JSON array per county, with rates to two decimal places, and return them."""
    records = materialize(
        _with_id_and_rate(records, places=2).selectExpr(
            "gid", *_YEARLY_FIELDS, *COUNTY_KEY
        )
    )
    serialized = records.withColumn("record", geojson.record_to_json(_YEARLY_FIELDS))
    write_documents(
        serialized,
        folder,
        COUNTY_PATH_SQL,
        item="record",
        order=_RECORD_ORDER,
        envelope=RECORD_ARRAY,
    )
    return records.drop(*COUNTY_KEY)


def eviction_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    county: str = METRO_COUNTY,
    years: range = REPORTING_YEARS,
    state: str | None = None,
    panel: str | None = None,
) -> DataFrame:
    """Export one GeoJSON point per block group and year for a county, with its filing count and whole-number rate.

    The point is the block group's centroid. Writes one document per state. If ``panel`` gives the path of
    a stored panel, its rows for the county are used instead of the block groups and ``years``.
    """
    inputs = InputTables(spark, data_dir)
    if panel:
        records = build_panel_records(
            inputs, read_table_or_parquet(spark, panel), state, county
        )
    else:
        records = _build_yearly_records(
            inputs, load_county_block_groups(inputs, county, state), years
        )
    return export_points(records, output or new_scratch_path(spark, "eviction_points"))


def eviction_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = REPORTING_YEARS,
    min_pct: float = CITY_MIN_PCT,
    panel: str | None = None,
) -> DataFrame:
    """Export yearly filing counts and two-decimal rates for city block groups as one JSON array per county.

    If ``panel`` gives the path of a stored panel, its rows are used instead of the city block groups and ``years``.
    """
    inputs = InputTables(spark, data_dir)
    if panel:
        records = build_panel_records(inputs, read_table_or_parquet(spark, panel))
    else:
        records = _build_yearly_records(
            inputs, materialize(load_city_block_groups(inputs, min_pct)), years
        )
    return export_records(
        records, output or new_scratch_path(spark, "eviction_records")
    )


def build_map_features(
    areas: DataFrame, years: range = REPORTING_YEARS, keep_valid: bool = False
) -> DataFrame:
    """Build two features per block group from its household counts and ``yearly`` filings.

    The tenure feature (``section`` 0) has the geometry, simplified and then snapped. The eviction
    feature (``section`` 1) has the centroid of the original geometry and the yearly metrics.
    """
    simplified = simplify(areas.withColumn("centre", geometry.centroid()))
    enriched = repair.prepare_for_snapping(simplified, keep_valid).select(
        "gid",
        *COUNTY_KEY,
        *TENURE_COLUMNS,
        "centre.*",
        text.block_group_name().alias("name"),
        rates.n_households().alias("n_households"),
        rates.renter_rate().alias("renter_rate"),
        geometry.snapped().alias("geom"),
        rates.yearly_metrics(years).alias("evictions"),
    )
    exploded = enriched.selectExpr(
        "*",
        f"posexplode(array('{TENURE_PREFIX}', '{EVICTION_PREFIX}')) AS (section, prefix)",
    )
    exploded = exploded.selectExpr(
        "gid",
        *COUNTY_KEY,
        "section",
        "concat(prefix, name) AS id",
        f"'{REGION}' AS region",
        *(
            f"IF(section = 0, {name}, NULL) AS {name}"
            for name in (*_TENURE_FIELDS, "geom")
        ),
        *(
            f"IF(section = 1, {name}, NULL) AS {name}"
            for name in ("x", "y", "evictions")
        ),
    )
    tenure_json, eviction_json = (
        geojson.record_to_json(["id", "region", *fields])
        for fields in (_TENURE_FIELDS, ["evictions"])
    )
    json_cols = {
        "geometry": coalesce(geojson.shape_to_geojson(), geojson.point_to_geojson()),
        "properties": when(expr("section = 0"), tenure_json).otherwise(eviction_json),
        "evictions": geojson.record_to_json("evictions"),
    }
    features = exploded.withColumns(json_cols).withColumn(
        "feature", geojson.feature_to_geojson("id", "geometry", "properties")
    )
    return features.drop("geom", "properties")


def block_group_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    county: str = METRO_COUNTY,
    years: range = REPORTING_YEARS,
    state: str | None = None,
    keep_valid: bool = False,
) -> DataFrame:
    """Export a county's combined map: a tenure polygon and an eviction point per inhabited block group.

    Writes one document per state, with all polygons before all points. ``keep_valid`` repairs
    geometries that snapping would make invalid.
    """
    inputs = InputTables(spark, data_dir)
    areas = with_census_and_filings(
        inputs, load_county_block_groups(inputs, county, state), years
    ).filter(rates.is_inhabited())
    features = materialize(build_map_features(areas, years, keep_valid))
    write_documents(
        features,
        output or new_scratch_path(spark, "block_group_map"),
        "statefp",
        order=MAP_ORDER,
    )
    return features.selectExpr(
        "gid", "id", "region", *_TENURE_FIELDS, "x", "y", "evictions", "geometry"
    )


def _batch_states(areas: DataFrame) -> list[list[str]]:
    """Collect the state codes (at most 100) and group them into batches of about ``AREAS_PER_BATCH`` areas."""
    batches, running_total = defaultdict(list), 0
    for state, n_areas in sorted(areas.groupBy("statefp").count().collect()):
        batches[running_total // AREAS_PER_BATCH].append(state)
        running_total += n_areas
    return list(batches.values())


def county_map_atlas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = REPORTING_YEARS,
    keep_valid: bool = False,
) -> DataFrame:
    """Publish the combined map of every county under ``output/maps``, and return their index.

    Documents are written atomically, so any that exist are complete: rerunning an interrupted job with
    the same ``output`` builds only the missing counties. The index is stored in ``output/index``.
    """
    inputs = InputTables(spark, data_dir)
    output = output or new_scratch_path(spark, "county_map_atlas")
    areas = with_census_and_filings(inputs, inputs["block_groups"], years).filter(
        rates.is_inhabited()
    )
    areas = materialize(areas.drop("geoid", "namelsad"))

    pending_areas = areas
    if Folder(spark, output).exists("maps"):
        existing_paths = list_files(spark, f"{output}/maps").select("path")
        areas_with_path = areas.withColumn(
            "path", encode_file_name(COUNTY_PATH_SQL, FEATURE_COLLECTION.ending)
        )
        pending_areas = materialize(
            areas_with_path.join(existing_paths, "path", "left_anti")
        )
    for states in _batch_states(pending_areas):
        features = build_map_features(
            pending_areas.filter(col("statefp").isin(states)), years, keep_valid
        )
        features = materialize(
            features.selectExpr(*COUNTY_KEY, "section", "id", "feature")
        )
        write_documents(features, f"{output}/maps", COUNTY_PATH_SQL, order=MAP_ORDER)

    max_rate_sql = (
        f"array_max(transform(yearly, n -> {rates.filing_rate_sql('n', places=0)}))"
    )
    index = Table(spark, f"{output}/index")
    index.overwrite(
        areas.groupBy(*COUNTY_KEY).agg(
            expr("2 * count(*) AS n_features"),
            coalesce(F.sum(rates.n_households()), lit(0)).alias("n_households"),
            expr("sum(aggregate(yearly, 0L, (total, n) -> total + n)) AS n_filings"),
            expr(f"max({max_rate_sql}) AS max_filing_rate"),
        )
    )
    return index.read()
