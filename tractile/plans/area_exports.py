"""GeoJSON exports of areas selected by key, county, ZIP code or council district.

Each job writes its documents under ``output`` (by default, a new shared scratch directory) and
returns one row per feature written. A county code matches in every state unless ``state`` is also
given. Snapping can produce invalid geometries unless ``keep_valid`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tractile.functions import geometry, text
from tractile.operators import census, repair, shape_join, skew
from tractile.operators.features import with_feature
from tractile.operators.simplify import MAP_TOLERANCE, simplify
from tractile.plans.common import (
    CITY_MIN_PCT,
    COUNTY_PATH_SQL,
    METRO_COUNTY,
    load_city_block_groups,
    load_county_block_groups,
    publish_feature_collections,
)
from tractile.sources import key_lists
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize, new_scratch_path, spread

_FEATURE_COLUMNS = ("n_vertices", "area", "feature")


def _load_export_requests(
    inputs: InputTables, layer: str, keys: Sequence[str] | None, key_files: str | None
) -> DataFrame:
    """Load requests from ``keys``, ``key_files`` or the layer's rows in the input table, in that order of precedence."""
    if keys is not None:
        return key_lists.create_key_request(inputs.spark, keys)
    if key_files is not None:
        return key_lists.read_key_files(inputs.spark, key_files)
    return (
        inputs["key_files"].filter(f"layer = '{layer}'").selectExpr("path", "content")
    )


def _build_request_features(
    requested_keys: DataFrame,
    areas: DataFrame,
    join_key: str,
    properties: Sequence[str],
    output_geom: Column | None = None,
    keep_valid: bool = False,
) -> DataFrame:
    """Return one feature per request and requested area. Each area is serialized once across all requests."""
    requested_keys = materialize(requested_keys)
    requested_areas = repair.prepare_for_snapping(
        spread(areas.join(requested_keys, join_key, "left_semi"), join_key), keep_valid
    )
    features = with_feature(requested_areas, properties, output_geom).drop("geom")
    return skew.fanout_join(requested_keys, features, [join_key]).selectExpr(
        "path", "id", *properties, *_FEATURE_COLUMNS
    )


def state_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys: Sequence[str] | None = None,
    key_files: str | None = None,
) -> DataFrame:
    """Export full-resolution state geometries by postal abbreviation, one document per request.

    Requests come from ``keys`` or from the file or directory at ``key_files`` (one request per file),
    falling back to the state lists in the ``key_files`` input table.
    """
    inputs = InputTables(spark, data_dir)
    requests = _load_export_requests(inputs, "state", keys, key_files)
    states = inputs["state_areas"].selectExpr(
        "stusps AS area_key", "string(gid) AS id", "stusps", "name", "geom"
    )
    features = _build_request_features(
        key_lists.parse_request_keys(requests), states, "area_key", ["stusps", "name"]
    )
    return publish_feature_collections(
        features,
        output or new_scratch_path(spark, "state_features"),
        "path",
        also_empty=requests,
    )


def zip_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys: Sequence[str] | None = None,
    key_files: str | None = None,
) -> DataFrame:
    """Export full-resolution ZIP area geometries by ZIP code, one document per request.

    Requests come from ``keys`` or from the file or directory at ``key_files`` (one request per file),
    falling back to the ZIP lists in the ``key_files`` input table.
    """
    inputs = InputTables(spark, data_dir)
    requests = _load_export_requests(inputs, "zip", keys, key_files)
    zips = inputs["zip_areas"].selectExpr(
        "zcta5ce20 AS area_key", "string(gid) AS id", "zcta5ce20 AS zipcode", "geom"
    )
    features = _build_request_features(
        key_lists.parse_request_keys(requests), zips, "area_key", ["zipcode"]
    )
    return publish_feature_collections(
        features,
        output or new_scratch_path(spark, "zip_features"),
        "path",
        also_empty=requests,
    )


def block_groups_by_zip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys: Sequence[str] | None = None,
    key_files: str | None = None,
    keep_valid: bool = False,
) -> DataFrame:
    """Export the distinct block groups that intersect each request's ZIP areas, snapped but not clipped.

    A single shared corner counts as an intersection. Requests are specified as in :func:`zip_features`.
    """
    inputs = InputTables(spark, data_dir)
    requests = _load_export_requests(inputs, "zip", keys, key_files)
    requested_zips = key_lists.parse_request_keys(requests)
    block_groups = inputs["block_groups"]
    zips = (
        inputs["zip_areas"]
        .selectExpr("zcta5ce20 AS area_key", "geom")
        .join(requested_zips, "area_key", "left_semi")
    )
    intersecting_pairs = shape_join.find_intersecting_pairs(
        block_groups, zips, ["gid"], ["area_key"], measured=False
    )
    requested_gids = (
        intersecting_pairs.join(requested_zips, "area_key")
        .selectExpr("path", "gid")
        .distinct()
    )
    areas = block_groups.selectExpr(
        "gid", "string(gid) AS id", "namelsad AS name", "geom"
    )
    features = _build_request_features(
        requested_gids, areas, "gid", ["name"], geometry.snapped(), keep_valid
    )
    return publish_feature_collections(
        features,
        output or new_scratch_path(spark, "block_groups_by_zip"),
        "path",
        also_empty=requests,
    )


def county_block_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    county: str = METRO_COUNTY,
    tolerance: float = MAP_TOLERANCE,
    state: str | None = None,
) -> DataFrame:
    """Export simplified geometries of the block groups matching a county code, one document per state."""
    areas = load_county_block_groups(
        InputTables(spark, data_dir), county, state
    ).withColumn("id", text.block_group_id())
    # Rounding to nine decimals shifts the retained vertices slightly, so reserve part of the tolerance for it.
    features = with_feature(simplify(areas, tolerance - 1e-9)).withColumn(
        "n_rings", geometry.n_rings()
    )
    features = features.selectExpr(
        "gid", "statefp", "id", "n_rings", "n_vertices", "feature"
    )
    return publish_feature_collections(
        features, output or new_scratch_path(spark, "county_block_groups"), "statefp"
    )


def block_groups_by_district(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_pct: float = CITY_MIN_PCT,
    keep_valid: bool = False,
) -> DataFrame:
    """Export block groups with more than ``min_pct`` percent of their area in a single council district.

    Geometries are snapped but not clipped. Writes one document per county; ids are unique within a document.
    """
    areas = load_city_block_groups(InputTables(spark, data_dir), min_pct).withColumn(
        "id", text.block_group_id()
    )
    features = with_feature(
        repair.prepare_for_snapping(areas, keep_valid), written=geometry.snapped()
    )
    features = features.selectExpr("gid", *census.COUNTY_KEY, "id", *_FEATURE_COLUMNS)
    return publish_feature_collections(
        features,
        output or new_scratch_path(spark, "block_groups_by_district"),
        COUNTY_PATH_SQL,
    )


def housing_tenure_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    county: str = METRO_COUNTY,
    state: str | None = None,
    keep_valid: bool = False,
) -> DataFrame:
    """Export a county's block groups with all census columns as feature properties.

    Block groups without a matching census row are excluded. Writes one document per state.
    """
    inputs = InputTables(spark, data_dir)
    housing = inputs.with_all_columns("housing_census")
    # Pack the census row into a struct to avoid column name collisions.
    keyed_housing = housing.selectExpr(
        *census.COUNTY_KEY, "tract", "block_group", "struct(*) AS census"
    )
    areas = census.join_census(
        load_county_block_groups(inputs, county, state),
        inputs["tracts"],
        keyed_housing,
        ["census"],
    )
    areas = repair.prepare_for_snapping(
        areas.withColumnRenamed("geoid", "id"), keep_valid
    )
    features = with_feature(areas, "census", geometry.snapped())
    features = features.selectExpr("id", "census", "statefp", *_FEATURE_COLUMNS)
    features = publish_feature_collections(
        features,
        output or new_scratch_path(spark, "housing_tenure_features"),
        "statefp",
    )
    return features.selectExpr("id", "census.*", *_FEATURE_COLUMNS)
